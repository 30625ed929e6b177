"""Parse JSON, XML and HTML string columns into typed records. Each value is parsed once, even if its fields are reused."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    from_xml,
    lit,
    map_keys,
    posexplode,
    regexp_replace,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from tallyloom.functions import ColumnOrName, as_column
from tallyloom.functions.html import extract_inner_html, inner_text

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_bad",
}
_XML_OPTIONS = {
    "excludeAttribute": "true",
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": "_bad",
}
_XML_MISC_PATTERN = r"(?:[\s﻿]|<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^>]*>)*+"
_XML_DOCUMENT_PATTERN = rf"(?s)\A(?:{_XML_MISC_PATTERN}<([^\s/>]++)(?:[^>]*/(>)|(.*)</\1\s*>){_XML_MISC_PATTERN}|.*)\z"

# Sentinel keys placed before and after the payload in its envelope. They are random so that input cannot spoof them.
_ENVELOPE_KEYS = sorted(secrets.token_hex(8) for _ in range(2))


def _with_column_evaluated_once(
    df: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    """Add an expensive column through a generator so the optimizer cannot inline it into downstream filters."""
    return df.withColumn(output_col, explode(array(expr)))


def with_json(
    df: DataFrame, text: ColumnOrName, data_type: str, output_col: str
) -> DataFrame:
    """Parse ``text`` as ``data_type`` into ``output_col``; null unless the input is exactly one complete JSON value.

    Fields that do not match their declared type are null; declare leaf fields as strings to accept any scalar.
    On its own, ``from_json`` ignores trailing content and returns partial results for malformed input. Both cases are
    detected by wrapping the input in an envelope that must parse to exactly its two sentinel keys. Duplicate keys are
    valid, so this enables them for variants in the session config, unless that setting is already configured.
    """
    if df.sparkSession.conf.get(_ALLOW_DUPLICATE_KEYS_CONF, None) is None:
        df.sparkSession.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, True)
    start_key, end_key = _ENVELOPE_KEYS
    envelope_type = f"struct<values:map<string, {data_type}>, _bad:string>"
    wrapped_json = concat(
        lit(f'{{"values":{{"{start_key}":'), text, lit(f',"{end_key}":null}}}}')
    )
    df = _with_column_evaluated_once(
        df, output_col, from_json(wrapped_json, envelope_type, _STRICT_JSON_OPTIONS)
    )
    # Reparse the few rejected records as variants to distinguish malformed JSON from a type mismatch.
    envelope = col(output_col)
    fallback = try_variant_get(try_parse_json(envelope["_bad"]), "$", envelope_type)
    df = _with_column_evaluated_once(
        df, output_col, when(envelope["_bad"].isNull(), envelope).otherwise(fallback)
    )
    is_complete = map_keys(envelope["values"]) == lit(_ENVELOPE_KEYS)
    return df.withColumn(output_col, when(is_complete, envelope["values"][start_key]))


def json_might_contain(json_text: ColumnOrName, term: str) -> Column:
    """Return a cheap pre-parse filter that is false only if no key or string in the JSON can equal ``term``."""
    json_text = as_column(json_text)
    return json_text.contains(term) | json_text.contains("\\")


def with_xml(
    df: DataFrame, text: ColumnOrName, schema: str, output_col: str
) -> DataFrame:
    """Parse the root's children as ``schema`` (a DDL field list) into ``output_col``; null if the XML is malformed.

    On its own, ``from_xml`` ignores content after the root element. Renaming the document's first and last tags forces
    it to read to the end. Input without a matching pair of tags is rewritten to invalid XML, which it rejects.
    """
    normalized_xml = regexp_replace(text, _XML_DOCUMENT_PATTERN, "<_root$2$3</_root>")
    parsed_df = _with_column_evaluated_once(
        df, output_col, from_xml(normalized_xml, f"{schema}, _bad string", _XML_OPTIONS)
    )
    return parsed_df.withColumn(
        output_col,
        when(col(output_col)["_bad"].isNull(), col(output_col).dropFields("_bad")),
    )


def explode_html_tables(pages_df: DataFrame, html_col: str) -> DataFrame:
    """Explode each page's non-nested tables into rows with ``table_no``, ``row_no`` (both 1-based) and ``cells``."""
    other_cols = [name for name in pages_df.columns if name != html_col]
    tables_df = pages_df.select(
        *other_cols,
        posexplode(extract_inner_html(html_col, "table")).alias(
            "_table_index", "_table"
        ),
    )
    rows_df = tables_df.select(
        *other_cols,
        "_table_index",
        posexplode(extract_inner_html("_table", "tr")).alias("_index", "_row"),
    )
    return rows_df.select(
        *other_cols,
        (col("_table_index") + 1).alias("table_no"),
        (col("_index") + 1).alias("row_no"),
        transform(extract_inner_html("_row", "td", "th"), inner_text).alias("cells"),
    )
