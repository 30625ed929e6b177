"""Time-series points and their text formats.

A point has a measurement name, tags and fields. Tags and fields are arrays of ``(key, value)`` structs because their
order must be preserved in the output.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    concat_ws,
    exists,
    greatest,
    instr,
    lit,
    printf,
    regexp_extract_all,
    regexp_replace,
    replace,
    split_part,
    struct,
    substring_index,
    transform,
    when,
)

from tallyloom.functions import ColumnOrName, as_column


def entry(key: Column | str, value: Column | str) -> Column:
    """Build a key-value struct for a tag or field. Plain strings are treated as literals."""
    return struct(lit(key).alias("key"), lit(value).alias("value"))


def entries(mapping: Mapping[str, Column | str]) -> Column:
    """Build an array of tag or field structs, preserving the mapping's order."""
    if not mapping:
        return array().cast("array<struct<key:string,value:string>>")
    return array(*(entry(key, value) for key, value in mapping.items()))


def format_plain_number(value: ColumnOrName) -> Column:
    """Format a double without scientific notation, with enough precision to round-trip."""
    value = as_column(value)
    text = value.cast("string")
    decimal_places = (
        instr(text, "E")
        - instr(text, ".")
        - 1
        - substring_index(text, "E", -1).try_cast("int")
    )
    format_string = concat(
        lit("%."), greatest(decimal_places, lit(1)).cast("string"), lit("f")
    )
    return when(text.contains("E"), printf(format_string, value)).otherwise(text)


def _escape(text: Column) -> Column:
    for separator in " ,=":
        text = replace(text, lit(separator), lit("\\" + separator))
    return text


def series_key(measurement: ColumnOrName, tags: ColumnOrName) -> Column:
    """Build ``measurement,key=value,...``, escaping spaces, commas and equals signs in tags and omitting null tags."""
    pairs = transform(
        tags, lambda tag: concat(_escape(tag["key"]), lit("="), _escape(tag["value"]))
    )
    return concat_ws(",", measurement, pairs)


def format_line_protocol(
    series: ColumnOrName, fields: ColumnOrName, ts_ns: ColumnOrName
) -> Column:
    """Format a point as line protocol, ``series field=number,... time``; return null if no field has a value."""
    pairs = transform(
        fields,
        lambda field: concat(
            _escape(field["key"]), lit("="), format_plain_number(field["value"])
        ),
    )
    line = concat_ws(
        " ", series, array_join(pairs, ","), as_column(ts_ns).cast("string")
    )
    return when(exists(fields, lambda field: field["value"].isNotNull()), line)


def extract_field_values(line: ColumnOrName) -> Column:
    """Extract the field values as strings from a line produced by ``format_line_protocol``."""
    fields = split_part(regexp_replace(line, r"\\[ ,=]", "_"), lit(" "), lit(-2))
    return regexp_extract_all(fields, lit(r"=(-?[\d.]+)(?:,|$)"), 1)


def format_prometheus_sample(
    metric: str, labels: Mapping[str, ColumnOrName], value: ColumnOrName
) -> Column:
    """Format a Prometheus sample, ``metric{label="text",...} value``; return null if ``value`` is null."""
    pairs = [
        concat(lit(f'{name}="'), as_column(col).cast("string"), lit('"'))
        for name, col in labels.items()
    ]
    return concat(
        lit(metric + "{"),
        concat_ws(",", *pairs),
        lit("} "),
        as_column(value).cast("string"),
    )
