"""License detection with prioritised signature rules, using only built-in Spark functions.

As a prefilter, each text's words are intersected with the keywords of all signatures. Only signatures with a matching
keyword are evaluated, so most texts skip pattern matching entirely. Only detections are shuffled, never the texts.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    desc,
    explode_outer,
    from_json,
    inline,
    isnotnull,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    when,
)

from tallyloom.llm.corpus import WORD_PATTERN, text_key, text_or_empty
from tallyloom.llm.license_signatures import (
    BASE_PHRASES,
    FAMILY,
    NAME,
    PRIORITIES,
    SIGNATURES,
    WORDING,
    Signature,
)

# Confidence that a text is under some license, by detection priority.
CONFIDENCE = {FAMILY: 0.6, NAME: 0.9, WORDING: 1.0}

# Patterns run on words prefixed with their index, as in " 0:All 1:rights", so each match includes its position.
_WORD_PREFIX_PATTERN = r"(?: \d++:)"
_DOCUMENT_KEYS = ["doc_id", "text_key"]
_RULE_COLUMNS = ["rule_no", "label", "priority", "is_base"]


def _build_rule_table(
    spark: SparkSession, signatures: Sequence[Signature]
) -> DataFrame:
    """Build a table with one row per signature and keyword. Java's ``(?i)`` is case-insensitive for ASCII only."""
    rules = [
        {
            "keyword": keyword,
            "rule_no": rule_no,
            "label": signature.label,
            "priority": signature.priority,
            "is_base": signature in BASE_PHRASES,
            "regex": f"(?i) (?:{signature.regex()})".replace(" ", _WORD_PREFIX_PATTERN)
            + r"(?= |\z)",
        }
        for rule_no, signature in enumerate(signatures)
        for keyword in signature.keywords()
    ]
    schema = "array<struct<keyword:string,rule_no:int,label:string,priority:int,is_base:boolean,regex:string>>"
    return spark.range(1).select(inline(from_json(lit(json.dumps(rules)), schema)))


def _match_signatures(docs: DataFrame, signatures: Sequence[Signature]) -> DataFrame:
    """Return all signature matches. Every text yields at least one row, with null match columns if nothing matched."""
    all_keywords = lit(
        sorted(
            {keyword for signature in signatures for keyword in signature.keywords()}
        )
    )
    tokenized = docs.select(
        "doc_id",
        text_key(),
        "text",
        _extract_words(lower(text_or_empty())).alias("words"),
    )
    with_keywords = tokenized.withColumns(
        {"n_words": size("words"), "keywords": array_intersect("words", all_keywords)}
    )
    indexed_words = transform(
        _extract_words(col("text")), lambda word, i: concat(lit(" "), i, lit(":"), word)
    )
    with_keywords = with_keywords.withColumn(
        "numbered", when(size("keywords") > 0, array_join(indexed_words, ""))
    )
    candidates = with_keywords.withColumn("keyword", explode_outer("keywords"))
    candidates = candidates.join(
        broadcast(_build_rule_table(docs.sparkSession, signatures)), "keyword", "left"
    )
    matches = candidates.withColumn(
        "match", explode_outer(regexp_extract_all("numbered", col("regex"), 0))
    )
    start = regexp_extract("match", r"\d+", 0).cast("bigint")
    span_columns = start.alias("start"), (
        start + regexp_count("match", lit(" "))
    ).alias("end")
    rule_columns = (
        when(isnotnull("match"), col(name)).alias(name) for name in _RULE_COLUMNS
    )
    return matches.select(
        *_DOCUMENT_KEYS, col("n_words").cast("bigint"), *rule_columns, *span_columns
    )


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def _is_suppressed() -> Column:
    """Check whether a detection overlaps one of higher priority or is contained in one of equal priority.

    Uses two window passes instead of pairwise comparisons.
    """
    start = col("start")
    end = col("end")
    priority = col("priority")
    window = Window.partitionBy(_DOCUMENT_KEYS).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding = window.orderBy(start, end.desc(), "rule_no")
    following = window.orderBy(start.desc(), end, desc("rule_no"))
    conditions = []
    for level in PRIORITIES:
        is_contained = F.max(when(priority == level, end)).over(preceding) >= end
        overlaps_preceding = F.max(when(priority > level, end)).over(preceding) > start
        overlaps_following = F.min(when(priority > level, start)).over(following) < end
        conditions.append(
            when(
                priority == level,
                is_contained | overlaps_preceding | overlaps_following,
            )
        )
    return coalesce(*conditions, lit(False))


def _resolve_overlaps(docs: DataFrame, signatures: Sequence[Signature]) -> DataFrame:
    matches = _match_signatures(docs, list(dict.fromkeys([*signatures, *BASE_PHRASES])))
    return matches.distinct().withColumn("suppressed", _is_suppressed())


def detect_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Return the unsuppressed detections: ``doc_id``, ``label``, ``priority`` and the word span ``[start, end)``."""
    detections = _resolve_overlaps(docs, signatures).filter(
        col("label").isNotNull() & ~col("suppressed")
    )
    return detections.select("doc_id", "label", "priority", "start", "end")


def summarise_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Aggregate the base phrase and signature matches over each document's full text.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover every base phrase match, suppressed or not.
    ``licenses`` holds the labels of unsuppressed detections, and ``score`` is their highest confidence, or 0 if there
    are none. ``labels`` is the union of ``base_labels`` and ``licenses``. Null text is treated as empty. Rows are
    deduplicated by id and text, with nulls comparing equal. Other columns are not read, and empty input yields no rows.
    """

    def collect_labels(condition: Column) -> Column:
        return sort_array(collect_set(when(condition, col("label"))))

    is_base = col("is_base")
    unsuppressed = ~col("suppressed")
    priority = col("priority")
    confidence = coalesce(
        *(
            when(unsuppressed & (priority == level), score)
            for level, score in CONFIDENCE.items()
        )
    )
    by_document = _resolve_overlaps(docs, signatures).groupBy(
        *_DOCUMENT_KEYS, "n_words"
    )
    return by_document.agg(
        count_if(is_base).alias("n_base"),
        F.min(when(is_base, col("start"))).alias("first_word"),
        F.max(when(is_base, col("start"))).alias("last_word"),
        collect_labels(is_base).alias("base_labels"),
        collect_labels(is_base | unsuppressed).alias("labels"),
        coalesce(F.max(confidence), lit(0.0)).alias("score"),
        collect_labels(unsuppressed).alias("licenses"),
    ).drop("text_key")
