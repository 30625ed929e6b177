"""Detect and remove training documents that overlap with a benchmark, using a positional index."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
)

from tallyloom.llm.corpus import exclude_documents
from tallyloom.llm.positional_index import PositionalIndex, postings
from tallyloom.workspace import Scratch, materialize

_ROW_KEYS = ["segment", "doc_no"]


def compute_index_overlap(
    index: PositionalIndex,
    benchmark: DataFrame,
    *,
    window: int = 13,
    slop: int = 0,
    min_share: float = 0.05,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``contaminated`` and ``text_key`` per indexed row.

    A word counts as a hit if it is part of a match of ``window`` consecutive words from a benchmark item (``item_id``,
    ``text``), or of an entire shorter item. A row is contaminated if at least ``min_share`` of its words are hits.
    ``item_ids`` are sorted as strings; rows with the same id count as one item, and a null id becomes an empty string.
    Null texts and texts without words never match, on either side. An empty corpus returns no rows.
    """
    queries = benchmark.select(
        coalesce(col("item_id").cast("string"), lit("")).alias("query_id"), "text"
    )
    spans = index.search(queries, window=window, slop=slop)
    preceding_window = (
        Window.partitionBy(_ROW_KEYS)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_hit_count = greatest(
        col("end") - greatest("start", F.max("end").over(preceding_window)), lit(0)
    )
    aggregations = F.sum("newly_hit").alias("n_hit"), sort_array(
        collect_set("query_id")
    ).alias("item_ids")
    hits = (
        spans.withColumn("newly_hit", new_hit_count)
        .groupBy(_ROW_KEYS)
        .agg(*aggregations)
    )
    n_hit = coalesce("n_hit", lit(0))
    threshold = Fraction(min_share).limit_denominator(10_000)
    is_contaminated = (n_hit > 0) & (
        n_hit * threshold.denominator >= col("n_words") * threshold.numerator
    )
    joined = index.documents().join(hits, _ROW_KEYS, "left")
    overlap_cols = n_hit.alias("n_hit"), coalesce("item_ids", array()).alias("item_ids")
    return joined.select(
        "doc_id",
        "n_words",
        *overlap_cols,
        is_contaminated.alias("contaminated"),
        "text_key",
    )


def compute_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, **rule
) -> DataFrame:
    """Run ``compute_index_overlap`` on every row of ``docs``, including duplicates, using a temporary index."""
    with Scratch() as scratch:
        return materialize(
            compute_index_overlap(
                PositionalIndex(scratch.table(postings(docs))), benchmark, **rule
            )
        )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **rule) -> DataFrame:
    """Drop contaminated rows and return the rest unchanged. An empty benchmark removes nothing."""
    return exclude_documents(
        docs, compute_benchmark_overlap(docs, benchmark, **rule).filter("contaminated")
    )
