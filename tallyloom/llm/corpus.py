"""Corpus table schemas and shared helpers for document keys, document filtering and training data sampling."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    log,
    octet_length,
    row_number,
    struct,
    xxhash64,
)

from tallyloom.functions.numeric import all_not_null, uniform_hash
from tallyloom.operators.joins import lookup_join
from tallyloom.workspace import Scratch, broadcast_if_small, literal_table, materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# Two tokenisation rules: whitespace-delimited tokens, and runs of ASCII letters, digits and non-ASCII characters.
WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# The executor and each of its workers hold several off-heap copies of a batch, which is 64 MB by default in Spark.
TEXT_BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Samples are built from slices of the hash range; each slice is narrower than the one above it by this factor.
_SLICE_RATIO = 1.05


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``. The columns in ``SCHEMAS`` are expected; extra columns are preserved."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``TEXT_BATCH_BYTES``, unless the session already has a size configured.

    End-to-end jobs call this in case their session did not come from ``build_session``. Operators never change config.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, TEXT_BATCH_BYTES)


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def text_key() -> Column:
    """Return a hash of ``text`` that distinguishes rows with a duplicate or null ``doc_id``."""
    return xxhash64("text", col("text").isNull()).alias("text_key")


def document_sort_key() -> Column:
    """Return a sort key of ``doc_id`` (nulls last), then ``text_key``. Deduplication keeps the first in each group."""
    return struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _join_on_document_key(docs: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    join_key = unique_column_name(docs, "document")
    keys = lookup.select(struct("doc_id", "text_key").alias(join_key))
    return lookup_join(
        docs.withColumn(join_key, struct("doc_id", text_key())), keys, join_key, how
    ).drop(join_key)


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``exclusions`` on ``doc_id`` and ``text_key``."""
    return _join_on_document_key(
        docs,
        broadcast_if_small(materialize(exclusions.select("doc_id", "text_key"))),
        "anti",
    )


def deduplicate_by_report(docs: DataFrame, report: DataFrame) -> DataFrame:
    """Return one row for each document that ``report`` marks as ``kept``.

    Texts are shuffled only if the exclusion list is too large to broadcast, or for rows that occur more than once.
    """
    doc_counts = report.groupBy("doc_id", "text_key", "kept").count()
    dropped_or_repeated = materialize(
        doc_counts.filter(~col("kept") | (col("count") > 1))
    )
    repeated = dropped_or_repeated.filter("kept")
    unique_docs = _join_on_document_key(
        docs, broadcast_if_small(dropped_or_repeated), "anti"
    )
    if repeated.isEmpty():
        return unique_docs
    rank_col = unique_column_name(docs, "place")
    doc_window = Window.partitionBy("doc_id", text_key()).orderBy(
        xxhash64(struct("*").cast("string"))
    )
    ranked = _join_on_document_key(docs, repeated, "semi").withColumn(
        rank_col, row_number().over(doc_window)
    )
    return unique_docs.union(ranked.filter(col(rank_col) == 1).drop(rank_col))


def _with_sampling_columns(examples: DataFrame, seed: int) -> DataFrame:
    slice_id = floor(log(_SLICE_RATIO, 1 - uniform_hash(seed, "text")))
    return examples.withColumns({"_slice": slice_id, "_size": octet_length("text") + 1})


def _limit_to_byte_budget(df: DataFrame, max_bytes: int, stratum: Column) -> DataFrame:
    stratified = df.withColumn("_stratum", stratum)
    keys = ["_stratum", "_slice"]
    sizes = stratified.groupBy(keys).agg(F.sum("_size"))
    slices_by_stratum = defaultdict(list)
    for stratum_value, slice_id, size in sizes.collect():
        slices_by_stratum[stratum_value].append((slice_id, size))
    selected = []
    for stratum_value, slices in slices_by_stratum.items():
        remaining_bytes = max(
            max_bytes // len(slices_by_stratum), min(size for _, size in slices)
        )
        for slice_id, size in sorted(slices):
            if size <= remaining_bytes:
                selected.append((stratum_value, slice_id))
                remaining_bytes -= size
    return lookup_join(
        stratified,
        literal_table(df.sparkSession, selected, sizes.select(keys).schema),
        keys,
        "semi",
    )


def sample_training_rows(
    examples: DataFrame, max_bytes: int, stratum: Column, seed: int = 0
) -> DataFrame:
    """Sample whole rows with up to ``max_bytes`` of ``text``, splitting the budget equally across ``stratum`` values.

    Sampling hashes the text, so it is deterministic. A stratum within its budget is included in full, and one whose
    every text exceeds the budget keeps its smallest hash slice. Strata are class labels, so their cardinality is low.
    """
    return _limit_to_byte_budget(
        _with_sampling_columns(examples, seed), max_bytes, stratum
    ).select(examples.columns)


def sample_labelled_rows(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_bytes: int,
    scratch: Scratch,
    seed: int = 0,
) -> DataFrame:
    """Sample ``text`` and ``label_col`` like ``sample_training_rows``, using a separate label table keyed by ``doc_id``.

    Sampling runs on ids and sizes before the texts are fetched, so the label join does not shuffle the corpus.
    Labels are deduplicated and rows with nulls are excluded. The result is valid for the lifetime of ``scratch``.
    """
    keyed_docs = docs.select("doc_id", text_key(), "text").filter(
        all_not_null("doc_id", "text")
    )
    join_keys = ["doc_id", "text_key"]
    valid_labels = scratch.table(labels.select("doc_id", label_col).dropna().distinct())
    candidates = scratch.table(
        lookup_join(
            _with_sampling_columns(keyed_docs, seed).drop("text"),
            broadcast_if_small(valid_labels),
            "doc_id",
        )
    )
    sampled = scratch.table(
        _limit_to_byte_budget(candidates, max_bytes, col(label_col))
        .select(*join_keys, label_col)
        .distinct()
    )
    return lookup_join(keyed_docs, broadcast_if_small(sampled), join_keys).select(
        "text", label_col
    )
