"""Exact deduplication using a tree merge of sorted digest runs.

Each partition sorts its digests into runs. Each round merges ``fan_in`` adjacent runs and range-partitions their
digests across as many tasks, so the load per task is constant throughout the binomial tree and the root has the same
parallelism as the leaves. Every level deduplicates, so even a heavily skewed text takes only one entry per run.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    lower,
    lpad,
    nullif,
    regexp_replace,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from tallyloom.llm.corpus import deduplicate_by_report, text_key, text_or_empty
from tallyloom.llm.words import from_bytes, text_bytes
from tallyloom.operators.joins import lookup_join
from tallyloom.workspace import materialize

# A fingerprint is the SHA-256 digest (the sort key), followed by the length and an independent hash to verify matches.
_FINGERPRINT_BYTES = 32 + 4 + 8
ENTRY_DTYPE = np.dtype(
    [
        ("fingerprint", f"S{_FINGERPRINT_BYTES}"),
        ("doc_id", "i8"),
        ("text_key", "i8"),
        ("rows", "i8"),
    ]
)
_RUN_SCHEMA = "run bigint, shard bigint, entries binary"
_NULL_ID_SENTINEL = np.iinfo(np.int64).max


def _to_big_endian(number: Column, width: int) -> Column:
    return unhex(lpad(F.hex(number), 2 * width, "0"))


def compute_fingerprints(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``text_key`` and the ``fingerprint`` of its text after collapsing whitespace."""
    # The pattern skips single spaces, which account for nearly all whitespace.
    collapsed_text = regexp_replace(text_or_empty(), r"\s\s+|[\x09-\x0D]", " ")
    normalised = docs.select(
        "doc_id", text_key(), collapsed_text.cast("binary").alias("normal")
    )
    parts = (
        unhex(sha2("normal", 256)),
        _to_big_endian(length("normal"), 4),
        _to_big_endian(xxhash64("normal"), 8),
    )
    return normalised.select("doc_id", "text_key", concat(*parts).alias("fingerprint"))


def merge_runs(runs: Iterable[np.ndarray]) -> np.ndarray:
    """Merge sorted runs into a single run with one entry per text, holding its first document and row count.

    Entries with equal digests are merged only if their length and second hash also match. NumPy's stable sort of
    strings is a merge sort that takes advantage of presorted runs.
    """
    entries = np.concatenate(list(runs))
    entries = entries[np.argsort(entries["fingerprint"], kind="stable")]
    is_group_start = np.append(
        True, entries["fingerprint"][1:] != entries["fingerprint"][:-1]
    )
    starts = np.flatnonzero(is_group_start)
    merged = entries[is_group_start]
    merged["rows"] = np.add.reduceat(entries["rows"], starts)
    merged["doc_id"] = np.minimum.reduceat(entries["doc_id"], starts)
    has_smallest_id = (
        entries["doc_id"] == merged["doc_id"][np.cumsum(is_group_start) - 1]
    )
    merged["text_key"] = np.minimum.reduceat(
        np.where(has_smallest_id, entries["text_key"], _NULL_ID_SENTINEL), starts
    )
    return merged


def _partition_run(
    entries: np.ndarray, parent_id: int, num_shards: int
) -> pa.RecordBatch:
    """Partition a run into its parent's ``num_shards`` equal digest ranges."""
    leading_bits = entries["fingerprint"].astype("S4").view(">u4").astype(np.int64)
    shard_ids, starts = np.unique(leading_bits * num_shards >> 32, return_index=True)
    pieces = pa.array([piece.tobytes() for piece in np.split(entries, starts[1:])])
    return pa.record_batch(
        {
            "run": np.full(len(shard_ids), parent_id),
            "shard": shard_ids,
            "entries": pieces,
        }
    )


def _build_leaf_runs(
    fan_in: int, parents: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        entries = np.ones(len(batch), ENTRY_DTYPE)
        entries["fingerprint"] = text_bytes(batch["fingerprint"])[0].view(
            ENTRY_DTYPE["fingerprint"]
        )
        entries["doc_id"] = (
            batch["doc_id"].cast(pa.int64()).fill_null(_NULL_ID_SENTINEL)
        )
        entries["text_key"] = batch["text_key"]
        # Any parent is valid; a checksum distributes the runs evenly and is deterministic across task retries.
        yield _partition_run(
            merge_runs([entries]), int(entries["text_key"].sum()) % parents, fan_in
        )


def _merged(pieces: pa.Table) -> np.ndarray:
    return merge_runs(
        np.frombuffer(piece.as_buffer(), ENTRY_DTYPE) for piece in pieces["entries"]
    )


def _merge_round(runs: DataFrame, fan_in: int, num_parent_shards: int) -> DataFrame:
    def merge_shard(pieces: pa.Table) -> pa.Table:
        return pa.table(
            _partition_run(
                _merged(pieces), pieces["run"][0].as_py() // fan_in, num_parent_shards
            )
        )

    return runs.groupBy("run", "shard").applyInArrow(merge_shard, _RUN_SCHEMA)


def _extract_duplicate_groups(pieces: pa.Table) -> pa.Table:
    entries = _merged(pieces)
    duplicates = entries[entries["rows"] > 1]
    fingerprints = from_bytes(
        duplicates["fingerprint"].copy().view(np.uint8),
        np.arange(len(duplicates) + 1) * _FINGERPRINT_BYTES,
    )
    columns = [
        fingerprints.cast(pa.binary()),
        *(duplicates[field].copy() for field in ("doc_id", "text_key", "rows")),
    ]
    return pa.table(columns, ["fingerprint", "first_id", "first_key", "copies"])


def find_duplicate_groups(
    fingerprints: DataFrame, num_rounds: int, fan_in: int
) -> DataFrame:
    """Return each duplicated ``fingerprint`` with its first document and row count."""
    runs = fingerprints.mapInArrow(
        partial(_build_leaf_runs, fan_in, fan_in ** (num_rounds - 1)), _RUN_SCHEMA
    )
    for level in range(1, num_rounds):
        runs = _merge_round(runs, fan_in, fan_in ** (level + 1))
    schema = "fingerprint binary, first_id bigint, first_key bigint, copies bigint"
    return runs.groupBy("shard").applyInArrow(_extract_duplicate_groups, schema)


def find_exact_duplicates(
    docs: DataFrame, *, fan_in: int = 8, run_rows: int = 20_000
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``text_key``.

    Texts are compared after collapsing each run of whitespace to one space; null is treated as empty. Each group keeps
    its smallest id, with null ids ranked last. Identical rows are all counted and get the same result, and empty input
    returns no rows. Each task merges about ``run_rows`` entries; this determines the number of rounds but does not
    affect the result.
    """
    if fan_in < 2:
        raise ValueError(f"A round must merge at least two runs, got {fan_in}")
    fingerprints = materialize(compute_fingerprints(docs))
    num_rounds = math.ceil(math.log(max(2, fingerprints.count() / run_rows), fan_in))
    joined = lookup_join(
        fingerprints,
        find_duplicate_groups(fingerprints, num_rounds, fan_in),
        "fingerprint",
        "left",
    )
    keep_id = coalesce(nullif(col("first_id"), lit(_NULL_ID_SENTINEL)), "doc_id")
    is_first = keep_id.eqNullSafe(col("doc_id")) & (
        coalesce("first_key", "text_key") == col("text_key")
    )
    return joined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("copies", lit(1)).alias("group_size"),
        is_first.alias("kept"),
        lower(F.hex(substring("fingerprint", 1, 32))).alias("text_sha256"),
        "text_key",
    )


def drop_exact_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Return one unchanged row per text, even among identical rows. See ``find_exact_duplicates`` for which is kept."""
    return deduplicate_by_report(docs, find_exact_duplicates(docs, **kwargs))
