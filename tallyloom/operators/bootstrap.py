"""Single-pass bootstrap confidence intervals for the mean and standard deviation of groups of any size.

Uses the Poisson bootstrap (Hanley and MacGibbon, 2006): each resample gives every value an independent Poisson(1)
weight. Duplicate values are counted first and sampled together. Each group's distinct values are hash-partitioned into
chunks; each chunk generates its share of all resamples from its own seed and emits only their moments. Chunks are
merged in a fixed order, so a given seed produces identical intervals regardless of row order or partitioning.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, pmod, struct, xxhash64

from tallyloom.functions.numeric import is_finite
from tallyloom.operators.joins import lookup_join
from tallyloom.workspace import materialize, materialize_summary, spread

# Approximate number of weights sampled per chunk, and number of chunks merged per tree aggregation step.
CHUNK_DRAWS = 1_000_000
_FAN_IN = 64

_CHUNK_KEY = ("_group", "chunk_no")


def bootstrap_intervals(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    resamples: int = 1_000,
    level: float = 0.95,
    seed: int = 101,
    chunk_draws: int = CHUNK_DRAWS,
) -> DataFrame:
    """Compute percentile bootstrap intervals for each group's mean and population standard deviation.

    Returns one row per group and ``statistic`` (``mean`` or ``std``) with its ``estimate`` and interval bounds.
    ``value_count`` counts the finite values; others are excluded. Null keys form their own group. Empty resamples,
    which can occur in very small groups, are ignored.
    """
    if resamples < 1 or not 0 < level < 1:
        raise ValueError("At least one resample and a level between 0 and 1 are needed")
    group_key = struct(lit(seed).alias("_seed"), *by).alias("_group")
    values = df.select(group_key, col(value).cast("double").alias("value")).filter(
        is_finite("value")
    )
    value_counts = materialize(values.groupBy("_group", "value").count())
    chunk_counts = materialize_summary(
        value_counts.groupBy("_group").agg(
            ceil(count("*") * resamples / chunk_draws).alias("chunks")
        )
    )
    chunked = lookup_join(value_counts, chunk_counts, "_group").withColumn(
        "chunk_no", pmod(xxhash64("value"), "chunks")
    )
    chunked = chunked.select(
        *_CHUNK_KEY, xxhash64(*_CHUNK_KEY).alias("salt"), "value", "count"
    )

    def build_schema(fields: str) -> str:
        return f"{value_counts.select('_group').schema.toDDL()}, {fields}"

    partial_schema = build_schema(
        "chunk_no bigint, low double, high double, moments binary"
    )
    partials = (
        spread(chunked, *_CHUNK_KEY)
        .groupBy(*_CHUNK_KEY)
        .applyInArrow(lambda chunk: _resample_chunk(chunk, resamples), partial_schema)
    )
    num_chunks = chunk_counts.agg(F.max("chunks")).first()[0] or 1
    while num_chunks > 1:
        num_chunks = -(-num_chunks // _FAN_IN)
        partials = (
            partials.withColumn("chunk_no", col("chunk_no") % num_chunks)
            .groupBy(*_CHUNK_KEY)
            .applyInArrow(_merge_partial_aggregates, partial_schema)
        )
    result_fields = "statistic string, value_count bigint, estimate double, interval_low double, interval_high double"
    intervals = partials.mapInArrow(
        lambda batches: _compute_intervals(batches, level), build_schema(result_fields)
    )
    return intervals.select("_group.*", *intervals.columns[1:]).drop("_seed")


def _combine_moments(
    weights: np.ndarray, means: np.ndarray, sum_squares: np.ndarray | float
) -> np.ndarray:
    """Combine partial moments along the first axis into a total weight, mean and sum of squared deviations."""
    total_weight = weights.sum(axis=0)
    max_weight_index = weights.argmax(axis=0)[None]
    # Center on an observed value so that the mean is exact when all values are equal.
    origin = np.take_along_axis(
        np.broadcast_to(means, weights.shape), max_weight_index, axis=0
    )[0]
    mean = origin + (weights * (means - origin)).sum(axis=0) / np.maximum(
        total_weight, 1
    )
    return np.array(
        [total_weight, mean, (sum_squares + weights * (means - mean) ** 2).sum(axis=0)]
    )


def _build_partial_aggregate(
    table: pa.Table, values: np.ndarray, moments: np.ndarray
) -> pa.Table:
    summary = {
        "low": [values.min()],
        "high": [values.max()],
        "moments": [moments.tobytes()],
    }
    return pa.table({name: table[name][:1] for name in _CHUNK_KEY} | summary)


def _resample_chunk(chunk: pa.Table, resamples: int) -> pa.Table:
    """Compute a chunk's moments for the original sample, followed by those for each resample."""
    chunk = chunk.sort_by("value")
    values, counts = (chunk[name].to_numpy()[:, None] for name in ("value", "count"))
    weights = np.random.default_rng(chunk["salt"][0].as_py() % 2**64).poisson(
        counts, (len(chunk), resamples)
    )
    return _build_partial_aggregate(
        chunk, values, _combine_moments(np.hstack([counts, weights]), values, 0.0)
    )


def _merge_partial_aggregates(parts: pa.Table) -> pa.Table:
    parts = parts.sort_by("low")
    moments = np.frombuffer(b"".join(parts["moments"].to_pylist())).reshape(
        len(parts), 3, -1
    )
    return _build_partial_aggregate(
        parts,
        np.append(parts["low"], parts["high"]),
        _combine_moments(*moments.transpose(1, 0, 2)),
    )


def _compute_intervals(
    batches: Iterator[pa.RecordBatch], level: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for low, high, moments in zip(
            *(batch[name].to_pylist() for name in ("low", "high", "moments"))
        ):
            weight, mean, sum_squares = np.frombuffer(moments).reshape(3, -1)
            nonempty = weight > 0
            statistics = {
                "mean": mean[nonempty].clip(low, high),
                "std": np.sqrt(sum_squares[nonempty] / weight[nonempty]),
            }
            for name, estimates in statistics.items():
                bounds = np.quantile(
                    estimates[1:] if len(estimates) > 1 else estimates,
                    [(1 - level) / 2, (1 + level) / 2],
                )
                rows.append((name, int(weight[0]), estimates[0], *bounds))
        columns = [
            batch["_group"].take(np.arange(len(rows)) // 2),
            *map(pa.array, zip(*rows)),
        ]
        names = [
            "_group",
            "statistic",
            "value_count",
            "estimate",
            "interval_low",
            "interval_high",
        ]
        yield pa.record_batch(columns, names)
