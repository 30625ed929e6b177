"""Convert between Arrow and NumPy on executors, sum arrays across partitions, and save and load the results."""

import math
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession

from tallyloom.workspace import literal_table

# Number of partial sums merged by each task, or by the driver in the final step.
_FAN_IN = 16

_ARRAY_SCHEMA = "name string, shape array<int>, values array<double>"


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array; the inverse of ``to_matrix``."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of ``a`` and ``b``.

    Uses a single matrix product, which is fast but subject to rounding error.
    """
    left = np.column_stack([-2 * a, np.einsum("ij,ij->i", a, a), np.ones(len(a))])
    right = np.column_stack([b, np.ones(len(b)), np.einsum("ij,ij->i", b, b)])
    return left @ right.T


def sum_over_batches(
    frame: DataFrame, statistic: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray | None:
    """Sum the fixed-size vectors that ``statistic`` computes per batch; return None for empty input."""
    return sum_over_partitions(frame, lambda batches: sum(map(statistic, batches)))


def sum_over_partitions(
    frame: DataFrame, statistic: Callable[[Iterator[pa.RecordBatch]], np.ndarray]
) -> np.ndarray | None:
    """Sum the fixed-size vectors that ``statistic`` computes per non-empty partition; return None for empty input.

    Tree aggregation bounds the data sent to any one task or the driver, regardless of the number of partitions.
    """

    def make_aggregator(aggregate_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray]):
        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            non_empty = (batch for batch in batches if batch.num_rows)
            if (first := next(non_empty, None)) is not None:
                yield pa.record_batch(
                    {
                        "total": [
                            aggregate_fn(chain([first], non_empty))
                            .astype(np.float64)
                            .tobytes()
                        ]
                    }
                )

        return aggregate_partition

    def merge_partial_sums(partial_sums: pa.RecordBatch | pa.Table) -> np.ndarray:
        return sum(
            np.frombuffer(serialized.as_buffer())
            for serialized in partial_sums["total"]
        )

    num_partitions = frame.rdd.getNumPartitions()
    sums_df = frame.mapInArrow(make_aggregator(statistic), "total binary")
    while num_partitions > _FAN_IN:
        num_partitions = math.ceil(num_partitions / _FAN_IN)
        sums_df = sums_df.repartition(num_partitions)
        sums_df = sums_df.mapInArrow(
            make_aggregator(lambda batches: sum(map(merge_partial_sums, batches))),
            "total binary",
        )
    collected_sums = sums_df.toArrow()
    return merge_partial_sums(collected_sums) if collected_sums.num_rows else None


def save_arrays(spark: SparkSession, folder: str, **arrays: ArrayLike) -> None:
    """Write a small set of named model arrays to a new directory as a Parquet table of doubles."""
    rows = [
        (name, np.shape(array), np.ravel(array).astype(np.float64))
        for name, array in arrays.items()
    ]
    literal_table(spark, rows, _ARRAY_SCHEMA).coalesce(1).write.parquet(folder)


def load_arrays(spark: SparkSession, folder: str) -> dict[str, np.ndarray]:
    rows = spark.read.schema(_ARRAY_SCHEMA).parquet(folder).collect()
    return {name: np.reshape(values, shape) for name, shape, values in rows}
