"""Storage for intermediate results, so that they are computed once and survive executor loss."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Results within both limits can be held in driver memory and broadcast.
MAX_LOCAL_TABLE_ROWS = 10_000
MAX_LOCAL_TABLE_BYTES = 8 << 20

# Up to this input size, rescanning when a summary turns out to be large is cheaper than writing every summary.
MAX_REREAD_BYTES = 1 << 30

# Row limit for broadcasting a materialized table with a few fixed-width columns (tens of megabytes).
MAX_BROADCAST_KEYS = 500_000

# Fallback directory for intermediate tables in local mode. If None, the session's warehouse directory is used.
single_machine_folder: str | None = None


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; a cluster must name one.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = (
            single_machine_folder
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/tallyloom"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI on the file system that Spark resolves it to."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def stored_bytes(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not rename {source} to {target}")


def _write_intermediate(frame: DataFrame) -> tuple[DataFrame, str]:
    spark = frame.sparkSession
    folder = new_folder(spark, "intermediate")
    frame.write.parquet(folder)
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(frame.schema).parquet(folder), folder


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a temporary table in the shared directory and read it back.

    This truncates the lineage and gives the optimizer accurate size statistics. The table is deleted when the
    application exits.
    """
    return _write_intermediate(frame)[0]


class Scratch:
    """A context manager for temporary materialized tables, which are deleted when the ``with`` block exits."""

    def __init__(self):
        self._folders: dict[DataFrame, str] = {}

    def table(self, frame: DataFrame) -> DataFrame:
        materialized_df, folder = _write_intermediate(frame)
        self._folders[materialized_df] = folder
        return materialized_df

    def release(self, materialized_df: DataFrame) -> None:
        """Delete a temporary table before the block exits, such as the result of a previous iteration."""
        fs, hadoop_path = _resolve_hadoop_path(
            materialized_df.sparkSession, self._folders.pop(materialized_df)
        )
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *failure) -> None:
        for materialized_df in list(self._folders):
            self.release(materialized_df)


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Count a materialized table of fixed-width columns and, if it is small, broadcast it to avoid a shuffle join."""
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= MAX_BROADCAST_KEYS
        else materialized_df
    )


def input_bytes(frame: DataFrame) -> int:
    """Return the total size in bytes of the sources that ``frame`` reads."""
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def materialize_summary(
    frame: DataFrame, max_rows: int = MAX_LOCAL_TABLE_ROWS
) -> DataFrame:
    """Materialize a summary that is expected to be small so that it can be reused.

    A small result becomes a local table that joins can broadcast; a large one is written to the shared directory.
    For large inputs, the summary is written before its size is checked to avoid computing it twice.
    """
    is_large_input = input_bytes(frame) > MAX_REREAD_BYTES
    summary_df = materialize(frame) if is_large_input else frame
    head = summary_df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows or head.nbytes > MAX_LOCAL_TABLE_BYTES:
        return summary_df if is_large_input else materialize(frame)
    return frame.sparkSession.createDataFrame(head, summary_df.schema)


def is_small_local_table(frame: DataFrame) -> bool:
    """Return whether ``frame`` is a local table small enough to broadcast, based on the plan's row count."""
    if not frame.isLocal():
        return False
    stats = frame._jdf.queryExecution().analyzed().stats()
    return (
        stats.rowCount().isDefined()
        and int(str(stats.rowCount().get())) <= MAX_BROADCAST_KEYS
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from literal values, such as fitted coefficients. Empty input preserves the schema."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def spread(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all cores before a step that is expensive relative to its input size.

    Adaptive query execution sizes partitions by bytes and would run such a step with too few tasks.
    """
    spark = frame.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return frame.repartition(num_partitions, *keys)


def repartition_if_small_scan(
    frame: DataFrame, key: str, scan_df: DataFrame
) -> DataFrame:
    """Repartition ``frame`` for an expensive step if its source ``scan_df`` has too few partitions to use all cores."""
    is_underpartitioned = (
        scan_df.rdd.getNumPartitions()
        < scan_df.sparkSession.sparkContext.defaultParallelism
    )
    return spread(frame, key) if is_underpartitioned else frame


def run_concurrently(
    spark: SparkSession, *jobs: Callable[[], T], at_once: int | None = None
) -> list[T]:
    """Run independent Spark jobs concurrently so that straggler tasks do not leave the cluster idle."""
    shared_folder(spark)
    with ThreadPoolExecutor(at_once) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
