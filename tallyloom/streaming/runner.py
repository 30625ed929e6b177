"""Helpers for reading file streams and writing them to tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyloom.sources.stores import UpsertTable
from tallyloom.sources.tables import SCHEMAS


def read_table_stream(
    spark: SparkSession, folder: str, table_name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the declared schema for ``table_name``."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def _run_stream(writer: DataStreamWriter, table_path: str, every: str | None) -> None:
    """Run the query until it terminates. Each table has its own checkpoint, so streams can share a store directory."""
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    writer.option(
        "checkpointLocation", f"{table_path}_progress"
    ).start().awaitTermination()


def append_stream(
    stream_df: DataFrame, store_dir: str, table_name: str, every: str | None = None
) -> DataFrame:
    """Append the stream to ``table_name`` with exactly-once semantics and return the table's contents."""
    path = f"{store_dir}/{table_name}"
    _run_stream(
        stream_df.writeStream.format("parquet").option("path", path), path, every
    )
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(path)


def upsert_stream(
    stream_df: DataFrame,
    table: UpsertTable,
    transform_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    every: str | None = None,
) -> DataFrame:
    """Apply ``transform_batch`` to each micro-batch, upsert the result, and return the table's contents.

    The last micro-batch may be replayed after a restart, so the table's merge function must be idempotent.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(transform_batch(batch_df))

    _run_stream(
        stream_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        table.path,
        every,
    )
    return table.read()
