"""SparkSession builder and the configuration the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Shuffled JSON and text compress well but are expensive per row, so even small partitions need their own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Iterative and streaming jobs reuse the same generated code; isolated sessions would recompile it.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Streaming state retains every id seen so far, so it must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Limit the batch size, since the executor and each of its workers hold several off-heap copies of an Arrow batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Treat JSON with duplicate keys as valid and keep the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings; ``settings`` override them.

    Omit ``master`` when using ``spark-submit``, which supplies it. Job results do not depend on these settings.
    """
    builder = SparkSession.builder.appName("tallyloom").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
