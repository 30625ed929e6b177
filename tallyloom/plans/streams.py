"""Run the streaming jobs on an input directory, either once or at the trigger interval ``every`` until stopped."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans import job
from tallyloom.sources.tables import read_table
from tallyloom.streaming import jobs
from tallyloom.streaming.runner import read_table_stream


@job
def follow_tokens(
    spark: SparkSession, inbox_dir: str, store_dir: str, *, every: str | None = None
) -> DataFrame:
    """Update each login's latest push token from the event_archive files in the inbox."""
    return jobs.keep_latest_tokens(
        read_table_stream(spark, inbox_dir, "event_archive"), store_dir, every
    )


@job
def follow_metrics(
    spark: SparkSession, inbox_dir: str, store_dir: str, *, every: str | None = None
) -> DataFrame:
    """Store the metric points from new service_captures files in the inbox."""
    return jobs.store_metric_points(
        read_table_stream(spark, inbox_dir, "service_captures"), store_dir, every
    )


@job
def follow_new_users(
    spark: SparkSession,
    inbox_dir: str,
    store_dir: str,
    data_dir: str,
    *,
    every: str | None = None
) -> DataFrame:
    """Emit unrecorded device pairs for new logins from the user_profiles files in the inbox."""
    archive = read_table(spark, data_dir, "event_archive")
    return jobs.emit_new_pairs(
        read_table_stream(spark, inbox_dir, "user_profiles"), archive, store_dir, every
    )


@job
def follow_profile_patches(
    spark: SparkSession, inbox_dir: str, store_dir: str, *, every: str | None = None
) -> DataFrame:
    """Apply the new extra_profiles files in the inbox to a stored index."""
    return jobs.apply_profile_patches(
        read_table_stream(spark, inbox_dir, "extra_profiles"), store_dir, every
    )


@job
def follow_point_spend(
    spark: SparkSession, inbox_dir: str, store_dir: str, *, every: str | None = None
) -> DataFrame:
    """Update daily campus point spend from the point_ledger files in the inbox."""
    return jobs.keep_daily_point_spend(
        read_table_stream(spark, inbox_dir, "point_ledger"), store_dir, every
    )
