"""Streaming jobs. Each takes a stream with the schema of a source table; see ``runner.read_table_stream``."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, when

from tallyloom.functions.dates import cast_to_date
from tallyloom.functions.numeric import MONEY_TYPE, to_money, points_to_money
from tallyloom.monitoring import snapshots
from tallyloom.monitoring.captures import successful_captures
from tallyloom.operators.pages import PagedValues
from tallyloom.operators.parsing import json_might_contain
from tallyloom.operators.patches import latest_row
from tallyloom.plans import codes, events, spend
from tallyloom.plans.profiles import SUPPLEMENT_FIELDS
from tallyloom.sources.stores import UpsertTable
from tallyloom.streaming.runner import append_stream, upsert_stream
from tallyloom.workspace import materialize


def keep_latest_tokens(
    event_archive: DataFrame,
    store_dir: str,
    every: str | None = None,
    topic: str = codes.PRODUCTION_TOPIC,
) -> DataFrame:
    """Upsert the latest push token for each login from the event archive stream.

    A revoked token is stored as an empty-string tombstone so that an older, late-arriving event cannot restore it.
    """
    table = events.latest_token_table(event_archive.sparkSession, f"{store_dir}/tokens")
    token_events_df = events.parse_token_lines(
        event_archive.filter(
            (col("topic") == topic) & json_might_contain("raw_line", "deviceToken")
        )
    )
    tokens_df = upsert_stream(token_events_df, table, table.merge, every)
    return tokens_df.filter(col("ios_device_token") != "").select(
        "login_id", "ios_device_token", "archive_day"
    )


def store_metric_points(
    service_captures: DataFrame, store_dir: str, every: str | None = None
) -> DataFrame:
    """Append data points from incoming metric snapshots to the ``points`` table and return counts per capture."""
    metrics_df = snapshots.snapshot_metrics(
        snapshots.parse_snapshots(successful_captures(service_captures, "actuator"))
    )
    points_df = append_stream(
        snapshots.metric_points(metrics_df), store_dir, "points", every
    )
    group_cols = ("capture_id", "measurement", "service", "host_port")
    return points_df.groupBy(*group_cols).agg(
        count("*").alias("point_count"), F.max("ts_ns").alias("ts_ns")
    )


def emit_new_pairs(
    user_profiles: DataFrame,
    event_archive: DataFrame,
    store_dir: str,
    every: str | None = None,
) -> DataFrame:
    """For each new login, append the login-device pairs missing from the static archive to the ``pairs`` table."""
    scans_df = materialize(events.extract_scanned_pairs(event_archive))
    missing_pairs_df = PagedValues(scans_df.select("facility_code")).missing_pairs(
        user_profiles.select("login_id").dropna(), scans_df
    )
    return append_stream(missing_pairs_df, store_dir, "pairs", every)


def apply_profile_patches(
    extra_profiles: DataFrame, store_dir: str, every: str | None = None
) -> DataFrame:
    """Apply partial profile updates in any order. Each field is versioned by the ID of the patch that set it."""

    def merge_latest_fields(df: DataFrame) -> DataFrame:
        return df.groupBy("login_id").agg(
            *(F.max(name).alias(name) for name in (*SUPPLEMENT_FIELDS, "extra_id"))
        )

    def to_versioned_field(name: str) -> Column:
        return when(isnotnull(name), struct("extra_id", col(name).alias("value")))

    fields_ddl = ", ".join(
        f"{name} struct<extra_id:bigint, value:string>" for name in SUPPLEMENT_FIELDS
    )
    schema = f"login_id string, {fields_ddl}, extra_id bigint"
    table = UpsertTable(
        extra_profiles.sparkSession,
        f"{store_dir}/supplements",
        schema,
        merge_latest_fields,
    )
    patches_df = extra_profiles.filter(isnotnull("login_id"))
    patches_df = patches_df.withColumns(
        {name: to_versioned_field(name) for name in SUPPLEMENT_FIELDS}
    )
    return upsert_stream(
        patches_df.select(table.schema.names), table, merge_latest_fields, every
    ).select(
        "login_id",
        *(col(name)["value"].alias(name) for name in SUPPLEMENT_FIELDS),
        col("extra_id").alias("last_extra_id"),
    )


def keep_daily_point_spend(
    point_ledger: DataFrame, store_dir: str, every: str | None = None
) -> DataFrame:
    """Maintain daily campus point spend totals. State is a signed sum per day, so late reversals still net out."""
    totals_df = spend.campus_point_entries(point_ledger).filter(
        isnotnull("create_date")
    )
    totals_df = totals_df.groupBy(cast_to_date("create_date").alias("spend_date")).agg(
        count("*").alias("entry_count"),
        to_money(points_to_money(F.sum("point_change"))).alias("top_up_amount"),
    )
    schema = f"spend_date date, entry_count bigint, top_up_amount {MONEY_TYPE}"
    get_latest_totals = partial(latest_row, keys=["spend_date"], order=["commit_no"])
    table = UpsertTable(
        point_ledger.sparkSession, f"{store_dir}/spend", schema, get_latest_totals
    )
    return upsert_stream(totals_df, table, every=every)
