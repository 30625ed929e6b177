"""Exploratory analysis of the point ledger and related activity tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    col,
    count,
    explode,
    get,
    isnotnull,
    lit,
    months_between,
    stddev_pop,
    substring_index,
    trunc,
    weekday,
)

from tallyloom.functions.dates import (
    WEEKDAY_NAMES,
    Day,
    cast_to_date,
    timestamp_literal,
)
from tallyloom.functions.numeric import all_not_null, zero_if_null
from tallyloom.operators import bootstrap, quantiles, sampling
from tallyloom.operators.association import profile_distances, fit_trend_lines
from tallyloom.operators.joins import join_with_indicator, semi_join
from tallyloom.operators.ordering import rows_between, with_running_total
from tallyloom.operators.profiling import value_counts
from tallyloom.operators.reshape import crosstab, union_with_labels
from tallyloom.operators.rules import Estimator, estimate_groups
from tallyloom.plans import codes, job, spend
from tallyloom.sources.reports import Report
from tallyloom.sources.tables import read_table

HOUR_COLUMNS = {hour: f"h{hour:02d}" for hour in range(24)}


def _read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "point_ledger")


@job
def points_by_type(
    spark: SparkSession,
    data_dir: str,
    *,
    after: datetime | str = "2018-10-11 00:00:00",
    output_dir: str | None = None,
) -> DataFrame:
    """Export ledger entries created after the given timestamp, and return the net point change per subtype."""
    recent = _read_ledger(spark, data_dir).filter(
        col("create_date") > timestamp_literal(after)
    )
    by_subtype = recent.filter(isnotnull("specific_type")).groupBy("specific_type")
    totals = by_subtype.agg(zero_if_null(F.sum("point_change")).alias("total_change"))
    return Report(spark, output_dir).publish_all({"entries": recent, "totals": totals})[
        "totals"
    ]


def _read_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each entry's date and reason (its description up to the first colon)."""
    reason = substring_index("short_describe", ":", 1)
    return _read_ledger(spark, data_dir).select(
        cast_to_date("create_date").alias("entry_date"), reason.alias("reason")
    )


@job
def monthly_entry_trend(
    spark: SparkSession, data_dir: str, *, origin: Day = "2018-10-01"
) -> DataFrame:
    """Fit a linear trend to each reason's monthly entry counts, skipping months with no entries.

    The slope is the change per month, and the intercept is the fitted value in the month of ``origin``.
    """
    month_no = months_between(
        trunc("entry_date", "month"), trunc(lit(str(origin)), "month")
    )
    monthly = value_counts(
        _read_reasons(spark, data_dir).withColumn("month_no", month_no),
        "reason",
        "month_no",
        name="n",
    )
    return fit_trend_lines(monthly, "month_no", "n", ["reason"]).withColumnRenamed(
        "row_count", "month_count"
    )


@job
def daily_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries per day and reason, with monthly totals per reason and each day's running total across reasons."""
    daily = value_counts(
        _read_reasons(spark, data_dir), "entry_date", "reason", name="entry_count"
    )
    month_window = Window.partitionBy(trunc("entry_date", "month"), "reason")
    return with_running_total(daily, ["entry_date"], ["reason"], "entry_count").select(
        *daily.columns,
        F.sum("entry_count").over(month_window).alias("month_count"),
        col("running_total").alias("stacked_count"),
    )


def _read_weekday_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = _read_ledger(spark, data_dir).filter(isnotnull("create_date"))
    return entries.select(
        weekday(cast_to_date("create_date")).alias("weekday"),
        F.hour("create_date").alias("hour"),
    )


@job
def weekday_hour_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate entry counts by weekday (Monday is 0) and hour. Cells with no entries are null."""
    return crosstab(
        _read_weekday_hours(spark, data_dir), ["weekday"], "hour", HOUR_COLUMNS
    ).select(
        col("weekday").alias("weekday_no"),
        get(lit(list(WEEKDAY_NAMES)), "weekday").alias("weekday_name"),
        *HOUR_COLUMNS.values(),
    )


@job
def weekday_profile_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise distances between the weekdays' hourly activity profiles, weighting each hour equally."""
    hourly_counts = (
        _read_weekday_hours(spark, data_dir).groupBy("weekday", "hour").count()
    )
    return profile_distances(
        hourly_counts, "weekday", "hour", "count", range(len(WEEKDAY_NAMES))
    )


@job
def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics of point changes per subtype, plus an overall row with a null subtype."""
    rollup_key = explode(array_distinct(array("specific_type", lit(None))))
    entries = _read_ledger(spark, data_dir).withColumn("specific_type", rollup_key)
    # Add a null placeholder row so that the overall summary exists even when the ledger is empty.
    null_row = spark.range(1, numPartitions=1).select(
        lit(None).cast("int").alias("specific_type")
    )
    return quantiles.describe(
        entries.unionByName(null_row, allowMissingColumns=True),
        "point_change",
        ["specific_type"],
    )


@job
def approximate_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each day's point change quartiles and distinct login count in a single pass."""
    entries = _read_ledger(spark, data_dir).filter(
        all_not_null("create_date", "point_change")
    )
    entries = entries.withColumn("entry_date", cast_to_date("create_date"))
    daily = quantiles.approx_describe(
        entries, "point_change", "login_id", ["entry_date"]
    )
    return daily.withColumnRenamed("distinct_count", "login_count")


@job
def coupon_outer_join(
    spark: SparkSession, data_dir: str, *, how: str = "full"
) -> DataFrame:
    """Join coupon uses to coupons.

    The join type ``how`` keeps uses of unknown coupons (left), unused coupons (right), both (full) or neither (inner).
    """
    uses = read_table(spark, data_dir, "coupon_uses").withColumnRenamed(
        "user_discount_id", "coupon_id"
    )
    joined = join_with_indicator(
        uses, read_table(spark, data_dir, "coupons"), ["coupon_id"], how
    )
    joined = joined.replace(
        {"left_only": "use_only", "right_only": "coupon_only"}, subset="match_kind"
    )
    return joined.select(
        "match_kind",
        "coupon_id",
        "login_id",
        "order_amount",
        "create_time",
        "coupon_scope",
    )


@job
def activity_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union ledger entries, orders and coupon uses into a deduplicated activity log with occurrence counts."""
    ledger = _read_ledger(spark, data_dir).withColumnsRenamed(
        {"create_date": "happened_at", "point_change": "points"}
    )
    orders = read_table(spark, data_dir, "app_orders")
    orders = orders.withColumnsRenamed(
        {"flow_number": "login_id", "created_date": "happened_at"}
    )
    uses = read_table(spark, data_dir, "coupon_uses").withColumnRenamed(
        "create_time", "happened_at"
    )
    activity = union_with_labels(
        {"ledger": ledger, "order": orders, "coupon": uses}, "origin"
    )
    grouped = activity.groupBy(
        "origin", "login_id", "happened_at", "points", "order_amount"
    )
    return grouped.agg(count("*").alias("copies"))


@job
def ledger_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select customer ledger entries whose login and subtype match a refunded order."""
    refunds = read_table(spark, data_dir, "app_orders").filter(
        col("order_status") == codes.REFUNDED
    )
    entries = _read_ledger(spark, data_dir).select(
        "entry_id", "login_id", "specific_type", "point_change", "create_date"
    )
    refund_keys = refunds.select(col("flow_number").alias("login_id"), "specific_type")
    return semi_join(entries.filter(spend.is_customer("login_id")), refund_keys)


@job
def ledger_row_position(
    spark: SparkSession, data_dir: str, *, first: int = 0, stop: int | None = None
) -> DataFrame:
    """Number entries by creation time (nulls last) and return positions from ``first`` up to ``stop``."""
    entries = _read_ledger(spark, data_dir).select("entry_id", "create_date")
    return rows_between(
        entries, [asc_nulls_last("create_date"), "entry_id"], first, stop
    )


@job
def sample_with_replacement(
    spark: SparkSession,
    data_dir: str,
    *,
    fraction: float = 0.1,
    size: int = 1_000,
    seed: int = 101,
) -> DataFrame:
    """Draw two independent samples of entries with replacement: one by fraction and one of an exact size."""
    entries = _read_ledger(spark, data_dir).select("entry_id")
    samples = {
        "fraction": sampling.sample_fraction(entries, "entry_id", fraction, seed),
        "fixed_size": sampling.sample_size(entries, "entry_id", size, ~seed),
    }
    return union_with_labels(samples, "sample_name")


@job
def bootstrap_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    resamples: int = 1_000,
    level: float = 0.95,
    seed: int = 101,
) -> DataFrame:
    """Compute confidence intervals for the mean and standard deviation of each day's point changes.

    Uses the bootstrap because the distribution is highly skewed.
    """
    entries = _read_ledger(spark, data_dir).filter(
        all_not_null("create_date", "point_change")
    )
    changes = entries.select(
        cast_to_date("create_date").alias("entry_date"), "point_change"
    )
    return bootstrap.bootstrap_intervals(
        changes, "point_change", ["entry_date"], resamples, level, seed
    )


@job
def apply_group_estimator(
    spark: SparkSession, data_dir: str, *, estimator: Estimator = stddev_pop
) -> DataFrame:
    """Aggregate each login's point changes with ``estimator`` (default: population standard deviation)."""
    entries = _read_ledger(spark, data_dir).filter(isnotnull("login_id"))
    return estimate_groups(entries, ["login_id"], "point_change", estimator)
