"""Campus operator settlement: daily amounts due, payee shares and payout reconciliation.

A job's ``source`` is a directory of tables, the app's database, or a mapping of table names to DataFrames.
"""

from collections.abc import Callable, Mapping
from datetime import datetime, timezone
from decimal import Decimal
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    bround,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from tallyloom.functions.dates import Day, DayRange, timestamp_literal
from tallyloom.functions.numeric import MONEY_TYPE, to_money, zero_if_null
from tallyloom.operators.joins import outer_join_all, lookup_join
from tallyloom.operators.parsing import with_json
from tallyloom.operators.reshape import fill_missing_days, transpose
from tallyloom.plans import codes, job, spend
from tallyloom.sources.database import Database
from tallyloom.sources.reports import Report
from tallyloom.sources.stores import AppendTable
from tallyloom.sources.tables import Source, read_table
from tallyloom.workspace import new_folder

PAYEE_RATIOS = {"payee_a": "0.8", "payee_b": "0.2"}

SHARE_SCHEMA = f"settle_date date, merchant_name string, amount {MONEY_TYPE}"
MEASURES_SCHEMA = f"""
    settle_date date, consumption_number bigint, consumption_amount {MONEY_TYPE}, top_up_amount {MONEY_TYPE},
    deduction_amount {MONEY_TYPE}, elimination_amount {MONEY_TYPE}"""
AUDIT_TIMESTAMPS_SCHEMA = "created_date timestamp_ntz, modify_date timestamp_ntz"

# Each payee is assigned a subinterval of [0, 1] whose length equals their ratio.
PAYEES_TYPE = "array<struct<merchant_name:string, part_from:decimal(13,12), part_to:decimal(13,12)>>"

Ratios = Mapping[str, str | float | Decimal]


def settlement_measures(
    spark: SparkSession, source: Source, days: DayRange, with_orders: bool = True
) -> DataFrame:
    """Compute measures for each day with activity. The amount due, ``elimination_amount``, is points plus coupons."""
    coupon_uses = read_table(spark, source, "coupon_uses", days)
    coupons = read_table(spark, source, "coupons")
    measures = [
        spend.daily_point_spend(read_table(spark, source, "point_ledger", days), days),
        spend.daily_coupon_deduction(coupon_uses, coupons, days),
    ]
    if with_orders:
        measures.insert(
            0,
            spend.daily_order_summary(
                read_table(spark, source, "app_orders", days), days
            ),
        )
    daily = (
        outer_join_all(measures, "day")
        .withColumnRenamed("day", "settle_date")
        .fillna(0)
    )
    return daily.withColumn(
        "elimination_amount", to_money(col("top_up_amount") + col("deduction_amount"))
    )


def amounts_due(spark: SparkSession, source: Source, days: DayRange) -> DataFrame:
    """Return the amount due for every day in the range, without reading the orders."""
    return fill_missing_days(
        settlement_measures(spark, source, days, with_orders=False), "settle_date", days
    )


def build_payees_literal(ratios: Ratios) -> Column:
    """Validate the ratios and convert them to a ``PAYEES_TYPE`` literal."""
    decimal_ratios = [Decimal(str(ratio)) for ratio in ratios.values()]
    if sum(decimal_ratios) != 1 or min(decimal_ratios) < 0:
        raise ValueError(
            f"Payee ratios must be non-negative and add up to 1, got {dict(ratios)}"
        )
    bounds = [Decimal(0), *accumulate(decimal_ratios)]
    return array(
        *(struct(*map(lit, payee)) for payee in zip(ratios, bounds, bounds[1:]))
    ).cast(PAYEES_TYPE)


def split_among_payees(daily_due: DataFrame) -> DataFrame:
    """Split each day's amount due among its ``payees``, keeping only positive shares.

    The cumulative share boundaries are rounded to cents, so the shares sum to the amount for any number of payees.
    """
    start, end = (
        to_money(bround(col("elimination_amount") * col(name), 2))
        for name in ("part_from", "part_to")
    )
    shares = daily_due.select("*", inline("payees")).withColumn(
        "amount", to_money(end - start)
    )
    return shares.select("settle_date", "merchant_name", "amount").filter(
        col("amount") > 0
    )


class SettlementStore:
    """Storage for the settlement table and the share table that the payment service reads.

    Each day is written once with its amount and payees, and all its shares are derived from that row. This keeps the
    two tables consistent even if the sources or ratios change later. New rows use ``run_time`` for their audit
    timestamps, which defaults to the current UTC time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        run_time: datetime | str | None = None,
    ):
        folder = folder or new_folder(spark, "settlement")
        self._days = AppendTable(spark, f"{folder}/settlement", ["settle_date"])
        self._shares = AppendTable(
            spark, f"{folder}/shares", ["settle_date", "merchant_name"]
        )
        run_timestamp = timestamp_literal(run_time or datetime.now(timezone.utc))
        self._stamps = {"created_date": run_timestamp, "modify_date": run_timestamp}

    def days(
        self, days: DayRange, schema: str | StructType = MEASURES_SCHEMA
    ) -> DataFrame:
        """Read the daily settlements in the date range."""
        return self._days.read(schema).filter(days.holds_day("settle_date"))

    def shares(self, days: DayRange) -> DataFrame:
        """Read the payee shares in the date range."""
        return self._shares.read(SHARE_SCHEMA).filter(days.holds_day("settle_date"))

    def unsettled(self, days: DayRange) -> DayRange | None:
        """Return the smallest range covering all days not yet stored, or None if there are none."""
        missing_days = set(days) - {
            row.settle_date for row in self.days(days, "settle_date date").collect()
        }
        return DayRange(min(missing_days), max(missing_days)) if missing_days else None

    def add_days(self, daily: DataFrame, ratios: Ratios = PAYEE_RATIOS) -> None:
        """Append the days not yet stored. Their amounts and payees are immutable once written."""
        self._days.append_missing(
            daily.withColumns({"payees": build_payees_literal(ratios), **self._stamps})
        )

    def add_shares(self, days: DayRange) -> None:
        """Append any missing shares for the stored days in the range."""
        daily_due = self.days(
            days,
            f"settle_date date, elimination_amount {MONEY_TYPE}, payees {PAYEES_TYPE}",
        )
        self._shares.append_missing(
            split_among_payees(daily_due).withColumns(self._stamps)
        )

    def copy_to(
        self, database: Database, days: DayRange, days_table: str, shares_table: str
    ) -> None:
        """Copy the settlements and shares in the range to two database tables, inserting only missing rows."""
        database.append_missing(
            self.days(days, f"{MEASURES_SCHEMA}, {AUDIT_TIMESTAMPS_SCHEMA}"),
            days_table,
            *self._days.keys,
        )
        database.append_missing(self.shares(days), shares_table, *self._shares.keys)

    def progress(self, days: DayRange) -> DataFrame:
        """Return each stored day with the run that wrote it and the count and total of its stored shares."""
        shares = self.shares(days).groupBy("settle_date")
        shares = shares.agg(
            count("*").alias("share_count"),
            to_money(F.sum("amount")).alias("share_amount"),
        )
        settled_days = self.days(
            days, f"settle_date date, elimination_amount {MONEY_TYPE}, run_no int"
        )
        return lookup_join(settled_days, shares, "settle_date", "left").fillna(
            0, ["share_count", "share_amount"]
        )


def _settle(
    store: SettlementStore,
    days: DayRange,
    ratios: Ratios,
    measures_fn: Callable[[DayRange], DataFrame],
    run_no: int = 1,
) -> None:
    """Append the range's missing rows to both tables. Sources are read only for days not yet stored."""
    if unsettled_range := store.unsettled(days):
        daily = fill_missing_days(
            measures_fn(unsettled_range), "settle_date", unsettled_range
        )
        store.add_days(daily.withColumn("run_no", lit(run_no)), ratios)
    store.add_shares(days)


@job
def daily_settlement(
    spark: SparkSession,
    source: Source,
    start: Day | None = None,
    end: Day | None = None,
    *,
    store_dir: str | None = None,
    ratios: Ratios = PAYEE_RATIOS,
    run_no: int = 1,
    run_time: datetime | str | None = None,
) -> DataFrame:
    """Compute and store each day's campus orders, points, coupons, amount due and payee shares.

    Days without activity are stored as zeros. The job is idempotent: only missing rows are appended, so ranges may
    overlap earlier runs and repeating a call resumes an interrupted run.
    """
    days = codes.SEASON.unless_given(start, end)
    store = SettlementStore(spark, store_dir, run_time)
    _settle(store, days, ratios, partial(settlement_measures, spark, source), run_no)
    return store.days(days, f"{MEASURES_SCHEMA}, {AUDIT_TIMESTAMPS_SCHEMA}")


@job
def payee_split(
    spark: SparkSession,
    source: Source,
    start: Day | None = None,
    end: Day | None = None,
    *,
    store_dir: str | None = None,
    ratios: Ratios = PAYEE_RATIOS,
    run_time: datetime | str | None = None,
) -> DataFrame:
    """Split each day's amount due among the payees and store any missing shares.

    Days not yet stored are settled first using ``ratios``; stored days keep their amounts and payees.
    Shares do not depend on orders, so orders are read only when ``store_dir`` is set, as other jobs expect them there.
    """
    days = codes.SEASON.unless_given(start, end)
    store = SettlementStore(spark, store_dir, run_time)
    _settle(
        store,
        days,
        ratios,
        partial(settlement_measures, spark, source, with_orders=store_dir is not None),
    )
    return store.shares(days)


@job
def payout_summary(
    spark: SparkSession,
    source: Source,
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """Sum the completed payouts by day and payee."""
    days = codes.CLOSING_MONTH.unless_given(start, end)
    payouts = spend.completed_payouts(read_table(spark, source, "payouts", days), days)
    grouped_payouts = payouts.filter(isnotnull("merchant_name")).groupBy(
        "settle_date", "merchant_name"
    )
    return grouped_payouts.agg(to_money(F.sum("amount")).alias("amount"))


def reconcile(settled_days: DataFrame, completed_payouts: DataFrame) -> DataFrame:
    """Add ``paid_amount`` and a ``settled`` flag, which is true if payouts cover the amount due or nothing was due."""
    daily_paid = completed_payouts.groupBy("settle_date").agg(
        F.sum("amount").alias("paid")
    )
    amount_due = col("elimination_amount")
    return lookup_join(settled_days, daily_paid, "settle_date", "left").select(
        *settled_days.columns,
        to_money("paid").alias("paid_amount"),
        coalesce((amount_due == 0) | (col("paid") >= amount_due), lit(False)).alias(
            "settled"
        ),
    )


@job
def settlement_reconciliation(
    spark: SparkSession,
    source: Source,
    start: Day | None = None,
    end: Day | None = None,
    *,
    store_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Reconcile daily settlements against completed payouts, and report payouts by payee as a second table.

    Settlements are read from ``store_dir``. If it is not set, the range is first settled into a new store.
    """
    days = codes.CLOSING_MONTH.unless_given(start, end)
    store = SettlementStore(spark, store_dir)
    if store_dir is None:
        store.add_days(
            fill_missing_days(
                settlement_measures(spark, source, days), "settle_date", days
            )
        )
    payouts = spend.completed_payouts(read_table(spark, source, "payouts", days), days)
    tables = {
        "settled_days": reconcile(store.days(days), payouts),
        "payouts_by_payee": payout_summary(spark, source, days.start, days.end),
    }
    return Report(spark, output_dir).publish_all(tables)["settled_days"]


@job
def subsidy_overview(
    spark: SparkSession,
    source: Source,
    start: Day | None = None,
    end: Day | None = None,
    *,
    output_dir: str | None = None,
) -> DataFrame:
    """Report the app's daily subsidies (points, discounts and vouchers) alongside campus order totals.

    The report also includes a transposed table with one row per measure and one column per day.
    """
    days = codes.SEASON.unless_given(start, end)
    coupon_uses = read_table(spark, source, "coupon_uses", days)
    coupons = read_table(spark, source, "coupons")
    measures = [
        spend.daily_point_spend(read_table(spark, source, "point_ledger", days), days),
        spend.daily_coupon_subsidy(coupon_uses, coupons, days),
        spend.daily_order_summary(read_table(spark, source, "app_orders", days), days),
    ]
    unrounded_type = "decimal(20,4)"
    points = to_money("top_up_amount")
    vouchers = to_money("voucher_amount")
    discounts = zero_if_null("discount_amount").cast(unrounded_type)
    daily = outer_join_all(measures, "day").select(
        col("day").alias("report_date"),
        points.alias("point_amount"),
        discounts.alias("discount_amount"),
        vouchers.alias("voucher_amount"),
        zero_if_null("consumption_number").alias("order_count"),
        to_money("consumption_amount").alias("order_total"),
        (points + discounts + vouchers).cast(unrounded_type).alias("subsidy_amount"),
    )
    report = Report(spark, output_dir)
    daily = report.publish("subsidy_by_day", daily)
    active_days = sorted(
        row.report_date for row in daily.select("report_date").take(len(days))
    )
    report.publish(
        "subsidy_overview",
        transpose(
            daily, "report_date", {d: str(d) for d in active_days}, unrounded_type
        ),
    )
    return daily


@job
def settlement_overview(
    spark: SparkSession,
    source: Source,
    start: Day | None = None,
    end: Day | None = None,
    *,
    output_dir: str | None = None,
) -> DataFrame:
    """Report the transposed settlement measures: one row per measure, day columns d01, d02, ... and a total.

    Days without activity remain null.
    """
    days = codes.CLOSING_MONTH.unless_given(start, end)
    columns = {day: f"d{day_number:02d}" for day_number, day in enumerate(days, 1)}
    transposed = transpose(
        settlement_measures(spark, source, days), "settle_date", columns, MONEY_TYPE
    )
    total = aggregate(
        array_compact(array(*columns.values())),
        to_money(lit(0)),
        lambda a, b: to_money(a + b),
    )
    return Report(spark, output_dir).publish(
        "settlement_overview", transposed.withColumn("total", total)
    )


@job
def order_detail(
    spark: SparkSession,
    source: Source,
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """List the campus orders underlying the daily settlement figures, for auditing a disputed day."""
    days = codes.SEASON.unless_given(start, end)
    return spend.order_details(read_table(spark, source, "app_orders", days), days)


@job
def merchant_attribution(
    spark: SparkSession,
    source: Source,
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """Aggregate campus orders by the merchant in their JSON content, per day and overall (with a null day).

    Orders whose content has no merchant or cannot be parsed are attributed to ``other``.
    """
    orders = order_detail(spark, source, start, end)
    orders = with_json(
        orders, "content_json", "struct<deviceMerchant:string>", "content"
    )
    merchant = coalesce("content.deviceMerchant", lit("other")).alias("merchant")
    daily = orders.groupBy(merchant, "order_day").agg(
        count("*").alias("orders"), F.sum("amount").alias("amount")
    )
    grouping_sets = daily.groupingSets(
        [["merchant", "order_day"], ["merchant"]], "merchant", "order_day"
    )
    return grouping_sets.agg(
        F.sum("orders").alias("order_count"), to_money(F.sum("amount")).alias("amount")
    )
