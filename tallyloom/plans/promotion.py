"""Promotion jobs: redemptions, daily sign-in attendance, shipment requests and campaign audiences."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    get_json_object,
    isnotnull,
    lit,
    posexplode,
    posexplode_outer,
    split,
    struct,
    to_json,
    when,
)

from tallyloom.functions.dates import Day, DayRange, cast_to_date
from tallyloom.monitoring.captures import successful_captures
from tallyloom.operators.joins import lookup_join, semi_join
from tallyloom.operators.parsing import with_json
from tallyloom.operators.patches import earliest_row
from tallyloom.plans import codes, job
from tallyloom.sources.delivery import Channel, Transport
from tallyloom.sources.reports import Report
from tallyloom.sources.tables import read_table

log = logging.getLogger(__name__)

# Display labels for product and status codes in the promotion report.
PRODUCT_LABELS = {
    "promo_points_200": "200 points",
    "promo_wash_voucher": "Laundry voucher",
    "promo_speaker": "Speaker",
}
STATUS_LABELS = {
    codes.AWAITING_SHIPMENT: "awaiting shipment",
    codes.FINISHED: "finished",
}

REDEMPTIONS_TABLE = "redemptions"
DELIVERY_FIELDS = ("delivery_name", "delivery_phone", "delivery_address")

RANKING_TYPE = """struct<data: array<struct<
    phone: string, rank: string, votes: string,
    user: struct<entranceYear: string, avatar: string, major: string, name: string, school: string>>>>"""


def redeemed_products(orders: DataFrame, date_range: DayRange) -> DataFrame:
    """Explode promotion orders into one row per product. An order with no products yields one row at position 0."""
    promo_orders = orders.filter(
        (col("specific_type") == codes.PROMOTION)
        & date_range.holds_time("created_date")
    )
    return promo_orders.select(
        "*", posexplode_outer("sku_nos").alias("index", "product")
    ).select(
        "order_id",
        coalesce(col("index") + 1, lit(0)).alias("sku_position"),
        "order_no",
        col("flow_number").alias("login_id"),
        "product",
        "order_status",
    )


def first_addresses(extra_profiles: DataFrame) -> DataFrame:
    """Return the earliest delivery record per login, dropping logins whose earliest record has no recipient name."""
    addresses = extra_profiles.select("login_id", "extra_id", *DELIVERY_FIELDS).filter(
        isnotnull("login_id")
    )
    return (
        earliest_row(addresses, ["login_id"], ["extra_id"])
        .filter(isnotnull("delivery_name"))
        .drop("extra_id")
    )


@job
def redemption_report(
    spark: SparkSession,
    data_dir: str,
    start: Day | None = None,
    end: Day | None = None,
    *,
    product_labels: Mapping[str, str] = PRODUCT_LABELS,
    status_labels: Mapping[str, str] = STATUS_LABELS,
    output_dir: str | None = None,
) -> DataFrame:
    """List each redeemed product with its status label and the buyer's delivery details. Null strings become ''."""
    date_range = codes.CLOSING_MONTH.unless_given(start, end)
    products = redeemed_products(
        read_table(spark, data_dir, "app_orders", date_range), date_range
    )
    products = products.replace(dict(product_labels), subset="product")
    products = products.replace(dict(status_labels), subset="order_status")
    addresses = first_addresses(read_table(spark, data_dir, "extra_profiles"))
    redemptions = lookup_join(products, addresses, "login_id", "left").select(
        *products.columns, *DELIVERY_FIELDS
    )
    return Report(spark, output_dir).publish(REDEMPTIONS_TABLE, redemptions.fillna(""))


@job
def full_attendance(
    spark: SparkSession,
    data_dir: str,
    start: Day | None = None,
    end: Day | None = None,
    *,
    output_dir: str | None = None,
) -> DataFrame:
    """List users whose sign-in count is at least the number of days in the date range.

    Multiple sign-ins on the same day all count; ``every_day`` flags users who actually signed in on each day.
    """
    date_range = codes.CLOSING_MONTH.unless_given(start, end)
    ledger = read_table(spark, data_dir, "point_ledger", date_range).filter(
        isnotnull("login_id")
    )
    sign_ins = ledger.filter(
        (col("specific_type") == codes.SIGN_IN) & date_range.holds_time("create_date")
    )
    attendance = sign_ins.groupBy("login_id").agg(
        count("*").alias("signin_count"),
        count_distinct(cast_to_date("create_date")).alias("signin_days"),
    )
    qualified = attendance.filter(col("signin_count") >= len(date_range))
    qualified = qualified.withColumn("every_day", col("signin_days") == len(date_range))
    return Report(spark, output_dir).publish("full_attendance", qualified)


@job
def pending_shipments(
    spark: SparkSession,
    data_dir: str,
    start: Day | None = None,
    end: Day | None = None,
    *,
    report_dir: str | None = None,
    awaiting_label: str = STATUS_LABELS[codes.AWAITING_SHIPMENT],
    store_dir: str | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Send a shipment request for each redemption awaiting shipment and return the delivered requests.

    Reads rows with status ``awaiting_label`` from the report in ``report_dir``. If ``report_dir`` is None, a report
    with raw codes is first written for the date range. Requests go to ``transport``, which defaults to
    ``received/shipments`` in the store. A restart sends only undelivered requests.
    """
    report = Report(spark, report_dir)
    if report_dir is None:
        date_range = codes.CLOSING_MONTH.unless_given(start, end)
        orders = read_table(spark, data_dir, "app_orders", date_range)
        report.publish(
            REDEMPTIONS_TABLE, redeemed_products(orders, date_range).fillna("")
        )
        awaiting_label = codes.AWAITING_SHIPMENT
    df = report.read(
        REDEMPTIONS_TABLE,
        "order_id bigint, sku_position int, order_no string, order_status string",
    )
    requests = df.filter(col("order_status") == awaiting_label).select(
        concat_ws("/", "order_id", "sku_position").alias("request_key"),
        to_json(struct(col("order_no").alias("orderNo"))).alias("body"),
    )

    channel = Channel(spark, store_dir, "shipments", transport)
    channel.send(requests)
    key_parts = split("request_key", "/")
    return channel.accepted().select(
        key_parts[0].cast("bigint").alias("order_id"),
        key_parts[1].cast("int").alias("sku_position"),
        get_json_object("body", "$.orderNo").alias("order_no"),
        col("body").alias("request"),
    )


@job
def contest_leaderboard(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Flatten each captured contest ranking and count its entrants per school. Ranks are not recomputed."""
    captures = successful_captures(
        read_table(spark, data_dir, "service_captures"), "ranking"
    )
    entries = with_json(captures, "body", RANKING_TYPE, "ranking").select(
        "capture_id", posexplode("ranking.data").alias("index", "entry")
    )
    entrants = entries.select(
        "capture_id",
        (col("index") + 1).alias("entry_no"),
        "entry.phone",
        col("entry.rank").try_cast("int").alias("entry_rank"),
        col("entry.user.entranceYear").alias("entrance_year"),
        "entry.user.avatar",
        "entry.user.major",
        col("entry.user.name").alias("entrant_name"),
        "entry.user.school",
        col("entry.votes").try_cast("bigint").alias("votes"),
    )
    # Each window partition is bounded by the size of a single response.
    entrant_count = count("*").over(Window.partitionBy("capture_id", "school"))
    report = Report(spark, output_dir)
    leaderboard = report.publish(
        "leaderboard",
        entrants.withColumn(
            "school_entrants", when(isnotnull("school"), entrant_count)
        ),
    )
    school_counts = (
        leaderboard.select("capture_id", "school", "school_entrants")
        .dropna()
        .distinct()
    )
    report.publish("entrants_per_school", school_counts)
    return leaderboard


@job
def campaign_audience(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build the SMS campaign audience: distinct order phone numbers that match a registered login."""
    phones = (
        read_table(spark, data_dir, "app_orders")
        .select(col("phone_number").alias("phone"))
        .distinct()
    )
    logins = read_table(spark, data_dir, "user_profiles").select(
        col("login_id").alias("phone")
    )
    report = Report(spark, output_dir)
    audience = report.publish("audience", semi_join(phones, logins))
    audience_size = report.publish(
        "audience_size", audience.agg(count("*").alias("phone_count"))
    )
    log.info("The audience has %d phone numbers", audience_size.first().phone_count)
    return audience
