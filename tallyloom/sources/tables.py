"""Schemas and readers for the app's source tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json
from pyspark.sql.types import ArrayType, DateType, LongType, StructField, StructType

from tallyloom.functions.dates import DayRange
from tallyloom.sources.database import Database

SCHEMAS = {
    "point_ledger": """
        entry_id bigint, login_id string, point_change bigint, entry_type int, specific_type int,
        long_describe string, short_describe string, create_date timestamp_ntz""",
    "coupons": """
        coupon_id bigint, coupon_scope string, discount_name decimal(3,1), deductible_amount decimal(18,2)""",
    "coupon_uses": """
        user_discount_id bigint, login_id string, discriminator string, use_type int,
        order_amount decimal(18,2), reduce_amount decimal(18,2), create_time timestamp_ntz""",
    "app_orders": """
        order_id bigint, order_no string, flow_number string, phone_number string, points bigint, order_type int,
        specific_type int, order_status string, sku_nos array<string>, content_json string,
        created_date timestamp_ntz""",
    "payouts": """
        settle_date date, amount decimal(18,2), merchant_name string, pay_status string,
        created_date timestamp_ntz, modify_date timestamp_ntz""",
    "user_profiles": """
        profile_id bigint, login_id string, device_type string, device_id string, device_address string,
        email string, image string, nick_name string, social_id string, sex string, phone_no string,
        school_name string, major string, sign_ature string, weichat_image string, weichat_nick string,
        openid string""",
    "extra_profiles": """
        extra_id bigint, login_id string, activity_image string, entrance_year string,
        delivery_name string, delivery_phone string, delivery_address string""",
    "event_archive": """
        object_key string, line_no bigint, archive_day date, topic string, raw_line string""",
    "service_captures": """
        capture_id bigint, crawl_id bigint, kind string, service string, host_port string, topic string,
        captured_at timestamp_ntz, status_code int, body string""",
    "reviews": """
        review_id bigint, user_id bigint, item_id bigint, title string, rating double, rated_at bigint,
        review_text string, spam_label string, cool int, useful int, funny int""",
    "shoppers": """
        shopper_id bigint, email string, address string, job_title string, card_expiry string, sex string, tier int,
        signup_channel string, age double, session_length double, app_time double, site_time double,
        membership_years double, signals array<double>, declared_segment int, yearly_spend double, clicked_ad int,
        churned int, true_segment int""",
    "stock_prices": """
        ticker string, trade_date date, basket string,
        open_price double, high_price double, low_price double, close_price double""",
}

# The column used to filter each table by date.
DATE_COLUMNS = {
    "point_ledger": "create_date",
    "coupon_uses": "create_time",
    "app_orders": "created_date",
    "payouts": "settle_date",
}


@dataclass(frozen=True)
class DatabaseTables:
    """A database source for the app's tables. ``names`` overrides the database table or view name for a table."""

    database: Database
    names: Mapping[str, str] = field(default_factory=dict)

    def read(
        self, spark: SparkSession, name: str, days: DayRange | None = None
    ) -> DataFrame:
        """Read a table with the ``days`` filter pushed down, partitioning on the first column if it is a bigint ID."""
        schema = StructType.fromDDL(SCHEMAS[name])
        query = f"SELECT * FROM {self.names.get(name, name)}"
        if days and name in DATE_COLUMNS:
            date_col = self.database.quoted(DATE_COLUMNS[name])
            end_exclusive = days.end + timedelta(days=1)
            time_suffix = (
                "" if schema[DATE_COLUMNS[name]].dataType == DateType() else " 00:00:00"
            )
            query += f" WHERE {date_col} >= '{days.start}{time_suffix}' AND {date_col} < '{end_exclusive}{time_suffix}'"
        return self.database.read_query(
            spark, query, schema[0].name if schema[0].dataType == LongType() else None
        )


# A directory of Parquet tables, a JDBC URL, a database, or a mapping of table names to DataFrames.
Source = str | DatabaseTables | Mapping[str, DataFrame]


def read_table(
    spark: SparkSession, source: Source, name: str, days: DayRange | None = None
) -> DataFrame:
    """Read a source table with its declared types. ``days`` is only a pruning hint; callers must still filter rows.

    A directory source contains ``<name>.parquet`` as a file or subdirectory. Large tables should be partitioned as
    ``day=<row date>``, because Spark cannot push ``timestamp_ntz`` filters down to Parquet.

    DataFrame and database sources need only the columns the job uses. Arrays may be JSON strings, and time zone-aware
    timestamps are converted to the session time zone.
    """
    if isinstance(source, str) and source.startswith("jdbc:"):
        source = DatabaseTables(Database(source))
    if isinstance(source, DatabaseTables):
        return _cast_to_declared_schema(source.read(spark, name, days), name)
    if isinstance(source, Mapping):
        if name not in source:
            raise ValueError(
                f"This job also reads the table {name}, but was given only {sorted(source)}"
            )
        return _cast_to_declared_schema(source[name], name)
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{source}/{name}.parquet")
    if "day" not in df.columns:
        return df
    return (df.filter(days.holds_day("day")) if days else df).drop("day")


def _cast_to_declared_schema(df: DataFrame, name: str) -> DataFrame:
    """Cast columns to their declared types.

    Missing columns are not added, so a job that needs one fails instead of computing settlements from nulls.
    """
    source_types = {column.lower(): data_type for column, data_type in df.dtypes}

    def cast_column(column: StructField) -> Column:
        if (
            isinstance(column.dataType, ArrayType)
            and source_types[column.name] == "string"
        ):
            return from_json(column.name, column.dataType)
        return col(column.name).cast(column.dataType)

    present_columns = (
        column
        for column in StructType.fromDDL(SCHEMAS[name])
        if column.name in source_types
    )
    return df.select(
        *(cast_column(column).alias(column.name) for column in present_columns)
    )
