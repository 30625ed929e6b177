"""Parse load-test results from a report's HTML page and the script that populates its statistics table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    convert_timezone,
    get,
    lit,
    max_by,
    posexplode,
    regexp_extract,
    size,
)

from tallyloom.functions.dates import to_epoch_nanoseconds, parse_short_us_timestamp
from tallyloom.functions.points import entries, format_line_protocol, series_key
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.parsing import with_json

# (column name, data type, dashboard field name) for each value after the label in a statistics table row.
STATISTICS = (
    ("samples", "bigint", "sample"),
    ("errors", "bigint", "error"),
    ("error_rate", "double", "errorRate"),
    ("mean_time", "double", "avg"),
    ("min_time", "double", "min"),
    ("max_time", "double", "max"),
    ("p90", "double", "90th"),
    ("p95", "double", "95th"),
    ("p99", "double", "99th"),
    ("throughput", "double", "throughput"),
    ("received", "double", "received"),
    ("sent", "double", "sent"),
)

_START_TIME = r'(?d)\A(?>[\s\S]*?Start Time).*+\n.*?<td>"(.*?)"</td>'
_STATISTICS_ARGUMENT = r'(?d)statisticsTable"\), (.*), function'
_TABLE_TYPE = "struct<overall:struct<data:array<string>>, items:array<struct<data:array<string>>>>"
_REPORT_KEY = ("crawl_id", "service")


def extract_start_times(pages: DataFrame) -> DataFrame:
    """Extract ``started_at`` from each report's latest page, dropping reports where it cannot be parsed."""
    latest_raw_time = max_by(regexp_extract("body", _START_TIME, 1), "capture_id")
    times = pages.groupBy(*_REPORT_KEY).agg(latest_raw_time.alias("text"))
    return times.select(
        *_REPORT_KEY, parse_short_us_timestamp("text").alias("started_at")
    ).dropna(subset="started_at")


def parse_load_test_results(scripts: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the overall result (``row_no`` 0) and one row per request label, skipping rows of unexpected length."""
    raw_json = regexp_extract("body", _STATISTICS_ARGUMENT, 1).alias("argument")
    reports = lookup_join(
        scripts.select("capture_id", *_REPORT_KEY, raw_json),
        extract_start_times(pages),
        _REPORT_KEY,
    )
    table_rows = concat(
        array("table.overall.data"), coalesce("table.items.data", array())
    )
    tables = with_json(reports, "argument", _TABLE_TYPE, "table")
    rows = tables.select("*", posexplode(table_rows).alias("row_no", "row"))
    return rows.filter(size("row") == 1 + len(STATISTICS)).select(
        "capture_id",
        "row_no",
        "service",
        "started_at",
        get("row", 0).alias("request_label"),
        *(
            get("row", i).try_cast(data_type).alias(name)
            for i, (name, data_type, _) in enumerate(STATISTICS, 1)
        ),
    )


def format_result_line(timezone: str = "UTC") -> Column:
    """Format a result as line protocol, timestamped with the report's start time interpreted in ``timezone``."""
    series = series_key(
        lit("jmeterreport"),
        entries({"service": col("service"), "label": col("request_label")}),
    )
    fields = entries({field: col(name).cast("double") for name, _, field in STATISTICS})
    return format_line_protocol(
        series,
        fields,
        to_epoch_nanoseconds(convert_timezone(lit(timezone), lit("UTC"), "started_at")),
    )
