"""Convert service metric snapshots to time-series points.

A snapshot is a JSON array of metrics. Each metric has a ``summary`` of statistics and tagged ``measurements``. All
transformations operate on arrays within a row, so they need no shuffle and support both batch and streaming input.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    get,
    inline,
    lit,
    posexplode,
    size,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from tallyloom.functions.numeric import finite_or_null, zero_if_null, parse_integer
from tallyloom.functions.points import entries, entry
from tallyloom.operators.parsing import with_json

_STATS_TYPE = "array<struct<statistic:string, value:string>>"
_MEASUREMENTS_TYPE = (
    f"array<struct<tags:array<struct<key:string, value:string>>, data:{_STATS_TYPE}>>"
)
SNAPSHOT_TYPE = f"array<struct<name:string, summary:{_STATS_TYPE}, measurements:{_MEASUREMENTS_TYPE}>>"

HTTP_REQUESTS = "http.server.requests"
TRANSACTIONS = "hibernate.transactions"

# Dashboards use these tags to distinguish a snapshot's request totals from per-endpoint metrics.
TOTAL_TAGS = {"uri": "total", "status": "total", "method": "ALL"}

_CAPTURE_COLUMNS = ("capture_id", "service", "host_port")


def parse_snapshots(captures: DataFrame) -> DataFrame:
    """Parse the JSON ``body`` into a ``snapshot`` column, which is null if the body is malformed."""
    return with_json(captures, "body", SNAPSHOT_TYPE, "snapshot")


def snapshot_metrics(snapshots: DataFrame) -> DataFrame:
    """Return one row per metric with ``metric_no`` (1-based), ``name``, ``summary`` and ``measurements``."""
    metrics = snapshots.select(
        *_CAPTURE_COLUMNS, "ts_ns", posexplode("snapshot").alias("index", "metric")
    )
    return metrics.select(
        *_CAPTURE_COLUMNS, "ts_ns", (col("index") + 1).alias("metric_no"), "metric.*"
    )


def _parse_stat_value(stat: Column) -> Column:
    return finite_or_null(stat["value"].try_cast("double"))


def _get_stat_by_name(stats: Column, statistic: str, position: int) -> Column:
    """Return the value of the first (``position`` 1) or last (-1) matching statistic, defaulting to 0."""
    return zero_if_null(
        _parse_stat_value(
            try_element_at(
                F.filter(stats, lambda s: s["statistic"] == statistic), lit(position)
            )
        )
    )


def _stats_to_fields(stats: Column) -> Column:
    """Convert statistics to point fields, excluding MAX, a decaying gauge that the dashboards do not use."""
    filtered_stats = F.filter(stats, lambda stat: stat["statistic"] != "MAX")
    return transform(
        filtered_stats, lambda stat: entry(stat["statistic"], _parse_stat_value(stat))
    )


def _build_point(fields: Column, tags: Column | None = None) -> Column:
    empty_tags = entries({})
    return struct(
        (empty_tags if tags is None else coalesce(tags, empty_tags)).alias("tags"),
        fields.alias("fields"),
    )


def request_totals() -> dict[str, Column]:
    """Return a request metric's totals, keyed by field name. Responses with a 4xx or 5xx status count as errors."""

    def is_error(tag: Column) -> Column:
        return (tag["key"] == "status") & parse_integer(tag["value"]).between(400, 599)

    count = _get_stat_by_name(col("summary"), "COUNT", -1)
    total_time = _get_stat_by_name(col("summary"), "TOTAL_TIME", -1)
    failures = F.filter(
        "measurements", lambda measurement: exists(measurement["tags"], is_error)
    )
    error_count = aggregate(
        failures,
        lit(0.0),
        lambda acc, item: acc + _get_stat_by_name(item["data"], "COUNT", 1),
    )
    avg_time = when(count > 0, total_time / count).otherwise(0.0)
    return {
        "COUNT": count,
        "TOTAL_TIME": total_time,
        "AVG_TIME": avg_time,
        "ERROR": zero_if_null(error_count),
    }


def _build_stat_points(suffix: Column) -> Column:
    def to_points(measurement: Column) -> Column:
        return transform(
            _stats_to_fields(measurement["data"]),
            lambda field: _build_point(array(field), measurement["tags"]),
        )

    return flatten(array_compact(transform("measurements", to_points)))


def _build_total_points(suffix: Column) -> Column:
    return array(_build_point(entries(request_totals()), entries(TOTAL_TAGS)))


def _build_summary_points(suffix: Column) -> Column:
    return array(
        _build_point(_stats_to_fields(col("summary")), entries({"type": suffix}))
    )


def _build_single_value_points(suffix: Column) -> Column:
    return when(
        size("summary") == 1,
        array(_build_point(array(entry(suffix, _parse_stat_value(get("summary", 0)))))),
    )


def _build_failure_points(suffix: Column) -> Column:
    failures = F.filter(
        "measurements",
        lambda measurement: measurement["tags"] == entries({"result": "failure"}),
    )
    return transform(
        failures,
        lambda item: _build_point(
            entries({"failure": _parse_stat_value(get(item["data"], 0))})
        ),
    )


class Route(NamedTuple):
    """A rule that maps matching metrics to a measurement and its points.

    ``metric`` is an exact name, or a prefix if it ends in a dot. ``points`` is called with the remaining name suffix.
    """

    metric: str
    measurement: str
    points: Callable[[Column], Column]

    def apply(self) -> Column:
        """Return a struct of ``measurement`` and ``points`` for a matching ``snapshot_metrics`` row, otherwise null."""
        name = col("name")
        matches = (
            name.startswith(self.metric)
            if self.metric.endswith(".")
            else name == self.metric
        )
        points = self.points(substr(name, lit(len(self.metric) + 1)))
        return when(
            matches,
            struct(lit(self.measurement).alias("measurement"), points.alias("points")),
        )


TAGGED_ROUTES = (
    Route(HTTP_REQUESTS, "requests", _build_stat_points),
    Route("jvm.memory.used", "jvmmemory", _build_stat_points),
    Route("jvm.gc.pause", "gcpause", _build_stat_points),
)
SUMMARY_ROUTES = (
    Route("hikaricp.connections.", "hikaricp.connections", _build_summary_points),
    Route("hibernate.", "hibernate", _build_single_value_points),
    Route(TRANSACTIONS, "hibernate", _build_failure_points),
    Route("deferredresult.", "deferredresult", _build_single_value_points),
)
ALL_ROUTES = (
    *TAGGED_ROUTES,
    Route(HTTP_REQUESTS, "requests", _build_total_points),
    *SUMMARY_ROUTES,
)


def metric_points(
    metrics: DataFrame, routes: Sequence[Route] = ALL_ROUTES
) -> DataFrame:
    """Return one row per point, with service and host tags prepended. Null fields and empty points are dropped."""
    routed = metrics.select(
        "*", inline(array_compact(array(*(route.apply() for route in routes))))
    )
    points = routed.select(*_CAPTURE_COLUMNS, "measurement", "ts_ns", inline("points"))
    return points.filter(
        exists("fields", lambda field: field["value"].isNotNull())
    ).select(
        *_CAPTURE_COLUMNS,
        "measurement",
        concat(
            entries({"service": col("service"), "host": col("host_port")}), "tags"
        ).alias("tags"),
        F.filter("fields", lambda field: field["value"].isNotNull()).alias("fields"),
        "ts_ns",
    )
