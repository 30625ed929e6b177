"""Parse counters and keyspace statistics from cache servers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    flatten,
    inline,
    lit,
    map_entries,
    to_json,
    transform,
    try_variant_get,
)

from tallyloom.functions.numeric import finite_or_null
from tallyloom.functions.points import entries, entry, format_line_protocol, series_key
from tallyloom.operators.parsing import with_json

# Server counters shown on the cache dashboard.
COUNTERS = (
    "connected_clients",
    "blocked_clients",
    "used_memory",
    "used_memory_rss",
    "used_memory_peak",
    "used_memory_lua",
    "total_connections_received",
    "total_commands_processed",
    "instantaneous_ops_per_sec",
    "total_net_input_bytes",
    "total_net_output_bytes",
    "keyspace_hits",
    "keyspace_misses",
    "used_cpu_sys",
    "used_cpu_user",
)


def parse_cache_metrics(
    captures: DataFrame, counters: Sequence[str] = COUNTERS, key_space: str = "db0"
) -> DataFrame:
    """Return one row per selected counter and keyspace statistic, skipping values that are not JSON numbers."""
    fields_ddl = ", ".join(f"`{name}`:variant" for name in (*counters, key_space))
    info = col("info")
    db_stats = map_entries(try_variant_get(info[key_space], "$", "map<string,variant>"))
    db_stats = transform(
        db_stats,
        lambda item: entry(concat(lit(f"{key_space}."), item["key"]), item["value"]),
    )
    metric_entries = flatten(
        array_compact(array(entries({name: info[name] for name in counters}), db_stats))
    )
    metrics = with_json(captures, "body", f"struct<{fields_ddl}>", "info").select(
        "*", inline(metric_entries)
    )
    # JSON-encoded strings keep their quotes, so only numbers cast successfully.
    metric_value = finite_or_null(to_json("value").try_cast("double"))
    metrics = metrics.select(
        "capture_id",
        col("key").alias("metric_name"),
        "host_port",
        metric_value.alias("metric_value"),
        "ts_ns",
    )
    return metrics.dropna(subset="metric_value")


def format_cache_metric_line() -> Column:
    """Format a ``parse_cache_metrics`` row as line protocol for the time-series store."""
    series = series_key(lit("redisInfo"), entries({"name": col("metric_name")}))
    return format_line_protocol(
        series, entries({"value": col("metric_value")}), "ts_ns"
    )
