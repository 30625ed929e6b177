"""Parse instance statuses from the service registry's XML responses."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, get, lit, posexplode, when

from tallyloom.functions.numeric import all_of
from tallyloom.functions.points import entries
from tallyloom.operators.parsing import with_xml

INSTANCES_SCHEMA = "instance array<struct<ipAddr:array<string>, port:array<string>, status:array<string>>>"

# Dashboards plot UP instances as 5 and use a newer name than the registry for one service.
UP_VALUE = 5
SERVICE_ALIASES = {"legacy-auth": "auth-service"}


def parse_responses(captures: DataFrame) -> DataFrame:
    """Parse the XML ``body`` into an ``answer`` column, which is null if the body is malformed."""
    return with_xml(captures, "body", INSTANCES_SCHEMA, "answer")


def instance_statuses(
    responses: DataFrame, *extra_cols: str, aliases: Mapping[str, str] = SERVICE_ALIASES
) -> DataFrame:
    """Return one row per instance that has an address, port and status, numbered by its position in the response."""
    instances = responses.select(
        "*", posexplode("answer.instance").alias("index", "item")
    )
    address, port, status = (
        get(col("item")[name], 0) for name in ("ipAddr", "port", "status")
    )
    statuses = instances.filter(
        all_of(value != "" for value in (address, port, status))
    ).select(
        "capture_id",
        (col("index") + 1).alias("instance_no"),
        "service",
        concat_ws(":", address, port).alias("host_port"),
        when(status == "UP", UP_VALUE).otherwise(0).alias("status_value"),
        "ts_ns",
        *extra_cols,
    )
    return statuses.replace(dict(aliases), subset="service")


def status_points(statuses: DataFrame) -> DataFrame:
    """Convert ``instance_statuses`` rows to time-series points with the same schema as metric snapshot points."""
    return statuses.select(
        "capture_id",
        "service",
        "host_port",
        lit("servicestatus").alias("measurement"),
        entries({"service": col("service"), "host": col("host_port")}).alias("tags"),
        entries({"status": col("status_value").cast("double")}).alias("fields"),
        "ts_ns",
    )
