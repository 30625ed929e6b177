"""Parse consumer group lag from the broker's whitespace-delimited listings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, posexplode, size, split, transform

from tallyloom.functions.numeric import parse_integer
from tallyloom.functions.points import format_prometheus_sample
from tallyloom.functions.text import words

# Positions of the leading fields in each line of a listing.
TOPIC, PARTITION, CURRENT_OFFSET, END_OFFSET, LAG = range(5)


def partition_lags(listings: DataFrame) -> DataFrame:
    """Return one row per listed partition of the monitored topic. Offsets reported as ``-`` become null."""
    lines = listings.select(
        "*", posexplode(transform(split("body", "\n"), words)).alias("index", "fields")
    )
    topic_lines = lines.filter(
        (size("fields") > LAG) & (get("fields", TOPIC) == col("topic"))
    )
    return topic_lines.select(
        "capture_id",
        (col("index") + 1).alias("line_no"),
        col("service").alias("consumer_group"),
        "topic",
        parse_integer(get("fields", PARTITION), "int").alias("partition_no"),
        parse_integer(get("fields", END_OFFSET)).alias("end_offset"),
        parse_integer(get("fields", LAG)).alias("consumer_lag"),
    ).dropna(subset="partition_no")


def with_samples(lags: DataFrame) -> DataFrame:
    """Add Prometheus samples for each partition's end offset and consumer lag."""
    labels = {"group": "consumer_group", "topic": "topic", "partition": "partition_no"}
    return lags.select(
        "*",
        format_prometheus_sample("kafkaEndOffsetMetric", labels, "end_offset").alias(
            "end_offset_sample"
        ),
        format_prometheus_sample("kafkaLagMetric", labels, "consumer_lag").alias(
            "lag_sample"
        ),
    )
