"""Deliver profile supplements to an index, and repair and retry the rejected requests.

The index requires entrance years to contain a digit, and rejects a whole batch without identifying the invalid request.
A rejected request is dead-lettered and blocks later requests for the same login until it is repaired; other logins are
unaffected. Request keys have the format ``extra_profiles/<id>/<login>``.
"""

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, isnotnull, lit, split

from tallyloom.operators.ordering import with_running_total
from tallyloom.plans import job
from tallyloom.plans.profiles import (
    SUPPLEMENT_FIELDS,
    to_document_field,
    build_upsert_requests,
    build_upsert_body,
)
from tallyloom.sources.delivery import Channel, Outbox
from tallyloom.sources.reports import Report
from tallyloom.sources.sending import Batch, Refusal, Transport
from tallyloom.sources.tables import read_table
from tallyloom.workspace import materialize


def require_digit_in_years(batch: Batch) -> None:
    """Reject a batch if any entrance year has no digit, enforcing the index's rule on its input directory."""
    years = (json.loads(body)["doc"].get("entranceYear") for body in batch.values())
    if any(year is not None and not re.search("[0-9]", year) for year in years):
        raise Refusal("an entranceYear holds no digit")


def _create_channel(
    spark: SparkSession, store_dir: str | None, transport: Transport | None = None
) -> Channel:
    return Channel(spark, store_dir, "supplements", transport, require_digit_in_years)


def _enqueue(spark: SparkSession, data_dir: str, channel: Channel) -> None:
    supplements = read_table(spark, data_dir, "extra_profiles").filter(
        isnotnull("login_id")
    )
    channel.outbox.enqueue(
        build_upsert_requests(
            supplements, "extra_profiles", 1, "extra_id", SUPPLEMENT_FIELDS
        )
    )


def _deliver(channel: Channel) -> None:
    channel.outbox.deliver(channel.transport, in_order=True, set_aside=True)


def _drop_invalid_years(outbox: Outbox, pattern: str) -> DataFrame:
    document = from_json("body", "doc map<string, string>")["doc"]
    fields = {name: document[to_document_field(name)] for name in SUPPLEMENT_FIELDS}
    rejected = (
        outbox.dead_letters()
        .filter("refused")
        .withColumns(fields)
        .filter(col("entrance_year").rlike(pattern))
    )
    body = build_upsert_body(
        [name for name in SUPPLEMENT_FIELDS if name != "entrance_year"]
    )
    repaired = materialize(rejected.select("request_key", body.alias("body")))
    outbox.mend(repaired)
    return repaired


def _get_delivery_status(channel: Channel, report: Report) -> DataFrame:
    def parse_extra_id(key_column: str) -> Column:
        return split(key_column, "/", 3)[1].cast("bigint")

    dead_letters = channel.outbox.dead_letters().select(
        "request_key", "lane", "body", "error", "run_no"
    )
    report.publish(
        "refused_requests",
        dead_letters.withColumnsRenamed({"lane": "login_id", "error": "answer"}),
    )
    accepted = channel.accepted().select(
        "request_key", "lane", "arrival", lit(1).alias("one")
    )
    arrival_order = with_running_total(accepted, ["lane"], ["arrival"], "one").select(
        "request_key", "running_total"
    )
    return (
        channel.outbox.statuses()
        .join(arrival_order, "request_key", "left")
        .select(
            parse_extra_id("request_key").alias("extra_id"),
            col("lane").alias("login_id"),
            "outcome",
            "refused_run",
            "delivered_run",
            col("running_total").alias("arrival_no"),
            parse_extra_id("blocked_by").alias("blocked_by"),
        )
    )


@job
def send_supplements(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    output_dir: str | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Send undelivered profile supplements once, oldest first per login, and return the status of every request.

    Requests go to ``transport``, by default ``received/supplements`` in the store. A rejection does not fail the run;
    it is published with the receiver's response in ``refused_requests``. ``arrival_no`` is a request's position among
    those accepted for its login, and ``blocked_by`` is the id of the rejected request blocking it.
    """
    channel = _create_channel(spark, store_dir, transport)
    _enqueue(spark, data_dir, channel)
    _deliver(channel)
    return _get_delivery_status(channel, Report(spark, output_dir))


@job
def drop_refused_years(
    spark: SparkSession, store_dir: str, *, pattern: str = r"\A\z"
) -> DataFrame:
    """Remove entrance years matching ``pattern`` (empty strings by default) from rejected supplements."""
    return _drop_invalid_years(_create_channel(spark, store_dir).outbox, pattern)


@job
def refused_update_recovery(
    spark: SparkSession,
    data_dir: str,
    *,
    pattern: str = r"\A\z",
    store_dir: str | None = None,
    output_dir: str | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Run ``send_supplements`` and ``drop_refused_years``, then retry. Remaining rejections need manual review."""
    channel = _create_channel(spark, store_dir, transport)
    _enqueue(spark, data_dir, channel)
    _deliver(channel)
    _drop_invalid_years(channel.outbox, pattern)
    _deliver(channel)
    return _get_delivery_status(channel, Report(spark, output_dir))
