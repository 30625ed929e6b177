"""Event archive jobs: sync push tokens to the profile service and upload unreported device scans."""

import math
import time
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    explode,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    substring_index,
    to_json,
    transform,
    unix_date,
    when,
    xxhash64,
)

from tallyloom.functions.dates import Day, DayRange
from tallyloom.functions.numeric import all_not_null
from tallyloom.operators.joins import lookup_join, stack, with_chunks
from tallyloom.operators.pages import PagedValues
from tallyloom.operators.parsing import json_might_contain, with_json
from tallyloom.operators.patches import latest_row
from tallyloom.plans import codes, job
from tallyloom.sources.archive import read_numbered_lines
from tallyloom.sources.delivery import Channel, Outbox, Transport
from tallyloom.sources.files import read_csv, write_csv
from tallyloom.sources.reports import Report
from tallyloom.sources.stores import UpsertTable
from tallyloom.sources.tables import read_table
from tallyloom.workspace import literal_table, materialize, path_exists

SCAN_EVENT = "smart_school_scan"
PAIR_LEDGER_SCHEMA = "loginId string, facility_code string"

# Order lines by archive position, because event timestamps are unreliable.
ARCHIVE_ORDER = ("archive_day", "object_key", "line_no")
_TOKEN_LIST = "array<struct<loginId:string, iosDeviceToken:string>>"
MIN_LANES = 8


def parse_token_lines(archive: DataFrame) -> DataFrame:
    """Add ``readable`` (whether the line is a JSON object) and the parsed ``login_id`` and ``ios_device_token``."""
    events = with_json(
        archive, "raw_line", "struct<loginId:string, deviceToken:string>", "event"
    )
    return events.select(
        *archive.columns,
        isnotnull("event").alias("readable"),
        col("event.loginId").alias("login_id"),
        col("event.deviceToken").alias("ios_device_token"),
    )


def latest_tokens(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest archived token for each key. It may be an empty string, meaning that the user revoked it."""
    updates = lines.select("login_id", *ARCHIVE_ORDER, "ios_device_token")
    return latest_row(
        updates.filter(all_not_null("login_id", "ios_device_token")),
        keys,
        ARCHIVE_ORDER,
    )


def latest_token_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the upsert table that stores each login's latest token and its archive position."""
    schema = "login_id string, archive_day date, object_key string, line_no bigint, ios_device_token string"
    return UpsertTable(spark, path, schema, partial(latest_tokens, keys=["login_id"]))


def build_token_requests(tokens: DataFrame, list_size: int, lanes: int) -> DataFrame:
    """Batch each day's tokens into JSON arrays of up to about ``list_size`` items.

    Each login is hashed to a fixed lane (delivery partition), such as ``3/8``. The request key hashes the tokens'
    archive positions too, so a token that changes and then reverts is sent again.
    """
    item = struct(
        col("login_id").alias("loginId"),
        col("ios_device_token").alias("iosDeviceToken"),
    )
    with_lane = tokens.withColumn(
        "lane", concat_ws("/", pmod(xxhash64("login_id"), lit(lanes)), lit(lanes))
    )
    group_keys = ["archive_day", "lane"]
    batches = with_chunks(with_lane, group_keys, "login_id", list_size).groupBy(
        *group_keys, "chunk_no"
    )
    batches = batches.agg(
        sort_array(collect_list(struct(item.alias("item"), *ARCHIVE_ORDER))).alias(
            "entries"
        )
    )
    return batches.select(
        concat_ws("/", "archive_day", sha2(to_json("entries"), 256)).alias(
            "request_key"
        ),
        to_json("entries.item").alias("body"),
        "lane",
        array(unix_date("archive_day"), lit(time.time_ns())).alias("sequence"),
    )


def _resolve_lane_count(
    unsent: DataFrame, outbox: Outbox, list_size: int, requested_lanes: int | None
) -> int:
    """Return ``requested_lanes`` if set, otherwise one lane per batch on the peak day, at least ``MIN_LANES``.

    The lane count of pending batches takes precedence: moving a login to another lane could reorder its tokens.
    """
    if pending := outbox.undelivered().select("lane").first():
        return int(pending.lane.partition("/")[2] or requested_lanes or MIN_LANES)
    if requested_lanes:
        return requested_lanes
    max_daily_count = (
        unsent.groupBy("archive_day").count().agg(F.max("count")).first()[0] or 0
    )
    return max(MIN_LANES, math.ceil(max_daily_count / list_size))


def _parse_and_clear_raw_lines(archive: DataFrame) -> DataFrame:
    return parse_token_lines(archive).withColumn(
        "raw_line", when(~col("readable"), col("raw_line"))
    )


def _sync_tokens(
    lines: DataFrame,
    report: Report,
    channel: Channel,
    list_size: int,
    lanes: int | None,
) -> DataFrame:
    """Publish each day's latest tokens and the malformed lines, then send tokens newer than the last sent per login."""
    tables = {
        "device_tokens": latest_tokens(lines, ["archive_day", "login_id"]).filter(
            col("ios_device_token") != ""
        ),
        "unreadable_lines": lines.filter(~col("readable")).select(
            *ARCHIVE_ORDER, "topic", "raw_line"
        ),
    }
    unsent = tokens = report.publish_all(tables)["device_tokens"]
    sent_table = _sent_tokens_table(channel)
    if not sent_table.is_new():
        last_sent = sent_table.read().select(
            "login_id", struct(*ARCHIVE_ORDER).alias("newest")
        )
        joined = lookup_join(tokens, last_sent, "login_id", "left")
        unsent = materialize(
            joined.filter(isnull("newest") | (struct(*ARCHIVE_ORDER) > col("newest")))
        )
    # Mark tokens as sent once they are enqueued, so a retry after a partial failure never resends an earlier day.
    channel.outbox.enqueue(
        build_token_requests(
            unsent,
            list_size,
            _resolve_lane_count(unsent, channel.outbox, list_size, lanes),
        )
    )
    sent_table.upsert(latest_tokens(unsent, ["login_id"]))
    channel.flush(in_order=True)
    return tokens


def _sent_tokens_table(channel: Channel) -> UpsertTable:
    return latest_token_table(channel.outbox.spark, f"{channel.store_dir}/sent_tokens")


@job
def device_token_sync(
    spark: SparkSession,
    data_dir: str,
    start: Day | None = None,
    end: Day | None = None,
    *,
    topic: str = codes.PRODUCTION_TOPIC,
    list_size: int = 1_000,
    lanes: int | None = None,
    store_dir: str | None = None,
    output_dir: str | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Find each login's latest push token per archive day (all days by default) and send the tokens in JSON batches.

    Batches go to ``transport`` (default: ``received/tokens`` in the store) over ``lanes`` parallel streams, each
    ordered by day. The default is one lane per batch on the peak day, so a rejected batch blocks only about one batch
    per day. Reruns are incremental: they send only tokens archived after the last one sent for each login. A failed
    delivery fails the run. Lines that are not JSON objects are published as ``unreadable_lines``.
    """
    archive = read_table(spark, data_dir, "event_archive").filter(col("topic") == topic)
    if date_range := DayRange.if_given(start, end):
        archive = archive.filter(date_range.holds_day("archive_day"))
    lines = _parse_and_clear_raw_lines(archive).filter(
        ~col("readable") | all_not_null("login_id", "ios_device_token")
    )
    channel = Channel(spark, store_dir, "tokens", transport)
    tokens = _sync_tokens(
        materialize(lines), Report(spark, output_dir), channel, list_size, lanes
    )
    return tokens.select("archive_day", "login_id", "ios_device_token")


@job
def deliver_archived_tokens(
    spark: SparkSession,
    archive_dir: str,
    start: Day | None = None,
    end: Day | None = None,
    *,
    topic: str = codes.PRODUCTION_TOPIC,
    list_size: int = 1_000,
    lanes: int | None = None,
    store_dir: str | None = None,
    output_dir: str | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Run ``device_token_sync`` directly on gzipped archive files and return the receiver's current token per login.

    Only files for the given topic and date range are read. Each row includes the token's archive position and the
    number of archive days with a delivered token. Revocations are not delivered, so an earlier day's token remains.
    """
    lines = read_numbered_lines(
        spark,
        archive_dir,
        topic,
        DayRange.if_given(start, end),
        _parse_and_clear_raw_lines,
    )
    channel = Channel(spark, store_dir, "tokens", transport)
    _sync_tokens(lines, Report(spark, output_dir), channel, list_size, lanes)
    day = substring_index("request_key", "/", 1).cast("date").alias("archive_day")
    item = inline(from_json("body", _TOKEN_LIST)).alias("login_id", "ios_device_token")
    latest = F.max(struct("arrival", "ios_device_token", "archive_day")).alias("last")
    by_login = channel.accepted().select(day, "arrival", item).groupBy("login_id")
    current_tokens = by_login.agg(
        latest, count_distinct("archive_day").alias("delivered_days")
    ).select("*", "last.*")
    source_positions = _sent_tokens_table(channel).read().drop("ios_device_token")
    line_position = col("line_no").alias("line_position")
    joined = lookup_join(
        current_tokens, source_positions, ["login_id", "archive_day"], "left"
    )
    return joined.select(
        "login_id",
        "ios_device_token",
        "archive_day",
        "object_key",
        line_position,
        "delivered_days",
    )


def extract_scanned_pairs(
    archive: DataFrame, topic: str = codes.PRODUCTION_TOPIC
) -> DataFrame:
    """Return the distinct (``login_id``, ``facility_code``) pairs from archived scan events."""
    candidates = archive.filter(
        (col("topic") == topic) & json_might_contain("raw_line", SCAN_EVENT)
    )
    events = with_json(
        candidates,
        "raw_line",
        "struct<`@name`:string, `@who`:string, facility_code:string>",
        "event",
    )
    scans = events.filter(col("event.@name") == SCAN_EVENT)
    return (
        scans.select(col("event.@who").alias("login_id"), "event.facility_code")
        .dropna()
        .distinct()
    )


def build_scan_events(login: Column, facility_codes: Column) -> Column:
    """Build a JSON array with one scan event per device.

    ``@value`` is a digit hashed from the login and facility code, so retries send an identical payload.
    """
    return to_json(
        transform(
            facility_codes,
            lambda code: struct(
                login.alias("@who"),
                lit(SCAN_EVENT).alias("@name"),
                pmod(F.hash(login, code), lit(10)).alias("@value"),
                code.alias("facility_code"),
                lit("true").alias("isProfiled"),
            ),
        )
    )


@job
def scan_pair_upload(
    spark: SparkSession,
    data_dir: str,
    *,
    devices: Sequence[str] | None = None,
    store_dir: str | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Send one batch of scan events per user for devices not yet paired with that user, and return the batches.

    Existing pairs come from the archive and the store's CSV ledger, which is seeded from the archive. New pairs are
    appended to the ledger only after delivery, so failed sends are retried. Batches go to ``transport`` (default:
    ``received/scans`` in the store). ``devices`` defaults to all devices scanned by any user.
    """
    channel = Channel(spark, store_dir, "scans", transport)
    ledger_path = f"{channel.store_dir}/pair_ledger"
    scans = materialize(
        extract_scanned_pairs(read_table(spark, data_dir, "event_archive"))
    )
    if not path_exists(spark, ledger_path):
        write_csv(scans.withColumnRenamed("login_id", "loginId"), ledger_path)
    existing_pairs = stack(
        [
            scans,
            read_csv(spark, ledger_path, PAIR_LEDGER_SCHEMA)
            .toDF(*scans.columns)
            .fillna(""),
        ]
    )
    users = read_table(spark, data_dir, "user_profiles").select("login_id").dropna()
    known_devices = (
        scans
        if devices is None
        else literal_table(spark, zip(devices), "facility_code string")
    )
    unpaired = materialize(
        PagedValues(known_devices.select("facility_code")).missing_for(
            users, existing_pairs
        )
    )
    batches = unpaired.select(
        "login_id",
        size("missing").alias("event_count"),
        col("missing").alias("facility_codes"),
        build_scan_events(col("login_id"), col("missing")).alias("payload"),
    )

    request_key = sha2(to_json(struct("login_id", "facility_codes")), 256)
    channel.send(
        batches.select(request_key.alias("request_key"), col("payload").alias("body"))
    )
    new_pairs = unpaired.select(
        col("login_id").alias("loginId"), explode("missing").alias("facility_code")
    )
    write_csv(new_pairs, ledger_path, append=True)
    return batches
