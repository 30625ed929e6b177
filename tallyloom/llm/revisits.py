"""Resolve "304 Not Modified" revisit records to their stored responses, as an HTTP cache would (RFC 9111, 3.2 and 4.3.4).

The as-of join runs on headers only. A payload is shuffled only if a revisit resolves to it, and then only once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    lit,
    lower,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
)

from tallyloom.llm.warc import (
    canonicalize_url,
    get_header,
    parse_headers,
    parse_records,
)
from tallyloom.operators.copies import deduplicate_by_key
from tallyloom.operators.joins import lookup_join, bloom_semi_join
from tallyloom.workspace import Scratch, materialize

# A 304 must not update these headers: they either describe the stored payload or are hop-by-hop.
PROTECTED_HEADERS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)


def _is_full_response() -> Column:
    has_url_and_time = col("url").isNotNull() & col("captured_at").isNotNull()
    return (
        (col("warc_type") == "response")
        & (col("http_status") == 200)
        & col("is_whole")
        & has_url_and_time
    )


def _is_not_modified() -> Column:
    has_profile = get_header("warc_head", "WARC-Profile").contains(
        "/server-not-modified"
    )
    return (col("warc_type") == "revisit") & (has_profile | (col("http_status") == 304))


def _with_latest_response(events: DataFrame, scratch: Scratch) -> DataFrame:
    """Add ``response_key``, the key of the latest response before each event for the same URL.

    Events are range-partitioned by URL and time, so a URL with very many captures is spread over many tasks. Each window
    covers either one URL within one partition, or one row per partition to carry the latest response across boundaries.
    """
    sort_cols = ["captured_at", "is_response", "record_id", "record_key"]
    partitioned = scratch.table(
        events.repartitionByRange("url", *sort_cols).withColumn(
            "range_no", spark_partition_id()
        )
    )
    response = when(col("is_response"), struct(*sort_cols))
    range_keys = ["url", "range_no"]
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    latest_per_range = partitioned.groupBy(range_keys).agg(
        F.max(response).alias("last")
    )
    preceding_ranges = preceding.partitionBy("url").orderBy("range_no")
    carried_forward = latest_per_range.select(
        *range_keys, F.max("last").over(preceding_ranges).alias("carried")
    )
    within_range = partitioned.withColumn(
        "within",
        F.max(response).over(preceding.partitionBy(range_keys).orderBy(*sort_cols)),
    )
    joined = lookup_join(within_range, carried_forward.dropna(), range_keys, "left")
    return joined.select(
        *events.columns,
        coalesce("within", "carried")["record_key"].alias("response_key")
    )


def _check_cache_validators() -> tuple[Column, Column]:
    """Return the applicable validator and whether it matches. A weak ETag matches a stored strong one, but not vice versa."""
    etag = coalesce(get_header("http_head", "ETag"), "warc_etag")
    stored_etag = get_header("stored_head", "ETag")
    date = get_header("http_head", "Last-Modified")
    stored_date = get_header("stored_head", "Last-Modified")
    validator = when(etag.isNotNull(), "etag").when(date.isNotNull(), "last-modified")
    etag_matches = (etag == stored_etag) | (etag == concat(lit("W/"), stored_etag))
    is_match = (
        when(etag.isNotNull(), etag_matches)
        .when(date.isNotNull(), date == stored_date)
        .otherwise(True)
    )
    return validator, coalesce(is_match, lit(False))


def _with_merged_headers(resolved: DataFrame) -> DataFrame:
    """Add ``headers``: the stored headers that the revisit does not override, followed by its permitted updates."""
    connection_headers = split(
        lower(coalesce(get_header("http_head", "Connection"), lit(""))), r"\s*,\s*"
    )

    def drop_headers(headers: Column, names: Column) -> Column:
        return F.filter(
            headers, lambda header: ~array_contains(names, lower(header["name"]))
        )

    updates = drop_headers(
        parse_headers("http_head"),
        concat(lit(list(PROTECTED_HEADERS)), connection_headers),
    )
    updated_names = transform("updates", lambda header: lower(header["name"]))
    merged = concat(
        drop_headers(parse_headers("stored_head"), updated_names), "updates"
    )
    return resolved.withColumn("updates", updates).withColumn("headers", merged)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve each not-modified revisit in the binary ``record`` column to the response it refers to.

    The candidate is the latest complete 200 response strictly before the revisit with the same canonical ``url``; ties
    go to the largest record id. ``outcome`` is one of:

    - ``resolved``: the revisit's ETag, or its Last-Modified date if it has no ETag, matches the response's.
    - ``unverified``: the revisit has neither validator.
    - ``validator_mismatch``: the validator does not match.
    - ``no_earlier_response``: there is no candidate, or the revisit has no URL or capture time.

    Only the first two populate ``headers`` and ``payload``. Null records, malformed records and other record types are
    ignored. Duplicate responses count once, while duplicate revisits each produce a row. Input that is empty or has no
    revisits returns no rows.
    """
    parsed = parse_records(records).withColumn("url", canonicalize_url("target_uri"))
    parsed = parsed.withColumn("is_response", coalesce(_is_full_response(), lit(False)))
    revisit_headers = struct(
        "target_uri",
        "http_head",
        get_header("warc_head", "WARC-Etag").alias("warc_etag"),
    )
    revisit = when(_is_not_modified(), revisit_headers).alias("revisit")
    with Scratch() as scratch:
        events = scratch.table(
            parsed.select(
                "url", "captured_at", "is_response", "record_id", "record_key", revisit
            )
        )
        events = materialize(
            _with_latest_response(
                events.filter("is_response OR revisit IS NOT NULL"), scratch
            )
        )

    stored = parse_records(records).select(
        # A non-nullable join key stops Spark from inferring a null filter that would hash every record again.
        coalesce("record_key", lit(b"")).alias("response_key"),
        col("record_id").alias("response_id"),
        col("captured_at").alias("response_at"),
        col("http_head").alias("stored_head"),
        "payload",
    )
    response_keys = events.filter("is_response").select(
        col("record_key").alias("response_key")
    )
    revisits = events.filter("NOT is_response").select("*", "revisit.*")
    stored = bloom_semi_join(stored, revisits.select("response_key"))
    joined = lookup_join(
        revisits,
        deduplicate_by_key(stored, "response_key", response_keys),
        "response_key",
        "left",
    )
    validator, is_match = _check_cache_validators()
    outcome = when(col("response_key").isNull(), "no_earlier_response").when(
        ~is_match, "validator_mismatch"
    )
    outcome = outcome.when(validator.isNull(), "unverified").otherwise("resolved")
    classified = _with_merged_headers(
        joined.withColumns({"outcome": outcome, "validator": validator})
    )
    is_restored = col("outcome").isin("resolved", "unverified")
    page_cols = [
        when(is_restored, col(name)).alias(name) for name in ("headers", "payload")
    ]
    return classified.select(
        "record_id",
        "target_uri",
        "url",
        "captured_at",
        "outcome",
        "validator",
        "response_id",
        "response_at",
        *page_cols
    )
