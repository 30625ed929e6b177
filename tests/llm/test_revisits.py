"""Tests for WARC parsing and revisit resolution. All records are synthetic, and some are deliberately corrupt."""

import gzip
import random

import pytest

from tallyloom.llm.revisits import resolve_revisits
from tallyloom.llm.warc import (
    canonicalize_url,
    parse_records,
    read_records,
    split_records,
)
from tallyloom.workspace import literal_table
from tests.llm.support import with_clashing_columns
from tests.support import assert_same_rows, shuffled_rows, tuples

SITE = "http://site.example/"


def record(warc_type, record_id, url, seconds, status, headers=(), body=b"", fields=()):
    block = (
        "\r\n".join([f"HTTP/1.1 {status} Text", *headers, "", ""]).encode() + body
        if status
        else b""
    )
    warc_headers = [
        f"WARC-Type: {warc_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
        *fields,
    ]
    warc_headers += [
        f"WARC-Date: 2020-01-01T00:{seconds // 60:02d}:{seconds % 60:02d}Z",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(["WARC/1.1", *warc_headers, "", ""]).encode() + block


def response(record_id, url, seconds, *headers, body=b"page", status=200, fields=()):
    return record("response", record_id, url, seconds, status, headers, body, fields)


def revisit(record_id, url, seconds, *headers):
    return record("revisit", record_id, url, seconds, 304, headers)


def resolved(spark, records):
    return resolve_revisits(
        with_clashing_columns(literal_table(spark, zip(records), "record binary"))
    )


def test_splits_files_by_content_length_and_preserves_payload_bytes(spark, tmp_path):
    bodies = [
        b"\xff\x00\r\n\r\nWARC/1.1\r\nWARC-Type: fake\r\n\r\n",
        b"",
        bytes(range(256)) * 40_000,
    ]
    records = [
        response(str(n), SITE, n, body=body) + b"\r\n\r\n"
        for n, body in enumerate(bodies)
    ]
    (tmp_path / "a.warc").write_bytes(records[0])
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1:])))
    parsed_df = parse_records(read_records(spark, str(tmp_path))).select(
        "record_id", "http_status", "is_whole", "payload"
    )
    assert tuples(parsed_df) == [
        (str(n), 200, True, body) for n, body in enumerate(bodies)
    ]


def test_streams_gzip_files_without_merging_records_across_files(
    spark, tmp_path, many_tasks, configure
):
    configure({"spark.sql.sources.binaryFile.maxLength": 0})
    rng, expected = random.Random(5), []
    for file_index in range(3 * spark.sparkContext.defaultParallelism):
        bodies = [
            b"".join(
                rng.choices([b"\r\n", b"\r", b"\n", b"\xff", b"WARC/1.1"], k=n % 9)
            )
            for n in range(50)
        ]
        records = [
            response(f"{file_index}-{n}", SITE, n, body=body)
            for n, body in enumerate(bodies)
        ]
        truncated_record = response(f"{file_index}-cut", SITE, 0)[:-2]
        members = [
            *(complete_record + b"\r\n\r\n" for complete_record in records),
            truncated_record,
        ]
        (tmp_path / f"{file_index}.warc.gz").write_bytes(
            b"".join(map(gzip.compress, members))
        )
        expected += [*records, truncated_record]
    assert tuples(read_records(spark, str(tmp_path))) == sorted(zip(expected))


def test_streams_large_files_regardless_of_file_name(spark, tmp_path, configure):
    configure({"spark.sql.sources.binaryFile.maxLength": 1_000})
    rng = random.Random(8)
    records = [
        response(str(n), SITE, 1, body=b"\r\n\r\nWARC/1.1\r\n" + rng.randbytes(9_000))
        for n in range(40)
    ]
    records.append(response("small", SITE, 1))
    (tmp_path / "a 100%.warc").write_bytes(b"\r\n\r\n".join(records[:20]))
    (tmp_path / "packed.warc").write_bytes(
        gzip.compress(b"\r\n\r\n".join(records[20:40]))
    )
    (tmp_path / "small.warc").write_bytes(records[40])
    assert tuples(read_records(spark, str(tmp_path), max_held_bytes=1_000)) == sorted(
        zip(records)
    )


def test_corrupt_file_raises_unless_skip_damaged_recovers_preceding_records(
    spark, tmp_path
):
    first, second = (
        gzip.compress(response(record_id, SITE, 1) + b"\r\n\r\n")
        for record_id in ("first", "second")
    )
    for file_index, corrupt_tail in enumerate(
        [second[:40], second[:10] + b"\xff" * 50, b"not gzip"]
    ):
        (tmp_path / f"{file_index}.warc.gz").write_bytes(first + corrupt_tail)
    recovered_df = parse_records(read_records(spark, str(tmp_path), skip_damaged=True))
    assert tuples(recovered_df.select("record_id", "is_whole")) == [("first", True)] * 3
    assert len(list(split_records(first + second[:40], skip_damaged=True))) == 1
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_records(spark, str(tmp_path / "0.warc.gz")).collect()
    with pytest.raises(EOFError):
        list(split_records(first + second[:40]))


def test_normalizes_urls_to_canonical_form(spark):
    canonical_by_url = {
        "HTTP://Site.Example:80?b=2&utm_source=x&a=1#top": "http://site.example/?a=1&b=2",
        "https://site.example:443/Path/?": "https://site.example/Path/",
        "https://site.example:80/": "https://site.example:80/",
        "/relative": None,
        None: None,
    }
    urls = literal_table(spark, zip(canonical_by_url), "url string")
    assert dict(tuples(urls.select("url", canonicalize_url("url")))) == canonical_by_url


def test_checks_validators_against_complete_earlier_responses_only(spark):
    last_modified = "Last-Modified: Wed, 01 Jan 2020 00:00:00 GMT"
    profile = "WARC-Profile: x/revisit/server-not-modified"
    records = [
        response("old", SITE, 10, 'ETag: "1"'),
        response("new", SITE, 20, 'etag: "2"', last_modified),
        response("error", SITE, 21, status=404),
        response("truncated", SITE, 22, fields=["WARC-Truncated: length"]),
        response("cut", SITE, 23)[:-1],
        response("weak", f"{SITE}weak", 1, 'ETag: W/"1"'),
        revisit("a between", SITE, 15, 'ETag: "1"'),
        revisit("b same time", SITE, 10, 'ETag: "1"'),
        revisit("c weak", "HTTP://SITE.example#x", 30, 'ETag: W/"2"'),
        revisit("d stale", SITE, 30, 'ETag: "1"', last_modified),
        revisit("e dated", SITE, 30, last_modified),
        revisit("f other date", SITE, 30, last_modified.replace("2020", "2019")),
        revisit("g bare", SITE, 30),
        revisit("h strong", f"{SITE}weak", 30, 'ETag: "1"'),
        revisit("i elsewhere", f"{SITE}other", 30),
        record(
            "revisit", "j no block", SITE, 30, None, fields=[profile, 'WARC-Etag: "2"']
        ),
        record("revisit", "same payload", SITE, 30, 200),
    ]
    assert tuples(
        resolved(spark, records).select(
            "record_id", "outcome", "response_id", "payload"
        )
    ) == [
        ("a between", "resolved", "old", b"page"),
        ("b same time", "no_earlier_response", None, None),
        ("c weak", "resolved", "new", b"page"),
        ("d stale", "validator_mismatch", "new", None),
        ("e dated", "resolved", "new", b"page"),
        ("f other date", "validator_mismatch", "new", None),
        ("g bare", "unverified", "new", b"page"),
        ("h strong", "validator_mismatch", "weak", None),
        ("i elsewhere", "no_earlier_response", None, None),
        ("j no block", "resolved", "new", b"page"),
    ]


def test_only_permitted_headers_are_merged(spark):
    stored_headers = [
        "Content-Length: 4",
        "Vary: a",
        "Vary: b",
        "Server: one,",
        "  two",
        "Content-Type: text/html",
    ]
    revisit_headers = [
        "content-length: 0",
        "VARY: c",
        "Connection: close, X-Hop",
        "X-Hop: 1",
        "Link: <a:b>",
        "Link: <c>",
    ]
    (row,) = resolved(
        spark,
        [
            response("r", SITE, 1, *stored_headers),
            revisit("v", SITE, 2, *revisit_headers),
        ],
    ).collect()
    retained_headers = [
        "Content-Length: 4",
        "Server: one, two",
        "Content-Type: text/html",
    ]
    assert [": ".join(header) for header in row.headers] == [
        *retained_headers,
        "VARY: c",
        "Link: <a:b>",
        "Link: <c>",
    ]


def test_finds_latest_response_for_url_spanning_multiple_partitions(
    spark, many_tasks, configure
):
    configure({"spark.sql.shuffle.partitions": 16})
    rng = random.Random(8)
    captures = [
        (f"{SITE}{rng.choice([0, 0, n % 20])}", rng.randrange(100), f"{n:03d}")
        for n in range(500)
    ]
    responses, revisits = captures[:15], captures[15:]
    records = [
        response(record_id, url, seconds, body=record_id.encode())
        for url, seconds, record_id in responses
    ]
    records += [
        revisit(record_id, url, seconds) for url, seconds, record_id in revisits
    ]
    expected = []
    for url, seconds, record_id in revisits:
        *_, latest_id = max(
            (
                capture
                for capture in responses
                if capture[0] == url and capture[1] < seconds
            ),
            default=[None],
        )
        expected.append((record_id, latest_id, latest_id and latest_id.encode()))
    assert_same_rows(
        resolved(spark, records).select("record_id", "response_id", "payload"), expected
    )


def test_handles_edge_case_records(spark):
    large_body = b"x" * 5_000_000
    undated = revisit("undated", SITE, 9).replace(b"2020-01-01", b"yesterday")
    records = [
        None,
        b"",
        b"\xff junk",
        *[response("r", SITE, 1, body=large_body), revisit("twice", SITE, 9)] * 2,
    ]
    result_df = resolved(
        spark, [*records, undated, revisit("nowhere", "", 9), response("lost", "", 1)]
    )
    assert tuples(result_df.select("record_id", "outcome", "payload")) == [
        ("nowhere", "no_earlier_response", None),
        *[("twice", "unverified", large_body)] * 2,
        ("undated", "no_earlier_response", None),
    ]
    assert resolved(spark, []).count() == 0


def test_shuffles_only_payloads_of_revisited_pages(spark, configure):
    pages = [response(f"r{n}", f"{SITE}{n}", 1, body=b"%d" % n) for n in range(3_000)]
    configure(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    result_df = resolved(
        spark, pages + [revisit(f"v{n}", f"{SITE}{n}", 2) for n in range(30)]
    )
    assert shuffled_rows(result_df) < 4 * 30
    assert {row.payload for row in result_df.collect()} == {
        b"%d" % n for n in range(30)
    }
