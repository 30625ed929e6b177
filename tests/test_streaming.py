"""Streaming tests for out-of-order data, restarts and batch replay. All logins and tokens are synthetic."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest

from tallyloom.plans import profiles, streams
from tallyloom.sources.stores import UpsertTable
from tallyloom.sources.tables import read_table
from tallyloom.streaming import jobs
from tallyloom.streaming.runner import read_table_stream
from tests.support import archive_lines, arrow_table, tuples, write_tables


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that writes one input file per micro-batch and runs a job on all available data."""
    source = tmp_path / "inbox"
    source.mkdir()

    def run(job, table, *batches):
        for rows in batches:
            pq.write_table(
                arrow_table(table, rows),
                source / f"{len(list(source.iterdir()))}.parquet",
            )
        return tuples(
            job(
                read_table_stream(spark, str(source), table, files_per_batch=1),
                store_dir=f"{tmp_path}/store",
            )
        )

    return run


def tokens(day, **by_login):
    return archive_lines(
        [
            json.dumps({"loginId": login, "deviceToken": token})
            for login, token in by_login.items()
        ],
        day,
    )


def test_late_event_does_not_restore_revoked_token(feed):
    run = partial(feed, jobs.keep_latest_tokens, "event_archive")
    assert run() == []
    assert run(tokens(5, a="", b="new")) == [("b", "new", date(2019, 2, 5))]
    assert run(tokens(1, a="old", b="old", c="old")) == [
        ("b", "new", date(2019, 2, 5)),
        ("c", "old", date(2019, 2, 1)),
    ]


def test_late_patch_does_not_overwrite_newer_values(feed):
    run = partial(feed, jobs.apply_profile_patches, "extra_profiles")
    latest_patch = {"extra_id": 9, "login_id": "a", "activity_image": ""}
    run([latest_patch], [{"extra_id": 1, "login_id": "a", "entrance_year": "1"}])
    late_patches = [
        {"extra_id": 5, "login_id": "a", "activity_image": "x", "entrance_year": "5"},
        {"extra_id": 6},
    ]
    assert run(late_patches) == [("a", "", "5", 9)]


def test_streaming_and_batch_jobs_share_store(spark, feed, tmp_path):
    patch = {"extra_id": 1, "login_id": "u", "activity_image": "x.jpg"}
    data_dir = write_tables(tmp_path / "data", extra_profiles=[patch])
    profiles.profile_merge_backfill(spark, data_dir, store_dir=f"{tmp_path}/store")
    assert feed(jobs.apply_profile_patches, "extra_profiles", [patch]) == [
        ("u", "x.jpg", None, 1)
    ]
    assert feed(jobs.keep_latest_tokens, "event_archive", tokens(1, u="a")) == [
        ("u", "a", date(2019, 2, 1))
    ]
    assert (
        profiles.profile_index(spark, f"{tmp_path}/store").read().first().image
        == "x.jpg"
    )


def test_batch_replay_after_failure_is_idempotent(feed, monkeypatch):
    entry = {
        "login_id": "a",
        "entry_type": 2,
        "long_describe": "智能校园",
        "short_describe": "抵扣",
    }
    entry["create_date"] = datetime(2019, 2, 1)
    run = partial(feed, jobs.keep_daily_point_spend, "point_ledger")
    assert run([{**entry, "entry_id": 1, "point_change": -500}]) == [
        (date(2019, 2, 1), 1, 5)
    ]

    def upsert_then_fail(table, changes, original_upsert=UpsertTable.upsert):
        original_upsert(table, changes)
        raise InterruptedError("stopped before the batch was committed")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped before"
    ):
        patch.setattr(UpsertTable, "upsert", upsert_then_fail)
        run([{**entry, "entry_id": 2, "point_change": 200}, {**entry, "entry_id": 3}])
    assert run() == [(date(2019, 2, 1), 3, 3)]


def test_metric_points_are_deduplicated_across_restarts(feed):
    capture = {
        "capture_id": 1,
        "kind": "actuator",
        "service": "s",
        "host_port": "h",
        "status_code": 200,
    }
    capture |= {
        "captured_at": datetime(1970, 1, 1, 0, 0, 2),
        "body": '[{"name":"http.server.requests"}]',
    }
    run = partial(feed, jobs.store_metric_points, "service_captures")
    assert run([capture, capture]) == [(1, "requests", "s", "h", 1, 2 * 10**9)]
    assert [row[::4] for row in run([capture, {**capture, "capture_id": 2}])] == [
        (1, 1),
        (2, 1),
    ]


def test_repeated_login_emits_no_duplicate_pairs(spark, feed, tmp_path):
    scans = [
        json.dumps(
            {"@name": "smart_school_scan", "@who": login, "facility_code": f"0{login}"}
        )
        for login in "ab"
    ]
    archive = read_table(
        spark,
        write_tables(tmp_path / "data", event_archive=archive_lines(scans)),
        "event_archive",
    )
    run = partial(
        feed, partial(jobs.emit_new_pairs, event_archive=archive), "user_profiles"
    )
    assert run([{"login_id": "a"}, {"login_id": None}]) == [("a", "0b")]
    assert run([{"login_id": "a"}, {"login_id": "c"}]) == [
        ("a", "0b"),
        ("c", "0a"),
        ("c", "0b"),
    ]


def test_processing_time_trigger_runs_until_stopped(spark, tmp_path):
    source = tmp_path / "inbox"
    source.mkdir()
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            streams.follow_tokens,
            spark,
            str(source),
            f"{tmp_path}/store",
            every="1 second",
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        spark.createDataFrame(
            arrow_table("event_archive", tokens(1, a="x"))
        ).write.mode("append").parquet(str(source))
        query.processAllAvailable()
        query.stop()
    assert tuples(future.result()) == [("a", "x", date(2019, 2, 1))]
