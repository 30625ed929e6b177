"""Tests for the profile index, push token sync and scan uploads. Logins, tokens and malformed lines are synthetic."""

import gzip
import json
from datetime import date

import pytest

from tallyloom.plans import events, profiles
from tallyloom.sources.delivery import DeliveryError, FolderTransport, Outbox
from tallyloom.sources.sending import Refusal
from tests.support import archive_lines, text_lines, tuples, write_tables


def rejecting_transport():
    def transport(batch):
        raise TimeoutError("refused")

    return transport


def test_upsert_ignores_nulls_but_applies_empty_strings_and_default_phone(
    spark, tmp_path
):
    existing = [
        {
            "profile_id": 9,
            "login_id": "u",
            "email": "old",
            "phone_no": "555",
            "major": "art",
        }
    ]
    updates = [
        {"profile_id": 1, "login_id": "u", "major": ""},
        {"profile_id": 2, "email": "no login"},
    ]
    store_dir = f"{tmp_path}/store"
    profiles.profile_index_upsert(
        spark, write_tables(tmp_path / "a", user_profiles=existing), store_dir=store_dir
    )
    data_dir = write_tables(tmp_path / "b", user_profiles=updates)
    for run in ("first", "again"):
        index_df = profiles.profile_index_upsert(
            spark, data_dir, store_dir=store_dir, output_dir=f"{tmp_path}/{run}"
        )
        fields = {name: value for _, name, value in tuples(index_df)}
        assert (
            fields == {"email": "old", "loginId": "u", "major": "", "phoneNo": "u"}
            and index_df.count() == 4
        )
    (request,) = map(json.loads, text_lines(tmp_path / "first" / "upsert_requests"))
    assert request == {
        "doc_as_upsert": True,
        "doc": {"loginId": "u", "phoneNo": "u", "major": ""},
    }


def test_merge_backfill_preserves_other_fields_and_is_idempotent(spark, tmp_path):
    users = [
        {"profile_id": 1, "login_id": "a", "major": "art"},
        {"profile_id": 2, "login_id": "b", "image": ""},
    ]
    extras = [
        {"extra_id": n, "login_id": login, "activity_image": "x.jpg"}
        for n, login in enumerate("ab")
    ]
    data_dir = write_tables(
        tmp_path,
        user_profiles=users,
        extra_profiles=[*extras, {"extra_id": 5, "login_id": "c"}],
    )
    store_dir = f"{tmp_path}/store"
    assert tuples(
        profiles.profile_merge_backfill(spark, data_dir, store_dir=store_dir)
    ) == [
        ("a", None, "x.jpg", "x.jpg", None, False, True),
        ("b", None, "", "x.jpg", None, False, False),
        ("c", None, None, None, None, True, False),
    ]
    index = profiles.profile_index(spark, store_dir)
    initial_rows = tuples(index.read())
    profiles.profile_merge_backfill(spark, data_dir, store_dir=store_dir)
    assert tuples(index.read()) == initial_rows
    assert index.read().filter("login_id = 'a'").first().major == "art"


def test_token_sync_keeps_latest_token_and_quarantines_malformed_lines(spark, tmp_path):
    history = {
        "replaced": ["a", "b"],
        "kept": ["a", None],
        "withdrawn": ["a", ""],
        42: [7],
    }
    lines = [
        json.dumps({"loginId": login, "deviceToken": token})
        for login in history
        for token in history[login]
    ]
    bad = [
        '{"loginId":"kept","deviceToken":"cut',
        '[{"loginId":"kept","deviceToken":"z"}]',
        "null",
    ]
    revoked = archive_lines(['{"loginId":"x","deviceToken":""}'], day=2)
    data_dir = write_tables(
        tmp_path,
        event_archive=archive_lines(lines + bad)
        + revoked
        + archive_lines(lines, day=3),
    )
    tokens_df = events.device_token_sync(
        spark,
        data_dir,
        "2019-02-01",
        "2019-02-02",
        list_size=2,
        store_dir=f"{tmp_path}/s",
        output_dir=f"{tmp_path}/o",
    )
    expected = [("42", "7"), ("kept", "a"), ("replaced", "b")]
    assert tuples(tokens_df) == [(date(2019, 2, 1), *pair) for pair in expected]
    assert sorted(
        row.raw_line
        for row in spark.read.parquet(f"{tmp_path}/o/unreadable_lines").collect()
    ) == sorted(bad)
    received = (
        FolderTransport(spark, f"{tmp_path}/s/received/tokens")
        .received(spark)
        .collect()
    )
    assert all(key.startswith("2019-02-01/") for key, _ in received)
    items = [item for _, body in received for item in json.loads(body)]
    assert (
        sorted((item["loginId"], item["iosDeviceToken"]) for item in items) == expected
    )


def test_token_sync_raises_on_delivery_failure(spark, small_dir):
    with pytest.raises(DeliveryError, match="refused"):
        events.device_token_sync(spark, small_dir, transport=rejecting_transport())


def test_pairs_are_recorded_only_after_delivery_and_sent_once(spark, tmp_path):
    scans = [
        '{"@name":"smart_school_scan","@who":"full","facility_code":"007"}',
        '{"@name":"smart\\u005fschool_scan","@who":"full","facility_code":8}',
        '{"@name":"smart_school_scan","@who":12,"facility_code":"007"}',
        '{"@name":"facility_fault","@who":"12","facility_code":"999"}',
    ]
    users = [
        {"profile_id": n, "login_id": login}
        for n, login in enumerate(["full", "12", "12", ' a,"b" ', "", None])
    ]
    data_dir = write_tables(
        tmp_path, event_archive=archive_lines(scans), user_profiles=users
    )
    store_dir = tmp_path / "store"
    with pytest.raises(DeliveryError):
        events.scan_pair_upload(
            spark, data_dir, store_dir=str(store_dir), transport=rejecting_transport()
        )

    batches = tuples(events.scan_pair_upload(spark, data_dir, store_dir=str(store_dir)))
    assert [row[:3] for row in batches] == [
        ("", 2, ["007", "8"]),
        (' a,"b" ', 2, ["007", "8"]),
        ("12", 1, ["8"]),
    ]
    (event,) = json.loads(batches[2][3])
    assert event.pop("@value") in range(10)
    assert event == {
        "@who": "12",
        "@name": "smart_school_scan",
        "facility_code": "8",
        "isProfiled": "true",
    }
    assert "loginId,facility_code" in text_lines(store_dir / "pair_ledger")

    assert (
        events.scan_pair_upload(
            spark, data_dir, store_dir=str(store_dir), transport=rejecting_transport()
        ).count()
        == 0
    )
    assert (
        FolderTransport(spark, f"{store_dir}/received/scans").received(spark).count()
        == 3
    )


def test_scan_upload_sends_one_batch_per_user_regardless_of_device_count(
    spark, tmp_path
):
    scans = [
        json.dumps({"@name": "smart_school_scan", "@who": "other", "facility_code": n})
        for n in range(5_001)
    ]
    data_dir = write_tables(
        tmp_path,
        event_archive=archive_lines(scans),
        user_profiles=[{"profile_id": 1, "login_id": "u"}],
    )
    ((login, count, codes, _),) = tuples(
        events.scan_pair_upload(spark, data_dir, store_dir=f"{tmp_path}/s")
    )
    assert (login, count, codes) == ("u", 5_001, sorted(map(str, range(5_001))))
    assert (
        FolderTransport(spark, f"{tmp_path}/s/received/scans").received(spark).count()
        == 1
    )


def test_scan_upload_includes_listed_device_without_scans(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, user_profiles=[{"profile_id": 1, "login_id": "u"}]
    )
    assert events.scan_pair_upload(
        spark, data_dir, devices=["new"]
    ).first().facility_codes == ["new"]


def token_line(login, token):
    return json.dumps({"loginId": login, "deviceToken": token})


def test_token_sync_delivers_reverted_token_and_skips_stale_updates(spark, tmp_path):
    def run_sync(run_name, archive, **options):
        events.device_token_sync(
            spark,
            write_tables(tmp_path / run_name, event_archive=archive),
            store_dir=store_dir,
            **options,
        )

    store_dir = f"{tmp_path}/s"
    lines = archive_lines([token_line("u", token) for token in "aba"], day=2)
    for num_lines in (1, 2, 3):
        run_sync(str(num_lines), lines[:num_lines])
    run_sync(
        "late",
        lines + archive_lines([token_line("u", "older")], day=1),
        transport=rejecting_transport(),
    )
    arrivals = (
        FolderTransport(spark, f"{store_dir}/received/tokens")
        .arrivals(spark)
        .orderBy("arrival")
        .collect()
    )
    assert [json.loads(row.body)[0]["iosDeviceToken"] for row in arrivals] == list(
        "aba"
    )


def test_outbox_partitions_scale_with_token_count_unless_requests_are_pending(
    spark, tmp_path
):
    store_dir = f"{tmp_path}/s"
    sink = FolderTransport(spark, f"{store_dir}/received/tokens")
    outbox = Outbox(spark, f"{store_dir}/outbox/tokens")

    def reject_bad_token(batch):
        if any('"1:7"' in body for body in batch.values()):
            raise Refusal("a bad token")
        sink(batch)

    def run_sync(day, num_logins, transport):
        lines = archive_lines(
            [token_line(f"u{n}", f"{day}:{n}") for n in range(num_logins)], day=day
        )
        data_dir = write_tables(tmp_path / str(day), event_archive=lines)
        events.device_token_sync(
            spark, data_dir, list_size=10, store_dir=store_dir, transport=transport
        )

    def read_delivered_tokens():
        requests = sink.arrivals(spark).orderBy("arrival").collect()
        return [
            item["iosDeviceToken"] for row in requests for item in json.loads(row.body)
        ]

    for day, num_logins in [(1, 600), (2, 900)]:
        with pytest.raises(DeliveryError):
            run_sync(day, num_logins, reject_bad_token)
    assert outbox.requests().select("lane").distinct().count() == 60
    tokens = read_delivered_tokens()
    assert len(tokens) > 1_450 and not {"1:7", "2:7"} & set(tokens)

    run_sync(3, 10, sink)
    tokens = read_delivered_tokens()
    assert len(tokens) == 1_510 and [
        token for token in tokens if token.endswith(":7")
    ] == ["1:7", "2:7", "3:7"]


def test_jobs_sharing_store_have_isolated_outboxes(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, event_archive=archive_lines([token_line("u", "a")])
    )
    with pytest.raises(DeliveryError):
        events.device_token_sync(
            spark, data_dir, store_dir=f"{tmp_path}/s", transport=rejecting_transport()
        )
    assert (
        events.scan_pair_upload(
            spark, data_dir, store_dir=f"{tmp_path}/s", transport=rejecting_transport()
        ).count()
        == 0
    )


def test_tokens_are_read_from_gzip_archive_with_partition_pruning(spark, tmp_path):
    files = {
        (1, "event-prod", "b+ %.gz"): [
            "",
            '{"cut',
            token_line("u", "first"),
            token_line("v", "stands"),
        ],
        (1, "event-prod", "a.gz"): [token_line("v", "overruled")] * 9,
        (2, "event-prod", "a.gz"): [token_line("v", ""), token_line("u", "second")],
        (2, "event-test", "a.gz"): None,
        (3, "event-prod", "a.gz"): None,
    }
    for (day, topic, name), lines in files.items():
        folder = tmp_path / "archive" / f"archive_day=2019-02-0{day}" / f"topic={topic}"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            gzip.compress("\r\n".join(lines).encode())
            if lines
            else b"fails if it is opened"
        )
    tokens_df = events.deliver_archived_tokens(
        spark,
        f"{tmp_path}/archive",
        "2019-02-01",
        "2019-02-02",
        output_dir=f"{tmp_path}/o",
    )
    assert tuples(tokens_df) == [
        ("u", "second", date(2019, 2, 2), "a.gz", 2, 2),
        ("v", "stands", date(2019, 2, 1), "b+ %.gz", 4, 1),
    ]
    assert tuples(
        spark.read.parquet(f"{tmp_path}/o/unreadable_lines").select("line_no")
    ) == [(1,), (2,)]


def test_profile_updates_are_delivered_once_and_in_order_across_restart(
    spark, tmp_path, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 1})
    users = [
        {"profile_id": n, "login_id": login, "sex": ""}
        for n, login in [(10, "u/1"), (9, "u/1"), (1, "v"), (2, None)]
    ]
    data_dir = write_tables(
        tmp_path,
        user_profiles=users,
        extra_profiles=[{"extra_id": -4, "login_id": "u/1"}],
    )
    sink = FolderTransport(spark, f"{tmp_path}/s/received/profiles")

    def flaky_transport(batch):
        sink(batch)
        if "user_profiles/9/u/1" in batch:
            raise ConnectionError("the answer was lost")

    with pytest.raises(DeliveryError):
        profiles.profile_update_delivery(
            spark, data_dir, store_dir=f"{tmp_path}/s", transport=flaky_transport
        )
    assert [key for key, _ in tuples(sink.received(spark))] == [
        "user_profiles/1/v",
        "user_profiles/9/u/1",
    ]
    delivered = tuples(
        profiles.profile_update_delivery(spark, data_dir, store_dir=f"{tmp_path}/s")
    )
    assert [row[:5] for row in delivered] == [
        ("extra_profiles", -4, "u/1", 3, 1),
        ("user_profiles", 1, "v", 1, 3),
        ("user_profiles", 9, "u/1", 1, 3),
        ("user_profiles", 10, "u/1", 2, 3),
    ]
    assert json.loads(delivered[1][5]) == {
        "doc_as_upsert": True,
        "doc": {"loginId": "v", "sex": "", "phoneNo": "v"},
    }
