"""Tests for failure isolation: a failed request blocks only later requests in the same lane (ordering key)."""

import io
import json
import urllib.error

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyloom.plans import profiles, supplements
from tallyloom.sources.delivery import (
    DeliveryError,
    FolderTransport,
    HttpTransport,
    Outbox,
)
from tallyloom.sources.sending import RetryPolicy, Refusal, Request, Sender
from tallyloom.workspace import literal_table
from tests.support import tuples, write_tables

NO_BACKOFF = RetryPolicy(pause=0)


class Receiver:
    """Fake transport that rejects the entire batch if any request body is ``bad``."""

    def __init__(self, error=Refusal):
        self.error, self.calls, self.taken = error, 0, []

    def __call__(self, batch):
        self.calls += 1
        if "bad" in batch.values():
            raise self.error("no")
        self.taken += batch


@given(
    st.lists(st.lists(st.booleans(), max_size=6), max_size=12),
    st.integers(1, 40),
    st.integers(0, 70),
)
def test_each_lane_is_delivered_up_to_its_first_rejected_request(
    lanes, batch_size, split_index
):
    requests = [
        Request(f"{lane}/{position}", "bad" if is_bad else "fine", str(lane))
        for lane, bad_flags in enumerate(lanes)
        for position, is_bad in enumerate(bad_flags)
    ]
    stop_indices = [[*bad_flags, True].index(True) for bad_flags in lanes]
    sender = Sender(receiver := Receiver(), batch_size, True, NO_BACKOFF)
    outcomes = [
        *sender.send(requests[:split_index]),
        *sender.send(requests[split_index:]),
    ]
    assert receiver.taken == [
        f"{lane}/{position}"
        for lane, stop in enumerate(stop_indices)
        for position in range(stop)
    ]
    assert [
        outcome.request_key for outcome in outcomes if not outcome.error
    ] == receiver.taken
    rejected_keys = [
        f"{lane}/{stop}"
        for lane, stop in enumerate(stop_indices)
        if stop < len(lanes[lane])
    ]
    assert [
        outcome.request_key for outcome in outcomes if outcome.refused
    ] == rejected_keys


def test_bad_request_is_isolated_in_logarithmic_calls_and_retried_individually():
    def count_calls(has_failed):
        requests = [Request(str(n), "fine", str(n)) for n in range(1_024)]
        requests[700] = Request("700", "bad", "700", has_failed)
        assert (
            len(
                list(
                    Sender(receiver := Receiver(), 2_000, True, NO_BACKOFF).send(
                        requests
                    )
                )
            )
            == 1_024
        )
        return receiver.calls

    assert (count_calls(False), count_calls(True)) == (21, 3)


def test_transient_error_is_retried_and_outage_aborts_run():
    side_effects = iter([TimeoutError(), TimeoutError(), None])

    def flaky_transport(batch):
        if error := next(side_effects):
            raise error

    assert [
        outcome.error
        for outcome in Sender(flaky_transport, 5, True, NO_BACKOFF).send(
            [Request("a", "")]
        )
    ] == [None]
    requests = [Request(str(n), "bad", str(n)) for n in range(5_000)]
    failing_receiver = Receiver(ConnectionError)
    assert (
        len(list(Sender(failing_receiver, 2_000, True, NO_BACKOFF).send(requests)))
        == NO_BACKOFF.outage_after
        and failing_receiver.calls < 50
    )
    previously_failed = [request._replace(has_failed=True) for request in requests[:20]]
    assert (
        list(
            Sender(failing_receiver, 2_000, True, NO_BACKOFF).send(
                [*previously_failed, Request("new", "fine", "z")]
            )
        )[-1].error
        is None
    )


def test_http_transport_routes_by_lane_and_treats_only_client_errors_as_rejections():
    posted_urls = []

    def opener(request, timeout):
        posted_urls.append(request.full_url)
        if (status := int(request.data)) != 200:
            raise urllib.error.HTTPError(
                request.full_url, status, "", {}, io.BytesIO(b"why")
            )
        return io.BytesIO()

    transport = HttpTransport("https://search.example/{lane}/_update", opener=opener)
    requests = [
        Request("1", "200", "a/ b"),
        Request("2", "422", "c"),
        Request("3", "503", "d"),
    ]
    outcomes = list(Sender(transport, 100, True, NO_BACKOFF).send(requests))
    assert posted_urls == [
        f"https://search.example/{lane}/_update"
        for lane in ("a%2F%20b", "c", "d", "d", "d")
    ]
    assert [outcome.refused for outcome in outcomes] == [
        False,
        True,
        False,
    ] and outcomes[1].error == "Refusal: 422 why"


def test_failed_request_is_reported_and_dead_lettered_while_others_are_delivered(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        user_profiles=[{"profile_id": n, "login_id": f"u{n:04d}"} for n in range(500)],
    )

    def validate_batch(batch):
        if "u0007" in batch.lanes.values():
            raise ValueError("unreadable")

    transport = FolderTransport(spark, f"{tmp_path}/inbox", validate_batch)
    with pytest.raises(DeliveryError, match="1 of 500 .* user_profiles/7/u0007"):
        profiles.profile_update_delivery(
            spark, data_dir, store_dir=f"{tmp_path}/s", transport=transport
        )
    dead_letters_df = (
        Outbox(spark, f"{tmp_path}/s/outbox/profiles")
        .dead_letters()
        .select("request_key", "lane", "error")
    )
    assert tuples(dead_letters_df) == [
        ("user_profiles/7/u0007", "u0007", "ValueError: unreadable")
    ]
    assert transport.received(spark).count() == 499


def test_corrected_requests_are_delivered_in_order_across_runs_without_duplicates(
    spark, tmp_path
):
    years = [
        ("a/1", "2017"),
        ("a/1", ""),
        ("a/1", None),
        ("a/1", "soon"),
        ("a/1", "2018"),
        ("b", "2016"),
        (None, ""),
    ]
    rows = [
        {"extra_id": n, "login_id": login, "entrance_year": year}
        for n, (login, year) in enumerate(years, 8)
    ]
    data_dir = write_tables(
        tmp_path, extra_profiles=[row | {"activity_image": "é"} for row in rows]
    )
    store_dir = f"{tmp_path}/s"
    assert tuples(
        supplements.refused_update_recovery(
            spark, data_dir, store_dir=store_dir, output_dir=f"{tmp_path}/o"
        )
    ) == [
        (8, "a/1", "delivered", None, 1, 1, None),
        (9, "a/1", "delivered", 1, 2, 2, None),
        (10, "a/1", "delivered", None, 2, 3, None),
        (11, "a/1", "refused", 2, None, None, None),
        (12, "a/1", "held", None, None, None, 11),
        (13, "b", "delivered", None, 1, 1, None),
    ]
    rejected_df = spark.read.parquet(f"{tmp_path}/o/refused_requests").select(
        "request_key", "login_id", "answer"
    )
    assert tuples(rejected_df) == [
        ("extra_profiles/11/a/1", "a/1", "Refusal: an entranceYear holds no digit")
    ]

    outbox = Outbox(spark, f"{store_dir}/outbox/supplements")
    outbox.mend(
        literal_table(
            spark,
            [("extra_profiles/8/a/1", "too late")],
            "request_key string, body string",
        )
    )
    assert supplements.drop_refused_years(spark, store_dir, pattern="soon").count() == 1
    last_run_df = supplements.send_supplements(
        spark, data_dir, store_dir=store_dir
    ).filter("delivered_run = 3")
    assert tuples(last_run_df.select("extra_id", "arrival_no")) == [(11, 4), (12, 5)]
    files = (tmp_path / "s" / "received" / "supplements").glob("*.jsonl")
    sent = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert sorted((row["request_key"], row["body"]) for row in sent) == [
        row[:2] for row in tuples(outbox.requests())
    ]
    assert (
        sum(json.loads(row["body"])["doc"] == {"activityImage": "é"} for row in sent)
        == 3
    )
