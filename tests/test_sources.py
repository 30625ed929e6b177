import gzip
import io
import math
from datetime import date
from decimal import Decimal
from functools import partial
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyloom import workspace
from tallyloom.operators.patches import merge_patches
from tallyloom.plans import members
from tallyloom.sources.archive import EventTable
from tallyloom.sources.delivery import (
    DeliveryError,
    FolderTransport,
    HttpTransport,
    Outbox,
)
from tallyloom.sources.reports import Report
from tallyloom.sources.stores import AppendTable, UpsertTable
from tallyloom.sources.tables import read_table
from tallyloom.workspace import literal_table
from tests.support import assert_same_rows, tuples, write_tables

# Synthetic strings that CSV readers often parse incorrectly.
EDGE_CASE_TEXTS = [
    'a,"b"',
    "a\\b\\",
    '\\"',
    "lf\nlf",
    "crlf\r\ncrlf",
    "\r",
    " outer ",
    "#hash",
    "email",
    "云🙂",
    '""',
    " ",
]
EDGE_CASE_NUMBERS = [math.nan, -math.inf, math.inf, 1e-300, 0.1, None]


def test_csv_export_round_trips_and_overwrites_previous_export(
    spark, small_dir, tmp_path
):
    rows = [
        {
            "shopper_id": n,
            "email": text,
            "address": text and text * 3,
            "job_title": text,
            "yearly_spend": spend,
        }
        for n, (text, spend) in enumerate(
            zip([*EDGE_CASE_TEXTS, "", None], EDGE_CASE_NUMBERS * 3)
        )
    ]
    data_dir = write_tables(
        tmp_path,
        shoppers=[{**row, "tier": (1, 2, None)[row["shopper_id"] % 3]} for row in rows],
    )
    members.csv_export_import(spark, small_dir, store_dir=f"{tmp_path}/out")
    exported_df = members.csv_export_import(
        spark, data_dir, store_dir=f"{tmp_path}/out"
    )
    assert_same_rows(
        exported_df,
        [[None if value == "" else value for value in row.values()] for row in rows],
        0,
    )
    for path, recursive in (
        (f"{tmp_path}/out/members", False),
        (f"{tmp_path}/out", True),
    ):
        raw_df = spark.read.csv(
            path, header=True, multiLine=True, escape='"', recursiveFileLookup=recursive
        )
        assert sorted(int(row.shopper_id) for row in raw_df.collect()) == list(
            range(len(rows))
        )


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_report_round_trips_and_rejects_overwrite(spark, tmp_path, file_format):
    df = literal_table(
        spark,
        [("007", Decimal("1.50"), date(2019, 2, 1))],
        "code string, x decimal(18,2), day date",
    )
    report = Report(spark, str(tmp_path), file_format)
    assert tuples(report.publish("sheet", df)) == tuples(df)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        report.publish("sheet", df)


def test_failed_backfill_keeps_batches_loaded_before_corrupt_file(spark, tmp_path):
    files = [
        tmp_path / "archive" / f"archive_day=2019-02-0{day}" / "topic=t" / "a[1].gz"
        for day in (1, 2, 3)
    ]
    for file in files:
        file.parent.mkdir(parents=True)
        file.write_bytes(gzip.compress(b"{}"))
    files[2].write_bytes(b"made-up damage")
    table = EventTable(spark, f"{tmp_path}/events")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        table.load(f"{tmp_path}/archive", files_at_once=2)
    assert table.read().count() == 2
    files[2].write_bytes(gzip.compress(b"{}"))
    table.load(f"{tmp_path}/archive", files_at_once=2)
    assert tuples(table.read().select("archive_day")) == [
        (date(2019, 2, day),) for day in (1, 2, 3)
    ]


def test_append_does_not_commit_orphaned_task_output(spark, tmp_path):
    orphaned_dir = tmp_path / "_temporary" / "0" / "task_201902010000001_0001_m_000000"
    orphaned_dir.mkdir(parents=True)
    pq.write_table(pa.table({"id": [0]}), orphaned_dir / "part-0.parquet")
    table = AppendTable(spark, str(tmp_path), ["id"])
    table.append_missing(spark.range(2))
    assert tuples(table.read("id bigint")) == [(0,), (1,)]


def test_upsert_table_ignores_uncommitted_writes_and_compacts(spark, tmp_path):
    merge = partial(merge_patches, keys=["key"], order="commit_no")
    table = UpsertTable(
        spark, str(tmp_path), "key int, a int, b int", merge, max_changes=2
    )
    table.upsert(literal_table(spark, [(0, 0, 7)], table.schema))
    initial_snapshot = table.read()
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            spark.range(9).selectExpr(
                "cast(id AS int) key", "if(id < 8, 1, raise_error('stopped')) a"
            )
        )
    for n in range(1, 4):
        table.upsert(literal_table(spark, [(0, n), (n, n)], "key int, a int"))
    assert tuples(table.read()) == [(0, 3, 7), (1, 1, None), (2, 2, None), (3, 3, None)]
    assert tuples(initial_snapshot) == [(0, 0, 7)]
    assert len(table.superseded_folders()) == 3


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    def open_table():
        merge = partial(merge_patches, keys=["id"], order="commit_no")
        return UpsertTable(
            spark, str(tmp_path), "id bigint, value bigint", merge, max_changes=2
        )

    writer = open_table()
    writer.upsert(spark.range(50_000).selectExpr("id", "xxhash64(id) AS value"))
    for value in range(4):
        writer.upsert(literal_table(spark, [(7, value)], writer.schema))
    assert not any("/0000000000-" in path for path in open_table().superseded_folders())
    assert (
        tuples(open_table().read().filter("id = 7")) == [(7, 3)]
        and open_table().read().count() == 50_000
    )


def test_outbox_retries_only_failed_requests(spark, tmp_path):
    transport = FolderTransport(spark, f"{tmp_path}/in box")

    def flaky_transport(batch):
        transport(batch)
        if "3" in batch:
            raise ConnectionError("the answer was lost")

    outbox = Outbox(spark, f"{tmp_path}/outbox")
    requests = [(str(n), f"body\n{n}") for n in range(10)]
    outbox.enqueue(
        literal_table(spark, requests, "request_key string, body string").coalesce(1)
    )
    with pytest.raises(DeliveryError, match="1 of 10 .* 3 ConnectionError"):
        outbox.deliver(flaky_transport, batch_size=4)
    assert [
        outbox.deliver(transport, batch_size=3),
        outbox.deliver(flaky_transport),
    ] == [1, 0]
    assert tuples(transport.received(spark)) == requests
    assert outbox.outcomes().count() == 11


def test_http_requests_include_idempotency_key():
    sent_requests = []

    def fake_opener(request, timeout):
        sent_requests.append(request)
        return io.BytesIO()

    transport = HttpTransport("https://shop.example/ship", opener=fake_opener)
    transport({"a": "é", "b": "{}"})
    transport({"a": "é"})
    keys = [request.get_header("Idempotency-key") for request in sent_requests]
    assert keys[0] == keys[2] != keys[1]
    assert (sent_requests[0].method, sent_requests[0].data) == ("POST", "é".encode())


def test_large_summary_is_checkpointed_instead_of_collected(spark):
    small_df, large_df = (
        workspace.materialize_summary(spark.range(num_rows), max_rows=5)
        for num_rows in (5, 6)
    )
    assert small_df.isLocal() and not large_df.isLocal() and large_df.count() == 6
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in large_df.inputFiles()
    )


def test_checkpoint_dir_is_optional_only_in_local_mode(monkeypatch):
    def make_session(master):
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(
            conf={"spark.sql.warehouse.dir": "file:/warehouse"}, sparkContext=context
        )

    monkeypatch.setattr(workspace, "single_machine_folder", None)
    assert (
        workspace.shared_folder(make_session("local[2]")) == "file:/warehouse/tallyloom"
    )
    monkeypatch.setattr(workspace, "single_machine_folder", "/scratch")
    assert workspace.shared_folder(make_session("local[2]")) == "/scratch"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(make_session("yarn"))


def test_context_exit_deletes_only_scratch_tables(spark):
    with workspace.Scratch() as scratch:
        first_df = scratch.table(spark.range(3))
        second_df = scratch.table(spark.range(4))
        result_df = workspace.materialize(second_df)
        files = [df.inputFiles()[0] for df in (first_df, second_df, result_df)]
        scratch.release(first_df)
        assert [workspace.path_exists(spark, file) for file in files] == [
            False,
            True,
            True,
        ]
    assert [workspace.path_exists(spark, file) for file in files] == [
        False,
        False,
        True,
    ]
    assert result_df.count() == 4
