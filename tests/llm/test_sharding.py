import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from tallyloom.llm import reports, sharding
from tallyloom.llm.sharding import plan_shards, shard_documents, write_shards
from tallyloom.workspace import literal_table
from tests.llm.support import (
    make_corpus,
    is_jvm_only,
    with_clashing_columns,
    write_corpus,
)
from tests.support import table_rows, tuples


def brute_force_minimax_shard_size(sizes: list[int], num_shards: int) -> int:
    """Return the smallest achievable maximum shard size by trying all split points."""
    prefix_sums = [0, *accumulate(sizes)]

    @cache
    def find_min_capacity(start: int, remaining_shards: int) -> int:
        if remaining_shards == 1 or start == len(sizes):
            return prefix_sums[-1] - prefix_sums[start]
        return min(
            max(
                prefix_sums[stop] - prefix_sums[start],
                find_min_capacity(stop, remaining_shards - 1),
            )
            for stop in range(start + 1, len(prefix_sums))
        )

    return find_min_capacity(0, num_shards)


def heavy_tailed_sizes(seed: int, count: int) -> list[int]:
    rng = random.Random(seed)
    return [int(10 * rng.paretovariate(1.2)) for _ in range(count)]


@pytest.mark.parametrize(
    "sizes, shards",
    [
        (heavy_tailed_sizes(1, 300), 7),
        (heavy_tailed_sizes(2, 200), 70),
        ([5] * 60 + [400], 7),
        ([3, 9, 4], 5),
        ([8] * 10, 1),
    ],
    ids=[
        "uneven",
        "many shards",
        "a giant at the end",
        "fewer groups than shards",
        "one shard",
    ],
)
def test_plan_minimizes_max_shard_size(spark, many_tasks, monkeypatch, sizes, shards):
    monkeypatch.setattr(sharding, "_PAGES_HELD", 16)
    rows = [
        (f"group {position}", position, size) for position, size in enumerate(sizes)
    ]
    plan = plan_shards(
        literal_table(spark, rows, "group string, place int, size bigint"),
        shards,
        page_groups=16,
    )
    shard_by_group = {group: shard for group, _, shard in tuples(plan.groups)}
    assignments = [shard_by_group[group] for group, _, _ in rows]
    shard_sizes = Counter()
    for shard, size in zip(assignments, sizes):
        shard_sizes[shard] += size
    assert (
        plan.capacity
        == max(shard_sizes.values())
        == brute_force_minimax_shard_size(sizes, shards)
    )
    assert assignments == sorted(assignments) and set(assignments) == set(
        range(min(shards, len(sizes)))
    )
    if sizes[-1] == 400:
        assert sorted(shard_sizes.values()) == [50] * 6 + [400]


def test_assigns_shards_and_slots_to_edge_case_rows(spark, many_tasks):
    rows = [
        (4, "é"),
        (1, None),
        (9, ""),
        (None, "é"),
        (None, "last"),
        (2, "x" * 1_000_000),
        (7, "twice"),
        (7, "twice"),
    ]
    sharded_df = shard_documents(with_clashing_columns(make_corpus(spark, rows)), 3)
    assert tuples(sharded_df.select("shard", "slot", "doc_id", "size")) == [
        *[(0, 0, 1, 8), (0, 1, 9, 8), (1, 0, 2, 1_000_008)],
        *[
            (2, 0, 4, 10),
            (2, 1, None, 10),
            (2, 2, 7, 13),
            (2, 3, 7, 13),
            (2, 4, None, 12),
        ],
    ]


def test_written_shards_preserve_all_columns_and_slot_order(
    spark, tmp_path, many_tasks
):
    rows = [(n, "a hot text" if n % 3 == 0 else f"text {n}") for n in range(300)]
    docs = with_clashing_columns(make_corpus(spark, rows)).withColumnRenamed(
        "host", "shard"
    )
    write_shards(docs, str(tmp_path / "out"), 5)
    files = sorted((tmp_path / "out").glob("shard_=*/part-*"))
    written = [
        (int(file.parent.name[-1]), row["doc_id"])
        for file in files
        for row in pq.read_table(file).to_pylist()
    ]
    assert written == [
        (shard, doc_id)
        for shard, _, doc_id in tuples(
            shard_documents(docs, 5).select("shard", "slot", "doc_id")
        )
    ]
    assert pq.read_schema(files[0]).names == docs.columns


def test_report_colocates_duplicates_and_balances_shard_bytes(spark, medium_dir):
    report = reports.shard_report(spark, medium_dir)
    texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in table_rows(medium_dir, "documents")
    }
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    shard_sizes = Counter()
    for row in report.collect():
        text = texts.pop(row.doc_id)
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (
            len(text) + 8,
            zlib.crc32(text),
            "bytes",
            None,
        )
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[text].add(row.shard)
        shard_sizes[row.shard] += row.size
    assert not texts and set(slots_by_shard) == set(range(24)) and is_jvm_only(report)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert max(shard_sizes.values()) < 1.15 * shard_sizes.total() / 24


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert reports.shard_report(spark, write_corpus(tmp_path)).count() == 0
