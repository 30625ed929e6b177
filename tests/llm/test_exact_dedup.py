import hashlib
import random
import re

import numpy as np
import pytest

from tallyloom.llm import exact_dedup, reports
from tests.llm.support import make_corpus, run_reference_sql, with_clashing_columns
from tests.support import assert_same_rows, tuples


@pytest.mark.parametrize(("fan_in", "run_rows"), [(2, 40), (3, 30), (8, 20_000)])
def test_skewed_duplicate_groups_are_independent_of_merge_tree_shape(
    spark, many_tasks, fan_in, run_rows
):
    rng = random.Random(1)
    texts = [
        "hot text" if n % 3 == 0 else "".join(rng.choices("aB \t\n\x0b\xa0", k=4))
        for n in range(600)
    ]
    rows = list(zip(rng.sample(range(-300, 300), 600), texts))
    normalized = {
        doc_id: re.sub(r"[\x20\x09-\x0D]+", " ", text) for doc_id, text in rows
    }
    expected = []
    for doc_id, text in normalized.items():
        group = [other_id for other_id in normalized if normalized[other_id] == text]
        expected.append(
            (
                doc_id,
                min(group),
                len(group),
                doc_id == min(group),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    actual = exact_dedup.find_exact_duplicates(
        make_corpus(spark, rows), fan_in=fan_in, run_rows=run_rows
    )
    assert_same_rows(actual.drop("text_key"), expected)


def test_entries_with_same_digest_merge_only_if_verification_bytes_match():
    digest = b"d" * 32
    runs = [
        [(digest + b"a" * 12, 5, 0, 1), (digest + b"b" * 12, 1, 0, 2)],
        [(digest + b"a" * 12, 3, 9, 4)],
    ]
    merged = exact_dedup.merge_runs(
        np.array(run, exact_dedup.ENTRY_DTYPE) for run in runs
    )
    assert merged.tolist() == [
        (digest + b"a" * 12, 3, 9, 5),
        (digest + b"b" * 12, 1, 0, 2),
    ]


def test_dedup_handles_edge_cases_and_keeps_one_row_per_text(spark):
    long_text = "long " * 600_000
    rows = [
        (1, None),
        (0, ""),
        (2, " "),
        (None, "a"),
        (9, "a"),
        (None, "b"),
        (None, "b"),
        (4, "c d"),
        (4, "c d"),
    ]
    rows += [
        (4, "other"),
        (5, long_text + "x"),
        (6, long_text + "y"),
        (7, "e f"),
        (7, "e  f"),
    ]
    docs = with_clashing_columns(make_corpus(spark, rows))
    report = tuples(
        exact_dedup.find_exact_duplicates(docs).select(
            "doc_id", "keep_id", "group_size", "kept"
        )
    )
    assert report == [
        *[
            (None, None, 2, True),
            (None, None, 2, True),
            (None, 9, 2, False),
            (0, 0, 2, True),
            (1, 0, 2, False),
        ],
        *[
            (2, 2, 1, True),
            (4, 4, 1, True),
            (4, 4, 2, True),
            (4, 4, 2, True),
            (5, 5, 1, True),
            (6, 6, 1, True),
        ],
        *[(7, 7, 2, False), (7, 7, 2, True), (9, 9, 2, True)],
    ]
    deduplicated = exact_dedup.drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns and set(tuples(deduplicated)) <= set(
        tuples(docs)
    )
    assert [row[0] for row in tuples(deduplicated)] == [None, 0, 2, 4, 4, 5, 6, 7, 9]


def test_removes_duplicates_when_broadcast_limit_is_exceeded(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr("tallyloom.workspace.MAX_BROADCAST_KEYS", 0)
    deduplicated = exact_dedup.drop_exact_duplicates(
        make_corpus(spark, [(n, str(n % 3)) for n in range(30)])
    )
    assert tuples(deduplicated) == [(0, "0"), (1, "1"), (2, "2")]


def test_empty_corpus_returns_no_rows(spark):
    assert exact_dedup.drop_exact_duplicates(make_corpus(spark, [])).count() == 0


def test_report_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        reports.exact_duplicate_report(spark, medium_dir),
        run_reference_sql(medium_dir, "exact_duplicate_report"),
    )
