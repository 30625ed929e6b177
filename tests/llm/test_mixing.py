import math
from collections import Counter

import pytest

from tallyloom.llm import mixing, reports
from tallyloom.workspace import literal_table
from tests.llm.support import (
    is_jvm_only,
    whitespace_tokenize,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_same_rows, table_rows, tuples

SOURCE_DOC_SCHEMA = "doc_id bigint, text string, source string"


def test_redistributes_excess_budget_until_no_source_exceeds_max_rate(spark):
    sizes = {"B": 10, "a": 1_000, "é": 150, None: 840, "🙂": 0}
    docs = literal_table(
        spark,
        [(0, "w\t" * size or None, source) for source, size in sizes.items()],
        SOURCE_DOC_SCHEMA,
    )
    rates = mixing.compute_source_rates(docs, (3, 1, 2), total_share=1.5, max_rate=2)
    expected = [
        ("B", 10, 3, 20, 2),
        ("a", 1_000, 1, 1_340, 1.34),
        ("é", 150, 2, 300, 2),
        ("🙂", 0, 3, 0, 0),
    ]
    assert_same_rows(rates, [*expected, (None, 840, 1, 1_340, 1_340 / 840)])


def test_named_weights_exclude_unlisted_sources_and_max_rate_overrides_budget(spark):
    docs = literal_table(
        spark,
        [(0, "a b", "kept"), (1, "c d e", None), (2, "f " * 95, "left out")],
        SOURCE_DOC_SCHEMA,
    )
    rates = mixing.compute_source_rates(docs, {"kept": 1, None: 5}, max_rate=3)
    assert Counter(row.doc_id for row in mixing.mix_sources(docs, rates).collect()) == {
        0: 3,
        1: 3,
    }


def test_fractional_rate_samples_extra_copy_deterministically(spark):
    docs = literal_table(
        spark,
        [(n, "word", "hot" if n % 3 else "cool") for n in range(9_000)],
        SOURCE_DOC_SCHEMA,
    )
    rates = mixing.compute_source_rates(docs, {"cool": 5, "hot": 1}, total_share=0.9)
    mixed_rows = tuples(mixing.mix_sources(docs, rates))
    for source, rate, num_docs in [("cool", 2.25, 3_000), ("hot", 0.225, 6_000)]:
        counts_by_copy = Counter(row[3] for row in mixed_rows if row[2] == source)
        assert counts_by_copy.pop(int(rate)) / num_docs == pytest.approx(
            rate % 1, abs=0.025
        )
        assert counts_by_copy == dict.fromkeys(range(int(rate)), num_docs)
    assert (
        mixed_rows
        == tuples(mixing.mix_sources(docs.repartition(5), rates))
        != tuples(mixing.mix_sources(docs, rates, seed=1))
    )
    plan_df = mixing.plan_copies(docs, rates)
    assert dict(
        tuples(plan_df.filter("copies > 0").select("doc_id", "copies"))
    ) == Counter(row[0] for row in mixed_rows)
    assert is_jvm_only(plan_df) and is_jvm_only(mixing.mix_sources(docs, rates))


def test_upsamples_null_empty_long_and_duplicate_rows(spark):
    rows = [
        (None, None, None),
        (1, "", None),
        (2, "long " * 500_000, None),
        (3, "twice", "s"),
        (3, "twice", "s"),
    ]
    docs = with_clashing_columns(literal_table(spark, rows, SOURCE_DOC_SCHEMA))
    mixed_df = mixing.mix_sources(
        docs, mixing.compute_source_rates(docs, [1], total_share=2, max_rate=2)
    )
    assert mixed_df.columns == [*docs.columns, "copy_no"]
    assert_same_rows(
        mixed_df, [(*row, copy_no) for row in tuples(docs) for copy_no in (0, 1)]
    )


def test_empty_corpus_returns_no_rows_and_negative_weights_raise(spark, tmp_path):
    assert reports.mixture_report(spark, write_corpus(tmp_path)).count() == 0
    with pytest.raises(ValueError, match="negative"):
        mixing.compute_source_rates(
            literal_table(spark, [], SOURCE_DOC_SCHEMA), [1, -1]
        )


def test_report_sampled_sizes_approximate_source_targets(spark, medium_dir):
    docs = {row["doc_id"]: row for row in table_rows(medium_dir, "documents")}
    report = reports.mixture_report(spark, medium_dir).toPandas()
    assert report["size"].tolist() == [
        len(whitespace_tokenize(docs[doc_id]["text"])) for doc_id in report.doc_id
    ]
    by_source = report.groupby([docs[doc_id]["source"] for doc_id in report.doc_id])
    assert (
        by_source.target.first().sum() == pytest.approx(1.5 * report["size"].sum())
        and report.copies.max() == 2
    )
    for _, rows in by_source:
        assert abs(rows.taken.sum() - rows.target.iloc[0]) <= 2 * math.hypot(
            *rows["size"]
        )


def test_targets_match_iterative_water_filling(spark, medium_dir):
    sizes, targets = Counter(), {}
    for row in table_rows(medium_dir, "documents"):
        sizes[row["source"]] += len(whitespace_tokenize(row["text"]))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))}
    while remaining := {
        source: weight for source, weight in weights.items() if source not in targets
    }:
        tokens_per_weight = (1.5 * sizes.total() - sum(targets.values())) / sum(
            remaining.values()
        )
        capped = {
            source: 2.0 * sizes[source]
            for source in remaining
            if tokens_per_weight * remaining[source] > 2 * sizes[source]
        }
        targets |= capped or {
            source: tokens_per_weight * weight for source, weight in remaining.items()
        }
    expected = [
        (row["doc_id"], targets[row["source"]])
        for row in table_rows(medium_dir, "documents")
    ]
    assert_same_rows(
        reports.mixture_report(spark, medium_dir).select("doc_id", "target"), expected
    )


def test_overwrites_existing_copy_no_column(spark):
    docs = literal_table(
        spark, [(0, "a b", "s", "mine")], f"{SOURCE_DOC_SCHEMA}, copy_no string"
    )
    mixed_df = mixing.mix_sources(
        docs, mixing.compute_source_rates(docs, [1], total_share=2)
    )
    assert tuples(mixed_df) == [(0, "a b", "s", 0), (0, "a b", "s", 1)]
