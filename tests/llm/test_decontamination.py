import random

import pytest

from tallyloom.llm import positional_index, reports
from tallyloom.llm.decontamination import compute_benchmark_overlap, decontaminate
from tallyloom.llm.positional_index import PositionalIndex, postings
from tallyloom.workspace import literal_table, materialize
from tests.llm.support import (
    make_corpus,
    random_words,
    reference_tokenize,
    random_text,
    run_reference_sql,
    with_clashing_columns,
)
from tests.support import assert_same_rows, shuffled_rows, tuples

ITEM_SCHEMA = "item_id bigint, text string"
QUERY_SCHEMA = "query_id int, text string"


def brute_force_spans(words, query, window, slop):
    """Find a query's matching spans by trying every start position, then merge overlapping spans."""
    width = min(len(query), window or len(query))
    spans = []
    for phrase in (
        query[i : i + width] for i in range(len(query) - width + 1) if width
    ):
        for start in (i for i, word in enumerate(words) if word == phrase[0]):
            lookahead = iter(enumerate(words[start : start + width + slop], start + 1))
            ends = [
                next((end for end, word in lookahead if word == term), None)
                for term in phrase
            ]
            spans += [[start, ends[-1]]] if ends[-1] else []
    merged = []
    for span in sorted(spans):
        if merged and span[0] < merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], span[1])
        else:
            merged.append(span)
    return merged


@pytest.mark.parametrize(
    ("window", "slop", "block_bytes"),
    [(None, 0, 1 << 20), (None, 2, 1 << 20), (4, 0, 90), (3, 1, 150)],
)
def test_phrase_and_proximity_search_match_brute_force(
    spark, many_tasks, window, slop, block_bytes
):
    rng = random.Random(4)

    def make_text(length):
        return ", ".join(
            rng.choices(
                ["a", "A", "b", "c", "É", "é", "rare"],
                [5, 5, 6, 3, 1, 1, 0.3],
                k=length,
            )
        )

    rows = [(n, make_text(rng.randint(0, 40))) for n in range(60)]
    queries = [(n, make_text(n % 8)) for n in range(16)] + [
        (16, "a absent"),
        (17, None),
    ]
    index = PositionalIndex(
        materialize(postings(make_corpus(spark, rows), segment_bytes=400))
    )
    matches = index.search(
        literal_table(spark, queries, QUERY_SCHEMA),
        window=window,
        slop=slop,
        block_bytes=block_bytes,
    )
    expected = [
        (doc_id, query_id, *span)
        for doc_id, content in rows
        for query_id, query in queries
        for span in brute_force_spans(
            reference_tokenize(content), reference_tokenize(query), window, slop
        )
    ]
    assert len(expected) > 500
    assert_same_rows(matches.select("doc_id", "query_id", "start", "end"), expected)


def test_saved_index_is_searchable_and_matches_do_not_span_documents(spark, tmp_path):
    PositionalIndex.build(
        make_corpus(spark, [(1, "one two"), (2, "three four; Two three")]).coalesce(1),
        f"{tmp_path}/index",
    )
    index = PositionalIndex.open(spark, f"{tmp_path}/index")
    matches = index.search(literal_table(spark, [(0, "two three")], QUERY_SCHEMA))
    assert tuples(matches.select("doc_id", "start", "end")) == [(2, 2, 4)]


@pytest.fixture
def search_shuffles(configure, monkeypatch):
    """Record the number of rows shuffled for each query block."""
    configure({"spark.sql.adaptive.enabled": False})
    counts = []

    def materialize_spy(df):
        counts.append(shuffled_rows(df))
        return materialize(df)

    monkeypatch.setattr(positional_index, "materialize", materialize_spy)
    return counts


def test_search_does_not_shuffle_materialized_postings(
    spark, many_tasks, search_shuffles
):
    rows = [(n, random_text(n, 300)) for n in range(100)]
    index = PositionalIndex(
        materialize(postings(make_corpus(spark, rows), segment_bytes=9_000))
    )
    matches = index.search(literal_table(spark, rows[::2], QUERY_SCHEMA), window=13)
    assert tuples(matches.select("doc_id", "query_id", "start", "end")) == [
        (n, n, 0, 300) for n in range(0, 100, 2)
    ]
    assert search_shuffles == [0]


@pytest.mark.parametrize("is_scattered", [False, True])
def test_search_finds_all_matches_when_segments_span_tasks(
    spark, configure, search_shuffles, tmp_path, is_scattered
):
    rows = [(n, random_text(n, 300)) for n in range(60)] + [(60, None)]
    postings_df = materialize(
        postings(make_corpus(spark, rows).coalesce(1), segment_bytes=5_000)
    )
    postings_df = (
        postings_df.repartition(3, "term").sortWithinPartitions("segment")
        if is_scattered
        else postings_df
    )
    postings_df.write.option("parquet.block.size", 30_000).parquet(f"{tmp_path}/index")
    configure({"spark.sql.files.maxPartitionBytes": 40_000})
    matches = PositionalIndex.open(spark, f"{tmp_path}/index").search(
        literal_table(spark, rows, QUERY_SCHEMA), window=13
    )
    assert tuples(matches.select("doc_id", "query_id", "start", "end")) == [
        (n, n, 0, 300) for n in range(60)
    ]
    shuffled_fraction = search_shuffles[0] / postings_df.count()
    assert shuffled_fraction == 1 if is_scattered else 0 < shuffled_fraction < 0.3


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item_words = random_words(1, 15, "stuvw")
    quote = " ".join(item_words[1:14])
    too_short = " ".join(item_words[:12])
    items = [
        (10, " ".join(item_words)),
        (10, " ".join(item_words)),
        (9, quote),
        (None, "Tiny item"),
        (3, None),
        (4, "?!"),
    ]
    rows = [
        (0, None),
        (1, ""),
        (2, too_short),
        (3, f"{random_text(2, 247)} {quote}"),
        (4, f"{random_text(2, 248)} {quote}"),
    ]
    rows += [
        (5, f"{random_text(3, 400_000)} {quote.upper()}"),
        (None, "tiny, item"),
        (None, "clean"),
        (6, quote),
        (6, quote),
    ]
    docs = with_clashing_columns(make_corpus(spark, rows))
    benchmark = with_clashing_columns(literal_table(spark, items, ITEM_SCHEMA))
    item_ids = ["10", "9"]
    assert tuples(compute_benchmark_overlap(docs, benchmark).drop("text_key")) == [
        *[
            (None, 1, 0, [], False),
            (None, 2, 2, [""], True),
            (0, 0, 0, [], False),
            (1, 0, 0, [], False),
        ],
        *[
            (2, 12, 0, [], False),
            (3, 260, 13, item_ids, True),
            (4, 261, 13, item_ids, False),
            (5, 400_013, 13, item_ids, False),
        ],
        *[(6, 13, 13, item_ids, True), (6, 13, 13, item_ids, True)],
    ]
    clean_docs = decontaminate(docs, benchmark)
    assert clean_docs.columns == docs.columns and [
        row[0] for row in tuples(clean_docs)
    ] == [None, 0, 1, 2, 4, 5]


def test_empty_corpus_or_benchmark_has_no_matches(spark):
    assert (
        decontaminate(
            make_corpus(spark, []), literal_table(spark, [(1, "a")], ITEM_SCHEMA)
        ).count()
        == 0
    )
    assert tuples(
        decontaminate(
            make_corpus(spark, [(1, "a")]), literal_table(spark, [], ITEM_SCHEMA)
        )
    ) == [(1, "a")]


def test_report_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        reports.contamination_report(spark, medium_dir),
        run_reference_sql(medium_dir, "contamination_report"),
    )
