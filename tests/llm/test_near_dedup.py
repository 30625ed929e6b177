import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import near_dedup, reports
from tallyloom.llm.components import connected_components
from tallyloom.llm.minhash import (
    MinHash,
    count_differing_shingles,
    build_parity_bitmaps,
    iter_shingle_sets,
)
from tallyloom.workspace import Scratch, literal_table
from tests.llm.support import (
    make_corpus,
    random_words,
    random_text,
    reference_connected_components,
    whitespace_tokenize,
    run_reference_sql,
    with_clashing_columns,
)
from tests.support import assert_same_rows, tuples


def shingles(text, width):
    words = whitespace_tokenize(text)
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def brute_force_near_dedup(rows, width, threshold_pct):
    sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    pairs = combinations([doc_id for doc_id in sets if sets[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]
    return [
        (doc_id, len(sets[doc_id]), root_id, doc_id == root_id)
        for doc_id, root_id in reference_connected_components(sets, edges).items()
    ]


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAbé \n\xa0", max_size=30), max_size=6),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed_sets = [
        set(hashes.tolist())
        for hashes in iter_shingle_sets(pa.array(texts, pa.string()), width)
    ]
    reference_sets = [shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in reference_sets for b in reference_sets
    ]


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 200), max_size=40), min_size=1, max_size=6),
    st.integers(0, 5),
)
def test_diffing_against_any_pivot_preserves_symmetric_difference_sizes(
    sets, pivot_index
):
    differences = [
        np.array(sorted(members ^ sets[pivot_index % len(sets)]), np.uint64)
        for members in sets
    ]
    bitmaps = build_parity_bitmaps(differences, 10)
    for members, difference, bitmap in zip(sets, differences, bitmaps):
        expected = [len(members ^ other) for other in sets]
        assert count_differing_shingles(difference, differences).tolist() == expected
        assert (np.bitwise_count(bitmaps ^ bitmap).sum(axis=1) <= expected).all()


def test_pairs_at_threshold_share_a_band_and_pass_signature_filter():
    minhash = MinHash(threshold=0.8)
    rng = np.random.default_rng(0)
    similarities = []
    for _ in range(2_000):
        hashes = rng.integers(1 << 63, size=50, dtype=np.uint64)
        signature = minhash.signature(hashes[:45])
        candidates = minhash.signature(hashes[5:])[None]
        assert (
            minhash.promising(signature, candidates, 0)[0]
            and not minhash.promising(signature, candidates, minhash.bands)[0]
        )
        similarities.append((signature == candidates).mean())
    assert np.mean(similarities) == pytest.approx(0.8, abs=0.005)
    assert np.std(similarities) == pytest.approx(0.025, abs=0.003)


def test_connected_components_handles_long_chains_and_hubs(spark):
    nodes = random.Random(2).sample(range(1_000), 200)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((nodes[70], neighbor) for neighbor in nodes[70:]),
        (nodes[1], nodes[0]),
    ]
    with Scratch() as scratch:
        actual = tuples(
            connected_components(
                literal_table(spark, edges, "a bigint, b bigint"), scratch
            )
        )
    assert actual == sorted(
        pair
        for pair in reference_connected_components(nodes, edges).items()
        if pair[0] != pair[1]
    )


@pytest.mark.parametrize("chunk_shingles", [4_000, 400_000])
def test_clusters_of_edited_copies_match_brute_force_across_chunk_sizes(
    spark, chunk_shingles
):
    rng = random.Random(3)
    base_words = random_words(0, 100)

    def make_edited_copy(num_edits):
        words = list(base_words)
        for position in rng.sample(range(0, 100, 8), num_edits):
            words[position] = "edit"
        return " ".join(words)

    chain = [
        " ".join(random_words(1, 200)[offset : offset + 100])
        for offset in range(0, 60, 6)
    ]
    texts = (
        [make_edited_copy(rng.randint(3, 8)) for _ in range(90)]
        + chain
        + [random_text(n, 30) for n in range(2, 60)]
    )
    rows = list(zip(rng.sample(range(1_000), len(texts) + 20), texts + texts[:20]))
    expected = brute_force_near_dedup(rows, 3, 85)
    assert 62 < len({row[2] for row in expected}) < 140
    result_df = near_dedup.find_near_duplicates(
        make_corpus(spark, rows), MinHash(3, 0.85), chunk_shingles=chunk_shingles
    )
    assert_same_rows(result_df.drop("text_key"), expected)


def make_star_cluster_texts(seed):
    """Return a synthetic base text and copies with two edits each, which are near-duplicates of the base only."""
    words = random_words(seed, 100)
    edits = enumerate([(), *combinations(range(8, 96, 8), 2)])
    return [
        " ".join(f"edit{n}" if i in positions else word for i, word in enumerate(words))
        for n, positions in edits
    ]


def test_finds_single_edges_to_small_component_from_every_probe_chunk(spark):
    clusters = [
        list(enumerate(make_star_cluster_texts(seed), 100 * seed)) for seed in range(20)
    ]
    expected = [
        row for cluster in clusters for row in brute_force_near_dedup(cluster, 3, 85)
    ]
    docs = make_corpus(spark, [row for cluster in clusters for row in cluster])
    result_df = near_dedup.find_near_duplicates(
        docs, MinHash(3, 0.85), chunk_shingles=4_000
    )
    assert result_df.filter("kept").count() == len(clusters)
    assert_same_rows(result_df.drop("text_key"), expected)


def test_large_bucket_tiles_contain_small_shingle_diffs_instead_of_text(
    spark, monkeypatch
):
    rows, captured_tiles, original_tiles_fn = (
        list(enumerate(make_star_cluster_texts(0)))[1:],
        [],
        near_dedup._tiles,
    )

    def capture_tiles(members):
        captured_tiles.append(original_tiles_fn(members).toArrow())
        return original_tiles_fn(members)

    monkeypatch.setattr(near_dedup, "_tiles", capture_tiles)
    # Repeat each synthetic edit in a longer copy so that no text is pruned for having unique shingles.
    rows += [(100 + doc_id, f"{text} end") for doc_id, text in rows]
    result_df = near_dedup.find_near_duplicates(
        make_corpus(spark, rows), MinHash(3, 0.85), chunk_shingles=4_000
    )
    assert_same_rows(result_df.drop("text_key"), brute_force_near_dedup(rows, 3, 85))
    last_tiles = captured_tiles[-1]
    assert len(last_tiles) > 3 * len(rows) and "text" not in last_tiles.column_names
    assert max(map(len, last_tiles["difference"].to_pylist())) <= 8 * 25


def test_handles_edge_case_rows_and_keeps_one_row_per_cluster(spark):
    words = random_words(5, 24)
    long_text = random_text(6, 300_000)
    at_threshold = " ".join(words[:20])
    below_threshold = " ".join(words[5:])
    rows = [
        (0, None),
        (1, ""),
        (2, " \n"),
        (3, "Two words"),
        (4, "two\tWORDS"),
        (None, "two words"),
        (None, "alone"),
    ]
    rows += [
        (5, " ".join(words)),
        (6, at_threshold),
        (7, below_threshold),
        (7, below_threshold),
        (8, long_text),
        (9, long_text + " end"),
    ]
    docs = with_clashing_columns(make_corpus(spark, rows))
    assert tuples(near_dedup.find_near_duplicates(docs).drop("text_key")) == [
        *[
            (None, 1, None, True),
            (None, 1, 3, False),
            (0, 0, 0, True),
            (1, 0, 1, True),
            (2, 0, 2, True),
        ],
        *[
            (3, 1, 3, True),
            (4, 1, 3, False),
            (5, 20, 5, True),
            (6, 16, 5, False),
            (7, 15, 7, True),
            (7, 15, 7, True),
        ],
        *[(8, 299_996, 8, True), (9, 299_997, 8, False)],
    ]
    deduplicated_df = near_dedup.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and [
        row[0] for row in tuples(deduplicated_df)
    ] == [None, 0, 1, 2, 3, 5, 7, 8]


def test_empty_corpus_returns_no_rows(spark):
    assert near_dedup.drop_near_duplicates(make_corpus(spark, [])).count() == 0


def test_report_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        reports.near_duplicate_report(spark, medium_dir),
        run_reference_sql(medium_dir, "near_duplicate_report"),
    )
