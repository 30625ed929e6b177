"""Tests for the correctness and shuffle volume of exact nearest-neighbour search."""

import numpy as np

from tallyloom.learning import cell_index, neighbours
from tallyloom.workspace import literal_table
from tests.support import tuples


def examples(spark, points):
    rows = [
        (point_id, point_id % 3, point)
        for point_id, point in enumerate(points.tolist())
    ]
    return literal_table(spark, rows, "id bigint, label int, features array<double>")


def brute_force_neighbours(train, queries, k):
    return [
        np.argsort(np.linalg.norm(train - query, axis=1), kind="stable")[:k]
        for query in queries
    ]


def candidate_pairs(spark, train, queries, k, cells_per_region):
    input_dfs = examples(spark, train), examples(spark, queries)
    index = cell_index.CellIndex(input_dfs[0], len(train), 50, cells_per_region)
    return tuples(
        index.candidates(*index.blocks(*input_dfs), k, 1.0).select("id", "neighbour_id")
    )


def test_region_emits_only_k_nearest_regardless_of_cells_probed(spark):
    train, queries = np.split(
        np.random.default_rng(0).normal(size=(2_100, 10)), [2_000]
    )
    expected = [
        (query_id, neighbour_id)
        for query_id, neighbour_ids in enumerate(
            brute_force_neighbours(train, queries, 9)
        )
        for neighbour_id in neighbour_ids
    ]
    assert candidate_pairs(spark, train, queries, 9, 256) == sorted(expected)


def test_votes_are_exact_when_skewed_regions_and_cells_are_split_across_tasks(
    spark, many_tasks, monkeypatch
):
    for name, value in {
        "SHELF_POINTS": 150,
        "LOT_QUERIES": 60,
        "_BLOCK_POINTS": 40,
    }.items():
        monkeypatch.setattr(cell_index, name, value)
    train, queries = np.split(
        np.random.default_rng(1).integers(0, 4, (900, 5)) / 3, [800]
    )
    neighbours_df = neighbours.nearest_neighbours(
        examples(spark, train), examples(spark, queries), 7, 1.0, 100, 4
    )
    vote_counts = [
        np.bincount(neighbour_ids % 3)
        for neighbour_ids in brute_force_neighbours(train, queries, 7)
    ]
    expected = [
        (query_id, query_id % 3, counts.argmax(), counts.max())
        for query_id, counts in enumerate(vote_counts)
    ]
    assert tuples(neighbours.majority_vote(neighbours_df)) == expected


def test_cell_assignment_shuffles_once_regardless_of_region_count(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(cell_index, "materialize", lambda df: df.explain())
    train_df = examples(spark, np.random.default_rng(2).normal(size=(2_000, 10)))
    for cells_per_region in (256, 4):
        cell_index.CellIndex(train_df, 2_000, 100, cells_per_region).blocks(train_df)
        assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_query_is_materialized_once_regardless_of_regions_probed(spark, monkeypatch):
    materialized_dfs = []
    original_materialize = cell_index.materialize
    monkeypatch.setattr(
        cell_index,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    train, queries = np.split(
        np.random.default_rng(3).normal(size=(2_100, 10)), [2_000]
    )
    true_pairs = {
        (query_id, neighbour_id)
        for query_id, neighbour_ids in enumerate(
            brute_force_neighbours(train, queries, 9)
        )
        for neighbour_id in neighbour_ids
    }
    pairs = candidate_pairs(spark, train, queries, 9, 5)
    assert true_pairs < set(pairs) and len(set(pairs)) == len(pairs)
    pending_query_bytes = b"".join(
        materialized_dfs[-1].toArrow()["points"].drop_null().to_pylist()
    )
    ids = np.frombuffer(pending_query_bytes, cell_index._SearchSteps(train).point)["id"]
    assert 0 < len(ids) == len(set(ids))
