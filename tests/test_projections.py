"""Test locality-sensitive hashing (LSH) nearest neighbour search against brute force."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyloom.learning.neighbours import nearest_neighbours
from tallyloom.learning.projections import Hashes, lsh_nearest_neighbours
from tallyloom.plans.embeddings import embedding_neighbours
from tallyloom.workspace import literal_table
from tests.support import assert_same_rows, table_rows, tuples


def examples(spark, points):
    rows = [(point_id, None, point) for point_id, point in enumerate(points.tolist())]
    return literal_table(spark, rows, "id bigint, label int, features array<double>")


def brute_force_neighbours(train, queries, k):
    ranked = (
        np.argsort(np.linalg.norm(train - query, axis=1), kind="stable")[:k]
        for query in queries
    )
    return [
        (query, rank, neighbour)
        for query, neighbours in enumerate(ranked)
        for rank, neighbour in enumerate(neighbours, 1)
    ]


def test_buckets_are_probed_in_distance_order():
    hashes = Hashes.draw(np.zeros(9), 1, 6, 0)
    point = np.random.default_rng(1).normal(size=9)
    margins = hashes.planes[0] @ point
    costs = [
        sum(m**2 for bit, m in enumerate(margins) if (bucket >> bit & 1) != (m > 0))
        for bucket in range(64)
    ]
    assert (
        hashes.buckets(point[None], 20)[0].tolist() == np.argsort(costs)[:20].tolist()
    )


def test_exact_mode_splits_single_bucket_and_matches_brute_force(spark, many_tasks):
    train, queries = np.split(
        np.random.default_rng(2).integers(0, 3, (700, 5)).astype(float), [600]
    )
    train[::3] = 1
    result = lsh_nearest_neighbours(
        examples(spark, train), examples(spark, queries), 7, recall=1, lot_rows=40
    )
    neighbours_df = result.neighbours.select("id", "neighbour_rank", "neighbour_id")
    assert tuples(neighbours_df) == brute_force_neighbours(train, queries, 7)


def test_out_of_sample_queries_meet_recall_while_scanning_few_rows(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(200, 32))[np.maximum(rng.integers(-100, 200, 13_500), 0)]
    train, queries = np.split(centres + 0.3 * rng.normal(size=centres.shape), [12_000])
    result = lsh_nearest_neighbours(
        examples(spark, train),
        examples(spark, queries),
        10,
        bucket_rows=32,
        lot_rows=500,
    )
    true_pairs = {
        (query, neighbour)
        for query, _, neighbour in brute_force_neighbours(train, queries, 10)
    }
    recall = len(
        true_pairs & set(tuples(result.neighbours.select("id", "neighbour_id")))
    ) / len(true_pairs)
    assert (
        0.92 <= recall < 1
        and recall == pytest.approx(result.recall, abs=0.03)
        and result.share < 0.1
    )


@pytest.mark.parametrize(
    "settings", [{}, {"bucket_rows": 1}], ids=["as set", "many buckets"]
)
def test_embedding_neighbours_reach_90_percent_recall(spark, medium_dir, settings):
    rows = table_rows(medium_dir, "embeddings")
    ids, points = (
        np.array([row[name] for row in rows]) for name in ("vec_id", "embedding")
    )
    is_query = ids % 20 == 0
    true_pairs = {
        (ids[is_query][q], ids[neighbour])
        for q, rank, neighbour in brute_force_neighbours(points, points[is_query], 11)
        if rank > 1
    }
    actual = tuples(
        embedding_neighbours(spark, medium_dir, **settings).select(
            "vec_id", "neighbour_id"
        )
    )
    assert len(actual) == len(true_pairs) and len(
        true_pairs & set(actual)
    ) >= 0.9 * len(true_pairs)


def test_invalid_vectors_are_excluded(spark, tmp_path):
    vectors = [[0, 0], [3, 4], None, [], [1], [1, None], [float("nan"), 1], [0, 0]]
    table = {"vec_id": range(8), "embedding": pa.array(vectors, pa.list_(pa.float32()))}
    for num_rows, expected in ((8, [(0, 1, 7, 0.0), (0, 2, 1, 5.0)]), (0, [])):
        (data_dir := tmp_path / str(num_rows)).mkdir()
        pq.write_table(pa.table(table)[:num_rows], data_dir / "embeddings.parquet")
        assert tuples(embedding_neighbours(spark, str(data_dir))) == expected


@pytest.mark.parametrize("train_rows", [0, 5])
def test_lsh_search_matches_columns_and_rows_of_cell_based_search(spark, train_rows):
    points = np.arange(10.0).reshape(5, 2)
    dfs = examples(spark, points[:train_rows]), examples(spark, points)
    train_df, query_df = (df.fillna({"label": 0}) for df in dfs)
    assert_same_rows(
        lsh_nearest_neighbours(train_df, query_df, 2).neighbours,
        nearest_neighbours(train_df, query_df, 2).toArrow(),
    )


def test_embedding_neighbours_are_unique_with_exact_distances(spark, medium_dir):
    points = {
        row["vec_id"]: np.array(row["embedding"])
        for row in table_rows(medium_dir, "embeddings")
    }
    actual = tuples(embedding_neighbours(spark, medium_dir, k=3))
    assert [row[:2] for row in actual] == [
        (n, rank) for n in sorted(points) if n % 20 == 0 for rank in (1, 2, 3)
    ]
    assert len({(query, neighbour) for query, _, neighbour, _ in actual}) == len(actual)
    assert [row[3] for row in actual] == pytest.approx(
        [np.linalg.norm(points[a] - points[b]) for a, _, b, _ in actual]
    )
