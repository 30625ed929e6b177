"""Tests comparing exact user similarity search with a brute-force reference on adversarial rating data."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull

from tallyloom import workspace
from tallyloom.plans import recommendations
from tallyloom.recommend import prefix_join, similarity
from tallyloom.workspace import Scratch, literal_table
from tests.support import assert_same_rows, shuffled_rows, write_tables

RATING_SCHEMA = "user_id bigint, item_id bigint, rating double"


def skewed_ratings(num_users: int) -> list[tuple]:
    """Generate ratings where one item and one user each have about 25% of the rows and many user vectors are identical."""
    rng = random.Random(11)
    ratings = {(user, 0): rng.choice([4.0, 5.0]) for user in range(1, num_users)}
    ratings |= {(0, item): rng.uniform(1, 5) for item in range(num_users)}
    for user in range(1, num_users):
        for _ in range(rng.choice([0, 0, 1, 2, 7])):
            ratings[user, int(num_users ** rng.random())] = float(rng.randint(1, 5))
    return [(*key, rating) for key, rating in ratings.items()] + [
        (-1, -1, 3.0),
        (-2, -2, 3.0),
        (-3, -2, 1.0),
    ]


def brute_force_neighbours(ratings: list[tuple], k: int) -> list[tuple]:
    users, rows = np.unique([row[0] for row in ratings], return_inverse=True)
    items, columns = np.unique([row[1] for row in ratings], return_inverse=True)
    matrix = np.zeros((len(users), len(items)))
    matrix[rows, columns] = [row[2] for row in ratings]
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    overlap_counts = np.sign(matrix) @ np.sign(matrix).T
    cosines = unit_vectors @ unit_vectors.T - 2 * np.eye(len(users))
    return [
        (
            users[row],
            users[neighbour],
            overlap_counts[row, neighbour],
            cosines[row, neighbour],
            rank,
        )
        for row in range(len(users))
        for rank, neighbour in enumerate(
            np.argsort(-cosines[row].round(9), kind="stable")[:k], 1
        )
        if cosines[row, neighbour] > 0
    ]


@pytest.mark.parametrize("k, block_size, max_tail", [(10, 1_024, 256), (3, 16, 3)])
def test_exact_search_matches_brute_force_despite_poor_initial_approximation(
    spark, many_tasks, monkeypatch, k, block_size, max_tail
):
    monkeypatch.setattr(
        prefix_join,
        "nearest_users",
        lambda ratings, k: similarity.nearest_users(ratings, k, 12),
    )
    ratings = skewed_ratings(700)
    actual = prefix_join.exact_nearest_users(
        literal_table(spark, ratings, RATING_SCHEMA), k, block_size, max_tail
    )
    assert_same_rows(actual, brute_force_neighbours(ratings, k))


def test_refined_similarity_is_within_tolerance_at_every_rank(spark):
    ratings = skewed_ratings(700)
    ratings_df = literal_table(spark, ratings, RATING_SCHEMA)
    exact_cosines = np.array([row[3] for row in brute_force_neighbours(ratings, 5)])
    approximate_df = similarity.nearest_users(ratings_df, 5, 8)
    actual = (
        prefix_join.refine_nearest_users(ratings_df, approximate_df, 5, 0.05)
        .orderBy("user_id", "neighbour_rank")
        .toArrow()
    )
    approximation_ratios = exact_cosines / actual["cosine"].to_numpy()
    assert (
        1 - 1e-9 < approximation_ratios.min()
        and 1.001 < approximation_ratios.max() <= 1.05 + 1e-9
    )


def test_prefix_index_prunes_most_user_pairs_for_popular_item(spark):
    with Scratch() as scratch:
        index = prefix_join.PrefixIndex(
            literal_table(spark, skewed_ratings(6_000), RATING_SCHEMA),
            5,
            32,
            256,
            scratch,
        )
        tiles = index.tiles().filter("item_id = 0").groupBy("block", "chunk_no")
        tiles = tiles.agg(
            (count("floor") * count_if(isnull("floor"))).alias("pairs"),
            count("*").alias("rows"),
        )
        total_pairs, max_tile_rows = tiles.agg(F.sum("pairs"), F.max("rows")).first()
    assert 0 < total_pairs < 6_000**2 / 100 and max_tile_rows < 100


def ratings_with_popular_items(num_users: int, num_popular_items: int) -> list[tuple]:
    """Generate ratings where each user rates 1-6 equally popular items and 1-20 long-tail items."""
    rng = random.Random(12)
    return [
        (user, item, float(rng.randint(1, 5)))
        for user in range(num_users)
        for item_pool, max_ratings in (
            (range(num_popular_items), 6),
            (range(num_popular_items, num_users // 2), 20),
        )
        for item in rng.sample(item_pool, rng.randint(1, max_ratings))
    ]


@pytest.mark.parametrize("max_tail", [256, 5])
def test_exact_search_matches_brute_force_when_popular_item_blocks_are_split(
    spark, max_tail
):
    ratings = ratings_with_popular_items(2_000, 8)
    actual = prefix_join.exact_nearest_users(
        literal_table(spark, ratings, RATING_SCHEMA), 4, max_tail=max_tail
    )
    assert_same_rows(actual, brute_force_neighbours(ratings, 4))


def test_most_pairs_in_popular_item_tiles_are_pruned_before_scoring(spark):
    ratings_df = literal_table(
        spark, ratings_with_popular_items(5_000, 8), RATING_SCHEMA
    )
    with Scratch() as scratch:
        index = prefix_join.PrefixIndex(
            ratings_df, 4, prefix_join.BLOCK_SIZE, prefix_join.MAX_TAIL, scratch
        )
        rows = index.tiles().filter("item_id < 8").toArrow()
    tiles = [rows.filter(rows["item_id"].to_numpy() == item_id) for item_id in range(8)]
    total_pairs = sum(
        tile["floor"].null_count * (len(tile) - tile["floor"].null_count)
        for tile in tiles
    )
    scored_pairs = sum(
        len(queries) * len(candidates)
        for tile in tiles
        for queries, candidates in prefix_join.iter_candidate_strips(tile)
    )
    assert 0 < scored_pairs < total_pairs / 2


def uniform_ratings(
    num_users: int, num_items: int, ratings_per_user: int
) -> list[tuple]:
    rng = random.Random(13)
    return [
        (user, item, rng.uniform(1, 5))
        for user in range(num_users)
        for item in rng.sample(range(num_items), ratings_per_user)
    ]


def test_vector_tails_are_not_replicated_for_items_with_few_raters(spark):
    ratings = uniform_ratings(100, 40, 10)
    with Scratch() as scratch:
        index = prefix_join.PrefixIndex(
            literal_table(spark, ratings, RATING_SCHEMA),
            4,
            prefix_join.BLOCK_SIZE,
            256,
            scratch,
        )
        assert index.tiles().count() == len(ratings)


def test_approximate_search_prunes_candidates_before_shuffle(spark, configure):
    configure({"spark.sql.adaptive.enabled": False})
    ratings, k = uniform_ratings(1_000, 600, 60), 10
    actual = similarity.nearest_users(
        literal_table(spark, ratings, RATING_SCHEMA), k, block_size=64
    )
    assert shuffled_rows(actual) < len(ratings) * k / 2
    assert actual.count() == 1_000 * k


def test_approximate_search_and_index_share_one_ratings_scan(spark, monkeypatch):
    ratings_df = workspace.materialize(
        literal_table(spark, uniform_ratings(100, 40, 10), RATING_SCHEMA)
    )
    scanned_files = []
    original_write = workspace._write_intermediate

    def spy_write(df):
        scanned_files.extend(df.inputFiles())
        return original_write(df)

    monkeypatch.setattr(workspace, "_write_intermediate", spy_write)
    prefix_join.exact_nearest_users(ratings_df, 4)
    assert scanned_files.count(ratings_df.inputFiles()[0]) == 1


def test_vectors_are_shuffled_to_blocks_as_ordered_raw_ratings(spark, monkeypatch):
    shuffled_vectors = []

    def spy_spread(df, *keys):
        shuffled_vectors.extend(df.select("user_id", "items", "ratings").collect())
        return workspace.spread(df, *keys)

    monkeypatch.setattr(similarity, "spread", spy_spread)
    actual = similarity.nearest_users(
        literal_table(spark, [(1, 1, 4.0), (1, 2, 3.0), (2, 1, 2.0)], RATING_SCHEMA), 1
    )
    assert_same_rows(shuffled_vectors, [(1, [2, 1], [3.0, 4.0]), (2, [1], [2.0])])
    assert_same_rows(actual, [(1, 2, 0.8, 1), (2, 1, 0.8, 1)])


def test_ties_break_by_user_id_and_null_keys_or_ratings_do_not_match(spark, tmp_path):
    ratings = [(user, 1, 4.0) for user in range(1, 6)]
    ratings += [
        (6, 1, 3.0),
        (6, None, 4.0),
        (None, 1, 5.0),
        (7, 1, None),
        (8, 2, 5.0),
        (9, None, 5.0),
    ]
    reviews = [
        dict(zip(("review_id", "user_id", "item_id", "rating"), (n, *row)))
        for n, row in enumerate(ratings)
    ]
    actual = recommendations.user_cosine_neighbours(
        spark, write_tables(tmp_path, reviews=reviews * 2), k=2
    )
    neighbours_by_user = {
        1: (2, 3),
        2: (1, 3),
        3: (1, 2),
        4: (1, 2),
        5: (1, 2),
        6: (1, 2),
    }
    expected = [
        (user, rank, neighbour, 1, 0.6 if user == 6 else 1.0)
        for user, neighbours in neighbours_by_user.items()
        for rank, neighbour in enumerate(neighbours, 1)
    ]
    assert_same_rows(actual, expected)
