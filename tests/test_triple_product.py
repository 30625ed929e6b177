"""Tests for the correctness and shuffle volume of the sparse triple product used in collaborative filtering."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyloom.plans import recommendations
from tallyloom.recommend import collaborative, matrix
from tallyloom.workspace import literal_table
from tests.support import assert_same_rows, shuffled_rows, write_tables

CELL_SCHEMA = "user_id bigint, item_id bigint, weight double"


def random_weights(
    seed: int, num_users: int, num_items: int, density: float
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.integers(1, 6, (num_users, num_items)) * (
        rng.random((num_users, num_items)) < density
    )


def weights_to_rows(weights: np.ndarray) -> list[tuple]:
    return [
        (int(user), int(item), float(weights[user, item]))
        for user, item in np.argwhere(weights)
    ]


def weights_to_df(spark, weights: np.ndarray):
    return literal_table(spark, weights_to_rows(weights), CELL_SCHEMA)


@pytest.fixture
def odd_reviews_dir(tmp_path):
    """Write synthetic reviews, all duplicated, with some null users, items and ratings and one revised rating."""
    train = [
        (1, 1, 1.0),
        (1, 1, 3.0),
        (1, None, 4.0),
        (2, 1, 4.0),
        (2, 2, 3.0),
        (3, 2, 4.0),
        (3, 3, 3.0),
    ]
    train += [(None, 3, 4.0), (4, None, 5.0), (5, 1, None)]
    held_out = [
        (1, 2, 5.0),
        (3, 1, 2.0),
        (2, 3, 1.0),
        (2, None, 3.0),
        (None, 2, 4.0),
        (4, 1, 2.0),
        (6, 4, 1.0),
    ]
    rows = [(4 * n + 1, *cell) for n, cell in enumerate(train)] + [
        (4 * n, *cell) for n, cell in enumerate(held_out)
    ]
    reviews = [
        dict(zip(("review_id", "user_id", "item_id", "rating"), row)) for row in rows
    ]
    return write_tables(tmp_path, reviews=reviews * 2)


@pytest.mark.parametrize("tile_size", [matrix.TILE_SIZE, 5])
def test_product_is_exact_with_skewed_users_and_items_beyond_hot_item_limit(
    spark, monkeypatch, tile_size
):
    monkeypatch.setattr(matrix, "HITS", 1)
    targets, first, second = (random_weights(seed, 40, 50, 0.06) for seed in range(3))
    second[:, 20:24], second[0], targets[:, 20:24] = random_weights(3, 40, 4, 0.9), 2, 1
    dfs = (weights_to_df(spark, weights) for weights in (targets, first, second))
    result_df = matrix.sampled_triple_product(*dfs, tile_size)
    assert_same_rows(
        result_df, weights_to_rows(first @ second.T @ second * (targets > 0))
    )


def test_item_pairs_are_exploded_after_shuffle(spark, configure, monkeypatch):
    configure({"spark.sql.adaptive.enabled": False})
    monkeypatch.setattr(matrix, "HITS", 4)
    targets = random_weights(4, 50, 400, 0.02)
    ratings = random_weights(5, 50, 400, 0.25)
    result_df = matrix.sampled_triple_product(
        *(weights_to_df(spark, weights) for weights in (targets, ratings, ratings))
    )
    num_pairs = (np.count_nonzero(ratings, axis=1) ** 2).sum() / 2
    assert shuffled_rows(result_df) < num_pairs / 5


@pytest.mark.parametrize("hits", [1, matrix.HITS])
def test_duplicate_cells_are_summed_and_null_item_falls_back_to_paired_item(
    spark, monkeypatch, hits
):
    monkeypatch.setattr(matrix, "HITS", hits)
    targets = [(1, 2, 1.0), (2, None, 1.0), (3, 2, 1.0), (4, 2, 1.0), (None, 1, 1.0)]
    first = [
        (1, 1, 2.0),
        (1, 1, 1.0),
        (2, 2, 2.0),
        (3, None, 3.0),
        (4, 1, None),
        (None, 2, 1.0),
    ]
    second = [(5, 1, 5.0), (5, 2, 1.0), (5, 2, 3.0), (5, None, 7.0), (None, 2, 7.0)] + [
        (None, 1, 7.0)
    ] * 9
    result_df = matrix.sampled_triple_product(
        *(literal_table(spark, rows, CELL_SCHEMA) for rows in (targets, first, second))
    )
    expected = [
        (1, 2, 3.0 * 5 * 4),
        (2, None, 2.0 * 4 * 4),
        (3, 2, 3.0 * 4 * 4),
        (4, 2, 0.0),
    ]
    assert_same_rows(result_df.fillna({"product": 0.0}), expected)


def test_item_cf_handles_duplicates_and_nulls(spark, monkeypatch, odd_reviews_dir):
    monkeypatch.setattr(matrix, "HITS", 1)
    expected = [
        (None, 2, 4.0, 0.0, 0.0),
        (1, 2, 5.0, 0.764706, 0.734694),
        (2, None, 3.0, 0.0, 7.0),
        (2, 3, 1.0, 1.759494, 1.714286),
        (3, 1, 2.0, 2.015873, 1.297297),
        (4, 1, 2.0, 0.0, 0.0),
        (6, 4, 1.0, 0.0, 0.0),
    ]
    assert_same_rows(
        recommendations.predict_item_cf(spark, odd_reviews_dir), expected, 1e-6
    )


def test_user_cf_handles_duplicates_and_nulls(spark, monkeypatch, odd_reviews_dir):
    monkeypatch.setattr(matrix, "HITS", 1)
    expected = [
        (None, 2, 4.0, -0.125, 0.0),
        (1, 2, 5.0, 0.675481, 6.47619),
        (2, None, 3.0, -1.891447, 3.571429),
        (2, 3, 1.0, 0.924342, 0.734694),
        (3, 1, 2.0, 1.798295, 1.297297),
        (4, 1, 2.0, -1.375, 5.0),
        (6, 4, 1.0, -1.875, 0.0),
    ]
    assert_same_rows(
        recommendations.predict_user_cf(spark, odd_reviews_dir), expected, 1e-6
    )


@pytest.mark.parametrize("tile_size", [matrix.TILE_SIZE, 5])
def test_user_scale_applies_to_hot_items_other_items_and_heavy_users(
    spark, monkeypatch, tile_size
):
    monkeypatch.setattr(matrix, "HITS", 8)
    targets, first, second = (random_weights(seed, 40, 50, 0.1) for seed in range(3))
    second[1] = 2
    scaled = second / np.arange(1, 41)[:, None]
    dfs = (weights_to_df(spark, weights) for weights in (targets, first, second))
    result_df = matrix.sampled_triple_product(
        *dfs, tile_size, scale=1 / (col("user_id") + 1)
    )
    assert_same_rows(
        result_df, weights_to_rows(first @ scaled.T @ scaled * (targets > 0))
    )


def test_user_cf_passes_raw_ratings_to_triple_product(spark, monkeypatch):
    observed_weights = set()

    def spy_triple_product(targets_df, first_df, second_df, *args):
        observed_weights.update(
            row.weight for df in (first_df, second_df) for row in df.collect()
        )
        return matrix.sampled_triple_product(targets_df, first_df, second_df, *args)

    monkeypatch.setattr(collaborative, "sampled_triple_product", spy_triple_product)
    train_df, test_df = (
        weights_to_df(spark, random_weights(seed, 10, 20, 0.3)).toDF(
            *matrix.CELL_KEY, "rating"
        )
        for seed in (6, 7)
    )
    collaborative.predict_from_users(train_df, test_df)
    assert observed_weights == {1, 2, 3, 4, 5}
