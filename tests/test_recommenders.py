"""Tests for the sparse recommenders against dense NumPy reference implementations."""

import numpy as np
import pytest

from tallyloom.plans import recommendations
from tallyloom.recommend import (
    blocks,
    collaborative,
    factors,
    similarity,
    svd,
    top_items,
)
from tallyloom.workspace import literal_table
from tests.support import assert_same_rows, table_rows, tuples

RATING_SCHEMA = "user_id bigint, item_id bigint, rating double"


class DenseRatings:
    """Dense user-item matrix of training ratings, plus the test ratings to predict."""

    def __init__(self, train, test=()):
        self.train, self.wanted = list(train), list(test)
        self.users, self.items = (
            sorted({row[axis] for row in self.train + self.wanted}) for axis in (0, 1)
        )
        self.matrix = np.zeros((len(self.users), len(self.items)))
        for user, item, rating in self.train:
            self.matrix[self.users.index(user), self.items.index(item)] = rating

    @classmethod
    def of_reviews(cls, data_dir):
        reviews = sorted(
            table_rows(data_dir, "reviews"), key=lambda row: row["review_id"]
        )
        latest = {
            (row["user_id"], row["item_id"]): row
            for row in reviews
            if 1 <= (row["rating"] or 0) <= 5
        }
        ratings = [
            (row["review_id"] % 4 == 0, (*key, row["rating"]))
            for key, row in latest.items()
        ]
        return cls(
            [row for held_out, row in ratings if not held_out],
            [row for held_out, row in ratings if held_out],
        )

    def frames(self, spark):
        return literal_table(spark, self.train, RATING_SCHEMA), literal_table(
            spark, self.wanted, RATING_SCHEMA
        )

    def at_wanted(self, *matrices):
        for user, item, rating in self.wanted:
            values = (
                matrix[self.users.index(user), self.items.index(item)]
                for matrix in matrices
            )
            yield user, item, rating, *(
                None if np.isnan(value) else value for value in values
            )

    def from_users(self):
        means = self.matrix.mean(axis=1, keepdims=True)
        weights = cosines(self.matrix)
        return self.at_wanted(
            *(
                means + weighted_mean(w, self.matrix - means)
                for w in (1 - weights, weights)
            )
        )

    def from_items(self):
        weights = cosines(self.matrix.T)
        return self.at_wanted(
            *(weighted_mean(w, self.matrix.T).T for w in (1 - weights, weights))
        )

    def low_rank(self, rank):
        u, s, vt = np.linalg.svd(self.matrix, full_matrices=False)
        return self.at_wanted(u[:, :rank] * s[:rank] @ vt[:rank])


def cosines(vectors):
    normalized = vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30
    )
    return np.where(np.eye(len(vectors)), 1, normalized @ normalized.T)


def weighted_mean(weights, values):
    weight_sums = weights.sum(axis=1, keepdims=True)
    return weights @ values / np.where(weight_sums < 1e-9, np.nan, weight_sums)


def rmse(rows):
    return np.sqrt(np.mean([(row[2] - row[3]) ** 2 for row in rows]))


@pytest.fixture(scope="module")
def lopsided():
    """Build skewed ratings with two hot users, one hot item, and cold-start pairs in the test set."""
    rng = np.random.default_rng(3)
    rated = rng.random((60, 90)) < 0.08
    rated[:2] = rng.random((2, 90)) < 0.95
    rated[:, 0] = rng.random(60) < 0.95
    rows = [
        (int(user), int(item) + 2**40, float(rng.integers(1, 6)))
        for user, item in np.argwhere(rated)
    ]
    return DenseRatings(
        [row for n, row in enumerate(rows) if n % 4],
        [*rows[::4], (-1, 2**40, 3.0), (0, -1, 3.0)],
    )


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
def test_predictions_match_dense_reference(spark, request, data):
    data = request.getfixturevalue(data)
    dense = DenseRatings.of_reviews(data)
    assert_same_rows(recommendations.predict_user_cf(spark, data), dense.from_users())
    assert_same_rows(recommendations.predict_item_cf(spark, data), dense.from_items())
    assert_same_rows(
        recommendations.svd_recommend(spark, data), dense.low_rank(20), 2e-3
    )


def test_skew_handling_for_hot_users_preserves_results(spark, lopsided):
    train_df, test_df = lopsided.frames(spark)
    assert_same_rows(
        collaborative.predict_from_users(train_df, test_df, tile_size=6),
        lopsided.from_users(),
    )
    assert_same_rows(
        collaborative.predict_from_items(train_df, test_df, tile_size=6),
        lopsided.from_items(),
    )
    co_counts = (lopsided.matrix > 0).T.astype(int) @ (lopsided.matrix > 0)
    weights = cosines(lopsided.matrix.T)
    items = lopsided.items
    expected = [
        (items[a], items[b], co_counts[a, b], weights[a, b])
        for a, b in np.argwhere(np.triu(co_counts, 1))
    ]
    assert_same_rows(similarity.item_cosines(train_df, tile_size=6), expected)


def test_distance_weighted_prediction_is_null_for_identical_users(spark):
    identical_users = DenseRatings([(1, 1, 4.0), (2, 1, 4.0)], [(1, 2, 5.0)])
    assert_same_rows(
        collaborative.predict_from_users(*identical_users.frames(spark)),
        [(1, 2, 5.0, None, 0.0)],
    )


def test_svd_matches_dense_reference_above_broadcast_threshold(
    spark, lopsided, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_IDS", 25)
    monkeypatch.setattr(blocks, "STRIP_RATINGS", 60)
    predictions = svd.predict_from_svd(
        *lopsided.frames(spark), rank=4, max_broadcast_bytes=1_000
    )
    assert_same_rows(predictions, lopsided.low_rank(4), 2e-3)


def test_svd_reconstructs_low_rank_matrix(spark):
    train = [(1, 1, 4.0), (2, 1, 4.0), (3, 2, 1.0), (3, 3, 2.0)]
    dense = DenseRatings(train, [(1, 1, 4.0), (3, 1, 1.0), (3, 3, 2.0), (9, 9, 1.0)])
    assert_same_rows(
        svd.predict_from_svd(*dense.frames(spark)), dense.low_rank(20), 1e-6
    )


@pytest.mark.parametrize(("block_size", "floor"), [(10_000, 1 - 1e-9), (32, 0.9)])
def test_nearest_users_returns_exact_cosine_similarities(
    spark, lopsided, many_tasks, block_size, floor
):
    weights = cosines(lopsided.matrix) - np.eye(len(lopsided.users))
    actual = tuples(
        similarity.nearest_users(
            lopsided.frames(spark)[0], 5, block_size, max_vector=30
        )
    )
    cosine_sums = np.zeros(len(weights))
    for user, neighbour, cosine, _ in actual:
        assert (
            0
            < cosine
            == pytest.approx(
                weights[lopsided.users.index(user), lopsided.users.index(neighbour)]
            )
        )
        cosine_sums[lopsided.users.index(user)] += cosine
    top_sums = np.sort(weights, axis=1)[:, -5:].sum(axis=1)
    assert len({row[:2] for row in actual}) == len(actual)
    assert (
        floor <= np.mean(cosine_sums[top_sums > 0] / top_sums[top_sums > 0]) <= 1 + 1e-9
    )


def test_similar_users_approximates_exact_nearest_neighbours(spark, medium_dir):
    split = DenseRatings.of_reviews(medium_dir)
    dense = DenseRatings(split.train + split.wanted)
    exact = np.sort(cosines(dense.matrix) - np.eye(len(dense.users)), axis=1)[
        :, -10:
    ].sum(axis=1)
    actual = dict(
        tuples(
            recommendations.similar_users(spark, medium_dir)
            .groupBy("user_id")
            .sum("cosine")
        )
    )
    assert (
        0.95
        <= np.mean(
            [
                actual.get(user, 0) / total
                for user, total in zip(dense.users, exact)
                if total > 0
            ]
        )
        <= 1
    )


def test_factor_model_beats_mean_baseline_and_reports_rmse(spark, medium_dir, tmp_path):
    dense = DenseRatings.of_reviews(medium_dir)
    global_mean = np.mean([rating for *_, rating in dense.train])
    rows = tuples(
        recommendations.factor_model_recommend(
            spark, medium_dir, output_dir=str(tmp_path)
        )
    )
    assert [row[:3] for row in rows] == sorted(dense.wanted)
    assert all(1 <= row[3] <= 5 for row in rows)
    assert rmse(rows) <= 0.82 * rmse(
        [(*test_row, global_mean) for test_row in dense.wanted]
    )
    assert spark.read.parquet(f"{tmp_path}/errors").first().rmse == pytest.approx(
        rmse(rows)
    )


def test_hot_key_splitting_preserves_predictions_and_cold_start_uses_mean(
    spark, lopsided, many_tasks
):
    rows = tuples(
        factors.predict_from_factors(
            *lopsided.frames(spark), iterations=2, part_size=25
        )
    )
    assert_same_rows(
        factors.predict_from_factors(*lopsided.frames(spark), iterations=2), rows
    )
    predictions = {row[:2]: row[3] for row in rows}
    global_mean = pytest.approx(np.mean([rating for *_, rating in lopsided.train]))
    assert predictions[-1, 2**40] == global_mean and predictions[0, -1] == global_mean
    assert (
        len(rows) == len(predictions) == len(lopsided.wanted)
        and len(set(predictions.values())) > 50
    )


@pytest.mark.parametrize(
    "job",
    "similar_users predict_user_cf predict_item_cf svd_recommend factor_model_recommend recommend_unseen_items".split(),
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert getattr(recommendations, job)(spark, empty_dir).count() == 0


def test_top_k_unrated_items_are_exact_across_pages(spark):
    rng = np.random.default_rng(4)
    user_factors = rng.integers(-3, 4, (30, 3)) * 1.0
    item_factors = rng.integers(-3, 4, (50, 3)) * rng.integers(0, 5, (50, 1))
    rated = rng.random((30, 50)) < 0.2
    user_factors[0], rated[1], rated[2, 2:] = 0, True, True
    expected = []
    for user, scores in enumerate(user_factors @ item_factors.T):
        top_k = sorted(np.flatnonzero(~rated[user]), key=lambda item: -scores[item])[:4]
        expected += [
            (user, item, scores[item], rank) for rank, item in enumerate(top_k, 1)
        ]
    input_dfs = (
        literal_table(
            spark,
            enumerate(user_factors.tolist()),
            "user_id bigint, vector array<double>",
        ),
        literal_table(
            spark,
            enumerate(item_factors.tolist()),
            "item_id bigint, vector array<double>",
        ),
        literal_table(
            spark, np.argwhere(rated).tolist(), "user_id bigint, item_id bigint"
        ),
    )
    assert_same_rows(
        top_items.top_k_unrated_items(*input_dfs, 4, page_items=9), expected
    )


def test_recommendations_match_top_unseen_items_from_dense_svd(spark, medium_dir):
    split = DenseRatings.of_reviews(medium_dir)
    dense = DenseRatings(split.train + split.wanted)
    u, s, vt = np.linalg.svd(dense.matrix, full_matrices=False)
    exact_scores = np.where(dense.matrix > 0, -np.inf, u[:, :20] * s[:20] @ vt[:20])
    recs = np.array(
        tuples(recommendations.recommend_unseen_items(spark, medium_dir))
    ).reshape(len(dense.users), 10, 4)
    exact_rec_scores = np.take_along_axis(
        exact_scores, np.searchsorted(dense.items, recs[:, :, 2]), axis=1
    )
    assert recs[:, :, 3] == pytest.approx(exact_rec_scores, abs=2e-3)
    assert exact_rec_scores == pytest.approx(-np.sort(-exact_scores)[:, :10], abs=4e-3)
