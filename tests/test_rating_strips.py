"""Test the recommenders' shuffle volume and accuracy on large item catalogues."""

import numpy as np
import pytest

from tallyloom.recommend import blocks, factors, svd
from tallyloom.workspace import literal_table
from tests.support import assert_same_rows, tuples


def ratings(spark, matrix):
    rows = [
        (user, item, matrix[user, item]) for user, item in np.argwhere(matrix).tolist()
    ]
    return literal_table(spark, rows, "user_id bigint, item_id bigint, rating double")


@pytest.fixture
def matrix(monkeypatch):
    """Return a rating matrix with two user clusters, each mostly rating its own half of the items.

    The block size is reduced so that the items span many blocks.
    """
    monkeypatch.setattr(blocks, "BLOCK_IDS", 8)
    rng = np.random.default_rng(0)
    same_cluster = np.arange(600)[:, None] % 2 == np.arange(40) % 2
    return (
        rng.integers(3, 6, (600, 40))
        * (rng.random((600, 40)) < np.where(same_cluster, 0.9, 0.02))
        * 1.0
    )


def test_svd_iteration_does_not_shuffle_per_user_vectors(spark, matrix, shuffles):
    factor_dfs = svd.user_and_item_vectors(
        ratings(spark, matrix), 2, max_broadcast_bytes=0
    )
    user_factors, item_factors = (
        np.array([vector for _, vector in tuples(df)]) for df in factor_dfs
    )
    u, s, vt = np.linalg.svd(matrix, full_matrices=False)
    assert user_factors @ item_factors.T == pytest.approx(
        u[:, :2] * s[:2] @ vt[:2], abs=2e-3
    )
    assert max(shuffles) < 30 * np.count_nonzero(matrix)


def test_svd_recovers_large_low_rank_matrix_without_shuffling_per_user_vectors(
    spark, matrix, shuffles
):
    low_rank = np.tile(matrix[:3], (200, 1)) * np.linspace(0.4, 1, 600)[:, None]
    train_df = ratings(spark, low_rank)
    predictions_df = svd.predict_from_svd(train_df, train_df, max_broadcast_bytes=0)
    assert_same_rows(predictions_df, [(*row, row[2]) for row in tuples(train_df)], 1e-3)
    assert max(shuffles) < 30 * np.count_nonzero(low_rank)


def test_als_matches_least_squares_without_shuffling_per_rating_vectors(
    spark, matrix, shuffles, monkeypatch
):
    monkeypatch.setattr(blocks, "RUN_LENGTH", 100)
    solver_inputs = []
    original_solve = factors._FactorSolver.solved_from
    monkeypatch.setattr(
        factors._FactorSolver,
        "solved_from",
        lambda solver, df: solver_inputs.append(df) or original_solve(solver, df),
    )
    train_df = ratings(spark, matrix)
    mean = matrix[matrix > 0].mean()
    predictions_df = factors.predict_from_factors(
        train_df, train_df.filter("user_id < 5"), iterations=1
    )

    def solve_ridge(values, fixed_factors):
        design = fixed_factors[values > 0]
        return np.linalg.solve(
            design.T @ design + 0.12 * len(design) * np.eye(20),
            design.T @ (values[values > 0] - mean),
        )

    initial_item_factors = np.array([vector for _, vector in tuples(solver_inputs[0])])
    user_factors = np.array([solve_ridge(row, initial_item_factors) for row in matrix])
    expected = np.clip(
        mean
        + user_factors
        @ np.array([solve_ridge(column, user_factors) for column in matrix.T]).T,
        1,
        5,
    )
    assert_same_rows(
        predictions_df,
        [
            (*cell, matrix[cell], expected[cell])
            for cell in zip(*np.nonzero(matrix[:5]))
        ],
    )
    assert max(shuffles) < 30 * np.count_nonzero(matrix)


def low_rank_approximation(matrix, rank):
    u, s, vt = np.linalg.svd(matrix, full_matrices=False)
    return u[:, :rank] * s[:rank] @ vt[:rank]


def reconstruct_from_svd(spark, matrix, rank, **options):
    factor_dfs = svd.user_and_item_vectors(ratings(spark, matrix), rank, **options)
    user_factors, item_factors = (
        np.array([vector for _, vector in tuples(df)]) for df in factor_dfs
    )
    return user_factors @ item_factors.T


def test_packing_is_lossless_by_default_and_within_half_a_step_when_quantised():
    ids = np.arange(-500, 500) << 40
    step_sizes = np.array([0.1, 1e-3, 1e-6, 1e-12, 0.0])
    vectors = np.random.default_rng(1).normal(size=(1_000, 5)) * (step_sizes > 0)
    ((_, unpacked_ids, unpacked_vectors),) = blocks.unpack_blocks(
        blocks.packed(0, ids, vectors)
    )
    assert np.array_equal(unpacked_ids, ids) and np.array_equal(
        unpacked_vectors, vectors
    )
    for width in range(1, 6):
        ((*_, quantised),) = blocks.unpack_blocks(
            blocks.packed(0, ids, vectors[:, :width], step_sizes[:width])
        )
        assert np.all(
            np.abs(quantised - vectors[:, :width]) <= 0.501 * step_sizes[:width]
        )


def test_long_tail_items_in_all_strips_shuffle_under_two_bytes_per_coordinate(
    spark, shuffles, monkeypatch
):
    rng = np.random.default_rng(2)
    num_strips = 4
    num_items = 2_000
    basis_width = 3 * 10 + 4
    matrix = np.zeros((2_000, num_items))
    matrix[:, :12] = rng.integers(1, 6, (2_000, 12)) * (
        rng.random((2_000, 12)) < np.linspace(0.6, 0.2, 12)
    )
    matrix[rng.integers(0, 2_000, (6, num_items)), np.arange(num_items)] = 1
    monkeypatch.setattr(
        blocks, "STRIP_RATINGS", np.count_nonzero(matrix) // num_strips + 1
    )
    actual = reconstruct_from_svd(spark, matrix, 10, max_broadcast_bytes=0)
    assert np.abs(actual - low_rank_approximation(matrix, 10)).max() < 2e-3
    # Each iteration shuffles the basis twice on its own, plus once to and once from each strip.
    assert np.mean(shuffles[2:-2]) < 2 * (2 + 2 * num_strips) * num_items * basis_width


def test_quantisation_preserves_weak_components_alongside_dominant_one(spark):
    matrix = np.full((200, 60), 5.0)
    matrix[np.arange(12), np.arange(12)] -= np.linspace(0.3, 0.05, 12)
    assert (
        np.abs(
            reconstruct_from_svd(spark, matrix, 4, max_broadcast_bytes=0)
            - low_rank_approximation(matrix, 4)
        ).max()
        < 1e-4
    )


def test_broadcast_basis_uses_at_most_one_task_per_core_regardless_of_shuffle_partitions(
    spark, matrix, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": 40})
    partition_counts = []
    original_sum = svd.sum_over_batches

    def spy_sum_over_batches(df, statistic):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_sum(df, statistic)

    monkeypatch.setattr(svd, "sum_over_batches", spy_sum_over_batches)
    assert reconstruct_from_svd(spark, matrix, 2) == pytest.approx(
        low_rank_approximation(matrix, 2), abs=2e-3
    )
    assert max(partition_counts) <= spark.sparkContext.defaultParallelism
