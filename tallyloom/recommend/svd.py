"""Truncated singular value decomposition of the zero-filled rating matrix R.

The leading right singular vectors are computed by Chebyshev-accelerated subspace iteration on ``R.T @ R`` (Rutishauser,
1970). The subspace basis has one row per item. If it is small enough to broadcast, each iteration is a single pass over
the ratings with no shuffle. For larger catalogues, the ratings are partitioned once into strips by user. Each iteration
sends a strip its item vectors and gets back their product with its part of ``R.T @ R``, so no per-user or per-rating
vectors are shuffled and only small Gram matrices are collected to the driver. Shuffled vectors are quantized, starting
at low precision and increasing it as they converge. The convergence check accounts for the worst-case rounding error.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, struct

from tallyloom.functions.numeric import dot, zero_if_null
from tallyloom.learning.arrays import sum_over_batches, to_lists
from tallyloom.operators.joins import lookup_join
from tallyloom.recommend import blocks
from tallyloom.workspace import Scratch, cached, literal_table, materialize

MAX_BROADCAST_BYTES = 16 << 20
MAX_STEPS = 300
TOLERANCE = 1e-4

# Shifts, as fractions of the smallest retained eigenvalue. Cycling through them optimally damps all smaller ones.
_CHEBYSHEV_ROOTS = tuple((1 + math.cos(math.pi * odd / 8)) / 2 for odd in (5, 3, 7, 1))
_VECTOR_SCHEMA = "item_id bigint, vector array<double>"

# Initial and minimum rounding error of a shuffled column, relative to its norm. Sums use double precision.
_COARSEST, _FINEST = 1e-2, 1e-15


def user_and_item_vectors(
    ratings: DataFrame, rank: int, **options
) -> tuple[DataFrame, DataFrame]:
    """Return a ``vector`` per user and per item, whose dot products give the best approximation of at most ``rank``."""
    with _singular_basis(ratings, rank, **options) as basis:
        items = (
            basis.table()
            if basis
            else literal_table(ratings.sparkSession, [], _VECTOR_SCHEMA)
        )
        if isinstance(basis, _TableBasis):
            return basis.user_table(), items
    sums = ", ".join(f"sum(rating * vector[{column}])" for column in range(rank))
    return (
        lookup_join(ratings, items, "item_id")
        .groupBy("user_id")
        .agg(expr(f"array({sums})").alias("vector")),
        items,
    )


def predict_from_svd(
    train: DataFrame, pairs: DataFrame, rank: int = 20, **options
) -> DataFrame:
    """Add a ``prediction`` to each user-item pair, using the best approximation of at most the given rank."""
    users, items = user_and_item_vectors(train, rank, **options)
    scored = lookup_join(pairs, items, "item_id", "left").withColumnRenamed(
        "vector", "item_vector"
    )
    scored = lookup_join(scored, users, "user_id", "left").withColumnRenamed(
        "vector", "user_vector"
    )
    return scored.select(
        *pairs.columns,
        zero_if_null(dot("user_vector", "item_vector")).alias("prediction"),
    )


def right_singular_vectors(
    ratings: DataFrame,
    rank: int,
    tolerance: float = TOLERANCE,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return a ``vector`` of ``rank`` components per item. Components beyond the rank of the matrix are 0.

    ``tolerance`` bounds the estimated sine of the angle between each computed vector and the true subspace.
    """
    with _singular_basis(ratings, rank, tolerance, max_broadcast_bytes) as basis:
        return (
            basis.table()
            if basis
            else literal_table(ratings.sparkSession, [], _VECTOR_SCHEMA)
        )


@contextmanager
def _singular_basis(
    ratings: DataFrame,
    rank: int,
    tolerance: float = TOLERANCE,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> Iterator["_BroadcastBasis | _TableBasis | None"]:
    """Yield the converged basis, valid only inside the ``with`` block, or None if there are no ratings."""
    width = 3 * rank + 4
    max_items = max_broadcast_bytes // (8 * width)
    item_ids = (
        ratings.select("item_id")
        .distinct()
        .limit(max_items + 1)
        .toArrow()["item_id"]
        .to_numpy()
    )
    if len(item_ids) == 0:
        yield None
    elif len(item_ids) > max_items:
        with Scratch() as scratch:
            yield _run_subspace_iteration(
                _TableBasis(ratings, width, scratch), rank, width, tolerance
            )
    else:
        # Each user's list is bounded by the catalogue size, which was checked above.
        user_rows = ratings.groupBy("user_id").agg(
            collect_list(struct("item_id", "rating")).alias("cells")
        )
        # Every task returns a catalogue-sized result regardless of its row count, so coalesce to one task per core.
        cores = ratings.sparkSession.sparkContext.defaultParallelism
        with cached(
            user_rows.select("cells.item_id", "cells.rating").coalesce(cores)
        ) as rows:
            yield _run_subspace_iteration(
                _BroadcastBasis(rows, np.sort(item_ids), width), rank, width, tolerance
            )


class _BroadcastBasis:
    """A basis stored as a single matrix on the driver, with rows aligned to the sorted ``item_ids``."""

    def __init__(self, user_rows: DataFrame, item_ids: np.ndarray, width: int):
        self.rounding = 0.0
        self._user_rows = user_rows
        self._items = item_ids
        self._basis = self._with_image = np.random.default_rng(0).standard_normal(
            (len(item_ids), width)
        )

    def gram_with_image(self) -> np.ndarray:
        broadcast_basis = self._user_rows.sparkSession.sparkContext.broadcast(
            (self._items, self._basis.T.copy())
        )

        def compute_partial_product(batch: pa.RecordBatch) -> np.ndarray:
            item_ids, vectors = broadcast_basis.value
            user_idx = pc.list_parent_indices(batch["rating"]).to_numpy()
            ratings = batch["rating"].flatten().to_numpy()
            item_idx = np.searchsorted(item_ids, batch["item_id"].flatten())
            scores = (
                np.bincount(user_idx, ratings * vector[item_idx]) for vector in vectors
            )
            return np.concatenate(
                [
                    np.bincount(item_idx, ratings * score[user_idx], len(item_ids))
                    for score in scores
                ]
            )

        product = sum_over_batches(self._user_rows, compute_partial_product)
        broadcast_basis.destroy()
        self._with_image = np.hstack(
            [self._basis, product.reshape(-1, len(self._items)).T]
        )
        return self._with_image.T @ self._with_image

    def recombine(self, coefficients: np.ndarray) -> None:
        self._basis = self._with_image @ coefficients

    def table(self) -> DataFrame:
        vectors = pa.table({"item_id": self._items, "vector": to_lists(self._basis)})
        return self._user_rows.sparkSession.createDataFrame(vectors, _VECTOR_SCHEMA)


def _accumulate_weighted_vectors(
    sums: np.ndarray,
    row_idx: np.ndarray,
    vectors: np.ndarray,
    vector_idx: np.ndarray,
    ratings: np.ndarray,
):
    """Add ``ratings[i] * vectors[vector_idx[i]]`` to ``sums[row_idx[i]]``. Equal row indices must be contiguous."""
    for runs in blocks.iter_run_indices(row_idx):
        sums[row_idx[runs[:, 0]]] += np.einsum(
            "rc,rcw->rw", ratings[runs], vectors[vector_idx[runs]]
        )


def _user_scores(
    tiles: Iterator[blocks.Tile],
) -> tuple[np.ndarray, np.ndarray, list[blocks.Tile]]:
    """Return a strip's user ids, their rows of ``R @ vectors``, and its tiles with the vectors removed."""
    users = np.zeros(0, np.int64)
    row_idx = np.zeros(0, np.int64)
    scores = np.zeros((0, 0))
    rating_tiles = []
    for tile in tiles:
        ids = np.ascontiguousarray(tile.cells["id"])
        vectors = tile.vectors
        new_ids = np.unique(
            ids[np.searchsorted(users, ids) == np.searchsorted(users, ids, "right")]
        )
        pos = np.searchsorted(users, new_ids)
        users = np.insert(users, pos, new_ids)
        row_idx = np.insert(row_idx, pos, len(row_idx) + np.arange(len(new_ids)))
        if len(users) > len(scores):
            scores = np.pad(
                scores, [(0, len(users)), (0, vectors.shape[1] - scores.shape[1])]
            )
        _accumulate_weighted_vectors(
            scores,
            row_idx[np.searchsorted(users, ids)],
            vectors,
            tile.cells["place"],
            tile.cells["rating"],
        )
        rating_tiles.append(tile._replace(vectors=None))
    return users, scores[row_idx], rating_tiles


def _strip_gram_product(
    grid: float, tiles: Iterator[blocks.Tile]
) -> Iterator[pa.RecordBatch]:
    """Yield a strip's contribution to ``R.T @ R @ vectors``, scaling the quantization step ``grid`` per column."""
    users, scores, tiles = _user_scores(tiles)
    scaled_grid = grid * np.einsum("uw,uw->w", scores, scores)
    for block, ids, _, cells in tiles:
        product = np.zeros((len(ids), scores.shape[1]))
        order = np.argsort(cells["place"], kind="stable")
        user_idx = np.searchsorted(users, cells["id"])
        _accumulate_weighted_vectors(
            product,
            cells["place"][order],
            scores,
            user_idx[order],
            cells["rating"][order],
        )
        yield blocks.packed(block, ids, product, scaled_grid)


def _user_vectors(tiles: Iterator[blocks.Tile]) -> Iterator[pa.RecordBatch]:
    users, scores, _ = _user_scores(tiles)
    if len(users):
        yield from pa.table({"user_id": users, "vector": to_lists(scores)}).to_batches(
            blocks.BLOCK_IDS
        )


class _TableBasis:
    """A distributed basis: stored vector blocks times a small coefficient matrix. Each iteration replaces the table.

    Columns have unit norm. For a column ``b``, the error in ``R.T @ R @ b`` is at most ``rounding`` times
    ``b @ R.T @ R @ b``.
    """

    def __init__(self, ratings: DataFrame, width: int, scratch: Scratch):
        self.rounding = _COARSEST
        self._strips = blocks.RatingStrips(ratings, ["user_id"], "item_id", scratch)
        self._typical_entry = 1 / math.sqrt(max(1, self._strips.other_ids))
        self._scratch, self._width, self._mixture = (
            scratch,
            width,
            self._typical_entry * np.eye(width),
        )
        self._stored = scratch.table(self._strips.noise(width, self.rounding))

    def gram_with_image(self) -> np.ndarray:
        def compute_partial_gram(batch: pa.RecordBatch) -> np.ndarray:
            return sum(
                vectors.T @ vectors for _, _, vectors in blocks.unpack_blocks(batch)
            ).ravel()

        grid = self.rounding * self._typical_entry
        previous = self._stored
        basis = blocks.multiply_blocks(self._stored, self._mixture, grid)
        partial_products = self._strips.map(
            basis, partial(_strip_gram_product, grid), blocks.VECTOR_BLOCK_SCHEMA, grid
        )
        self._stored = self._scratch.table(
            blocks.append_summed_parts(basis, partial_products)
        )
        self._scratch.release(previous)
        return sum_over_batches(self._stored, compute_partial_gram).reshape(
            2 * self._width, -1
        )

    def recombine(self, coefficients: np.ndarray) -> None:
        self._mixture = coefficients

    def table(self) -> DataFrame:
        return materialize(
            blocks.blocks_to_rows(
                blocks.multiply_blocks(self._stored, self._mixture), "item_id"
            )
        )

    def user_table(self) -> DataFrame:
        basis = blocks.multiply_blocks(self._stored, self._mixture)
        return materialize(
            self._strips.map(
                basis, _user_vectors, "user_id bigint, vector array<double>"
            )
        )


_Basis = _BroadcastBasis | _TableBasis


def _run_subspace_iteration(
    basis: _Basis, rank: int, width: int, tolerance: float
) -> _Basis:
    """Iterate to convergence, replacing the basis B with linear combinations of the columns of ``[B, R.T @ R @ B]``."""
    for step in range(MAX_STEPS):
        gram = basis.gram_with_image()
        eigvals, rotation, residuals = _ritz_pairs(gram, width)
        if eigvals[-1] == 0 and basis.rounding > _FINEST:
            # Rounding error may have masked a small eigenvalue. Retry at higher precision before discarding it.
            basis.rounding = max(_FINEST, basis.rounding**2)
            basis.recombine(np.eye(2 * width, width))
            continue
        thresholds = (
            tolerance * np.maximum(eigvals - eigvals[-1], 0.01 * eigvals)
            + 1e-13 * eigvals[0]
        )
        rounding_error = (
            basis.rounding * np.abs(gram.diagonal(width)) @ np.abs(rotation)
        )
        if np.all((residuals + rounding_error <= thresholds)[:rank]):
            basis.recombine(np.vstack([rotation, np.zeros_like(rotation)])[:, :rank])
            return basis
        basis.rounding = _next_rounding(
            basis.rounding, eigvals[:rank], residuals[:rank], thresholds[:rank]
        )
        shift = (
            _CHEBYSHEV_ROOTS[step % len(_CHEBYSHEV_ROOTS)] * eigvals[-1]
            if step
            else 0.0
        )
        rotation /= np.where(eigvals > 0, np.hypot(eigvals - shift, residuals), 1.0)
        basis.recombine(np.vstack([-shift * rotation, rotation]))
    raise RuntimeError(f"The singular vectors did not converge in {MAX_STEPS} steps")


def _next_rounding(
    rounding: float, eigvals: np.ndarray, residuals: np.ndarray, thresholds: np.ndarray
) -> float:
    """Choose the next rounding error bound: well below the residuals, but no tighter than ``thresholds`` require.

    The bound decreases even when the residuals do not, in case rounding is what stalls convergence.
    """
    nonzero = eigvals > 0
    error = np.max(residuals[nonzero] / eigvals[nonzero])
    target = np.min(thresholds[nonzero] / eigvals[nonzero])
    return min(
        rounding, max(_FINEST, min(0.8 * rounding, max(0.01 * error, 0.1 * target)))
    )


def _ritz_pairs(
    gram: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the Ritz pairs of a basis B, largest first, from the Gram matrix of ``[B, R.T @ R @ B]``.

    Returns the eigenvalues, the matrix that maps the basis to their eigenvectors, and each pair's residual norm.
    Directions in which the basis is rank-deficient are returned as zeros.
    """
    basis_gram = gram[:width, :width]
    cross = gram[:width, width:]
    product_gram = gram[width:, width:]
    squared_norms, directions = np.linalg.eigh(basis_gram)
    independent = squared_norms > 1e-14 * squared_norms[-1]
    orthonormal = directions[:, independent] / np.sqrt(squared_norms[independent])
    # Symmetrize ``cross``: rounding leaves it slightly asymmetric, and residuals would grow by that error's square root.
    ritz_values, eigvecs = np.linalg.eigh(
        orthonormal.T @ (cross + cross.T) @ orthonormal / 2
    )
    eigvals = np.zeros(width)
    rotation = np.zeros((width, width))
    eigvals[: len(ritz_values)], rotation[:, : len(ritz_values)] = (
        ritz_values[::-1],
        orthonormal @ eigvecs[:, ::-1],
    )
    negligible = eigvals < 1e-12 * eigvals[0]
    eigvals[negligible], rotation[:, negligible] = 0, 0
    residuals = np.sqrt(
        np.maximum(
            np.einsum("ij,ij->j", rotation, product_gram @ rotation) - eigvals**2, 0
        )
    )
    return eigvals, rotation, residuals
