"""Matrix factorization of observed ratings by alternating least squares (Zhou, Wilkinson, Schreiber and Pan, 2008).

Each user and item has a factor vector that solves its normal equations. The equations are sums over ratings, so for
skewed ids they are partially aggregated across several tasks, then merged and solved once. Ratings are partitioned
into strips once per side, so each vector is shuffled once per strip rather than once per rating.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, ceil, col, count, lit, pmod

from tallyloom.functions.numeric import clip, dot, zero_if_null, uniform_hash
from tallyloom.learning.arrays import to_lists, to_matrix
from tallyloom.learning.training import MIN_ROWS_PER_LIGHT_TASK
from tallyloom.operators.joins import lookup_join
from tallyloom.recommend import blocks
from tallyloom.recommend.matrix import CELL_KEY
from tallyloom.workspace import (
    Scratch,
    materialize,
    materialize_summary,
    run_concurrently,
)

# Approximate limit on the ratings one task aggregates for a single user or item. Does not affect results.
RATINGS_PER_PART = 100_000

_IDS_PER_BATCH = 5_000


def _solve_normal_equations(equations: np.ndarray) -> np.ndarray:
    """Solve a batch of regularized normal equations, given as one augmented matrix ``[A | b]`` per id."""
    return np.linalg.solve(equations[:, :, :-1], equations[:, :, -1:])[:, :, 0]


def _solve_strip(
    penalty: float, busy: np.ndarray, tiles: Iterator[blocks.Tile]
) -> Iterator[pa.RecordBatch]:
    """Yield the factor ``vector`` of each id in a strip, or its partial equations if the id is skewed (``busy``)."""
    if not (tiles := list(tiles)):
        return
    offsets = np.cumsum([0, *(len(tile.ids) for tile in tiles)])
    vector_indices = np.concatenate(
        [tile.cells["place"] + offset for tile, offset in zip(tiles, offsets)]
    )
    group_ids, ratings = (
        np.concatenate([tile.cells[name] for tile in tiles])
        for name in ("id", "rating")
    )
    rank = tiles[0].vectors.shape[1]
    vectors = np.empty((offsets[-1], rank))
    while tiles:
        tile = tiles.pop()
        vectors[offsets[len(tiles)] : offsets[len(tiles) + 1]] = tile.vectors
    order = np.argsort(group_ids, kind="stable")
    ids, counts = np.unique(group_ids, return_counts=True)
    group_ids = np.repeat(np.arange(len(ids)), counts)
    is_partial = np.isin(ids, busy)
    is_single_run = ~is_partial & (counts <= blocks.RUN_LENGTH)
    solutions = np.empty((len(ids), rank))
    sums = {}
    for runs in blocks.iter_run_indices(group_ids):
        rows = group_ids[runs[:, 0]]
        factors = vectors[vector_indices[order[runs]]]
        equations = factors.transpose(0, 2, 1) @ np.concatenate(
            [factors, ratings[order[runs], None]], axis=2
        )
        equations += penalty * runs.shape[1] * np.eye(rank, rank + 1)
        solutions[rows[is_single_run[rows]]] = _solve_normal_equations(
            equations[is_single_run[rows]]
        )
        for row, partial_sum in zip(
            rows[~is_single_run[rows]].tolist(), equations[~is_single_run[rows]]
        ):
            sums[row] = sums.get(row, 0) + partial_sum
    for row, equations in sums.items():
        if is_partial[row]:
            yield pa.record_batch(
                {
                    "id": ids[[row]],
                    "vector": to_lists(equations.reshape(1, -1)),
                    "is_part": [True],
                }
            )
        else:
            solutions[row] = _solve_normal_equations(equations[None])
    solved = {
        "id": ids[~is_partial],
        "vector": to_lists(solutions[~is_partial]),
        "is_part": is_partial[~is_partial],
    }
    yield from pa.table(solved).to_batches(_IDS_PER_BATCH)


def _merge_and_solve_equations(parts: pa.Table) -> pa.Table:
    sums = to_matrix(parts["vector"]).sum(axis=0)
    return pa.table(
        {
            "id": parts["id"][:1],
            "vector": to_lists(
                _solve_normal_equations(sums.reshape(1, int(np.sqrt(len(sums))), -1))
            ),
        }
    )


class _FactorSolver:
    """Solves for user or item factors with the other side held fixed. Each solve releases the previous result."""

    def __init__(
        self,
        ratings: DataFrame,
        id_col: str,
        other: str,
        penalty: float,
        part_size: int,
        scratch: Scratch,
    ):
        part_counts = ratings.groupBy(id_col).agg(
            ceil(count("*") / part_size).alias("parts")
        )
        skewed_ids = materialize_summary(part_counts.filter("parts > 1").dropna())
        salted = lookup_join(ratings, skewed_ids, id_col, "left").withColumn(
            "part", pmod(F.hash(other), "parts")
        )
        min_tasks = min(
            ratings.sparkSession.sparkContext.defaultParallelism,
            ratings.count() // MIN_ROWS_PER_LIGHT_TASK,
        )
        self._strips = blocks.RatingStrips(
            salted, [id_col, "part"], other, scratch, at_least=min_tasks
        )
        self._solve = partial(
            _solve_strip, penalty, skewed_ids.toArrow()[id_col].to_numpy()
        )
        self._own = id_col
        self._has_parts = not skewed_ids.isEmpty()
        self._scratch = scratch
        self._stored = None

    def solved_from(self, fixed_factors: DataFrame) -> DataFrame:
        schema = "id bigint, vector array<double>, is_part boolean"
        previous = self._stored
        self._stored = self._scratch.table(
            self._strips.map(self._strips.as_blocks(fixed_factors), self._solve, schema)
        )
        if previous is not None:
            self._scratch.release(previous)
        solved = self._stored.filter("NOT is_part").drop("is_part")
        if self._has_parts:
            partial_sums = self._stored.filter("is_part").groupBy("id")
            solved = solved.union(
                partial_sums.applyInArrow(
                    _merge_and_solve_equations, "id bigint, vector array<double>"
                )
            )
        return solved.toDF(self._own, "vector")


def predict_from_factors(
    train: DataFrame,
    targets: DataFrame,
    rank: int = 20,
    penalty: float = 0.12,
    iterations: int = 8,
    scale: tuple[float, float] = (1.0, 5.0),
    seed: int = 101,
    part_size: int = RATINGS_PER_PART,
) -> DataFrame:
    """Fit an ALS model and add a ``prediction``, clipped to ``scale``, to each user-item pair in ``targets``.

    The factors are fitted to mean-centred ratings, so cold-start users and items fall back to the global mean.
    Each half-iteration is written to scratch storage and released after the next update of the same side.
    """
    mean = train.agg(avg("rating")).first()[0]
    if mean is None:
        return targets.withColumn("prediction", lit(None).cast("double"))
    deviations = train.select(*CELL_KEY, (col("rating") - mean).alias("rating"))
    initial_factors = array(
        *(
            (uniform_hash(seed + n, "item_id") - 0.5) * (12 / rank) ** 0.5
            for n in range(rank)
        )
    )
    with Scratch() as scratch:
        solver_factories = (
            partial(_FactorSolver, deviations, *id_cols, penalty, part_size, scratch)
            for id_cols in (CELL_KEY, CELL_KEY[::-1])
        )
        user_solver, item_solver = run_concurrently(
            train.sparkSession, *solver_factories
        )
        item_factors = (
            train.select("item_id")
            .distinct()
            .dropna()
            .withColumn("vector", initial_factors)
        )
        for _ in range(iterations):
            user_factors = user_solver.solved_from(item_factors)
            item_factors = item_solver.solved_from(user_factors)
        scored = lookup_join(
            targets, item_factors.toDF("item_id", "item_factors"), "item_id", "left"
        )
        scored = lookup_join(
            scored, user_factors.toDF("user_id", "user_factors"), "user_id", "left"
        )
        prediction = clip(
            mean + zero_if_null(dot("user_factors", "item_factors")), *scale
        )
        return materialize(
            scored.select(*targets.columns, prediction.alias("prediction"))
        )
