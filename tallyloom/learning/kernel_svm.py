"""Support vector classifiers with the RBF kernel ``exp(-gamma * squared distance)``, for labels 0 and 1.

The kernel uses a Nystroem approximation with ``landmarks`` sampled rows (Williams and Seeger, 2001). The squared hinge
loss over all training rows is then minimised by Newton's method (Keerthi and DeCoste, 2005). A Newton step needs only
one small matrix summed over the rows, so any number of models can share the same few passes. A full cross-validated
grid search therefore takes about as many Spark jobs as a single fit.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import groupby, product
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, pmod, xxhash64

from tallyloom.learning.arrays import (
    load_arrays,
    save_arrays,
    squared_distances,
    sum_over_batches,
    to_matrix,
)
from tallyloom.learning.training import MIN_ROWS_PER_HEAVY_TASK, training_set

NUM_LANDMARKS = 100

# Newton's method needs about ten passes. At this limit, training raises instead of returning an unconverged model.
MAX_PASSES = 500
RELATIVE_TOLERANCE = 1e-4


class KernelMap:
    """Nystroem feature map whose dot products approximate the kernel. Appends a constant 1 for the intercept."""

    def __init__(self, landmarks: np.ndarray, gamma: float):
        self.landmarks = landmarks
        self.gamma = gamma
        eigenvalues, eigenvectors = np.linalg.eigh(self._kernel(landmarks))
        is_significant = eigenvalues > 1e-11 * eigenvalues[-1]
        self._whitening = eigenvectors[:, is_significant] / np.sqrt(
            eigenvalues[is_significant]
        )
        self.width = int(is_significant.sum()) + 1

    def _kernel(self, points: np.ndarray) -> np.ndarray:
        return np.exp(-self.gamma * squared_distances(points, self.landmarks))

    def __call__(self, points: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [self._kernel(points) @ self._whitening, np.ones(len(points))]
        )

    def expansion(self, weights: np.ndarray) -> "KernelExpansion":
        return KernelExpansion(
            self.landmarks, self.gamma, self._whitening @ weights[:-1], weights[-1]
        )


@dataclass(frozen=True)
class KernelExpansion:
    """A fitted model that predicts 1 when the weighted sum of landmark kernels plus the intercept is positive."""

    landmarks: np.ndarray
    gamma: float
    weights: np.ndarray
    intercept: float

    def prediction(self, features: str = "features") -> Column:
        @arrow_udf("int")
        def predict(points: pa.Array) -> pa.Array:
            kernel_matrix = np.exp(
                -self.gamma * squared_distances(to_matrix(points), self.landmarks)
            )
            return pa.array(
                (kernel_matrix @ self.weights + self.intercept > 0).astype(np.int32)
            )

        return predict(features)

    def predict(self, examples: DataFrame) -> DataFrame:
        return examples.withColumn("prediction", self.prediction())

    def save(self, spark: SparkSession, folder: str) -> None:
        save_arrays(spark, folder, **asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KernelExpansion":
        return cls(**load_arrays(spark, folder))


class KernelSvm:
    """A kernel SVM and its optimiser state. Rows in fold ``held_out`` are excluded from training."""

    def __init__(self, kernel: KernelMap, c: float, held_out: int = -1):
        self.kernel = kernel
        self.c = c
        self.held_out = held_out
        self.weights = self._trial = np.zeros(kernel.width)
        self.converged = False
        self._objective = np.inf

    def prediction(self, features: str = "features") -> Column:
        """Return the predicted label, 0 or 1, for a column of feature arrays."""
        return self.kernel.expansion(self.weights).prediction(features)

    def violations(
        self, mapped_features: np.ndarray, signs: np.ndarray, fold_ids: np.ndarray
    ) -> np.ndarray:
        """Return the lower triangle of the Gram matrix of the mapped features and label signs.

        Only training rows that violate the margin under the trial weights contribute.
        """
        violates_margin = (fold_ids != self.held_out) & (
            signs * (mapped_features @ self._trial) < 1
        )
        rows = np.column_stack(
            [mapped_features[violates_margin], signs[violates_margin]]
        )
        return (rows.T @ rows)[np.tri(rows.shape[1], dtype=bool)]

    def held_out_hits(
        self, mapped_features: np.ndarray, signs: np.ndarray, fold_ids: np.ndarray
    ) -> np.ndarray:
        """Return the number of correct predictions and the total row count for the held-out fold."""
        held_out = fold_ids == self.held_out
        return np.array(
            [
                (
                    held_out & ((mapped_features @ self.weights > 0) == (signs > 0))
                ).sum(),
                held_out.sum(),
            ]
        )

    def step(self, packed_gram: np.ndarray) -> None:
        """Accept the trial weights and compute the next Newton iterate, or halve the step if the objective rose."""
        lower_triangle = np.tri(self.kernel.width + 1, dtype=bool)
        gram = np.zeros(lower_triangle.shape)
        gram[lower_triangle] = gram.T[lower_triangle] = packed_gram
        objective = self._objective_at(self._trial, gram)
        if objective > self._objective:
            self._trial = (self._trial + self.weights) / 2
            return
        self.weights, self._objective = self._trial, objective
        penalty = np.diag([1.0] * (self.kernel.width - 1) + [1e-9])
        self._trial = np.linalg.solve(
            penalty + 2 * self.c * gram[:-1, :-1], 2 * self.c * gram[:-1, -1]
        )
        self.converged = (
            objective - self._objective_at(self._trial, gram)
            <= RELATIVE_TOLERANCE * abs(objective) + 1e-9
        )

    def _objective_at(self, weights: np.ndarray, gram: np.ndarray) -> float:
        augmented_weights = np.append(weights, -1)
        return weights[:-1] @ weights[:-1] / 2 + self.c * (
            augmented_weights @ gram @ augmented_weights
        )


def _aggregate_statistics(
    df: DataFrame, models: Sequence[KernelSvm], statistic_fn
) -> np.ndarray:
    """Sum each model's statistic over all rows and concatenate the results.

    Consecutive models with the same kernel reuse the mapped features.
    """

    def compute_batch_statistics(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        points = to_matrix(batch["features"])
        fold_ids = batch["fold"].to_numpy()
        signs = 2.0 * batch["label"].to_numpy() - 1
        for kernel, kernel_models in groupby(models, attrgetter("kernel")):
            mapped_features = kernel(points)
            yield from (
                statistic_fn(model, mapped_features, signs, fold_ids)
                for model in kernel_models
            )

    return sum_over_batches(
        df, lambda batch: np.concatenate(list(compute_batch_statistics(batch)))
    )


def _train(df: DataFrame, models: Sequence[KernelSvm]) -> None:
    for _ in range(MAX_PASSES):
        models = [model for model in models if not model.converged]
        if not models:
            return
        offsets = np.cumsum([math.comb(model.kernel.width + 2, 2) for model in models])
        for model, packed_gram in zip(
            models,
            np.split(_aggregate_statistics(df, models, KernelSvm.violations), offsets),
        ):
            model.step(packed_gram)
    raise RuntimeError(
        f"{len(models)} support-vector models had not converged after {MAX_PASSES} passes"
    )


def _assign_folds(df: DataFrame, num_folds: int, seed: int) -> DataFrame:
    return df.select(
        "id",
        "label",
        "features",
        pmod(xxhash64("id", lit(seed)), lit(num_folds)).alias("fold"),
    )


def _sample_landmarks(df: DataFrame, count: int, seed: int) -> np.ndarray:
    return to_matrix(
        df.orderBy(xxhash64(lit(seed), "id")).limit(count).toArrow()["features"]
    )


def fit(
    examples: DataFrame,
    c: float,
    gamma: float,
    landmarks: int = NUM_LANDMARKS,
    seed: int = 101,
) -> KernelSvm | None:
    """Fit an SVM with penalty ``c``, or return None for empty input. More landmarks improve the approximation."""
    with training_set(_assign_folds(examples, 1, seed), MIN_ROWS_PER_HEAVY_TASK) as (
        train_df,
        count,
    ):
        if not count:
            return None
        model = KernelSvm(
            KernelMap(_sample_landmarks(train_df, landmarks, seed), gamma), c
        )
        _train(train_df, [model])
        return model


@dataclass(frozen=True)
class SvmLearner:
    """Adapts ``fit`` to the common learner interface so that SVMs can be compared and saved like other models."""

    c: float
    gamma: float
    landmarks: int = NUM_LANDMARKS

    def fit(self, examples: DataFrame) -> KernelExpansion:
        model = fit(examples, self.c, self.gamma, self.landmarks)
        if model is None:
            raise ValueError("A support-vector classifier needs at least one example")
        return model.kernel.expansion(model.weights)


@dataclass(frozen=True)
class GridSearchResult:
    """The mean cross-validation accuracy for each ``(c, gamma)``, and the best model refitted on all examples."""

    accuracies: dict[tuple[float, float], float]
    best: KernelSvm


def grid_search(
    examples: DataFrame,
    c_values: Sequence[float],
    gamma_values: Sequence[float],
    landmarks: int = NUM_LANDMARKS,
    num_folds: int = 3,
    seed: int = 101,
) -> GridSearchResult | None:
    """Cross-validate every parameter pair on the same folds. Break ties by smallest ``c``, then largest ``gamma``."""
    with training_set(
        _assign_folds(examples, num_folds, seed), MIN_ROWS_PER_HEAVY_TASK
    ) as (df, count):
        if not count:
            return None
        landmark_points = _sample_landmarks(df, landmarks, seed)
        kernels = {gamma: KernelMap(landmark_points, gamma) for gamma in gamma_values}
        grid = [(c, gamma) for gamma, c in product(gamma_values, c_values)]
        models = [
            KernelSvm(kernels[gamma], c, fold)
            for (c, gamma), fold in product(grid, range(num_folds))
        ]
        _train(df, models)

        correct, totals = (
            _aggregate_statistics(df, models, KernelSvm.held_out_hits)
            .reshape(len(grid), num_folds, 2)
            .T
        )
        accuracies = dict(
            zip(
                grid,
                np.mean(
                    correct / np.maximum(totals, 1), axis=0, where=totals > 0
                ).tolist(),
            )
        )
        c, gamma = min(
            grid, key=lambda params: (-accuracies[params], params[0], -params[1])
        )
        best_model = KernelSvm(kernels[gamma], c)
        _train(df, [best_model])
        return GridSearchResult(accuracies, best_model)
