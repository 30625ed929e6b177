"""Least squares regression and PCA, both derived from means and covariances computed in a single pass."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tallyloom.learning.arrays import sum_over_batches


@dataclass(frozen=True)
class Moments:
    """Summary statistics for columns with no missing values.

    A constant column has a scale of 1 and zero correlation with every column, including itself.
    """

    count: int
    means: np.ndarray
    scales: np.ndarray
    correlations: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Moments":
        numeric_df = df.select(*(col(name).cast("double") for name in columns))
        num_columns = len(columns)
        first_row = numeric_df.first()
        if first_row is None:
            return cls(
                0,
                np.zeros(num_columns),
                np.ones(num_columns),
                np.zeros((num_columns, num_columns)),
            )
        # Subtract the first row to preserve precision for large, similar values and make constant columns exactly 0.
        origin = np.array(first_row)

        def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
            rows = np.column_stack(
                [np.ones(batch.num_rows), np.column_stack(batch.columns) - origin]
            )
            return (rows.T @ rows).ravel()

        gram = sum_over_batches(numeric_df, compute_gram_matrix).reshape(
            num_columns + 1, -1
        )
        count = int(gram[0, 0])
        shifted_means = gram[0, 1:] / gram[0, 0]
        covariances = gram[1:, 1:] / count - np.outer(shifted_means, shifted_means)
        scales = np.sqrt(
            np.where(covariances.diagonal() > 0, covariances.diagonal(), 1.0)
        )
        return cls(
            count,
            origin + shifted_means,
            scales,
            covariances / np.outer(scales, scales),
        )


@dataclass(frozen=True)
class LinearFunction:
    """An intercept plus a weighted sum of named columns. All parameters are None if there was no data to fit."""

    intercept: float | None
    coefficients: Mapping[str, float | None]

    def column(self) -> Column:
        terms = (col(name) * weight for name, weight in self.coefficients.items())
        return reduce(operator.add, terms, lit(self.intercept).cast("double"))


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str
) -> tuple[LinearFunction, int]:
    """Return the least squares fit, including an intercept, and the row count. Collinear features share weight."""
    moments = Moments.of(df, [*features, target])
    if not moments.count:
        return LinearFunction(None, dict.fromkeys(features)), 0
    scaled_weights = np.linalg.lstsq(
        moments.correlations[:-1, :-1], moments.correlations[:-1, -1], rcond=1e-12
    )[0]
    weights = scaled_weights * moments.scales[-1] / moments.scales[:-1]
    intercept = float(moments.means[-1] - weights @ moments.means[:-1])
    return (
        LinearFunction(intercept, dict(zip(features, weights.tolist()))),
        moments.count,
    )


@dataclass(frozen=True)
class PrincipalComponent:
    """A principal component. ``loadings`` apply to the standardised columns and ``score`` to the raw columns."""

    variance: float
    loadings: Mapping[str, float]
    score: LinearFunction


def fit_pca(
    df: DataFrame, columns: Sequence[str], num_components: int
) -> list[PrincipalComponent]:
    """Return the top ``num_components`` by variance, each signed so that its largest-magnitude loading is positive."""
    moments = Moments.of(df, columns)
    variances, axes = np.linalg.eigh(moments.correlations)
    components = []
    for variance, axis in zip(variances[::-1][:num_components], axes.T[::-1]):
        axis = axis * np.sign(axis[np.abs(axis).round(12).argmax()])
        weights = axis / moments.scales
        score = LinearFunction(
            float(-weights @ moments.means), dict(zip(columns, weights.tolist()))
        )
        components.append(
            PrincipalComponent(
                float(variance), dict(zip(columns, axis.tolist())), score
            )
        )
    return components
