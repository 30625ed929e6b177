"""Shared trainer and model interfaces, and helpers to partition and cache examples for iterative training."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple, Protocol

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_position

from tallyloom.workspace import cached

# Larger partitions might not fit in a task's memory.
MAX_ROWS_PER_TASK = 1_000_000

# Minimum rows needed to justify task overhead, for learners with a low and a high per-row cost.
MIN_ROWS_PER_LIGHT_TASK = 20_000
MIN_ROWS_PER_HEAVY_TASK = 3_000


class Fitted(Protocol):
    """A fitted model. Models that are never saved only need to implement ``predict``."""

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add an integer ``prediction`` column."""

    def save(self, spark: SparkSession, path: str) -> None: ...

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Fitted": ...


class Trainer(Protocol):
    """A classifier with its hyperparameters. ``fit`` may be called concurrently, so it must be thread-safe."""

    def fit(self, examples: DataFrame) -> Fitted: ...


def with_prediction(examples: DataFrame, probabilities: Column) -> DataFrame:
    """Add the class ``probabilities`` and their argmax as ``prediction``. Ties go to the first class."""
    argmax = array_position("probabilities", array_max("probabilities")) - 1
    return examples.withColumn("probabilities", probabilities).withColumn(
        "prediction", argmax.cast("int")
    )


class TrainingSet(NamedTuple):
    rows: DataFrame
    count: int


def task_count(spark: SparkSession, row_count: int, min_rows_per_task: int) -> int:
    """Return the number of tasks: one per core, reduced for small datasets and increased for large ones."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // min_rows_per_task
    )
    return max(1, parallelism, math.ceil(row_count / MAX_ROWS_PER_TASK))


@contextmanager
def training_set(examples: DataFrame, min_rows_per_task: int) -> Iterator[TrainingSet]:
    """Cache the examples in evenly sized partitions for the duration of the ``with`` block.

    Rows are partitioned and sorted by ``id``, so seeded sampling is reproducible when a lost partition is recomputed.
    """
    row_count = examples.count()
    num_partitions = task_count(examples.sparkSession, row_count, min_rows_per_task)
    with cached(
        examples.repartition(num_partitions, "id").sortWithinPartitions("id")
    ) as cached_df:
        yield TrainingSet(cached_df, row_count)


def fit_model(estimator: Estimator, df: DataFrame) -> Model:
    """Fit an MLlib model and detach its training summary.

    The summary references the SparkSession, which would be serialised with every scoring task. That serialisation
    fails once an ``Observation`` has been used in the session.
    """
    model = estimator.fit(df)
    if getattr(model, "hasSummary", False):
        model._java_obj.setSummary(df.sparkSession._jvm.scala.Option.empty())
    return model
