"""Model selection and hyperparameter tuning by cross-validation on shared folds."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import product
from statistics import mean
from typing import Any, NamedTuple

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tallyloom.learning.classifiers import Learner
from tallyloom.learning.training import MIN_ROWS_PER_LIGHT_TASK, Fitted, Trainer
from tallyloom.workspace import Scratch, run_concurrently


class Candidate(NamedTuple):
    name: str
    settings: Mapping[str, Any]
    trainer: Trainer


def grid(
    name: str, factory: Callable[..., Trainer | Estimator], **param_grid: Sequence
) -> list[Candidate]:
    """Build a candidate for every hyperparameter combination, passed to ``factory`` as keyword arguments.

    ``factory`` returns a trainer or an MLlib classifier, as in ``grid("boosted", GBTClassifier, maxDepth=[3, 5])``.
    """

    def build_candidate(params: Mapping[str, Any]) -> Candidate:
        estimator = factory(**params)
        trainer = (
            Learner(lambda _: estimator, MIN_ROWS_PER_LIGHT_TASK)
            if isinstance(estimator, Estimator)
            else estimator
        )
        return Candidate(name, params, trainer)

    return [
        build_candidate(dict(zip(param_grid, values)))
        for values in product(*param_grid.values())
    ]


@dataclass(frozen=True)
class Trial:
    """A candidate's cross-validation results: the number of ``rows`` and correct predictions (``hits``) per fold."""

    candidate: Candidate
    rows: Sequence[int]
    hits: Sequence[int]

    @property
    def accuracy(self) -> Fraction:
        """Mean accuracy across folds, as an exact fraction so that rounding cannot affect tie-breaking."""
        return mean(map(Fraction, self.hits, self.rows))


class SelectionResult(NamedTuple):
    """All trials, the best trial, and its candidate's ``model`` refitted on all examples."""

    trials: list[Trial]
    best: Trial
    model: Fitted


def select_classifier(
    examples: DataFrame,
    candidates: Sequence[Candidate],
    num_folds: int = 3,
    fold_col: Column | None = None,
    parallelism: int = 8,
) -> SelectionResult | None:
    """Cross-validate the candidates, running ``parallelism`` fits at a time. Ties go to the earliest candidate.

    ``fold_col`` gives each example's zero-based fold index, derived from a hash of its id by default. Returns None if
    there are fewer than two classes or any fold is missing a class.
    """
    if num_folds < 2 or not candidates:
        raise ValueError("Cross-validation needs at least two folds and one candidate")
    fold_col = pmod(xxhash64("id"), lit(num_folds)) if fold_col is None else fold_col
    with Scratch() as scratch:
        folds_df = scratch.table(
            examples.select("id", "label", "features", fold_col.alias("fold"))
        )
        class_counts = folds_df.groupBy("fold", "label").count().collect()
        if any(row["fold"] not in range(num_folds) for row in class_counts):
            raise ValueError(f"Folds must be numbered from 0 to {num_folds - 1}")
        num_classes = len({row["label"] for row in class_counts})
        if num_classes < 2 or len(class_counts) < num_folds * num_classes:
            return None

        def count_correct(candidate: Candidate, fold: int) -> int:
            model = candidate.trainer.fit(folds_df.filter(col("fold") != fold))
            return (
                model.predict(folds_df.filter(col("fold") == fold))
                .filter("prediction = label")
                .count()
            )

        tasks = (
            partial(count_correct, *args)
            for args in product(candidates, range(num_folds))
        )
        results = run_concurrently(examples.sparkSession, *tasks, at_once=parallelism)
        fold_sizes = [
            sum(row["count"] for row in class_counts if row["fold"] == fold)
            for fold in range(num_folds)
        ]
        trials = [
            Trial(candidate, fold_sizes, results[i * num_folds : (i + 1) * num_folds])
            for i, candidate in enumerate(candidates)
        ]
    best = max(trials, key=lambda trial: trial.accuracy)
    return SelectionResult(trials, best, best.candidate.trainer.fit(examples))
