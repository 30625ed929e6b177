"""Churn prediction jobs: model selection, model rollout, and batch scoring with a saved model.

All use the four usage measures as features. Labelled members whose id ends in 0, 1 or 2 form the held-out test set.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from tallyloom.functions.numeric import all_finite
from tallyloom.learning import evaluation
from tallyloom.learning.classifiers import logistic
from tallyloom.learning.features import Scaler
from tallyloom.learning.forest import ForestLearner
from tallyloom.learning.kernel_svm import SvmLearner
from tallyloom.learning.network import NetworkLearner
from tallyloom.learning.scorer import Scorer
from tallyloom.learning.selection import grid, select_classifier
from tallyloom.learning.training import Trainer
from tallyloom.operators.reshape import union_with_labels
from tallyloom.plans import job
from tallyloom.plans.members import USAGE_MEASURES
from tallyloom.plans.models import signal_columns
from tallyloom.plans.scoring import publish_classification
from tallyloom.sources.reports import Report
from tallyloom.sources.tables import read_table
from tallyloom.workspace import literal_table, new_folder, run_concurrently

CHURN_MODELS = {
    "tree": ForestLearner(tree_count=1, randomised=False),
    "forest": ForestLearner(tree_count=100),
    "network": NetworkLearner(hidden_layers=(10, 20, 10)),
    "svm": SvmLearner(c=1.0, gamma=0.25),
}

# Default hyperparameter grids. See ``standard_classifier`` for the hyperparameter that each one tunes.
STANDARD_GRIDS = {"logistic": (0.0001, 0.01, 1.0), "forest": (2.0, 5.0, 10.0)}

_SELECTION_SCHEMA = """
    model_name string, setting double, fold_no int, fold_rows bigint, fold_accuracy double, cv_accuracy double,
    is_best boolean, test_accuracy double"""


def standard_classifier(name: str, setting: float) -> Trainer:
    """Build a trainer. ``setting`` is C for ``logistic`` and ``svm``, and max depth for ``tree`` and ``forest``."""
    if name == "logistic":
        return logistic(c=setting)
    if name == "svm":
        return replace(CHURN_MODELS[name], c=setting)
    if name in ("tree", "forest"):
        return replace(CHURN_MODELS[name], max_depth=setting)
    raise ValueError(f"No standard classifier with a setting is called {name!r}")


def _assign_split() -> Column:
    split = when(F.abs(col("shopper_id") % 10) < 3, "test").otherwise("train")
    return when(col("churned").isin(0, 1), split).otherwise("new")


def _complete(members: DataFrame, split_name: str) -> DataFrame:
    return members.filter(all_finite(*USAGE_MEASURES) & (_assign_split() == split_name))


@job
def score_with_model(
    spark: SparkSession, members_path: str, model_dir: str, name: str | None = None
) -> DataFrame:
    """Score a Parquet table of members with a saved classifier, without refitting. Labels are not required.

    ``name`` selects a model when ``model_dir`` contains several. Members with a missing feature get no prediction.
    """
    scorer = Scorer.load(spark, f"{model_dir}/{name}" if name else model_dir)
    members = spark.read.parquet(members_path)
    signals = {
        signal: value
        for signal, value in signal_columns().items()
        if signal in scorer.features
    }
    return scorer.score(members.withColumns(signals), "shopper_id")


@job
def churn_model_rollout(
    spark: SparkSession,
    data_dir: str,
    *,
    models: Sequence[str] = tuple(CHURN_MODELS),
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit the churn models, save each under its name in ``model_dir``, then reload them and score every member.

    The scaler and models are fitted on complete training rows only. Unless these contain both classes, no model is
    fitted and all predictions are null. Each model's test set metrics are published alongside the predictions.
    """
    members, model_dir = read_table(
        spark, data_dir, "shoppers"
    ), model_dir or new_folder(spark, "churn-models")
    train = _complete(members, "train")
    base_scorer = Scorer(USAGE_MEASURES, Scaler.fit(train, USAGE_MEASURES))
    is_trainable = train.select("churned").distinct().count() == 2

    def train_and_score(name: str) -> DataFrame:
        model = (
            CHURN_MODELS[name].fit(base_scorer.examples(train, "shopper_id", "churned"))
            if is_trainable
            else None
        )
        replace(base_scorer, model=model).save(spark, f"{model_dir}/{name}")
        return Scorer.load(spark, f"{model_dir}/{name}").score(
            members.drop("churned"), "shopper_id"
        )

    scores = dict(
        zip(
            models,
            run_concurrently(
                spark, *(partial(train_and_score, name) for name in models)
            ),
        )
    )
    labels = members.select(
        "shopper_id", _assign_split().alias("split_name"), "churned"
    )
    report = Report(spark, output_dir)
    predictions = report.publish(
        "predictions",
        union_with_labels(scores, "model_name").join(labels, "shopper_id"),
    )

    def evaluate_models(
        metric: Callable[[DataFrame, str, str], DataFrame],
    ) -> DataFrame:
        test = predictions.filter(col("split_name") == "test")
        model_col = col("model_name")
        tables = {
            name: metric(test.filter(model_col == name), "churned", "prediction")
            for name in models
        }
        return union_with_labels(tables, "model_name")

    metrics = {
        "confusion_counts": evaluation.confusion_counts,
        "class_scores": evaluation.class_scores,
    }
    report.publish_all(
        {name: evaluate_models(metric) for name, metric in metrics.items()}
    )
    return predictions.select("shopper_id", "model_name", "split_name", "prediction")


@job
def classifier_selection(
    spark: SparkSession,
    data_dir: str,
    *,
    grids: Mapping[str, Sequence[float]] = STANDARD_GRIDS,
    classifier: Callable[[str, float], Trainer | Estimator] = standard_classifier,
    folds: int = 3,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run a cross-validated grid search over churn classifiers, then refit, save and test the best one.

    ``classifier`` builds a trainer or an MLlib classifier from a name and a hyperparameter value. Folds are assigned by
    member id modulo ``folds``. Ties go to the first name and then the smallest value. The result is empty if any fold
    is missing a class.
    """
    members = read_table(spark, data_dir, "shoppers")
    scorer = Scorer(USAGE_MEASURES)
    train, test = (
        scorer.examples(_complete(members, split), "shopper_id", "churned")
        for split in ("train", "test")
    )
    candidates = [
        candidate
        for name, settings in grids.items()
        for candidate in grid(
            name,
            lambda setting: classifier(name, setting),
            setting=sorted(set(settings)),
        )
    ]
    selection = select_classifier(train, candidates, folds, F.abs(col("id") % folds))
    if selection is None:
        return literal_table(spark, [], _SELECTION_SCHEMA)

    replace(scorer, model=selection.model).save(
        spark, model_dir or new_folder(spark, "churn-model")
    )
    scored = selection.model.predict(test).select("id", "label", "prediction")
    scored = scored.toDF("shopper_id", "churned", "prediction")
    scored = publish_classification(Report(spark, output_dir), scored, "churned")
    test_accuracy = scored.agg(
        avg((col("churned") == col("prediction")).cast("double"))
    ).first()[0]
    rows = []
    for trial in selection.trials:
        (name, settings, _), is_best = trial.candidate, trial is selection.best
        trial_summary = (
            float(trial.accuracy),
            is_best,
            test_accuracy if is_best else None,
        )
        for fold_no, (fold_size, num_correct) in enumerate(zip(trial.rows, trial.hits)):
            rows.append(
                (
                    name,
                    float(settings["setting"]),
                    fold_no,
                    fold_size,
                    num_correct / fold_size,
                    *trial_summary,
                )
            )
    return literal_table(spark, rows, _SELECTION_SCHEMA)
