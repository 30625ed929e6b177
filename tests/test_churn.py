"""Tests for classifier selection, persistence and scoring."""

import subprocess
import sys
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import LinearSVC, RandomForestClassifier
from pyspark.sql.functions import col

from tallyloom.learning.classifiers import logistic
from tallyloom.learning.forest import ForestLearner
from tallyloom.learning.network import Network, NetworkLearner
from tallyloom.learning.selection import grid, select_classifier
from tallyloom.plans import churn, models
from tallyloom.plans.members import USAGE_MEASURES
from tallyloom.workspace import literal_table
from tests.support import table_rows, tuples, write_tables

EXAMPLE_SCHEMA = "id bigint, label int, features array<double>"


def is_complete(member):
    return all(
        member[name] is not None and np.isfinite(member[name])
        for name in USAGE_MEASURES
    )


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20, 3))
    labels = rng.integers(0, 3, 20)
    network = Network.untrained([3, 5, 4, 3], 1)

    def loss(perturbation):
        probabilities = Network(
            network.sizes, network.parameters + perturbation
        ).activations(features)[-1]
        return -np.log(probabilities[np.arange(20), labels]).mean()

    numerical_gradient = [
        (loss(step) - loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(network.parameters))
    ]
    assert network.gradient(features, labels) == pytest.approx(
        numerical_gradient, abs=1e-7
    )


def test_gradient_descent_uses_every_row_in_partition(spark, monkeypatch):
    seen, original_gradient = [], Network.gradient
    monkeypatch.setattr(
        Network,
        "gradient",
        lambda self, x, y: seen.extend(x[:, 0]) or original_gradient(self, x, y),
    )
    train_table = literal_table(
        spark, [(n, n % 2, [float(n)]) for n in range(1_001)], EXAMPLE_SCHEMA
    ).toArrow()
    NetworkLearner(min_steps=1)._descend(
        Network.untrained([1, 2, 2], 0), 0, train_table.to_batches(300)
    )
    assert sorted(seen) == list(range(1_001))


def test_parameter_averaging_learns_nonlinear_boundary(spark):
    features = np.random.default_rng(1).normal(size=(13_000, 2))
    df = literal_table(
        spark,
        [(n, int(x * y > 0), [x, y]) for n, (x, y) in enumerate(features.tolist())],
        EXAMPLE_SCHEMA,
    )
    assert NetworkLearner().fit(df).predict(df).filter(
        "prediction = label"
    ).count() > 0.97 * len(features)


def test_grid_search_matches_manual_cross_validation(spark):
    rng = np.random.default_rng(2)
    features = rng.normal(size=(400, 2))
    labels = (
        features[:, 0] + features[:, 1] ** 2 + 0.3 * rng.normal(size=400) > 1
    ).astype(int)
    df = literal_table(
        spark, zip(range(400), labels.tolist(), features.tolist()), EXAMPLE_SCHEMA
    )
    fold = col("id") % 2
    candidates = [
        *grid("logistic", logistic, c=[0.001, 1.0]),
        *grid("forest", ForestLearner, tree_count=[7], max_depth=[1, 8, 8]),
        *grid(
            "histogram forest",
            RandomForestClassifier,
            numTrees=[3],
            maxDepth=[2],
            seed=[1],
        ),
        *grid("margin", LinearSVC, maxIter=[3]),
    ]
    selection = select_classifier(df, candidates, 2, fold)
    for candidate, trial in zip(candidates, selection.trials, strict=True):
        scored_folds = (
            candidate.trainer.fit(df.filter(fold != n)).predict(df.filter(fold == n))
            for n in range(2)
        )
        assert (trial.rows, trial.hits) == (
            [200, 200],
            [fold_df.filter("prediction = label").count() for fold_df in scored_folds],
        )
    assert (
        selection.best is selection.trials[3]
        and selection.trials[4].accuracy == selection.best.accuracy
    )
    assert selection.model.predict(df).filter("prediction = label").count() > 380


def test_selection_job_reports_every_fold_and_saves_best_model(
    spark, medium_dir, tmp_path
):
    grids = {"logistic": [1, 0.0001], "forest": [5]}
    cv_results = churn.classifier_selection(
        spark, medium_dir, grids=grids, model_dir=str(tmp_path)
    ).collect()
    members = [
        row
        for row in table_rows(medium_dir, "shoppers")
        if is_complete(row) and row["churned"] in (0, 1)
    ]
    ids, labels = (
        np.array([row[name] for row in members]) for name in ("shopper_id", "churned")
    )
    features = np.array(
        [[*(row[name] for name in USAGE_MEASURES), 1] for row in members]
    )
    for row in (row for row in cv_results if row.model_name == "logistic"):
        train_mask, validation_mask = (
            (ids % 10 > 2) & ((ids % 3 == row.fold_no) == in_fold)
            for in_fold in (False, True)
        )
        x = features[train_mask]
        weights = np.zeros(5)
        penalty = np.diag([1, 1, 1, 1, 0]) / row.setting
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ weights))
            weights -= np.linalg.solve(
                x.T * (p - p * p) @ x + penalty,
                x.T @ (p - labels[train_mask]) + penalty @ weights,
            )
        is_correct = (features[validation_mask] @ weights > 0) == labels[
            validation_mask
        ]
        assert (row.fold_rows, row.fold_accuracy) == (
            len(is_correct),
            pytest.approx(is_correct.mean()),
        )

    best = [row for row in cv_results if row.is_best]
    assert (
        len(cv_results) == 9
        and len(best) == 3
        and best[0].cv_accuracy == max(row.cv_accuracy for row in cv_results)
    )
    predictions = dict(
        tuples(
            churn.score_with_model(
                spark, f"{medium_dir}/shoppers.parquet", str(tmp_path)
            )
        )
    )
    is_correct = [
        predictions[member_id] == label
        for member_id, label in zip(ids, labels)
        if member_id % 10 < 3
    ]
    assert (
        best[0].test_accuracy == pytest.approx(np.mean(is_correct))
        and np.mean(is_correct) >= 0.77
    )
    assert all(row.test_accuracy is None for row in cv_results if not row.is_best)


def test_rollout_models_are_accurate_and_score_identically_in_another_application(
    spark, medium_dir, tmp_path
):
    members = {row["shopper_id"]: row for row in table_rows(medium_dir, "shoppers")}
    predictions = tuples(
        churn.churn_model_rollout(
            spark, medium_dir, model_dir=f"{tmp_path}/m", output_dir=f"{tmp_path}/o"
        )
    )
    is_correct = defaultdict(list)
    for member_id, name, split_name, prediction in predictions:
        assert (prediction is not None) == is_complete(members[member_id])
        assert (split_name == "new") == (members[member_id]["churned"] not in (0, 1))
        is_correct[name, split_name] += [
            prediction == members[member_id]["churned"]
        ] * (prediction is not None)
    assert len(predictions) == 4 * len(members)
    assert (
        min(np.mean(is_correct[name, "train"]) for name in ("tree", "forest")) >= 0.99
    )
    scores = (
        spark.read.parquet(f"{tmp_path}/o/class_scores")
        .filter("class_name = 'accuracy'")
        .collect()
    )
    assert {row.model_name: row.f1_score for row in scores} == {
        name: pytest.approx(np.mean(is_correct[name, "test"]))
        for name in churn.CHURN_MODELS
    }
    assert all(
        row.f1_score >= (0.72 if row.model_name == "tree" else 0.78) for row in scores
    )

    pq.write_table(
        pq.read_table(f"{medium_dir}/shoppers.parquet").drop_columns("churned"),
        tmp_path / "new.parquet",
    )
    command = [
        "score_with_model",
        f"{tmp_path}/new.parquet",
        f"{tmp_path}/m",
        "forest",
        "--save",
        f"{tmp_path}/scores",
    ]
    subprocess.check_call(
        [sys.executable, "-m", "tallyloom", *command],
        cwd=Path(__file__).parents[1],
        timeout=300,
    )
    assert tuples(pq.read_table(tmp_path / "scores")) == [
        (row[0], row[3]) for row in predictions if row[1] == "forest"
    ]


def test_single_class_training_data_yields_null_predictions_and_empty_selection(
    spark, tmp_path
):
    members = [
        {
            "shopper_id": n,
            "churned": int(n == 0),
            **dict.fromkeys(USAGE_MEASURES, float(n)),
        }
        for n in range(20)
    ]
    data_dir = write_tables(tmp_path, shoppers=members)
    assert [
        row.prediction for row in churn.churn_model_rollout(spark, data_dir).collect()
    ] == [None] * 80
    assert churn.classifier_selection(spark, data_dir).count() == 0


def test_saved_segment_model_reproduces_holdout_predictions(spark, odd_dir, tmp_path):
    holdout_df = models.segment_softmax(spark, odd_dir, model_dir=str(tmp_path)).select(
        "shopper_id", "prediction"
    )
    all_predictions_df = churn.score_with_model(
        spark, f"{odd_dir}/shoppers.parquet", str(tmp_path)
    )
    assert set() < set(tuples(holdout_df)) < set(tuples(all_predictions_df))
