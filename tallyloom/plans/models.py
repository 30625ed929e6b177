"""Member models for spend, ad clicks, churn and segmentation.

All models use the same holdout set (member IDs ending in 0, 1 or 2) so that their metrics are comparable. When
``model_dir`` is set, the job saves its fitted model there for use by ``churn.score_with_model``.
"""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, get, isnotnull, lit, size, when

from tallyloom.functions.numeric import all_finite, all_not_null
from tallyloom.learning import (
    classifiers,
    clustering,
    evaluation,
    kernel_svm,
    linear,
    neighbours,
)
from tallyloom.learning.classifiers import Classifier
from tallyloom.learning.features import CategoryEncoder, Scaler
from tallyloom.learning.forest import ForestLearner
from tallyloom.learning.network import NetworkLearner
from tallyloom.learning.scorer import Scorer
from tallyloom.learning.training import Trainer
from tallyloom.operators.sampling import random_split, split_by_last_digit
from tallyloom.plans import job
from tallyloom.plans.members import CATEGORIES, USAGE_MEASURES, age_or_typical
from tallyloom.plans.scoring import publish_classification
from tallyloom.sources.reports import Report
from tallyloom.sources.tables import read_table
from tallyloom.workspace import literal_table

SIGNALS = tuple(f"signal_{index}" for index in range(10))
SEGMENTS = 10


def _read_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shoppers")


def signal_columns() -> dict[str, Column]:
    """Return one column per element of ``signals``. All are null unless the array has the expected length."""
    return {
        name: when(size("signals") == len(SIGNALS), get("signals", i))
        for i, name in enumerate(SIGNALS)
    }


def _with_signals(members: DataFrame) -> DataFrame:
    return members.withColumns(signal_columns()).filter(all_finite(*SIGNALS))


def _fit_standardising_scorer(
    members: DataFrame, feature_cols: Sequence[str]
) -> Scorer:
    return Scorer(feature_cols, Scaler.fit(members, feature_cols))


def _build_examples(
    members: DataFrame, feature_cols: Sequence[str], label_col: str | None
) -> DataFrame:
    return _fit_standardising_scorer(members, feature_cols).examples(
        members, "shopper_id", label_col
    )


def _read_churn_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_members(spark, data_dir).filter(
        col("churned").isin(0, 1) & all_finite(*USAGE_MEASURES)
    )


def _fit_and_test(
    trainer: Trainer,
    scorer: Scorer,
    df: DataFrame,
    label_col: str,
    model_dir: str | None,
) -> DataFrame:
    """Fit a model and return the test set with predictions. Predictions are null if the training set is empty."""
    train, test = split_by_last_digit(
        scorer.examples(df, "shopper_id", label_col), "id"
    )
    model = Classifier(None) if train.isEmpty() else trainer.fit(train)
    if model_dir:
        replace(scorer, model=model).save(df.sparkSession, model_dir)
    return model.predict(test)


def _publish_predictions(
    report: Report, scored: DataFrame, label_col: str, *output_cols
) -> DataFrame:
    predictions = scored.select(
        col("id").alias("shopper_id"), col("label").alias(label_col), *output_cols
    )
    return publish_classification(report, predictions, label_col)


@job
def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature vectors for complete member records: age, usage measures, and one-hot encoded sex and channel."""
    members = _read_members(spark, data_dir).filter(
        all_finite(*USAGE_MEASURES) & all_not_null(*CATEGORIES)
    )
    members = members.withColumn("age", age_or_typical("age", "tier"))
    encoded = CategoryEncoder.fit(members, CATEGORIES).with_array(
        members, ["age", *USAGE_MEASURES]
    )
    return encoded.select("shopper_id", "clicked_ad", "features")


@job
def standard_scale(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Standardise the usage measures to zero mean and unit variance, and publish the fitted ``scaler`` for reuse."""
    usage = _read_members(spark, data_dir).select("shopper_id", *USAGE_MEASURES)
    scaler = Scaler.fit(usage, USAGE_MEASURES)
    Report(spark, output_dir).publish("scaler", scaler.to_table(spark))
    return scaler.transform(usage)


@job
def train_test_split(
    spark: SparkSession, data_dir: str, *, test_share: float = 0.3, seed: int = 101
) -> DataFrame:
    """Assign each member to ``train`` or ``test`` using a reproducible random split."""
    split_name = random_split("shopper_id", test_share, seed)
    return _read_members(spark, data_dir).select(
        "shopper_id", split_name.alias("split_name")
    )


@job
def spend_regression(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Regress yearly spend on usage by least squares. Return the coefficients and test metrics, one row per term."""
    members = _read_members(spark, data_dir).filter(
        all_finite("yearly_spend", *USAGE_MEASURES)
    )
    train, test = split_by_last_digit(members, "shopper_id")
    model, train_rows = linear.fit_least_squares(train, USAGE_MEASURES, "yearly_spend")
    scored = test.select(
        "shopper_id", "yearly_spend", model.column().alias("prediction")
    )
    scored = scored.withColumn("residual", col("yearly_spend") - col("prediction"))
    scored = Report(spark, output_dir).publish("predictions", scored)
    metrics = evaluation.compute_regression_metrics(
        scored, "yearly_spend", "prediction"
    )
    metrics = metrics.withColumnRenamed("row_count", "test_rows")
    fit_summary = {
        "intercept": model.intercept,
        **model.coefficients,
        "train_rows": train_rows,
    }
    terms = metrics.withColumns(
        {term: lit(value).cast("double") for term, value in fit_summary.items()}
    )
    return terms.unpivot([], terms.columns, "term", "estimate")


@job
def churn_decision_tree(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict churn on the holdout set with a single unpruned decision tree."""
    tree = ForestLearner(tree_count=1, randomised=False)
    scored = _fit_and_test(
        tree,
        Scorer(USAGE_MEASURES),
        _read_churn_members(spark, data_dir),
        "churned",
        model_dir,
    )
    return _publish_predictions(
        Report(spark, output_dir), scored, "churned", "prediction"
    )


@job
def churn_random_forest(
    spark: SparkSession,
    data_dir: str,
    *,
    trees: int = 100,
    max_depth: float = math.inf,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict churn on the holdout set with a random forest."""
    forest = ForestLearner(trees, max_depth)
    scored = _fit_and_test(
        forest,
        Scorer(USAGE_MEASURES),
        _read_churn_members(spark, data_dir),
        "churned",
        model_dir,
    )
    return _publish_predictions(
        Report(spark, output_dir), scored, "churned", "prediction"
    )


@job
def churn_neural_network(
    spark: SparkSession,
    data_dir: str,
    *,
    hidden_layers: Sequence[int] = (10, 20, 10),
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict churn on the holdout set with a small feed-forward ReLU network."""
    members = _read_churn_members(spark, data_dir)
    network = NetworkLearner(hidden_layers)
    scored = _fit_and_test(
        network,
        _fit_standardising_scorer(members, USAGE_MEASURES),
        members,
        "churned",
        model_dir,
    )
    return _publish_predictions(
        Report(spark, output_dir), scored, "churned", "prediction"
    )


@job
def churn_kernel_svm(
    spark: SparkSession,
    data_dir: str,
    *,
    c: float = 1.0,
    gamma: float = 0.25,
    landmarks: int = kernel_svm.NUM_LANDMARKS,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict churn on the holdout set with an RBF-kernel SVM.

    The model is fitted on all training rows; ``landmarks`` of them are used to approximate the kernel.
    """
    members = _read_churn_members(spark, data_dir)
    svm = kernel_svm.SvmLearner(c, gamma, landmarks)
    scored = _fit_and_test(
        svm,
        _fit_standardising_scorer(members, USAGE_MEASURES),
        members,
        "churned",
        model_dir,
    )
    return _publish_predictions(
        Report(spark, output_dir), scored, "churned", "prediction"
    )


@job
def svm_grid_search(
    spark: SparkSession,
    data_dir: str,
    *,
    cs: Sequence[float] = (0.1, 1.0, 10.0, 100.0, 1000.0),
    gammas: Sequence[float] = (1.0, 0.1, 0.01, 0.001, 0.0001),
    landmarks: int = kernel_svm.NUM_LANDMARKS,
    output_dir: str | None = None,
) -> DataFrame:
    """Tune the churn SVM by cross-validated grid search, then refit the best model and score the holdout set."""
    schema = "c double, gamma double, cv_accuracy double, is_best boolean, test_accuracy double"
    train, test = split_by_last_digit(
        _build_examples(
            _read_churn_members(spark, data_dir), USAGE_MEASURES, "churned"
        ),
        "id",
    )
    search = kernel_svm.grid_search(train, cs, gammas, landmarks)
    if search is None:
        return literal_table(spark, [], schema)
    scored = _publish_predictions(
        Report(spark, output_dir),
        test,
        "churned",
        search.best.prediction().alias("prediction"),
    )
    test_accuracy = scored.agg(
        avg((col("churned") == col("prediction")).cast("double"))
    ).first()[0]
    best_params = (search.best.c, search.best.kernel.gamma)
    rows = [
        (
            *params,
            cv_accuracy,
            params == best_params,
            test_accuracy if params == best_params else None,
        )
        for params, cv_accuracy in search.accuracies.items()
    ]
    return literal_table(spark, rows, schema)


@job
def segment_softmax(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict each holdout member's segment with softmax regression on the signal features."""
    members = _with_signals(
        _read_members(spark, data_dir).filter(
            col("true_segment").between(0, SEGMENTS - 1)
        )
    )
    scored = _fit_and_test(
        classifiers.make_softmax_learner(SEGMENTS),
        Scorer(SIGNALS),
        members,
        "true_segment",
        model_dir,
    )
    return _publish_predictions(
        Report(spark, output_dir), scored, "true_segment", "probabilities", "prediction"
    )


def _segment_neighbours(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    members = _with_signals(
        _read_members(spark, data_dir).filter(isnotnull("true_segment"))
    )
    return neighbours.nearest_neighbours(
        *split_by_last_digit(_build_examples(members, SIGNALS, "true_segment"), "id"), k
    )


@job
def knn_classify(
    spark: SparkSession, data_dir: str, *, k: int = 23, output_dir: str | None = None
) -> DataFrame:
    """Predict each holdout member's segment by majority vote of its exact ``k`` nearest neighbours."""
    votes = neighbours.majority_vote(_segment_neighbours(spark, data_dir, k))
    return _publish_predictions(
        Report(spark, output_dir), votes, "true_segment", "prediction", "votes"
    )


@job
def knn_error_curve(
    spark: SparkSession, data_dir: str, *, max_k: int = 39
) -> DataFrame:
    """Compute the holdout error of the k-NN classifier for every k up to ``max_k``."""
    return neighbours.compute_error_curve(
        _segment_neighbours(spark, data_dir, max_k), max_k
    )


@job
def approximate_neighbours(
    spark: SparkSession, data_dir: str, *, k: int = 23, recall: float = 0.95
) -> DataFrame:
    """Find holdout members' approximate nearest neighbours at the target ``recall``. Cheaper than an exact search."""
    train, test = split_by_last_digit(
        _build_examples(_with_signals(_read_members(spark, data_dir)), SIGNALS, None),
        "id",
    )
    matches = neighbours.nearest_neighbours_at_recall(train, test, k, recall)
    return matches.select(
        col("id").alias("shopper_id"), "neighbour_rank", "neighbour_id", "distance"
    )


@job
def kmeans_segments(
    spark: SparkSession, data_dir: str, *, k: int = 4, output_dir: str | None = None
) -> DataFrame:
    """Run k-means on the members' signals and cross-tabulate the clusters against the true segments."""
    examples = _build_examples(
        _with_signals(_read_members(spark, data_dir)), SIGNALS, "true_segment"
    )
    centres = clustering.fit_centres(examples, k)
    clustered = clustering.assign_clusters(examples, centres).drop("features")
    report = Report(spark, output_dir)
    clustered = report.publish(
        "clusters",
        clustered.withColumnsRenamed({"id": "shopper_id", "label": "true_segment"}),
    )
    report.publish_all(
        {
            "centres": literal_table(
                spark, enumerate(centres), "cluster_no int, centre array<double>"
            ),
            "cluster_segments": clustered.groupBy("cluster_no", "true_segment").agg(
                F.count("*").alias("row_count")
            ),
        }
    )
    return clustered


@job
def principal_components(
    spark: SparkSession, data_dir: str, *, count: int = 2, output_dir: str | None = None
) -> DataFrame:
    """Project the members' standardised signals onto the first ``count`` principal components (pc1, pc2, ...)."""
    members = _with_signals(_read_members(spark, data_dir))
    components = {
        f"pc{i}": pc for i, pc in enumerate(linear.fit_pca(members, SIGNALS, count), 1)
    }
    loadings = [
        (name, pc.variance, *item)
        for name, pc in components.items()
        for item in pc.loadings.items()
    ]
    schema = "component string, variance double, feature string, loading double"
    Report(spark, output_dir).publish(
        "loadings", literal_table(spark, loadings, schema)
    )
    return members.select(
        "shopper_id",
        *(pc.score.column().alias(name) for name, pc in components.items()),
    )


@job
def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix of true versus declared segments, including pairs with no members."""
    counts = evaluation.confusion_counts(
        _read_members(spark, data_dir), "true_segment", "declared_segment"
    )
    return evaluation.complete_confusion_matrix(counts)


@job
def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class and overall precision, recall and F1 of the declared segments against the true segments."""
    return evaluation.class_scores(
        _read_members(spark, data_dir), "true_segment", "declared_segment"
    )
