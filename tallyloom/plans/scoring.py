"""Shared helpers for publishing holdout predictions and their evaluation metrics."""

from pyspark.sql import DataFrame

from tallyloom.learning import evaluation
from tallyloom.operators.reshape import union_with_labels
from tallyloom.sources.reports import Report


def publish_classification(
    report: Report, predictions: DataFrame, label_col: str, prefix: str = ""
) -> DataFrame:
    """Publish ``predictions`` with confusion counts and per-class metrics, and return the stored predictions."""
    predictions = report.publish(f"{prefix}predictions", predictions)
    report.publish_all(
        {
            f"{prefix}confusion_counts": evaluation.confusion_counts(
                predictions, label_col, "prediction"
            ),
            f"{prefix}class_scores": evaluation.class_scores(
                predictions, label_col, "prediction"
            ),
        }
    )
    return predictions


def publish_estimates(
    report: Report, predictions: DataFrame, label_col: str, *prediction_cols: str
) -> DataFrame:
    """Publish ``predictions`` with one ``errors`` row per prediction column, and return the stored predictions."""
    predictions = report.publish("predictions", predictions)
    metrics = {
        name: evaluation.compute_regression_metrics(predictions, label_col, name)
        for name in prediction_cols
    }
    report.publish("errors", union_with_labels(metrics, "estimate"))
    return predictions
