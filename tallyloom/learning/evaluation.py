"""Regression and classification metrics. Rows with a missing label or prediction are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    sqrt,
    struct,
)

from tallyloom.functions.numeric import ratio_or_zero
from tallyloom.operators.joins import stack
from tallyloom.operators.pages import PagedValues
from tallyloom.operators.profiling import value_counts
from tallyloom.workspace import materialize_summary

_SCORE_COLUMNS = ("precision_score", "recall_score", "f1_score")


def compute_regression_metrics(
    frame: DataFrame, truth: str, prediction: str
) -> DataFrame:
    """Return a single row with the MAE, MSE, RMSE and ``row_count``."""
    error = col(truth) - col(prediction)
    return frame.agg(
        avg(F.abs(error)).alias("mae"),
        avg(error * error).alias("mse"),
        sqrt(avg(error * error)).alias("rmse"),
        count(error).alias("row_count"),
    )


def confusion_counts(frame: DataFrame, truth: str, prediction: str) -> DataFrame:
    """Return the ``row_count`` for each observed pair of ``true_class`` and ``predicted_class``."""
    pairs_df = frame.select(
        col(truth).alias("true_class"), col(prediction).alias("predicted_class")
    )
    return value_counts(pairs_df, "true_class", "predicted_class")


def complete_confusion_matrix(counts_df: DataFrame) -> DataFrame:
    """Zero-fill ``confusion_counts`` to a square matrix over all true and predicted classes."""
    counts_df = materialize_summary(counts_df)
    classes_df = counts_df.select(explode(array("true_class", "predicted_class")))
    missing_df = PagedValues(classes_df.toDF("predicted_class")).missing_pairs(
        classes_df.toDF("true_class"), counts_df
    )
    return stack([counts_df, missing_df]).fillna({"row_count": 0})


def class_scores(frame: DataFrame, truth: str, prediction: str) -> DataFrame:
    """Return per-class precision, recall, F1 and support, followed by macro and weighted averages and accuracy."""
    exploded_df = frame.dropna(subset=[truth, prediction]).select(
        (col(truth) == col(prediction)).alias("hit"),
        posexplode(array(truth, prediction)).alias("role", "name"),
    )
    is_truth = col("role") == 0
    correct = count_if(is_truth & col("hit"))
    actual = count_if(is_truth)
    predicted = count_if(~is_truth)
    scores_df = exploded_df.groupBy(col("name").cast("string").alias("class_name")).agg(
        ratio_or_zero(correct, predicted).alias("precision_score"),
        ratio_or_zero(correct, actual).alias("recall_score"),
        ratio_or_zero(2 * correct, predicted + actual).alias("f1_score"),
        actual.alias("support"),
    )

    total = F.sum("support")
    weighted = [F.sum(col(score) * col("support")) / total for score in _SCORE_COLUMNS]
    # Support-weighted recall equals accuracy.
    summaries = {
        "macro avg": map(avg, _SCORE_COLUMNS),
        "weighted avg": weighted,
        "accuracy": [weighted[1]] * len(_SCORE_COLUMNS),
    }
    row_schema = scores_df.schema.toNullable()
    rows = array(
        *(
            struct(lit(name), *scores, total).cast(row_schema)
            for name, scores in summaries.items()
        )
    )
    return scores_df.unionByName(
        scores_df.agg(rows.alias("lines"))
        .select(inline("lines"))
        .dropna(subset="support")
    )
