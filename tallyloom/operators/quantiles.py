"""Exact quantiles and quantile-based summary statistics for groups of any size.

Spark's ``percentile`` collects a group's distinct values in a single task. This module counts them first and then ranks
them across tasks, so the input is scanned once and all later stages operate on the counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    percentile_approx,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from tallyloom.functions.numeric import zero_if_null
from tallyloom.operators.joins import join_group_summary
from tallyloom.operators.ordering import with_running_total
from tallyloom.workspace import materialize_summary

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}

_SKETCH_BITS = 14


def cumulative_value_counts(
    df: DataFrame, value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's distinct values with their count (``copies``, zero for null) and its ``running_total``.

    ``group_count`` and ``group_sum`` hold the count and sum of all values in the group.
    """
    counts_df = df.groupBy(*by, col(value).alias("value")).agg(
        F.count(value).alias("copies")
    )
    weighted_value = col("value").cast("double") * col("copies")
    return with_running_total(
        counts_df,
        by,
        ["value"],
        "copies",
        group_count="copies",
        group_sum=weighted_value,
    )


def exact_quantile(p: float) -> Column:
    """Aggregate ``cumulative_value_counts`` output to the linearly interpolated value at position ``p * (n - 1)``."""
    position = (col("group_count") - 1) * p
    lower, upper = (
        F.min(when(col("running_total") > index, col("value"))).cast("double")
        for index in (floor(position), ceil(position))
    )
    return lower + F.max(position - floor(position)) * (upper - lower)


def _quartiles() -> list[Column]:
    return [exact_quantile(p).alias(name) for name, p in QUARTILES.items()]


def describe(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute count, mean, sample and population stddev, min, max and exact quartiles per group, ignoring nulls."""
    count = zero_if_null(F.sum("copies"))
    mean = try_divide("group_sum", "group_count")
    # Sum squared deviations from the mean for numerical stability when values are large and close together.
    sum_of_squares = F.sum(col("copies") * (col("value") - mean) ** 2)
    grouped = cumulative_value_counts(df, value, by).groupBy(*by)
    return grouped.agg(
        count.alias("value_count"),
        F.max(mean).alias("mean_value"),
        sqrt(try_divide(sum_of_squares, count - 1)).alias("std_sample"),
        sqrt(try_divide(sum_of_squares, count)).alias("std_population"),
        F.min("value").alias("min_value"),
        *_quartiles(),
        F.max("value").alias("max_value"),
    )


def box_plot_stats(
    df: DataFrame, value: str, by: Sequence[str] = (), iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute quartiles, whiskers and the count of outliers (more than ``iqr_multiplier`` IQRs below Q1 or above Q3)."""
    ranked_df = cumulative_value_counts(df.dropna(subset=value), value, by)
    quartiles_df = materialize_summary(
        ranked_df.groupBy(*by).agg(F.sum("copies").alias("value_count"), *_quartiles())
    )
    margin = iqr_multiplier * (col("q3") - col("q1"))
    is_inlier = col("value").between(col("q1") - margin, col("q3") + margin)
    return (
        join_group_summary(ranked_df.select(*by, "value", "copies"), quartiles_df, by)
        .groupBy(quartiles_df.columns)
        .agg(
            F.min(when(is_inlier, col("value"))).alias("low_whisker"),
            F.max(when(is_inlier, col("value"))).alias("high_whisker"),
            F.sum(when(is_inlier, 0).otherwise(col("copies"))).alias("outlier_count"),
        )
    )


def approx_describe(
    df: DataFrame,
    value: str,
    distinct_col: str,
    by: Sequence[str] = (),
    rank_error: float = 0.002,
) -> DataFrame:
    """Compute approximate quartiles and ``distinct_count`` in a single pass, using fixed memory per group.

    Count, min and max are exact. The distinct count of ``distinct_col`` has a standard error below 1%.
    """
    # Hash the values first because the HLL sketch ignores empty strings.
    hashed_value = when(isnotnull(distinct_col), xxhash64(distinct_col))
    summary_df = df.groupBy(*by).agg(
        F.count(value).alias("value_count"),
        F.min(value).alias("min_value"),
        percentile_approx(value, list(QUARTILES.values()), round(1 / rank_error)).alias(
            "quartiles"
        ),
        F.max(value).alias("max_value"),
        hll_sketch_estimate(hll_sketch_agg(hashed_value, _SKETCH_BITS)).alias(
            "distinct"
        ),
    )
    quartiles = (
        get("quartiles", index).alias(name) for index, name in enumerate(QUARTILES)
    )
    return summary_df.select(
        *by,
        "value_count",
        "min_value",
        *quartiles,
        "max_value",
        col("distinct").alias("distinct_count"),
    )
