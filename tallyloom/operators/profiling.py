"""Data profiling: value frequencies, column statistics and min/max rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    lit,
    posexplode,
    struct,
    when,
)

from tallyloom.functions.numeric import zero_if_null
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.ordering import top_k
from tallyloom.workspace import literal_table


def value_counts(df: DataFrame, *columns: str, name: str = "row_count") -> DataFrame:
    """Count the occurrences of each combination of non-null values."""
    return df.dropna(subset=columns).groupBy(*columns).agg(count("*").alias(name))


def most_frequent(
    df: DataFrame, column: str, k: int, name: str = "row_count"
) -> DataFrame:
    """Return the ``k`` most frequent values with their rank in ``place``. Ties go to the smallest value."""
    return top_k(value_counts(df, column, name=name), k, name, [column])


def describe_values(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the non-null count, null count, exact distinct count and most frequent value for each group.

    Ties go to the smallest value.
    """
    counts_df = df.groupBy(*by, value).agg(
        count(value).alias("_present"), count("*").alias("_rows")
    )
    top_entry = F.min(struct(-col("_present"), col(value).alias("value")))
    return counts_df.groupBy(*by).agg(
        zero_if_null(F.sum("_present")).alias("present_count"),
        zero_if_null(F.sum(col("_rows") - col("_present"))).alias("null_count"),
        count(value).alias("distinct_count"),
        top_entry["value"].alias("top_value"),
        zero_if_null(F.max("_present")).alias("top_count"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's name, type and ``describe_values`` statistics in one scan, casting values to strings."""
    unpivoted_df = df.select(
        posexplode(array(*(col(name).cast("string") for name in df.columns)))
    )
    column_metadata = [
        (position, *name_and_type) for position, name_and_type in enumerate(df.dtypes)
    ]
    columns_df = literal_table(
        df.sparkSession,
        column_metadata,
        "pos int, column_name string, type_name string",
    )
    return (
        lookup_join(
            columns_df, describe_values(unpivoted_df, "col", ["pos"]), "pos", "left"
        )
        .drop("pos")
        .fillna(0)
    )


def extreme_rows(df: DataFrame, value: str) -> DataFrame:
    """Return all rows with the maximum or minimum ``value``, labeled ``max`` or ``min`` in column ``extreme``.

    The minimum and maximum are computed first so that the second scan can skip files that contain neither.
    """
    min_value, max_value = df.agg(F.min(value), F.max(value)).first()
    labels = array(
        when(col(value) == lit(max_value), "max"),
        when(col(value) == lit(min_value), "min"),
    )
    return df.filter(col(value).isin(min_value, max_value)).select(
        explode(array_compact(labels)).alias("extreme"), "*"
    )
