"""Long-to-wide reshaping. Callers specify the output columns, so the width of a result never depends on the data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    map_from_entries,
    posexplode,
    struct,
    transform_values,
)

from tallyloom.functions.dates import DayRange
from tallyloom.operators.joins import outer_join_all, stack


def pivot_table(
    df: DataFrame,
    index: Sequence[str],
    pivot_col: str,
    columns: Mapping[object, str],
    measure: Column,
) -> DataFrame:
    """Pivot on ``pivot_col``, returning one row per ``index`` with the aggregate ``measure`` in each cell.

    ``columns`` maps pivot values to output column names. Other values are ignored, and cells with no rows are null.
    """
    cells_df = (
        df.filter(col(pivot_col).isin(list(columns)))
        .groupBy(*index, pivot_col)
        .agg(measure.alias("_cell"))
    )
    return (
        cells_df.groupBy(*index)
        .pivot(pivot_col, list(columns))
        .agg(F.max("_cell"))
        .toDF(*index, *columns.values())
    )


def crosstab(
    df: DataFrame, index: Sequence[str], pivot_col: str, columns: Mapping[object, str]
) -> DataFrame:
    """Return a pivot table of row counts."""
    return pivot_table(df, index, pivot_col, columns, count("*"))


def transpose(
    df: DataFrame, key: str, columns: Mapping[object, str], data_type: str
) -> DataFrame:
    """Transpose a table with one row per ``key`` into one row per non-key column, named in ``measure``.

    ``columns`` maps key values to output column names. A key with no matching row produces an all-null column.
    """
    measures = [name for name in df.columns if name != key]
    packed_df = df.select(
        key, array(*(col(name).cast(data_type) for name in measures)).alias("_values")
    )
    values_by_key = map_from_entries(collect_list(struct(key, "_values"))).alias(
        "_by_key"
    )
    wide_df = packed_df.filter(col(key).isin(list(columns))).agg(values_by_key)
    exploded_df = wide_df.select(
        "*", posexplode(lit(measures)).alias("_index", "measure")
    )
    exploded_df = exploded_df.withColumn(
        "_cells", transform_values("_by_key", lambda _, values: get(values, "_index"))
    )
    return exploded_df.select(
        "measure",
        *(col("_cells")[lit(value)].alias(name) for value, name in columns.items())
    )


def union_with_labels(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union named DataFrames into one long table, recording each row's source name in ``label_col``."""
    return stack(
        [df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()]
    )


def fill_missing_days(daily_df: DataFrame, day: str, day_range: DayRange) -> DataFrame:
    """Add a zero-filled row for each day in ``day_range`` that is missing from a table with one row per day."""
    aligned_df = outer_join_all(
        [daily_df, day_range.calendar(daily_df.sparkSession, day)], day
    )
    filled_cols = {
        name: coalesce(name, lit(0).cast(data_type))
        for name, data_type in daily_df.dtypes
        if name != day
    }
    return aligned_df.withColumns(filled_cols)
