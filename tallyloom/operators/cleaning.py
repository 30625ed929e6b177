"""Missing-value handling and recoding. Null and NaN count as missing; empty strings do not."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    get,
    isnan,
    isnull,
    lit,
    nanvl,
    posexplode,
    try_element_at,
    when,
)

from tallyloom.functions import ColumnOrName
from tallyloom.operators.joins import join_group_summary
from tallyloom.operators.quantiles import exact_quantile, cumulative_value_counts
from tallyloom.workspace import materialize_summary


def missing_mask(df: DataFrame) -> DataFrame:
    """Return a boolean mask with the same shape as ``df`` that is true where a value is missing."""
    float_columns = {name for name, dtype in df.dtypes if dtype in ("float", "double")}
    return df.withColumns(
        {
            name: isnull(name) | isnan(name) if name in float_columns else isnull(name)
            for name in df.columns
        }
    )


def missing_patterns(df: DataFrame) -> DataFrame:
    """Return the ``row_count`` for each observed combination of ``missing_columns`` (a sorted array of names)."""
    patterns = missing_mask(df).groupBy(df.columns).agg(count("*").alias("_rows"))
    missing_columns = array_compact(
        array(*(when(col(name), name) for name in sorted(df.columns)))
    )
    return patterns.select(
        missing_columns.alias("missing_columns"), col("_rows").alias("row_count")
    )


def presence_counts(df: DataFrame) -> DataFrame:
    """Return one row per ``column_name`` with the total ``row_count`` and the non-missing ``present_count``."""
    present_counts = array(*(count_if(~col(name)) for name in df.columns))
    totals = missing_mask(df).agg(
        count("*").alias("row_count"), present_counts.alias("present")
    )
    exploded = totals.select(
        "*",
        posexplode(lit(df.columns).cast("array<string>")).alias("index", "column_name"),
    )
    return exploded.select(
        "column_name",
        "row_count",
        get("present", "index").cast("bigint").alias("present_count"),
    )


def drop_incomplete_columns(df: DataFrame) -> DataFrame:
    """Drop columns that contain any missing values."""
    missing_flags = (
        missing_mask(df).agg(*(bool_or(name) for name in df.columns)).first()
    )
    return df.select(
        [
            name
            for name, has_missing in zip(df.columns, missing_flags)
            if not has_missing
        ]
    )


def fill_with_mean(df: DataFrame, *columns: str) -> DataFrame:
    """Impute missing values in each given column with the mean of its non-missing values, if there are any."""
    means = (
        df.agg(*(avg(nanvl(name, lit(None))).alias(name) for name in columns))
        .first()
        .asDict()
    )
    return df.withColumns(
        {
            name: coalesce(nanvl(name, lit(None)), lit(mean))
            for name, mean in means.items()
        }
    )


def fill_with_group_median(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Impute missing values in ``column`` with the exact median of the row's group, if it has one."""
    df = df.withColumn(column, nanvl(column, lit(None)))
    medians = materialize_summary(
        cumulative_value_counts(df, column, by)
        .groupBy(*by)
        .agg(exact_quantile(0.5).alias("_median"))
    )
    filled = join_group_summary(df, medians, by).withColumn(
        column, coalesce(column, "_median")
    )
    return filled.select(df.columns)


def map_values(value: ColumnOrName, mapping: Mapping, default=None) -> Column:
    """Look up each value in a small dictionary, returning ``default`` for null and unmapped values."""
    lookup_map = create_map(*(lit(item) for pair in mapping.items() for item in pair))
    return coalesce(try_element_at(lookup_map, value), lit(default))


def fill_by_group(
    value: ColumnOrName, group: ColumnOrName, fill_values: Mapping, default=None
) -> Column:
    """Replace nulls with the constant in ``fill_values`` for the row's group."""
    return coalesce(value, map_values(group, fill_values, default))
