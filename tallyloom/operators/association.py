"""Measures of association between columns: correlations, trend lines and means with confidence intervals."""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    col,
    collect_set,
    count,
    covar_pop,
    explode,
    get,
    lit,
    posexplode,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
)

from tallyloom.functions.numeric import (
    all_finite,
    is_finite,
    zero_if_null,
    pearson,
    ratio_or_zero,
    has_multiple_values,
)
from tallyloom.operators.joins import lookup_join
from tallyloom.workspace import literal_table, materialize_summary


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each ordered column pair in one scan, using rows where both are finite."""
    pairs = list(combinations_with_replacement(columns, 2))
    pair_structs = (
        struct(col(a).cast("double").alias("x"), col(b).cast("double").alias("y"))
        for a, b in pairs
    )
    pairs_df = df.select(
        posexplode(array(*pair_structs)).alias("pair_no", "pair")
    ).select("pair_no", "pair.*")
    pair_stats = pairs_df.filter(all_finite("x", "y")).groupBy("pair_no")
    pair_stats = pair_stats.agg(
        count("*").alias("pair_count"), pearson("x", "y").alias("correlation")
    )
    cells = sorted(
        {
            (pair_no, *names)
            for pair_no, (a, b) in enumerate(pairs)
            for names in ((a, b), (b, a))
        }
    )
    matrix = literal_table(
        df.sparkSession, cells, "pair_no int, column_a string, column_b string"
    )
    return (
        lookup_join(matrix, pair_stats, "pair_no", "left")
        .drop("pair_no")
        .fillna({"pair_count": 0})
    )


def fit_trend_lines(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Fit a least-squares regression of ``y`` on ``x`` per group. Coefficients are null where ``x`` is constant."""
    slope = when(
        has_multiple_values(x),
        when(has_multiple_values(y), try_divide(covar_pop(x, y), var_pop(x))).otherwise(
            0.0
        ),
    )
    return (
        df.filter(all_finite(x, y))
        .groupBy(*by)
        .agg(
            count("*").alias("row_count"),
            slope.alias("slope"),
            (avg(y) - slope * avg(x)).alias("intercept"),
            (pearson(x, y) ** 2).alias("r_squared"),
        )
    )


def mean_confidence_intervals(
    df: DataFrame, value: str, by: Sequence[str] = (), z: float = 1.96
) -> DataFrame:
    """Compute each group's mean with a confidence interval of +/- ``z`` standard errors (95% by default)."""
    mean = avg(value)
    margin = z * try_divide(stddev_samp(value), sqrt(count("*")))
    return (
        df.filter(is_finite(value))
        .groupBy(*by)
        .agg(
            count("*").alias("row_count"),
            mean.alias("mean_value"),
            (mean - margin).alias("interval_low"),
            (mean + margin).alias("interval_high"),
        )
    )


def profile_distances(
    cells: DataFrame, row: str, column: str, value: str, row_labels: Sequence
) -> DataFrame:
    """Compute pairwise Euclidean distances between heat map rows after min-max scaling each column to [0, 1].

    ``cells`` is the heat map in long format, with missing cells treated as 0. ``row_labels`` lists the rows to compare;
    those with no cells are excluded. There may be any number of columns.
    """
    cells = materialize_summary(
        cells.select(row, column, value).filter(col(row).isin(*row_labels))
    )
    present_labels = sorted(cells.agg(collect_set(row)).first()[0])
    cell_values = array(
        *(
            zero_if_null(F.sum(when(col(row) == label, col(value))))
            for label in present_labels
        )
    )
    column_vectors = cells.groupBy(column).agg(
        cell_values.cast("array<double>").alias("heights")
    )
    index_pairs = lit(
        [list(pair) for pair in combinations(range(len(present_labels)), 2)]
    ).cast("array<array<int>>")
    a, b = col("pair")[0], col("pair")[1]
    scaled_diff = ratio_or_zero(
        get("heights", a) - get("heights", b),
        array_max("heights") - array_min("heights"),
    )
    labels = lit(present_labels).cast(f"array<{dict(cells.dtypes)[row]}>")
    return (
        column_vectors.withColumn("pair", explode(index_pairs))
        .groupBy(get(labels, a).alias(f"{row}_a"), get(labels, b).alias(f"{row}_b"))
        .agg(sqrt(F.sum(scaled_diff * scaled_diff)).alias("distance"))
    )
