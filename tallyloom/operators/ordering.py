"""Row indexing, running totals and top-k selection without sorting a whole table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    monotonically_increasing_id,
    posexplode,
    row_number,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
)

from tallyloom.functions import ColumnOrName, as_column
from tallyloom.operators.joins import lookup_join
from tallyloom.workspace import literal_table, materialize

# monotonically_increasing_id stores the row offset in this many low bits and the partition ID in the bits above.
_ROW_OFFSET_BITS = 33

# Limits up to this size use a per-task heap instead of a global sort.
_MAX_HEAD_ROWS = 10_000


def with_row_index(
    df: DataFrame, order: Sequence[ColumnOrName], name: str = "row_position"
) -> DataFrame:
    """Add a row index from 0 to n - 1 in the given order.

    Range partitions are sorted and indexed in parallel, then offset by the row counts of the preceding partitions.
    Partition boundaries come from sampling, so the partitions are materialized before they are counted.
    """
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = materialize(
        partitioned.withColumn("_slot", monotonically_increasing_id())
    )
    indexed = indexed.withColumn("_range", shiftright("_slot", _ROW_OFFSET_BITS))
    offsets, preceding_rows = [], 0
    for partition_id, row_count in sorted(indexed.groupBy("_range").count().collect()):
        offsets.append(
            (partition_id, preceding_rows - (partition_id << _ROW_OFFSET_BITS))
        )
        preceding_rows += row_count
    joined = lookup_join(
        indexed,
        literal_table(df.sparkSession, offsets, "_range bigint, _shift bigint"),
        "_range",
    )
    return joined.select(*df.columns, (col("_slot") + col("_shift")).alias(name))


def first_rows(df: DataFrame, order: Sequence[ColumnOrName], limit: int) -> DataFrame:
    """Return the first ``limit`` rows in the given order. Only small results are collected into a single task."""
    if limit <= _MAX_HEAD_ROWS:
        return df.orderBy(*order).limit(limit)
    return (
        with_row_index(df, order, "_position")
        .filter(col("_position") < limit)
        .drop("_position")
    )


def rows_between(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    start: int = 0,
    stop: int | None = None,
) -> DataFrame:
    """Return the rows with ``start <= row_position < stop`` in the given order."""
    if stop is not None and stop <= _MAX_HEAD_ROWS:
        df = first_rows(df, order, stop)
    indexed = with_row_index(df, order).filter(col("row_position") >= start)
    return indexed if stop is None else indexed.filter(col("row_position") < stop)


def with_running_total(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    weight: str,
    **group_sums: ColumnOrName,
) -> DataFrame:
    """Add a per-group ``running_total`` of ``weight``, including the current row, and any totals in ``group_sums``.

    A group may span many range partitions. Windows run within one partition, or over one subtotal per partition.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order).withColumn("_range", spark_partition_id())
    )
    sum_columns = {"_subtotal": weight, **group_sums}
    subtotals = partitioned.groupBy(*by, "_range").agg(
        *(F.sum(value).alias(name) for name, value in sum_columns.items())
    )
    running_window = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = subtotals.select(
        *by,
        "_range",
        (
            F.sum("_subtotal").over(running_window.partitionBy(*by).orderBy("_range"))
            - col("_subtotal")
        ).alias("_carried"),
        *(F.sum(name).over(Window.partitionBy(*by)).alias(name) for name in group_sums),
    )
    local_totals = partitioned.withColumn(
        "_within",
        F.sum(weight).over(running_window.partitionBy(*by, "_range").orderBy(*order)),
    )
    return lookup_join(local_totals, offsets, [*by, "_range"], match_nulls=True).select(
        *df.columns,
        (col("_carried") + col("_within")).alias("running_total"),
        *group_sums,
    )


def top_k(
    df: DataFrame,
    k: int,
    score: ColumnOrName,
    tiebreakers: Sequence[str],
    name: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows by non-null numeric score, ranked from 1. Ties sort by ``tiebreakers`` ascending."""
    score = as_column(score)
    top_rows = df.filter(score.isNotNull()).orderBy(score.desc(), *tiebreakers).limit(k)
    ranked = top_rows.agg(
        sort_array(
            collect_list(struct(-score, *tiebreakers, struct("*").alias("_row")))
        ).alias("_best")
    )
    return ranked.select(posexplode("_best")).select(
        (col("pos") + 1).alias(name), "col._row.*"
    )


def top_k_per_group(
    df: DataFrame,
    k: int,
    by: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    name: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1.

    Spark keeps only ``k`` rows per group in each task before shuffling.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(name, rank).filter(col(name) <= k)
