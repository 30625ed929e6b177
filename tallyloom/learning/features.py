"""Feature transformers that are fitted once and can then be applied to new data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    array_repeat,
    avg,
    col,
    concat,
    from_json,
    lit,
    size,
    stddev_pop,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from tallyloom.functions.numeric import finite_or_null, has_multiple_values
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.ordering import with_row_index
from tallyloom.workspace import literal_table, materialize_summary


@dataclass(frozen=True)
class Scaler:
    """Standard scaler using the mean and population standard deviation of each column's finite values.

    A constant column has a standard deviation of 0.
    """

    moments: Mapping[str, tuple[float | None, float]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        def compute_moments(name: str) -> Column:
            constant = array(F.min(name), lit(0.0))
            return when(
                has_multiple_values(name), array(avg(name), stddev_pop(name))
            ).otherwise(constant)

        finite_df = df.select(
            *(finite_or_null(col(name).cast("double")).alias(name) for name in columns)
        )
        return cls(
            dict(
                zip(
                    columns,
                    map(tuple, finite_df.agg(*map(compute_moments, columns)).first()),
                )
            )
        )

    @classmethod
    def from_table(cls, moments_df: DataFrame) -> "Scaler":
        return cls(
            {row.column_name: (row.mean, row.deviation) for row in moments_df.collect()}
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the scaler as one row per column. Use ``from_table`` to restore it."""
        rows = [(name, *moments) for name, moments in self.moments.items()]
        return literal_table(
            spark, rows, "column_name string, mean double, deviation double"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Centre and scale the fitted columns. Non-finite values become null."""
        scaled_columns = {}
        for name, (mean, stddev) in self.moments.items():
            scaled_columns[name] = (finite_or_null(name) - mean) / (stddev or 1.0)
        return df.withColumns(scaled_columns)


@dataclass(frozen=True)
class CategoryEncoder:
    """One-hot encoder for string columns of any cardinality.

    The ``slots`` lookup table maps each column ``name`` and ``value`` to its one-hot index (``slot``), ordered by
    column and then by value. Each column's first value is dropped as the reference category. Nulls and values not seen
    during fitting also have no index.
    """

    columns: Sequence[str]
    slots: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "CategoryEncoder":
        levels = materialize_summary(
            df.unpivot([], list(columns), "name", "value").dropna().distinct()
        )
        vocab = lookup_join(
            levels,
            levels.groupBy("name").agg(F.min("value").alias("value")),
            ["name", "value"],
            "anti",
        )
        sort_keys = [array_position(lit(list(columns)), col("name")), "value"]
        return cls(
            columns, materialize_summary(with_row_index(vocab, sort_keys, "slot"))
        )

    def with_array(
        self, df: DataFrame, numeric_cols: Sequence[str], output_col: str = "features"
    ) -> DataFrame:
        """Add an array column containing ``numeric_cols`` followed by the one-hot indicators."""
        zeros = array_repeat(lit(0), self.slots.count())
        indicators = F.transform(
            zeros, lambda _, index: array_contains("_slots", index).cast("double")
        )
        return (
            self._with_slots(df)
            .withColumn(output_col, concat(array(*numeric_cols), indicators))
            .drop("_slots")
        )

    def with_vector(
        self, df: DataFrame, numeric_cols: Sequence[str], output_col: str = "features"
    ) -> DataFrame:
        """Add the ``with_array`` features as a sparse MLlib vector, whose memory use is independent of cardinality."""
        category_indices = F.transform(
            "_slots", lambda index: index + len(numeric_cols)
        )
        fields = struct(
            lit(0).alias("type"),
            lit(len(numeric_cols) + self.slots.count()).alias("size"),
            concat(lit(list(range(len(numeric_cols)))), category_indices).alias(
                "indices"
            ),
            concat(array(*numeric_cols), array_repeat(lit(1.0), size("_slots"))).alias(
                "values"
            ),
        )
        # A JSON round trip is the only way to build a sparse vector with built-in Spark functions.
        vector = from_json(
            to_json(struct(fields.alias(output_col))),
            StructType().add(output_col, VectorUDT()),
        )[output_col]
        return self._with_slots(df).withColumn(output_col, vector).drop("_slots")

    def _with_slots(self, df: DataFrame) -> DataFrame:
        index_cols = [f"_slot_{i}" for i in range(len(self.columns))]
        for column, index_col in zip(self.columns, index_cols):
            lookup_df = self.slots.filter(col("name") == column).select("value", "slot")
            df = lookup_join(df, lookup_df.toDF(column, index_col), column, "left")
        return df.withColumn("_slots", array_compact(array(*index_cols))).drop(
            *index_cols
        )
