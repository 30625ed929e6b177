"""Apply user-defined rules to DataFrames.

A rule is a function from a column to a column. Rules built from native Spark functions run in the JVM.
``vectorised_rule`` wraps a function as a pandas UDF, and ``scalar_rule``, the slowest option, as a scalar Python UDF. A
``GeneratorRule`` maps each input row to zero or more output rows.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    pandas_udf,
    struct,
    to_json,
    udf,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyloom.functions.numeric import zero_if_null
from tallyloom.operators.quantiles import cumulative_value_counts

Rule = Callable[[Column], Column]

_FULL_PRECISION_OPTIONS = {
    "timestampFormat": "y-M-d H:m:s.SSSSSS X",
    "timestampNTZFormat": "y-M-d H:m:s.SSSSSS",
}

_GROUPS_PER_BATCH = 10_000

# Generated rows may be large, so they are converted to Arrow in small chunks and flushed once they fill a batch.
_ROWS_PER_CHUNK = 256
_BATCH_BYTES = 1 << 20


def vectorised_rule(function: Callable, result_type: str) -> Rule:
    """Wrap ``function`` as a pandas UDF. Batches of values are exchanged as Series, and batches of rows as DataFrames."""
    return pandas_udf(lambda batch: function(batch), result_type)


def scalar_rule(function: Callable, result_type: str) -> Rule:
    """Wrap ``function`` as a scalar Python UDF. Structs are passed as ``Row`` objects and nulls as ``None``."""
    return udf(function, result_type, useArrow=True)


def apply_to_values(
    df: DataFrame, input_col: str, rule: Rule, output_col: str
) -> DataFrame:
    """Apply the rule to ``input_col`` and store the result in ``output_col``."""
    return df.withColumn(output_col, rule(col(input_col)))


def apply_to_rows(df: DataFrame, rule: Rule) -> DataFrame:
    """Apply the rule to each row and append the fields of the returned struct as columns."""
    return df.withColumn("_added", rule(struct("*"))).select(*df.columns, "_added.*")


@dataclass(frozen=True)
class GeneratorRule:
    """A rule whose function takes a ``Row`` of the given ``columns`` (all by default) and yields rows of ``schema``.

    The function may yield tuples, dicts or, for bulk output, Arrow record batches. Output is streamed, so the rows
    generated from one input row need not fit in memory. Returning None produces no rows.
    """

    function: Callable[[Row], Iterable | None]
    schema: str
    columns: Sequence[str] = ("*",)

    def over(self, df: DataFrame) -> DataFrame:
        row_type = to_arrow_type(StructType.fromDDL(self.schema))
        return df.select(*self.columns).mapInArrow(
            lambda batches: self.expand(batches, row_type), self.schema
        )

    def expand(
        self, batches: Iterable[pa.RecordBatch], row_type: pa.StructType
    ) -> Iterator[pa.RecordBatch]:
        """Expand one partition, evaluating the function lazily as output batches are consumed."""
        buffer, buffer_size = [], 0
        for chunk in self._pieces(batches, row_type):
            buffer.append(chunk)
            buffer_size += chunk.nbytes + len(chunk)
            if buffer_size >= _BATCH_BYTES:
                yield pa.concat_batches(buffer)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    def _pieces(
        self, batches: Iterable[pa.RecordBatch], row_type: pa.StructType
    ) -> Iterator[pa.RecordBatch]:
        results = (
            self.function(Row(**row)) for batch in batches for row in batch.to_pylist()
        )
        outputs = (item for result in results if result is not None for item in result)
        for item_type, run in groupby(outputs, type):
            if item_type is pa.RecordBatch:
                yield from (
                    batch.cast(pa.schema(row_type)) for batch in run if len(batch)
                )
            while chunk := list(islice(run, _ROWS_PER_CHUNK)):
                yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))


def expand_rows(df: DataFrame, rule: Rule | GeneratorRule) -> DataFrame:
    """Flat-map each row using a ``GeneratorRule`` or a rule that returns an array of structs (null gives no rows)."""
    if isinstance(rule, GeneratorRule):
        return rule.over(df)
    # A separate projection lets Spark prune columns the rule does not use; the coalesce prevents evaluating it twice.
    return df.select(rule(struct("*")).alias("_rows")).select(
        inline(coalesce("_rows", array()))
    )


@dataclass(frozen=True)
class MergeableEstimator:
    """An estimator that uses partial aggregation to handle groups of any size.

    ``summarise`` reduces an array of some of a group's values to a small state, ``merge`` combines two states and must
    be commutative, and ``finish`` converts the final state to the estimate. Only one state per group and task is shuffled.
    """

    summarise: Callable[[np.ndarray], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], float]

    def over(self, values_df: DataFrame) -> DataFrame:
        schema = values_df.select(
            "_group", lit(0).cast("bigint").alias("_count"), lit(b"").alias("_state")
        ).schema
        sorted_df = values_df.sortWithinPartitions("_group").withColumn(
            "_spelled", to_json("_group", _FULL_PRECISION_OPTIONS)
        )
        states_df = sorted_df.mapInArrow(self._summarise_runs, schema)
        finish_udf = scalar_rule(
            lambda states: float(
                self.finish(reduce(self.merge, map(pickle.loads, states)))
            ),
            "double",
        )
        return states_df.groupBy("_group").agg(
            F.sum("_count"), finish_udf(collect_list("_state"))
        )

    def _summarise_runs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        def serialize_runs(runs: list, group_type: pa.DataType) -> pa.RecordBatch:
            _, groups, counts, states = zip(*runs)
            columns = [
                pa.array(groups, group_type),
                pa.array(counts),
                pa.array(map(pickle.dumps, states)),
            ]
            return pa.record_batch(columns, ["_group", "_count", "_state"])

        runs = []
        for batch in batches:
            keys = pc.run_end_encode(batch["_spelled"])
            values = batch["_value"].to_numpy(zero_copy_only=False)
            run_ends = keys.run_ends.to_numpy()
            groups = batch["_group"].take(run_ends - 1).to_pylist()
            for key, group, chunk in zip(
                keys.values.to_pylist(), groups, np.split(values, run_ends)
            ):
                count, state = len(chunk), self.summarise(chunk)
                if runs and runs[-1][0] == key:
                    *_, previous_count, previous_state = runs.pop()
                    count = previous_count + count
                    state = self.merge(previous_state, state)
                runs.append((key, group, count, state))
            # Keep the last run buffered because it may continue in the next batch.
            if len(runs) > 1:
                yield serialize_runs(runs[:-1], batch["_group"].type)
                runs = runs[-1:]
        if runs:
            yield serialize_runs(runs, batch["_group"].type)


@dataclass(frozen=True)
class OrderStatisticEstimator:
    """An order statistic for groups of any size, such as the median: ``OrderStatisticEstimator(exact_quantile(0.5))``.

    ``aggregate`` runs on the output of ``quantiles.cumulative_value_counts``, which ranks large groups across tasks.
    """

    aggregate: Column

    def over(self, values_df: DataFrame) -> DataFrame:
        group_cols = values_df.schema["_group"].dataType.names
        keys = [f"_key{index}" for index in range(len(group_cols))]
        ranked_df = cumulative_value_counts(
            values_df.select("_group.*", "_value").toDF(*keys, "_value"), "_value", keys
        )
        estimates_df = ranked_df.groupBy(*keys).agg(
            zero_if_null(F.sum("copies")).alias("_count"),
            self.aggregate.alias("_estimate"),
        )
        group = struct(*(col(key).alias(name) for key, name in zip(keys, group_cols)))
        return estimates_df.select(group, "_count", col("_estimate").cast("double"))


@dataclass(frozen=True)
class WholeGroupEstimator:
    """An estimator that calls a function with each group's distinct values, in ascending order, and their counts.

    Spark counts and sorts the values. The function always receives two writable NumPy arrays, so a group's distinct
    values must fit in a task's memory. A single call cannot be distributed across tasks; prefer an aggregate,
    a ``MergeableEstimator`` or an ``OrderStatisticEstimator`` where possible.
    """

    function: Callable[[np.ndarray, np.ndarray], float]

    def over(self, values_df: DataFrame) -> DataFrame:
        schema = values_df.select(
            "_group", lit(0).cast("bigint").alias("_count"), lit(0.0).alias("_estimate")
        ).schema
        counts_df = values_df.groupBy("_group", "_value").count()
        sorted_df = counts_df.repartition("_group").sortWithinPartitions(
            "_group", "_value"
        )
        sorted_df = sorted_df.withColumn(
            "_spelled", to_json("_group", _FULL_PRECISION_OPTIONS)
        )
        return sorted_df.mapInArrow(self._estimate_runs, schema)

    def _estimate_runs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        def iter_group_chunks() -> Iterator[tuple]:
            for batch in batches:
                keys = pc.run_end_encode(batch["_spelled"])
                run_ends = keys.run_ends.to_numpy()
                column_chunks = (
                    np.split(batch[name].to_numpy(zero_copy_only=False), run_ends)
                    for name in ("_value", "count")
                )
                yield from zip(
                    keys.values.to_pylist(),
                    batch["_group"].take(run_ends - 1),
                    *column_chunks,
                )

        rows = (
            self._estimate(run)
            for _, run in groupby(iter_group_chunks(), itemgetter(0))
        )
        while batch_rows := list(islice(rows, _GROUPS_PER_BATCH)):
            yield pa.record_batch(
                [pa.array(column) for column in zip(*batch_rows)],
                ["_group", "_count", "_estimate"],
            )

    def _estimate(self, run: Iterator[tuple]) -> tuple[pa.Scalar, int, float]:
        _, (group, *_), *column_chunks = zip(*run)
        values, counts = map(np.concatenate, column_chunks)
        return group, int(counts.sum()), float(self.function(values, counts))


Estimator = Rule | MergeableEstimator | OrderStatisticEstimator | WholeGroupEstimator


def estimate_groups(
    df: DataFrame, by: Sequence[str], value: str, estimator: Estimator
) -> DataFrame:
    """Reduce each group's non-null values to ``value_count`` and ``estimate``. A rule must return an aggregate."""
    values_df = df.dropna(subset=value)
    if callable(estimator):
        return values_df.groupBy(*by).agg(
            F.count("*").alias("value_count"),
            estimator(col(value)).cast("double").alias("estimate"),
        )
    estimates_df = estimator.over(
        values_df.select(struct(*by).alias("_group"), col(value).alias("_value"))
    )
    return estimates_df.toDF("_group", "value_count", "estimate").select(
        "_group.*", "value_count", "estimate"
    )
