"""Deduplication for batch and streaming DataFrames."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyloom.operators.joins import lookup_join
from tallyloom.workspace import materialize_summary


def deduplicate_by_key(
    df: DataFrame, key: str, keys_df: DataFrame | None = None
) -> DataFrame:
    """Deduplicate rows, assuming that rows with the same non-null ``key`` are identical.

    In batch mode, duplicate keys are found from the key column alone, or from ``keys_df`` if given as a cheaper source,
    and only their rows are shuffled. Rows are deduplicated map-side before any shuffle so that a hot key does not
    overload one task. Streaming mode, which keeps only the keys in state, needs an explicit step for this.
    """
    if df.isStreaming:

        def deduplicate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

        return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])
    if df.columns == [key]:
        return df.distinct()
    key_counts = (df if keys_df is None else keys_df).groupBy(key).count()
    duplicate_keys = materialize_summary(key_counts.filter("count > 1").select(key))
    if duplicate_keys.isEmpty():
        return df
    deduplicated = lookup_join(df, duplicate_keys, key, "semi").dropDuplicates([key])
    return (
        lookup_join(df, duplicate_keys, key, "anti")
        .unionByName(deduplicated)
        .select(df.columns)
    )
