"""Last-write-wins merges, implemented as aggregations so that hot keys are partially aggregated before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, max_by, struct, when


def latest_row(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the largest ``order`` for each key."""
    return _select_row_per_key(frame, keys, order, F.max)


def earliest_row(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest ``order`` for each key."""
    return _select_row_per_key(frame, keys, order, F.min)


def _select_row_per_key(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func
) -> DataFrame:
    fields = [
        name for name in dict.fromkeys([*order, *frame.columns]) if name not in keys
    ]
    selected_df = frame.groupBy(*keys).agg(agg_func(struct(*fields)).alias("_row"))
    return selected_df.select(*keys, "_row.*").select(frame.columns)


def merge_patches(patches: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Apply partial updates in ``order``, keeping each field's last non-null value. Nulls never overwrite a value."""
    fields = [name for name in patches.columns if name not in (*keys, order)]
    return patches.groupBy(*keys).agg(
        *(
            max_by(name, when(isnotnull(name), col(order))).alias(name)
            for name in fields
        )
    )


def backfill_patches(
    frame: DataFrame, keys: Sequence[str], target_col: str, source_col: str
) -> DataFrame:
    """Return patches that backfill nulls in ``target_col`` from non-null values of ``source_col``."""
    return frame.filter(isnull(target_col) & isnotnull(source_col)).select(
        *keys, col(source_col).alias(target_col)
    )
