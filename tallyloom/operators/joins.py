"""Skew-resistant joins that avoid processing a hot key in a single task."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    greatest,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tallyloom.workspace import is_small_local_table


def _mask_key_partitioning(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hide any hash partitioning on ``keys`` from the planner without changing the data.

    Adaptive query execution splits a skewed join only when both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A side just grouped by the key would otherwise skip that shuffle.
    """
    return df.withColumns({key: greatest(key, key) for key in keys})


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to ``lookup_df``, which has few rows per key.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. A small local table (see ``workspace.materialize_summary``) is
    broadcast. Otherwise Spark picks a strategy from runtime sizes and splits skewed partitions if it has to shuffle.
    Set ``match_nulls`` for null-safe key equality.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    should_broadcast = is_small_local_table(lookup_df)
    if match_nulls:
        # Wrap the join keys in a struct, since null struct fields compare equal.
        df = df.withColumn("_key", struct(*keys))
        lookup_df = lookup_df.withColumn("_key", struct(*keys)).drop(*keys)
        keys = ["_key"]
    if should_broadcast:
        joined = df.join(broadcast(lookup_df), keys, how)
    else:
        joined = _mask_key_partitioning(
            _mask_key_partitioning(df, keys).join(
                _mask_key_partitioning(lookup_df, keys), keys, how
            ),
            keys,
        )
    return joined.drop("_key") if match_nulls else joined


def join_group_summary(
    df: DataFrame, summary_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join each row to its group's row in ``summary_df``, dropping rows whose group has no summary.

    Null keys form their own group. If ``by`` is empty, the summary has at most one row, which is added as literals.
    """
    if by:
        return lookup_join(df, summary_df, by, match_nulls=True)
    summary_row = summary_df.first()
    literals = {
        name: lit(summary_row and summary_row[name]).cast(dtype)
        for name, dtype in summary_df.dtypes
    }
    return df.withColumns(literals).filter(lit(summary_row is not None))


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows with a match in ``keys_df``, whose columns form the join key. Null keys never match."""
    return lookup_join(df, keys_df.distinct(), keys_df.columns, "semi").select(
        df.columns
    )


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows with no match in ``keys_df``, whose columns form the join key."""
    return lookup_join(df, keys_df.distinct(), keys_df.columns, "anti").select(
        df.columns
    )


def bloom_semi_join(
    df: DataFrame, keys_df: DataFrame, slot_bits: int = 21
) -> DataFrame:
    """Return all rows with a match in ``keys_df``, plus some false positives, without shuffling ``df``.

    Builds a Bloom filter of at most ``2 ** slot_bits`` words and broadcasts it regardless of the number of keys. The
    false positive rate is about 1% with up to four keys per word, and increases beyond that.
    """
    key_hash = xxhash64(*keys_df.columns)
    one = lit(1).cast("bigint")
    slot = shiftrightunsigned(key_hash, 64 - slot_bits)
    first_bit, second_bit, third_bit = (
        call_function("shiftleft", one, _extract_bit_index(key_hash, i))
        for i in range(3)
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = keys_df.groupBy(slot.alias("_slot")).agg(bit_or(mask).alias("_word"))
    # A semi join would be pushed below the projection that computes the key, re-evaluating the key for every bit.
    joined = df.join(
        broadcast(bloom_filter),
        (slot == col("_slot")) & (col("_word").bitwiseAND(mask) == mask),
    )
    return joined.drop("_slot", "_word")


def _extract_bit_index(key_hash: Column, hash_index: int) -> Column:
    return shiftright(key_hash, 6 * hash_index).bitwiseAND(63).cast("int")


def join_with_indicator(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "full",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join two DataFrames and add a ``match_kind`` column: both, left_only or right_only.

    ``how`` is ``inner``, ``left``, ``right`` or ``full``. Spark can neither broadcast a full outer join nor split its
    skewed partitions, so unmatched ``lookup_df`` rows come from a separate anti join on the distinct keys of ``df``.
    """
    if how not in ("inner", "left", "right", "full"):
        raise ValueError(f"Unknown join type {how!r}")
    flagged = lookup_df.withColumn("match_kind", lit("both"))
    joined = lookup_join(
        df,
        flagged,
        keys,
        "left" if how in ("left", "full") else "inner",
        match_nulls=match_nulls,
    )
    joined = joined.fillna({"match_kind": "left_only"})
    if how in ("inner", "left"):
        return joined
    right_only = lookup_join(
        lookup_df, df.select(*keys).distinct(), keys, "anti", match_nulls=match_nulls
    )
    return stack([joined, right_only.withColumn("match_kind", lit("right_only"))])


def stack(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def outer_join_all(dfs: Sequence[DataFrame], *keys: str) -> DataFrame:
    """Perform a multi-way full outer join in one shuffle. Each DataFrame must have at most one row per key."""
    unioned = stack(dfs)
    return unioned.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in unioned.columns if name not in keys)
    )


def with_chunks(
    df: DataFrame, group_keys: Sequence[str], member_key: str, chunk_size: int
) -> DataFrame:
    """Hash-partition each group by its distinct ``member_key`` values into chunks of about ``chunk_size`` rows.

    Adds ``chunk_no`` (0-based) and ``chunk_count``. Each chunk is small enough to collect regardless of group size.
    """
    chunk_counts = df.groupBy(*group_keys).agg(
        ceil(count("*") / chunk_size).cast("int").alias("chunk_count")
    )
    return lookup_join(df, chunk_counts, group_keys).withColumn(
        "chunk_no", pmod(F.hash(member_key), "chunk_count")
    )
