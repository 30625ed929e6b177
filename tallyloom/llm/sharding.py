"""Split a corpus into contiguous shards, minimizing the largest shard size. Uses only built-in Spark functions.

Groups that must stay together are sorted, and a running total gives the offset of every group boundary. A capacity is
feasible if greedily filling each shard to the last boundary that fits covers the corpus. The minimum feasible capacity
is found by binary search (Pinar and Aykanat, 2004). Each check looks up one boundary per shard, so the boundaries stay
in a table and only the pages around the split points are read, regardless of the number of groups.
"""

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    col,
    collect_list,
    count,
    crc32,
    desc,
    floor,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    sort_array,
    split,
    unhex,
    when,
)

from tallyloom.llm.corpus import text_or_empty, unique_column_name
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.ordering import with_running_total
from tallyloom.workspace import Scratch, materialize

# Bytes stored per record in addition to its text, such as a length prefix.
RECORD_OVERHEAD = 8

GROUPS_PER_PAGE = 512
_PAGES_PER_READ = 64
_PAGES_HELD = 1_024


class _GroupBoundaries:
    """Boundaries of sorted groups, loaded lazily from a table of pages with ``first`` and ``last`` offsets."""

    def __init__(self, pages: DataFrame, total: int):
        self.total = total
        self._pages = pages
        self._held: dict[int, list[int]] = {}
        self._firsts: list[int] = []

    def around(self, offset: int, stride: int) -> tuple[int, int]:
        """Return the floor and ceiling boundaries of ``offset``. A cache miss prefetches at ``stride`` intervals."""
        if not 0 < offset < self.total:
            return (0, 0) if offset <= 0 else (self.total, self.total)
        if self._page(offset) is None:
            self._read([offset + step * stride for step in range(_PAGES_PER_READ)])
        page = self._page(offset)
        index = bisect_right(page, offset)
        return page[index - 1], offset if page[index - 1] == offset else page[index]

    def _page(self, offset: int) -> list[int] | None:
        index = bisect_right(self._firsts, offset)
        page = self._held[self._firsts[index - 1]] if index else None
        return page if page and offset < page[-1] else None

    def _read(self, offsets: Sequence[int]) -> None:
        predicates = (
            (col("first") <= offset) & (col("last") > offset)
            for offset in offsets
            if 0 < offset < self.total
        )
        pages = (
            self._pages.filter(reduce(or_, predicates))
            .select("first", "ends")
            .collect()
        )
        loaded_pages = {first: [first, *ends] for first, ends in pages}
        self._held = (
            loaded_pages if len(self._held) > _PAGES_HELD else self._held | loaded_pages
        )
        self._firsts = sorted(self._held)


def _is_feasible(boundaries: _GroupBoundaries, num_shards: int, capacity: int) -> bool:
    offset = 0
    for remaining_shards in range(num_shards, 0, -1):
        if offset + remaining_shards * capacity < boundaries.total:
            return False
        offset, _ = boundaries.around(offset + capacity, capacity)
    return offset == boundaries.total


def _find_min_capacity(
    boundaries: _GroupBoundaries, num_shards: int, max_group_size: int
) -> int:
    """Find the minimum feasible capacity by exponential then binary search, as it is usually near an even split."""
    low = high = max(max_group_size, -(-boundaries.total // num_shards))
    step = 1
    while not _is_feasible(boundaries, num_shards, high):
        low, high, step = high + 1, high + step, 2 * step
    while low < high:
        middle = (low + high) // 2
        low, high = (
            (low, middle)
            if _is_feasible(boundaries, num_shards, middle)
            else (middle + 1, high)
        )
    return low


def _find_balanced_boundaries(
    boundaries: _GroupBoundaries,
    num_shards: int,
    capacity: int,
    large_groups: Sequence[tuple[int, int]],
    last_offsets: Sequence[int],
) -> list[int]:
    """Return each shard's start offset. Slack is spread out, since greedy packing would underfill the last shards.

    ``large_groups`` holds the offset and size of each group above the mean shard size. ``last_offsets`` holds the
    offsets of the last groups in descending order; these groups are reserved for the last shards.
    """
    earliest = [boundaries.total]
    for _ in range(num_shards - 1):
        earliest.append(boundaries.around(earliest[-1] - capacity, -capacity)[1])
    shard_starts = [0]
    for remaining_shards in range(num_shards - 1, 0, -1):
        start = shard_starts[-1]
        large_sizes = [size for offset, size in large_groups if offset >= start]
        target_size = max(
            1,
            (boundaries.total - start - sum(large_sizes))
            // max(1, remaining_shards + 1 - len(large_sizes)),
        )
        nearest = min(
            set(boundaries.around(start + target_size, target_size)) - {start},
            key=lambda end: (abs(end - start - target_size), end),
        )
        latest = min(
            boundaries.around(start + capacity, target_size)[0],
            last_offsets[remaining_shards - 1],
        )
        shard_starts.append(min(max(nearest, earliest[remaining_shards]), latest))
    return shard_starts


def _shard_for_offset(offset: Column, shard_starts: Sequence[int]) -> Column:
    starts = split(lit(",".join(map(str, shard_starts))), ",").cast("array<bigint>")
    steps = lit([1 << bit for bit in reversed(range(len(shard_starts).bit_length()))])

    def advance(shard: Column, step: Column) -> Column:
        return when(get(starts, shard + step) <= offset, shard + step).otherwise(shard)

    return aggregate(steps, lit(0), advance)


@dataclass(frozen=True)
class ShardPlan:
    """The largest shard size and a mapping from each ``group`` to its ``shard`` and global ``offset``."""

    capacity: int
    groups: DataFrame


def plan_shards(
    items: DataFrame, num_shards: int, page_groups: int = GROUPS_PER_PAGE
) -> ShardPlan:
    """Plan shards for rows with a non-null ``group``, a ``place`` sort key and a positive integer ``size``.

    Groups are ordered by their minimum ``place``, nulls last, with ties broken by ``group``. No shard is empty
    unless there are fewer groups than shards, in which case the first shards get one group each.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    groups = items.groupBy("group").agg(
        F.min("place").alias("place"), F.sum("size").alias("size")
    )
    groups = groups.withColumn("unplaced", isnull("place"))
    group_offsets = with_running_total(
        groups, [], ["unplaced", "place", "group"], "size"
    )
    group_offsets = group_offsets.select(
        "group", "size", (col("running_total") - col("size")).alias("offset")
    )
    page = floor(monotonically_increasing_id() / page_groups)
    group_offsets = materialize(
        group_offsets.repartitionByRange("offset")
        .sortWithinPartitions("offset")
        .withColumn("page", page)
    )
    num_groups, total, min_size, max_size = group_offsets.agg(
        count("*"), F.sum("size"), F.min("size"), F.max("size")
    ).first()
    capacity = 0
    shard_starts = [0]
    num_shards = min(num_shards, num_groups)
    if num_groups:
        if min_size < 1:
            raise ValueError("Sizes must be positive")
        end = col("offset") + col("size")
        page_bounds = F.min("offset").alias("first"), F.max(end).alias("last")
        with Scratch() as scratch:
            pages = group_offsets.groupBy("page").agg(
                *page_bounds, sort_array(collect_list(end)).alias("ends")
            )
            boundaries = _GroupBoundaries(scratch.table(pages.orderBy("first")), total)
            capacity = _find_min_capacity(boundaries, num_shards, max_size)
            large_groups = (
                group_offsets.filter(col("size") > total // num_shards)
                .select("offset", "size")
                .collect()
            )
            last_groups = (
                group_offsets.select("offset")
                .orderBy(desc("offset"))
                .limit(num_shards)
                .collect()
            )
            shard_starts = _find_balanced_boundaries(
                boundaries,
                num_shards,
                capacity,
                large_groups,
                [row["offset"] for row in last_groups],
            )
    return ShardPlan(
        capacity,
        group_offsets.select(
            "group",
            "offset",
            _shard_for_offset(col("offset"), shard_starts).alias("shard"),
        ),
    )


def _text_group_key() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _to_shard_items(docs: DataFrame, overhead: int) -> DataFrame:
    size = octet_length(text_or_empty()).cast("bigint") + overhead
    checksum = crc32(text_or_empty())
    return docs.select(_text_group_key(), "doc_id", size, checksum).toDF(
        "group", "place", "size", "text_crc32"
    )


def shard_documents(
    docs: DataFrame, num_shards: int, overhead: int = RECORD_OVERHEAD
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, and dense zero-based ``shard`` and in-shard ``slot``.

    A row's size is its UTF-8 text length plus ``overhead``; null text counts as empty. Identical texts are contiguous
    within one shard, positioned by their minimum id and ordered by id, nulls last. Duplicate rows each get a slot.
    A very long text or large group may fill a whole shard. Empty input returns no rows. Text is never shuffled.
    """
    # The row number is only a tie-breaker that lets a heavily duplicated row be counted across several tasks.
    items = materialize(
        _to_shard_items(docs, overhead).withColumn(
            "row_no", monotonically_increasing_id()
        )
    )
    assigned = lookup_join(items, plan_shards(items, num_shards).groups, "group").drop(
        "group"
    )
    assigned = assigned.withColumns({"unplaced": isnull("place"), "one": lit(1)})
    numbered = with_running_total(
        assigned, ["shard"], ["offset", "unplaced", "place", "row_no"], "one"
    )
    slot = (col("running_total") - 1).alias("slot")
    return numbered.select(
        col("place").alias("doc_id"), "size", "text_crc32", "shard", slot
    )


def write_shards(
    docs: DataFrame, output_dir: str, num_shards: int, overhead: int = RECORD_OVERHEAD
) -> ShardPlan:
    """Write all columns of ``docs`` to new ``shard=<n>`` partitions, using the same layout as ``shard_documents``.

    A shard's files, sorted by name, contain its rows in slot order; large shards are written by several tasks. If
    ``docs`` already has a ``shard`` column, it is preserved and the partitions are named ``shard_=<n>``.
    """
    plan = plan_shards(_to_shard_items(docs, overhead), num_shards)
    group_col, offset_col, shard_col = (
        unique_column_name(docs, name) for name in plan.groups.columns
    )
    assigned = lookup_join(
        docs.withColumn(group_col, _text_group_key()),
        plan.groups.toDF(group_col, offset_col, shard_col),
        group_col,
    )
    ordered = assigned.orderBy(shard_col, offset_col, asc_nulls_last("doc_id"))
    ordered.drop(group_col, offset_col).write.partitionBy(shard_col).parquet(output_dir)
    return plan
