"""Exact top-k user cosine similarity, without comparing all pairs of an item's raters.

This is a similarity join on a prefix index (Bayardo, Ma and Srikant, 2007) with norm bounds (Anastasiu and Karypis,
2015). Items are ordered from rare to popular, and a user's *tail* at an item is the suffix of their vector starting at
that item. Two users' cosine is the dot product of their normalized tails at the rarest item they share; at any later
item that product is a lower bound. Each item can therefore be searched independently, and four optimizations keep
popular items cheap:

- An approximate search first gives every user a threshold (``floor``), a cosine that ``k`` others are known to reach.
- A dot product is bounded by the product of the tail norms (``rest``). An item's postings are indexed in blocks by
  descending tail norm, and a user probes only blocks that could meet their threshold. Most tails at popular items
  have small norms.
- Blocks are large, so few tails are shuffled. A task splits its block into strips of candidates with similar norms,
  and multiplies each strip only with the queries that Hölder's inequality does not rule out.
- Among raters with identical tails, only the first ``k + 1`` can be anyone's neighbours through that item.

An item whose raters fit in one strip (``is_crowded`` is false) is not indexed. It forms a single tile, to which each
rater's tail is shuffled once, in a row that acts as both query and candidate.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tallyloom.functions.numeric import explode_range, zero_if_null
from tallyloom.operators.joins import lookup_join, stack, with_chunks
from tallyloom.operators.ordering import top_k_per_group, with_running_total
from tallyloom.operators.reshape import union_with_labels
from tallyloom.recommend.matrix import CELL_KEY
from tallyloom.recommend.similarity import nearest_users, with_rating_stats
from tallyloom.workspace import Scratch, materialize, run_concurrently, spread

BLOCK_SIZE = 4_096

# Tails longer than this are truncated before the shuffle. The few candidate pairs affected are scored by a join.
MAX_TAIL = 256

# Round cosines before ranking so that floating-point error does not break ties. Bounds use a wider tolerance.
_DECIMALS = 9
_EPSILON = 1e-8

_REST_STEPS = 32
_CANDIDATES_PER_STRIP = 256
_COLUMNS_PER_BATCH = 1_024
_PAIR_KEY = ("user_id", "neighbour_id")
_TILE_KEY = ("item_id", "block", "chunk_no")

# A posting references a tail by its depth in the user's longest tail or, if truncated, by one rating and the norm of
# the omitted entries (``unseen``).
_POSTING_COLUMNS = (*CELL_KEY, "depth", "rating", "unseen")


def exact_nearest_users(
    ratings: DataFrame, k: int, block_size: int = BLOCK_SIZE, max_tail: int = MAX_TAIL
) -> DataFrame:
    """Return each user's ``k`` nearest neighbours among users sharing an item, with ``shared_items`` and ``cosine``.

    ``ratings`` must have one positive ``rating`` per user and item. ``neighbour_rank`` starts at 1, and ties go to the
    smaller ``neighbour_id``. ``block_size`` and ``max_tail`` bound the work per task and do not affect the result.
    """
    if k < 1:
        raise ValueError(f"At least one neighbour must be asked for, got {k}")
    with Scratch() as scratch:
        return _rank_neighbours(
            PrefixIndex(ratings, k, block_size, max_tail, scratch).matches(), k
        )


def refine_nearest_users(
    ratings: DataFrame, approx_neighbours: DataFrame, k: int, tolerance: float
) -> DataFrame:
    """Refine approximate neighbours so no omitted user beats the ``k``-th by more than the relative ``tolerance``.

    Raising the thresholds by ``tolerance`` skips probes that could yield only a marginal improvement.
    """
    with Scratch() as scratch:
        approx_neighbours = scratch.table(approx_neighbours)
        index = PrefixIndex(
            ratings,
            k,
            BLOCK_SIZE,
            MAX_TAIL,
            scratch,
            _floors(approx_neighbours, k, tolerance),
        )
        return _rank_neighbours(
            stack([index.matches(), approx_neighbours.select(*_PAIR_KEY, "cosine")]), k
        ).drop("shared_items")


def _floors(approx_neighbours: DataFrame, k: int, tolerance: float = 0.0) -> DataFrame:
    threshold = (1 + tolerance) * col("cosine") - _EPSILON
    return approx_neighbours.filter(col("neighbour_rank") == k).select(
        "user_id", threshold.alias("floor")
    )


def _rank_neighbours(matches: DataFrame, k: int) -> DataFrame:
    pairs = matches.groupBy(*_PAIR_KEY).agg(
        *(F.max(name).alias(name) for name in ("shared_items", "cosine"))
    )
    order = [F.round("cosine", _DECIMALS).desc(), "neighbour_id"]
    return materialize(top_k_per_group(pairs, k, ["user_id"], order, "neighbour_rank"))


class PrefixIndex:
    """Inverted index of items with multiple raters, with posting blocks and block probes for the popular items."""

    def __init__(
        self,
        ratings: DataFrame,
        k: int,
        block_size: int,
        max_tail: int,
        scratch: Scratch,
        thresholds: DataFrame | None = None,
    ):
        self._k = k
        self._block_size = block_size
        self._scratch = scratch
        # Materialize once for both the approximate search and the index build.
        ratings = scratch.table(with_rating_stats(ratings))

        def resolve_thresholds() -> DataFrame:
            return (
                scratch.table(_floors(nearest_users(ratings, k), k))
                if thresholds is None
                else thresholds
            )

        def build_index() -> tuple[DataFrame, ...]:
            is_popular = col("raters") > min(block_size, _CANDIDATES_PER_STRIP)
            cells = ratings.filter("raters > 1").withColumns(
                {"rarity": -col("raters"), "is_crowded": is_popular}
            )
            tails = scratch.table(_collect_tails(cells, max_tail))
            postings = scratch.table(_build_postings(cells, tails, max_tail))
            return (
                cells,
                tails,
                postings,
                scratch.table(
                    _assign_blocks(postings.filter("is_crowded"), k, block_size)
                ),
            )

        self._floors, tables = run_concurrently(
            ratings.sparkSession, resolve_thresholds, build_index
        )
        self._cells, self._tails, postings, self._filed = tables
        self._unfiled = postings.filter(~col("is_crowded")).select(*_POSTING_COLUMNS)
        queries = lookup_join(
            postings.filter("is_crowded"), self._floors, "user_id", "left"
        )
        self._visits = scratch.table(_visits(queries, self._filed))

    def matches(self) -> DataFrame:
        """Return a superset of each user's top matches above their threshold.

        A pair may appear more than once, in which case its maximum values are the exact ones.
        """
        k = self._k
        schema = (
            "user_id bigint, neighbour_id bigint, shared_items bigint, cosine double"
        )
        tiles = spread(self.tiles(), *_TILE_KEY).groupBy(*_TILE_KEY)
        pairs = self._scratch.table(
            tiles.applyInArrow(lambda tile: _top_k_in_tile(tile, k), schema)
        )
        scored = pairs.filter(isnotnull("cosine"))
        unscored = pairs.filter(isnull("cosine")).select(*_PAIR_KEY)
        return (
            scored
            if unscored.isEmpty()
            else stack(
                [scored, _compute_pair_similarities(unscored.distinct(), self._cells)]
            )
        )

    def tiles(self) -> DataFrame:
        """Build one tile per probed block and query chunk, and one per unindexed item, with tails attached.

        Query rows have a non-null ``floor``, and candidate rows are flagged ``is_host``.
        """
        block_key = ["item_id", "block"]
        queries = with_chunks(self._visits, block_key, "user_id", self._block_size)
        chunk_counts = self._visits.groupBy(*block_key).agg(
            ceil(F.count("*") / self._block_size).cast("int").alias("chunks")
        )
        candidates = lookup_join(self._filed, chunk_counts, block_key).withColumn(
            "chunk_no", explode_range(col("chunks"))
        )
        unindexed = self._unfiled.withColumns({"block": lit(0), "chunk_no": lit(0)})
        postings = union_with_labels(
            {"visitor": queries, "host": candidates, "both": unindexed}, "role"
        )
        postings = lookup_join(
            postings, self._tails.join(self._floors, "user_id", "left"), "user_id"
        )
        threshold = when(col("role") != "host", _threshold_or_zero()).alias("floor")
        is_candidate = (col("role") != "visitor").alias("is_host")
        is_truncated = isnull("depth")
        tail = when(is_truncated, array(struct("item_id", "rating"))).otherwise(
            F.slice("tail", 1, col("depth"))
        )
        vector_cols = tail["item_id"].alias("items"), tail["rating"].alias("ratings")
        return postings.select(
            *_TILE_KEY,
            "user_id",
            threshold,
            is_candidate,
            "length",
            "unseen",
            is_truncated.alias("is_cut"),
            *vector_cols,
        )


def _threshold_or_zero() -> Column:
    return greatest(zero_if_null("floor"), lit(0.0))


def _collect_tails(cells: DataFrame, max_tail: int) -> DataFrame:
    """Collect up to ``max_tail`` ratings per user, most popular item first. The first ``crowded`` items are indexed."""
    top_cells = top_k_per_group(
        cells, max_tail, ["user_id"], ["rarity", "item_id"], "depth"
    )
    entries = sort_array(
        collect_list(struct("depth", struct("item_id", "rating").alias("entry")))
    )
    return top_cells.groupBy("user_id").agg(
        F.max("length").alias("length"),
        count_if("is_crowded").alias("crowded"),
        entries["entry"].alias("tail"),
    )


def _build_postings(cells: DataFrame, tails: DataFrame, max_tail: int) -> DataFrame:
    """Build one posting per rating.

    For indexing, postings of popular items include the tail's norm (``rest``) and, unless truncated, hash (``shape``).
    """

    def relative_norm(sum_squares: Column) -> Column:
        return sqrt(greatest(sum_squares, lit(0.0))) / col("length")

    depth = col("pos") + 1
    tail = F.slice("tail", 1, depth)
    is_popular = depth <= col("crowded")
    tail_hash = struct(
        *(xxhash64(lit(name), tail, "length").alias(name) for name in "ab")
    )
    sum_squares = aggregate(
        tail, lit(0.0), lambda acc, entry: acc + entry["rating"] * entry["rating"]
    )
    complete = tails.select("*", posexplode("tail")).select(
        "user_id",
        "col.item_id",
        depth.alias("depth"),
        lit(None).cast("double").alias("rating"),
        lit(0.0).alias("unseen"),
        is_popular.alias("is_crowded"),
        when(is_popular, relative_norm(sum_squares)).alias("rest"),
        when(is_popular, tail_hash).alias("shape"),
    )
    heavy_user_cells = cells.filter(col("degree") > max_tail)
    if heavy_user_cells.isEmpty():
        return complete
    squared = heavy_user_cells.withColumn("square", col("rating") ** 2)
    cumulative = with_running_total(
        squared, ["user_id"], ["rarity", "item_id"], "square"
    )
    collected_keys = tails.filter(size("tail") == max_tail).select(
        "user_id", explode("tail.item_id").alias("item_id")
    )
    truncated = lookup_join(cumulative, collected_keys, CELL_KEY, "anti").withColumns(
        {
            "rest": relative_norm(col("running_total")),
            "unseen": relative_norm(col("running_total") - col("square")),
        }
    )
    return stack(
        [
            complete,
            truncated.select(*CELL_KEY, "rating", "unseen", "is_crowded", "rest"),
        ]
    )


def _assign_blocks(postings: DataFrame, k: int, block_size: int) -> DataFrame:
    dedup_keys = ["item_id", "shape", when(isnull("shape"), col("user_id"))]
    pruned = top_k_per_group(postings, k + 1, dedup_keys, ["user_id"])
    pruned = pruned.select(
        *_POSTING_COLUMNS, (-col("rest")).alias("minus_rest"), lit(1).alias("one")
    )
    ranked = with_running_total(pruned, ["item_id"], ["minus_rest", "user_id"], "one")
    block = floor((col("running_total") - 1) / block_size).alias("block")
    return ranked.select(*_POSTING_COLUMNS, block, (-col("minus_rest")).alias("rest"))


def _visits(postings: DataFrame, indexed: DataFrame) -> DataFrame:
    """Replicate each posting to the leading blocks it must probe, looking up their count in a small per-item array."""
    blocks = indexed.groupBy("item_id", "block").agg(
        floor(F.max("rest") * _REST_STEPS).alias("step")
    )
    block_counts = array(
        *(count_if(col("step") >= step) for step in range(_REST_STEPS))
    )
    queries = postings.withColumn("floor", _threshold_or_zero()).filter(
        col("rest") > col("floor")
    )
    queries = queries.select(
        *_POSTING_COLUMNS,
        floor(col("floor") / col("rest") * _REST_STEPS).cast("int").alias("step"),
    )
    queries = lookup_join(
        queries,
        blocks.groupBy("item_id").agg(block_counts.alias("reaching")),
        "item_id",
    )
    num_blocks = get("reaching", col("step"))
    probed_block = explode(
        when(num_blocks > 0, sequence(lit(0), num_blocks - 1))
    ).alias("block")
    return queries.select(*_POSTING_COLUMNS, probed_block)


class _Tails(NamedTuple):
    """Sparse matrix in coordinate (COO) format, with one row per user."""

    count: int
    rows: np.ndarray
    items: np.ndarray
    ratings: np.ndarray

    @classmethod
    def of(cls, users: pa.Table) -> "_Tails":
        items = users["items"].combine_chunks()
        ratings = users["ratings"].combine_chunks()
        return cls(
            len(users),
            *map(
                np.asarray,
                (pc.list_parent_indices(items), items.flatten(), ratings.flatten()),
            ),
        )

    def dense(self, columns: np.ndarray) -> np.ndarray:
        matrix = np.zeros((self.count, len(columns)))
        mask = np.isin(self.items, columns)
        matrix[self.rows[mask], np.searchsorted(columns, self.items[mask])] = (
            self.ratings[mask]
        )
        return matrix


def _iter_dense_chunks(
    left: _Tails, right: _Tails
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield both sides as dense matrices over their common items, in bounded batches of columns."""
    common_items = np.intersect1d(left.items, right.items)
    for columns in np.split(
        common_items, range(_COLUMNS_PER_BATCH, len(common_items), _COLUMNS_PER_BATCH)
    ):
        yield left.dense(columns), right.dense(columns)


def _tail_dot_products(
    left: _Tails, right: _Tails
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all left-right dot products and, for each side, a bitmap per tail over the common items."""
    dots, bitmaps = None, []
    for a, b in _iter_dense_chunks(left, right):
        dots = a @ b.T if dots is None else dots + a @ b.T
        bitmaps.append([np.packbits(side > 0, axis=1) for side in (a, b)])
    return dots, *map(np.hstack, zip(*bitmaps))


def _tail_norms(users: pa.Table) -> np.ndarray:
    """Return the L1, L2 and max norms of the tail of each user's unit vector, or upper bounds if it is truncated."""
    tails = _Tails.of(users)
    is_truncated = users["is_cut"].to_numpy()
    weights = tails.ratings / users["length"].to_numpy()[tails.rows]
    offsets = np.searchsorted(tails.rows, np.arange(tails.count))
    omitted_norms = users["unseen"].to_numpy()
    l1_norms = np.where(is_truncated, np.inf, np.add.reduceat(weights, offsets))
    l2_norms = np.sqrt(np.add.reduceat(weights**2, offsets) + omitted_norms**2)
    return np.column_stack(
        [
            l1_norms,
            l2_norms,
            np.maximum(np.maximum.reduceat(weights, offsets), omitted_norms),
        ]
    )


def _residual_norms(users: pa.Table) -> np.ndarray:
    """Return the L2 norm of each user's full tail, excluding the tile's own item."""
    tails = _Tails.of(users)
    is_other_item = tails.items != users["item_id"].to_numpy()[tails.rows]
    stored_norms = np.sqrt(
        np.bincount(tails.rows, is_other_item * tails.ratings**2, tails.count)
    )
    return stored_norms + users["unseen"].to_numpy() * users["length"].to_numpy()


def _strips(
    norms: np.ndarray, indices: np.ndarray, axis: int = 1
) -> Iterator[np.ndarray]:
    """Recursively bisect candidate indices, alternating between L2 and L1 norm, until each group fits in a strip."""
    if len(indices) <= _CANDIDATES_PER_STRIP:
        yield indices
        return
    for half in np.array_split(indices[np.argsort(norms[indices, axis])], 2):
        yield from _strips(norms, half, 1 - axis)


def iter_candidate_strips(tile: pa.Table) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Yield ``(queries, candidates)`` per strip of a tile. Omitted pairs cannot meet the query's threshold."""
    queries = tile.filter(pc.is_valid(tile["floor"]))
    candidates = tile.filter(tile["is_host"])
    if len(candidates) <= _CANDIDATES_PER_STRIP:
        yield queries, candidates
        return
    thresholds = queries["floor"].to_numpy()
    query_norms = _tail_norms(queries)
    candidate_norms = _tail_norms(candidates)
    for strip in _strips(candidate_norms, np.arange(len(candidates))):
        dual_norms = candidate_norms[strip].max(axis=0)[::-1]
        yield queries.filter(
            (query_norms * dual_norms).min(axis=1) >= thresholds
        ), candidates.take(strip)


def _top_k_in_tile(tile: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` above its threshold, plus pairs left unscored (null cosine) by a truncated tail."""
    strip_matches = (
        _top_k_in_strip(queries, candidates, k)
        for queries, candidates in iter_candidate_strips(tile)
    )
    users, neighbours, shared_counts, cosines = map(np.concatenate, zip(*strip_matches))
    pairs = {
        "user_id": users,
        "neighbour_id": neighbours,
        "shared_items": shared_counts,
    }
    pairs["cosine"] = pa.array(cosines, mask=np.isnan(cosines))
    return pa.table(pairs).take(_top_k_indices(users, neighbours, cosines, k))


def _top_k_in_strip(
    queries: pa.Table, candidates: pa.Table, k: int
) -> tuple[np.ndarray, ...]:
    """Return the users, neighbours, shared item counts and cosines of the top pairs. Unscored pairs have a NaN cosine.

    Each pair costs one dot product and one threshold check. Other values are computed only for pairs that pass.
    """
    ids, norms, is_truncated = (
        (queries[name].to_numpy(), candidates[name].to_numpy())
        for name in ("user_id", "length", "is_cut")
    )
    dots, query_bitmaps, candidate_bitmaps = _tail_dot_products(
        _Tails.of(queries), _Tails.of(candidates)
    )
    min_dots = np.outer(queries["floor"].to_numpy() * norms[0], norms[1])
    if is_truncated[0].any() or is_truncated[1].any():
        min_dots -= np.logical_or.outer(*is_truncated) * np.outer(
            _residual_norms(queries), _residual_norms(candidates)
        )
    rows, columns = np.divmod(np.flatnonzero(dots >= min_dots), len(candidates))
    is_other_user = ids[0][rows] != ids[1][columns]
    rows = rows[is_other_user]
    columns = columns[is_other_user]
    cosines = np.minimum(dots[rows, columns] / (norms[0][rows] * norms[1][columns]), 1)
    cosines[is_truncated[0][rows] | is_truncated[1][columns]] = np.nan
    top_indices = _top_k_indices(rows, ids[1][columns], cosines, k)
    rows = rows[top_indices]
    columns = columns[top_indices]
    shared_counts = np.bitwise_count(
        query_bitmaps[rows] & candidate_bitmaps[columns]
    ).sum(axis=1, dtype=np.int64)
    return ids[0][rows], ids[1][columns], shared_counts, cosines[top_indices]


def _top_k_indices(
    users: np.ndarray, neighbours: np.ndarray, cosines: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each user's top ``k`` pairs and of all unscored (NaN) pairs."""
    order = np.lexsort((neighbours, -cosines.round(_DECIMALS), users))
    ranks = np.arange(len(order)) - np.searchsorted(users[order], users[order])
    return order[np.isnan(cosines[order]) | (ranks < k)]


def _compute_pair_similarities(pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """Score pairs by looking up the shorter vector's items in the longer one, without collecting either vector."""
    sizes = cells.groupBy("user_id").agg(
        F.max(struct("degree", "user_id", "length")).alias("size")
    )
    pairs = lookup_join(
        lookup_join(pairs, sizes, "user_id"),
        sizes.toDF("neighbour_id", "other_size"),
        "neighbour_id",
    )
    shorter = least("size", "other_size")
    longer = greatest("size", "other_size")
    norm_product = (shorter["length"] * longer["length"]).alias("lengths")
    terms = pairs.select(
        *_PAIR_KEY,
        shorter["user_id"].alias("shorter"),
        longer["user_id"].alias("longer"),
        norm_product,
    )
    ratings = cells.select(*CELL_KEY, "rating")
    terms = lookup_join(terms, ratings.toDF("shorter", "item_id", "rating"), "shorter")
    terms = lookup_join(
        terms, ratings.toDF("longer", "item_id", "other_rating"), ["longer", "item_id"]
    )
    cosine = least(
        F.sum(col("rating") * col("other_rating")) / F.max("lengths"), lit(1.0)
    )
    return terms.groupBy(*_PAIR_KEY).agg(
        F.count("*").alias("shared_items"), cosine.alias("cosine")
    )
