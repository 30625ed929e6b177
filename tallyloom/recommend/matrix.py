"""Products of sparse user-item matrices, stored as one row of ``user_id``, ``item_id`` and ``weight`` per cell."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    reverse,
    size,
    sqrt,
    when,
)

from tallyloom.functions.numeric import explode_range, zero_if_null
from tallyloom.operators.joins import lookup_join, stack
from tallyloom.workspace import literal_table, materialize, materialize_summary, spread

# Users with more items than this are split into tiles of at most roughly TILE_SIZE ** 2 item pairs each.
TILE_SIZE = 1_000

# Number of most popular items treated as hot keys. Their pairwise products take at most 32,896 rows.
HITS = 256

CELL_KEY = ("user_id", "item_id")

_TILE_KEY = ("user_id", "strip_a", "strip_b")

# Tags identifying which input matrix of a triple product a row comes from.
_WANTED, _FIRST, _SECOND = range(3)


def with_vector_stats(ratings: DataFrame, id_col: str) -> DataFrame:
    """Add the ``length`` (L2 norm), ``total`` and ``degree`` of the full rating vector of each row's user or item."""
    rating = col("rating")
    stats = ratings.groupBy(id_col).agg(
        sqrt(F.sum(rating * rating)).alias("length"),
        F.sum(rating).alias("total"),
        F.count("*").alias("degree"),
    )
    return lookup_join(ratings, stats, id_col)


class UserTiles:
    """Generates item pairs per user, splitting the pairs of skewed (``busy``) users in ``cells`` into a tile grid."""

    def __init__(self, cells: DataFrame, tile_size: int = TILE_SIZE):
        degrees = cells.groupBy("user_id").agg(F.count("*").alias("degree"))
        self.busy = materialize_summary(degrees.filter(col("degree") > tile_size))
        self._strips = coalesce(ceil(col("degree") / tile_size).cast("int"), lit(1))

    def pair_up(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Join ``left`` (with ``item_a``) to ``right`` (with ``item_b``) on user."""
        join_keys = ["user_id"]
        if not self.busy.isEmpty():
            left = self._across_strip(left, "a", "b")
            right = self._across_strip(right, "b", "a")
            join_keys += ["strip_a", "strip_b"]
        return spread(left, *join_keys).join(
            spread(right, *join_keys).hint("merge"), join_keys
        )

    def deal(self, cells: DataFrame) -> DataFrame:
        """Partition cells by tile, replicating each to all tiles whose ``strip_a`` or ``strip_b`` is its ``strip``."""
        if self.busy.isEmpty():
            return spread(cells, "user_id").withColumns(
                dict.fromkeys(("strip", "strip_a", "strip_b"), lit(0))
            )
        replicated = self._across_strip(
            cells.withColumn("item_a", col("item_id")), "a", "b"
        )
        replicated = replicated.withColumn("strip", col("strip_a")).drop("item_a")
        transposed = replicated.filter("strip_a != strip_b").withColumns(
            {"strip_a": col("strip_b"), "strip_b": col("strip")}
        )
        return spread(stack([replicated, transposed]), *_TILE_KEY)

    def _across_strip(self, df: DataFrame, side: str, other: str) -> DataFrame:
        """Hash each row to one strip of the grid and replicate it to every tile in that strip."""
        return (
            lookup_join(df, self.busy, "user_id", "left")
            .withColumn(f"strip_{side}", pmod(F.hash(f"item_{side}"), self._strips))
            .withColumn(f"strip_{other}", explode_range(self._strips))
            .drop("degree")
        )


def _item_pairs(cells: DataFrame, tiles: UserTiles) -> DataFrame:
    """Return each user's term (``share``) in the dot product of each pair of their items, for ``item_a <= item_b``."""
    left, right = (
        cells.select(*CELL_KEY, "weight").toDF(
            "user_id", f"item_{side}", f"weight_{side}"
        )
        for side in "ab"
    )
    pairs = tiles.pair_up(left, right).filter(col("item_a") <= col("item_b"))
    return pairs.select(
        "item_a", "item_b", (col("weight_a") * col("weight_b")).alias("share")
    )


def item_products(cells: DataFrame, tiles: UserTiles) -> DataFrame:
    """Compute the dot ``product`` and ``shared_users`` of item pairs with a common user, for ``item_a <= item_b``."""
    pairs = _item_pairs(cells, tiles).groupBy("item_a", "item_b")
    return pairs.agg(
        F.count("*").alias("shared_users"), F.sum("share").alias("product")
    )


def sampled_triple_product(
    targets: DataFrame,
    first: DataFrame,
    second: DataFrame,
    tile_size: int = TILE_SIZE,
    scale: Column | float = 1.0,
) -> DataFrame:
    """Compute ``first @ second.T @ second`` as ``product`` for the cells in ``targets``. Zero cells may be omitted.

    Multiplying via item products is quadratic in a user's degree, regardless of item popularity. Multiplying via user
    products costs up to the whole matrix per user. Choosing the cheaper strategy for each user bounds the work by
    ``nnz ** 1.5``, even if the matrix is heavily skewed towards one user or item (Yuster and Zwick, 2005).

    The weights of ``second`` are multiplied by ``scale``, which must be constant per user. Passing it separately
    keeps the weights as raw ratings, which have few distinct values and compress much better in a shuffle.
    """
    second = second.select(*CELL_KEY, "weight", lit(scale).alias("scale"))
    cell_keys = stack([targets.select(*CELL_KEY), second.select(*CELL_KEY)])
    tiles = UserTiles(cell_keys, tile_size)
    heavy_users = tiles.busy
    if not heavy_users.isEmpty():
        heavy_users = materialize_summary(
            heavy_users.filter(col("degree") > math.isqrt(cell_keys.count()))
        )

    def keep_heavy(cells: DataFrame) -> DataFrame:
        return lookup_join(cells, heavy_users, "user_id", "semi")

    def drop_heavy(cells: DataFrame) -> DataFrame:
        return lookup_join(cells, heavy_users, "user_id", "anti")

    if heavy_users.isEmpty():
        terms = [_multiply_via_items(targets, first, second, tiles)]
    else:
        terms = [
            _multiply_via_items(
                drop_heavy(targets), drop_heavy(first), drop_heavy(second), tiles
            ),
            _multiply_via_users(
                keep_heavy(targets),
                keep_heavy(first),
                drop_heavy(_scale_weights(second)),
            ),
            _multiply_via_users(targets, first, keep_heavy(_scale_weights(second))),
        ]
    return stack(terms).groupBy(*CELL_KEY).agg(F.sum("term").alias("product"))


def _scale_weights(cells: DataFrame) -> DataFrame:
    return cells.select(*CELL_KEY, (col("weight") * col("scale")).alias("weight"))


def _multiply_via_items(
    targets: DataFrame, first: DataFrame, second: DataFrame, tiles: UserTiles
) -> DataFrame:
    """Compute triple product terms via item-item dot products.

    Pairs of hot items occur often but have few distinct keys, so their products are broadcast. Every other pair is
    aggregated by ``home``, one of its non-hot items, and is only exploded into a row after the shuffle.
    """
    spark = targets.sparkSession
    # Double the usual partition count: each task sorts both a product's terms and the rows that use the product.
    num_partitions = 2 * max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    items = stack([targets.select("item_id"), second.select("item_id")])
    top_items = _most_popular_items(items, max(HITS, num_partitions))
    # A null item resolves to whichever item it is paired with, so like a hot item it is never the ``home`` key.
    is_hot = col("item_id").isin([item for item, _ in top_items[:HITS]]) | isnull(
        "item_id"
    )
    hot_terms = _join_hot_item_products(
        targets.filter(is_hot),
        first.filter(is_hot),
        _scale_weights(second).filter(is_hot),
        tiles,
    )
    adjacency = _salt_skewed_items(
        _build_adjacency_lists(targets, first, second, tiles, is_hot),
        top_items[HITS:],
        items,
        num_partitions,
    )
    terms = stack([hot_terms, _join_item_products(adjacency, num_partitions)])
    return terms.select(*CELL_KEY, (col("weight") * col("product")).alias("term"))


def _most_popular_items(cells: DataFrame, limit: int) -> list[tuple[int, int]]:
    """Return the top ``limit`` items as ``(item_id, cell count)``, most popular first."""
    popularity = cells.filter(isnotnull("item_id")).groupBy("item_id").count()
    return popularity.orderBy(desc("count"), "item_id").take(limit)


def _join_hot_item_products(
    targets: DataFrame, first: DataFrame, second: DataFrame, tiles: UserTiles
) -> DataFrame:
    """Join each target cell to its user's cells in ``first``, adding their ``weight`` and the item-item ``product``."""
    target_items = targets.select("user_id", col("item_id").alias("item_a"))
    rated_items = first.select("user_id", col("item_id").alias("item_b"), "weight")
    pairs = tiles.pair_up(target_items, rated_items).select(
        "user_id",
        col("item_a").alias("item_id"),
        least("item_a", "item_b").alias("item_a"),
        greatest("item_a", "item_b").alias("item_b"),
        "weight",
    )
    products = materialize(item_products(second, tiles).drop("shared_users"))
    return lookup_join(pairs, broadcast(products), ["item_a", "item_b"])


def _build_adjacency_lists(
    targets: DataFrame,
    first: DataFrame,
    second: DataFrame,
    tiles: UserTiles,
    is_hit: Column,
) -> DataFrame:
    """Build an adjacency list (``partners`` and ``weights``) for each non-hot cell, keyed by its item as ``home``.

    A list holds the user's hot items and their other items with ids at or above ``home``, limited to one strip of a
    tile. Cells in ``targets`` are paired with ``first`` and vice versa; cells in ``second`` are paired with ``second``.
    """
    source = col("source")
    item = col("item_id")
    weight = col("weight")
    cells = stack(
        [
            targets.select(
                *CELL_KEY, lit(1.0).alias("weight"), lit(_WANTED).alias("source")
            ),
            first.select(*CELL_KEY, weight, lit(_FIRST).alias("source")),
            second.filter(item.isNotNull()).select(
                *CELL_KEY, weight, lit(_SECOND).alias("source"), "scale"
            ),
        ]
    )
    cells = tiles.deal(cells.filter(isnotnull("user_id")))
    cells = cells.withColumns({"is_hit": is_hit, "is_second": source == _SECOND})
    # Break ties by source so that an item in both ``targets`` and ``first`` is paired with itself only once.
    running_window = Window.partitionBy(*_TILE_KEY, "is_second").orderBy(
        desc("is_hit"), item.desc_nulls_first(), source
    )

    def collect_adjacent(value: Column) -> Column:
        def collect_from(source_tag: int) -> Column:
            return collect_list(
                when((source == source_tag) & (col("strip") == col("strip_b")), value)
            ).over(running_window)

        cross_source = when(source == _WANTED, collect_from(_FIRST)).when(
            source == _FIRST, collect_from(_WANTED)
        )
        # collect_list drops null items. Reversing puts their weights last, where arrays_zip pads the items with nulls.
        return reverse(cross_source.otherwise(collect_from(_SECOND)))

    adjacency = cells.withColumns(
        {
            "partners": collect_adjacent(item),
            "weights": collect_adjacent(zero_if_null("weight")),
        }
    )
    adjacency = adjacency.filter(
        ~col("is_hit") & (col("strip") == col("strip_a")) & (size("weights") > 0)
    )
    # Square the scale to account for both cells of the pair.
    scaled_weight = weight * coalesce(col("scale") ** 2, lit(1.0))
    return adjacency.select(
        "user_id",
        item.alias("home"),
        source,
        scaled_weight.alias("home_weight"),
        "partners",
        "weights",
    )


def _salt_skewed_items(
    adjacency: DataFrame,
    top_items: list[tuple[int, int]],
    cells: DataFrame,
    num_partitions: int,
) -> DataFrame:
    """Split adjacency lists by a ``lane`` salt for ``top_items`` that exceed one partition's share of ``cells``."""
    total = cells.count() if top_items else 0
    salt_counts = [
        (item, math.ceil(count * num_partitions / total))
        for item, count in top_items
        if count * num_partitions > total
    ]
    if not salt_counts:
        return adjacency
    schema = f"home {dict(adjacency.dtypes)['home']}, lanes int"
    adjacency = lookup_join(
        adjacency,
        literal_table(adjacency.sparkSession, salt_counts, schema),
        "home",
        "left",
    ).fillna({"lanes": 1})

    def matches_salt(pair: Column) -> Column:
        return pmod(F.hash(coalesce(pair["partners"], "home")), "lanes") == col("lane")

    adjacency = adjacency.withColumn("lane", explode_range(col("lanes")))
    adjacency = adjacency.withColumn(
        "own", F.filter(arrays_zip("partners", "weights"), matches_salt)
    )
    return adjacency.select(
        "user_id",
        "home",
        "lane",
        "source",
        "home_weight",
        "own.partners",
        "own.weights",
    )


def _join_item_products(adjacency: DataFrame, num_partitions: int) -> DataFrame:
    """Return each pair of a target cell and a ``first`` cell, with the item-item ``product`` summed over ``second``."""
    partition_cols = ["home", "lane"] if "lane" in adjacency.columns else ["home"]
    source, key_item, other_item, weight = (
        col(name) for name in ("source", "home", "away", "weight")
    )
    exploded_entries = inline(arrays_zip("partners", "weights")).alias("away", "weight")
    pairs = adjacency.repartition(num_partitions, *partition_cols).select(
        "*", exploded_entries
    )
    # Pairs from ``second`` only contribute terms to the product, so they are marked with a null user.
    pairs = pairs.select(
        when(source != _SECOND, col("user_id")).alias("user_id"),
        when(source == _WANTED, key_item).otherwise(other_item).alias("item_id"),
        *partition_cols,
        coalesce(other_item, key_item).alias("away"),
        (col("home_weight") * weight).alias("weight"),
    )
    product = F.sum(when(isnull("user_id"), weight)).over(
        Window.partitionBy(other_item, *partition_cols)
    )
    target_pairs = pairs.withColumn("product", product).filter(
        isnotnull("user_id") & isnotnull("product")
    )
    return target_pairs.select(*CELL_KEY, weight, "product")


def _multiply_via_users(
    targets: DataFrame, first: DataFrame, second: DataFrame
) -> DataFrame:
    """Compute triple product terms via user-user dot products.

    Either ``first`` or ``second`` holds only the few heavy users, which limits join fan-out on popular items.
    """
    other_cells = second.select(
        col("user_id").alias("other_id"), "item_id", col("weight").alias("other_weight")
    )
    user_pairs = lookup_join(
        first.select(*CELL_KEY, "weight"), other_cells, "item_id"
    ).groupBy("user_id", "other_id")
    user_products = user_pairs.agg(
        F.sum(col("weight") * col("other_weight")).alias("product")
    )
    terms = lookup_join(
        lookup_join(targets.select(*CELL_KEY), other_cells, "item_id"),
        user_products,
        ["user_id", "other_id"],
    )
    return terms.select(*CELL_KEY, (col("product") * col("other_weight")).alias("term"))
