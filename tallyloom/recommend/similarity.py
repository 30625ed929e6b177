"""Which items, and which users, resemble each other."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    dense_rank,
    desc,
    explode,
    floor,
    get,
    greatest,
    inline,
    log1p,
    pmod,
    reverse,
    sort_array,
    struct,
    when,
)

from tallyloom.functions.numeric import uniform_hash
from tallyloom.operators.joins import lookup_join, stack
from tallyloom.operators.ordering import top_k_per_group, with_row_index
from tallyloom.recommend.matrix import (
    CELL_KEY,
    TILE_SIZE,
    UserTiles,
    item_products,
    with_vector_stats,
)
from tallyloom.workspace import materialize, spread

BLOCK_SIZE = 512

# Within a block, an item with more raters than this is cheaper to multiply as a dense column.
_MAX_SPARSE_RATERS = 8

_PAIR_COLUMNS = ("user_id", "neighbour_id")
_MATCH_SCHEMA = "user_id bigint, neighbour_id bigint, cosine double, is_partial boolean"


def item_cosines(ratings: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """The exact ``cosine`` and ``shared_users`` of every two items, ``item_a < item_b``, that share a rater."""
    unit = with_vector_stats(ratings, "item_id").select(
        *CELL_KEY, (col("rating") / col("length")).alias("weight")
    )
    products = item_products(materialize(unit), UserTiles(ratings, tile_size))
    return products.filter(col("item_a") < col("item_b")).withColumnRenamed(
        "product", "cosine"
    )


def with_rating_stats(ratings: DataFrame) -> DataFrame:
    """Each rating with its user's ``length`` and ``degree`` and its item's ``raters``, unless it has them already."""
    columns = [*CELL_KEY, "rating", "length", "degree", "raters"]
    if ratings.columns == columns:
        return ratings
    popularity = ratings.groupBy("item_id").agg(count("*").alias("raters"))
    return lookup_join(
        with_vector_stats(ratings, "user_id"), popularity, "item_id"
    ).select(columns)


def nearest_users(
    ratings: DataFrame,
    k: int,
    block_size: int = BLOCK_SIZE,
    max_vector: int = TILE_SIZE,
) -> DataFrame:
    """About the ``k`` most similar users of each user, with their true ``cosine`` and ``neighbour_rank``.

    Comparing all raters of a popular item with each other is quadratic. Instead all ratings are lined up by item, and
    within an item so that raters who share a second popular item stand together. The line is cut into equal blocks, and
    the users of a block are compared by their vectors. Every rating takes part, so a user enters as many blocks as they
    have ratings, and larger blocks find more. A vector longer than ``max_vector`` travels in pieces; the matches found
    through those are measured again in full.
    """
    rating = col("rating")
    cells = with_rating_stats(ratings).select(
        *CELL_KEY,
        rating.cast("double"),
        "length",
        ceil(col("degree") / max_vector).alias("pieces"),
        # A weighted min-hash: two users tend to draw the same item first in proportion to how much it links them.
        (-log1p(-uniform_hash(0, "item_id")) / (col("raters") * rating * rating)).alias(
            "draw"
        ),
    )
    cells = materialize(cells)

    def best_of(matches: DataFrame) -> DataFrame:
        return top_k_per_group(
            matches, k, ["user_id"], [desc("cosine"), "neighbour_id"], "neighbour_rank"
        )

    contenders = _prune_top_k_candidates(_block_matches(cells, k, block_size), k)
    best = best_of(
        contenders.groupBy(*_PAIR_COLUMNS).agg(F.max("cosine").alias("cosine"))
    )
    split_users = cells.filter(col("pieces") > 1).select("user_id", "pieces")
    if split_users.isEmpty():
        return best
    return best_of(
        _recompute_partial_matches(materialize(best), cells, split_users.distinct())
    )


def _normalized_weight() -> Column:
    return (col("rating") / col("length")).alias("weight")


def _block_matches(cells: DataFrame, k: int, block_size: int) -> DataFrame:
    """Each user's best ``k`` matches in every block that they sit in."""
    # A vector is copied to many blocks. Plain ratings in order take a fraction of the room of a unit vector's weights.
    entries = sort_array(collect_list(struct("rating", "item_id", "draw")))
    by_draw = sort_array(
        arrays_zip(entries["draw"].alias("draw"), entries["item_id"].alias("item_id"))
    )
    vectors = cells.groupBy(
        "user_id", pmod(F.hash("item_id"), "pieces").alias("piece")
    ).agg(
        entries["item_id"].alias("items"),
        entries["rating"].alias("ratings"),
        F.max("length").alias("length"),
        (F.max("pieces") > 1).alias("is_split"),
        F.slice(by_draw["item_id"], 1, 2).alias("picks"),
    )
    vectors = materialize(vectors)

    first_pick = get("picks", 0)
    second_pick = get("picks", 1)
    other_item = when(first_pick == col("item_id"), second_pick).otherwise(first_pick)
    line = vectors.select(
        "*", inline(arrays_zip("items", "ratings")).alias("item_id", "rating")
    )
    line = line.select(
        "item_id",
        other_item.alias("other_item"),
        _normalized_weight(),
        "user_id",
        "piece",
    )
    block = floor(col("row_position") / block_size)
    seats = with_row_index(line, line.columns).select(
        "user_id", "piece", block.alias("block")
    )

    seated = seats.groupBy("user_id", "piece").agg(collect_set("block").alias("blocks"))
    seated = (
        vectors.join(seated, ["user_id", "piece"])
        .withColumn("block", explode("blocks"))
        .drop("blocks", "picks")
    )
    return (
        spread(seated, "block")
        .groupBy("block")
        .applyInArrow(lambda rows: _top_k_in_block(rows, k), _MATCH_SCHEMA)
    )


def _prune_top_k_candidates(matches: DataFrame, k: int) -> DataFrame:
    """The matches that can be among their user's best ``k``. Each task drops the others before it shuffles.

    Two users may meet in many blocks, so distinct cosines are counted, in a precision that hides rounding errors and
    with a place to spare for a pair that rounds both ways. The cosine of a piece differs from block to block, so such
    a pair competes only with itself, which also spreads a split user's matches over all tasks.
    """
    rivals = Window.partitionBy("user_id", when(col("is_partial"), col("neighbour_id")))
    place = dense_rank().over(rivals.orderBy(col("cosine").cast("float").desc()))
    return matches.withColumn("place", place).filter(col("place") <= k + 1)


def _recompute_partial_matches(
    matches: DataFrame, cells: DataFrame, split_users: DataFrame
) -> DataFrame:
    """Recompute the matches that involve a split user, by looking up the shorter vector's items in the longer one."""
    matches = lookup_join(matches, split_users, "user_id", "left")
    matches = lookup_join(
        matches,
        split_users.toDF("neighbour_id", "other_pieces"),
        "neighbour_id",
        "left",
    ).fillna(1)
    is_partial = greatest("pieces", "other_pieces") > 1
    by_length = when(
        col("pieces") <= col("other_pieces"), array(*_PAIR_COLUMNS)
    ).otherwise(reverse(array(*_PAIR_COLUMNS)))
    terms = matches.filter(is_partial).select(
        *_PAIR_COLUMNS, by_length[0].alias("shorter"), by_length[1].alias("longer")
    )
    weights = cells.select(*CELL_KEY, _normalized_weight())
    terms = lookup_join(terms, weights.toDF("shorter", "item_id", "weight"), "shorter")
    terms = lookup_join(
        terms, weights.toDF("longer", "item_id", "other_weight"), ["longer", "item_id"]
    )
    measured = terms.groupBy(*_PAIR_COLUMNS).agg(
        F.sum(col("weight") * col("other_weight")).alias("cosine")
    )
    return stack([matches.filter(~is_partial).select(measured.columns), measured])


def _top_k_in_block(block: pa.Table, k: int) -> pa.Table:
    block = block.sort_by([("user_id", "ascending"), ("piece", "ascending")])
    users, first_piece, user_of_piece = np.unique(
        block["user_id"].to_numpy(), return_index=True, return_inverse=True
    )
    is_split = block["is_split"].to_numpy()[first_piece]
    items = block["items"].combine_chunks()
    ratings = pc.list_flatten(block["ratings"]).to_numpy()
    pieces = pc.list_parent_indices(items).to_numpy()
    rows = user_of_piece[pieces]
    weights = ratings / block["length"].to_numpy()[pieces]
    cosines = _gram_matrix(len(users), rows, items.flatten().to_numpy(), weights)
    np.fill_diagonal(cosines, 0)
    k = min(k, len(users))
    others = np.argpartition(cosines, -k, axis=1)[:, -k:].ravel()
    rows = np.repeat(np.arange(len(users)), k)
    best = np.minimum(cosines[rows, others], 1)
    matches = {"user_id": users[rows], "neighbour_id": users[others], "cosine": best}
    return pa.table(matches | {"is_partial": is_split[rows] | is_split[others]}).filter(
        best > 0
    )


def _gram_matrix(
    size: int, rows: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """The dot products of every two different rows of a sparse matrix; the diagonal is undefined."""
    order = np.argsort(columns, kind="stable")
    rows, values = rows[order], values[order]
    _, columns, heights = np.unique(
        columns[order], return_inverse=True, return_counts=True
    )
    tall = heights > _MAX_SPARSE_RATERS
    in_tall = tall[columns]
    dense = np.zeros((size, tall.sum()))
    dense[rows[in_tall], (tall.cumsum() - 1)[columns[in_tall]]] = values[in_tall]

    rows = rows[~in_tall]
    columns = columns[~in_tall]
    values = values[~in_tall]
    upper = np.zeros(size * size)
    for gap in range(1, _MAX_SPARSE_RATERS):
        left = np.flatnonzero(columns[gap:] == columns[:-gap])
        np.add.at(
            upper,
            rows[left] * size + rows[left + gap],
            values[left] * values[left + gap],
        )
    upper = upper.reshape(size, size)
    return dense @ dense.T + upper + upper.T
