"""Exact memory-based collaborative filtering for target cells of the zero-filled rating matrix.

A prediction is a weighted mean over *all* users or *all* items. With cosine similarity as the weight, only co-rated
pairs contribute. Cosine distance is dense, but a sum weighted by ``1 - cos`` equals the unweighted sum minus the sum
weighted by ``cos``, so both predictions use the same sparse sums. Sums of cosines need no pairwise computation: they
are dot products with the sum of all unit vectors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnotnull, sqrt, when

from tallyloom.operators.joins import outer_join_all, lookup_join, stack
from tallyloom.recommend.matrix import (
    CELL_KEY,
    TILE_SIZE,
    sampled_triple_product,
    with_vector_stats,
)
from tallyloom.workspace import materialize

_SMALLEST_DIVISOR = 1e-9


def _weighted_mean(weighted_sum: Column, weights: Column) -> Column:
    return when(weights >= _SMALLEST_DIVISOR, weighted_sum / weights)


def _get_matrix_stats(train: DataFrame, targets: DataFrame) -> tuple[int, int, float]:
    """Return the user and item counts, including those in ``targets``, and the sum of the training ratings."""
    cells = stack([train.select(*CELL_KEY, "rating"), targets.select(*CELL_KEY)])
    n_users, n_items, total = cells.agg(
        count_distinct("user_id"), count_distinct("item_id"), F.sum("rating")
    ).first()
    return n_users, max(n_items, 1), total or 0.0


def _with_products(
    targets: DataFrame,
    first: DataFrame,
    second: DataFrame,
    tile_size: int,
    scale: Column | float = 1.0,
) -> DataFrame:
    return outer_join_all(
        [targets, sampled_triple_product(targets, first, second, tile_size, scale)],
        *CELL_KEY,
    )


def predict_from_users(
    train: DataFrame, targets: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Predict each target cell as the user's mean plus the weighted mean of all users' mean-centered ratings."""
    n_users, n_items, grand_total = _get_matrix_stats(train, targets)
    cells = materialize(with_vector_stats(train, "user_id"))
    rating = col("rating")
    normalized = rating / col("length")
    mean = col("total") / n_items
    per_item = cells.groupBy("item_id").agg(
        F.sum("rating").alias("item_total"),
        F.sum(normalized).alias("units"),
        F.sum(normalized * mean).alias("unit_means"),
    )
    # Raw ratings minimize shuffle size, so each user's sums are divided by their L2 norm only at the end.
    cosine_sums = (
        lookup_join(cells, per_item, "item_id")
        .groupBy("user_id")
        .agg(
            F.sum(rating * col("units")).alias("cosines"),
            F.sum(rating * col("unit_means")).alias("cosine_means"),
        )
    )
    user_stats = cells.groupBy("user_id").agg(
        F.max("length").alias("length"),
        F.max(when(isnotnull("item_id"), mean)).alias("mean"),
    )
    per_user = lookup_join(user_stats, cosine_sums, "user_id", "left")
    raw_ratings = cells.withColumn("weight", rating)
    sums = _with_products(
        targets, raw_ratings, raw_ratings, tile_size, scale=1 / sqrt("length")
    )
    sums = lookup_join(
        lookup_join(sums, per_item, "item_id", "left"), per_user, "user_id", "left"
    )
    sums = sums.withColumns(
        {
            name: col(name) / col("length")
            for name in ("product", "cosines", "cosine_means")
        }
    )
    # A cold-start user (no training ratings) is similar only to themselves.
    sums = sums.fillna({"cosines": 1.0}).fillna(
        0.0, ["product", "mean", "cosine_means", "item_total"]
    )

    similarity_weighted = col("product") - col("cosine_means")
    distance_weighted = col("item_total") - grand_total / n_items - similarity_weighted
    return sums.select(
        *targets.columns,
        (
            col("mean") + _weighted_mean(distance_weighted, n_users - col("cosines"))
        ).alias("distance_prediction"),
        (col("mean") + _weighted_mean(similarity_weighted, col("cosines"))).alias(
            "similarity_prediction"
        ),
    )


def predict_from_items(
    train: DataFrame, targets: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Predict each target cell as the weighted mean of the user's ratings over all items, treating unrated as 0."""
    _, n_items, _ = _get_matrix_stats(train, targets)
    cells = materialize(
        with_vector_stats(train, "item_id").withColumn(
            "weight", col("rating") / col("length")
        )
    )
    per_user = cells.groupBy("user_id").agg(
        F.sum("rating").alias("user_total"), F.sum("weight").alias("units")
    )
    per_item = lookup_join(cells, per_user, "user_id").groupBy("item_id")
    per_item = per_item.agg(F.sum(col("weight") * col("units")).alias("cosines"))
    sums = _with_products(
        targets, cells.withColumn("weight", col("rating")), cells, tile_size
    )
    sums = lookup_join(
        lookup_join(sums, per_user, "user_id", "left"), per_item, "item_id", "left"
    )
    # A cold-start item (no training ratings) is similar only to itself.
    sums = sums.fillna({"cosines": 1.0, "product": 0.0, "user_total": 0.0})
    return sums.select(
        *targets.columns,
        _weighted_mean(
            col("user_total") - col("product"), n_items - col("cosines")
        ).alias("distance_prediction"),
        _weighted_mean(col("product"), col("cosines")).alias("similarity_prediction"),
    )
