"""Video recommendation jobs based on star ratings.

All predictors publish error metrics on the same holdout set: the latest ratings whose ``review_id`` is divisible by 4.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    isnotnull,
    max_by,
    rint,
    try_divide,
    when,
)

from tallyloom.functions.numeric import pearson
from tallyloom.operators import distributions
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.ordering import top_k, top_k_per_group
from tallyloom.operators.sampling import split_where
from tallyloom.plans import job
from tallyloom.plans.scoring import publish_estimates
from tallyloom.recommend import (
    collaborative,
    factors,
    prefix_join,
    similarity,
    svd,
    top_items,
)
from tallyloom.sources.reports import Report
from tallyloom.sources.tables import read_table
from tallyloom.workspace import materialize, materialize_summary

_PREDICTION_COLUMNS = ("distance_prediction", "similarity_prediction")


def _read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews").filter(col("rating").between(1, 5))


def _read_titled_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_ratings(spark, data_dir).filter(isnotnull("title"))


def _read_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating for each user-item pair."""
    grouped = _read_ratings(spark, data_dir).groupBy("user_id", "item_id")
    latest = grouped.agg(
        max_by("rating", "review_id").alias("rating"),
        F.max("review_id").alias("review_id"),
    )
    return materialize(latest)


def _split_train_test(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    train, test = split_where(
        _read_latest_ratings(spark, data_dir), col("review_id") % 4 == 0
    )
    return train.drop("review_id"), test.drop("review_id")


def _title_stats(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("title").agg(
        count("*").alias("rating_count"), avg("rating").alias("mean_rating")
    )


@job
def title_rating_stats(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Compute the rating count and mean rating per title, and rank the top ``k`` titles by count."""
    stats = materialize(_title_stats(_read_titled_ratings(spark, data_dir)))
    ranks = top_k(stats, k, "rating_count", ["title"], "top_rank").select(
        "title", "top_rank"
    )
    return lookup_join(stats, ranks, "title", "left")


@job
def title_rating_histograms(
    spark: SparkSession, data_dir: str, *, bins: int = 70
) -> DataFrame:
    """Build histograms of per-title rating count and mean, to help choose a minimum count for recommendations."""
    stats = _title_stats(_read_titled_ratings(spark, data_dir))
    measures = materialize(
        stats.unpivot([], ["rating_count", "mean_rating"], "measure", "value")
    )
    return distributions.histogram(measures, "value", bins, ["measure"])


@job
def similar_titles(
    spark: SparkSession,
    data_dir: str,
    *,
    anchors: int = 2,
    k: int = 5,
    min_ratings: int = 101,
) -> DataFrame:
    """Correlate each title's ratings with those of the most rated (anchor) titles, over users who rated both.

    For each anchor, ``top_rank`` ranks the top ``k`` titles by correlation among those with at least ``min_ratings``.
    """
    ratings = _read_titled_ratings(spark, data_dir)
    stats = materialize(_title_stats(ratings))
    scores = ratings.groupBy("user_id", "title").agg(avg("rating").alias("score"))
    anchor_titles = materialize_summary(
        top_k(stats, anchors, "rating_count", ["title"]).select("title")
    )
    anchor_scores = lookup_join(scores, anchor_titles, "title", "semi")
    anchor_scores = anchor_scores.withColumnsRenamed(
        {"title": "anchor_title", "score": "anchor_score"}
    )

    correlation = pearson("anchor_score", "score")
    pairs = (
        lookup_join(scores, anchor_scores, "user_id")
        .groupBy("anchor_title", "title")
        .agg(
            count("*").alias("shared_users"),
            when(F.abs(correlation) <= 1e-9, 0.0)
            .otherwise(correlation)
            .alias("correlation"),
        )
    )
    pairs = materialize(
        lookup_join(pairs.filter(isnotnull("correlation")), stats, "title").drop(
            "mean_rating"
        )
    )
    # Round so that floating-point noise does not break ties between equal correlations.
    order = [F.round("correlation", 9).desc(), "title"]
    ranks = top_k_per_group(
        pairs.filter(col("rating_count") >= min_ratings),
        k,
        ["anchor_title"],
        order,
        "top_rank",
    )
    return lookup_join(
        pairs,
        ranks.select("anchor_title", "title", "top_rank"),
        ["anchor_title", "title"],
        "left",
    )


@job
def rating_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dimensions of the user-item matrix and its sparsity, rounded to three decimal places."""
    counts = _read_ratings(spark, data_dir).agg(
        count("*").alias("rating_count"),
        count_distinct("user_id").alias("user_count"),
        count_distinct("item_id").alias("item_count"),
    )
    cells = col("user_count").cast("double") * col("item_count")
    # Multiply before dividing so that .5 ties stay exact and round half to even.
    return counts.withColumn(
        "sparsity", rint(try_divide(1000 * (cells - col("rating_count")), cells)) / 1000
    )


@job
def item_cosine_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity of every item pair with at least one rater in common."""
    return similarity.item_cosines(_read_latest_ratings(spark, data_dir))


@job
def similar_users(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    tolerance: float = 0.03,
    block_size: int = similarity.BLOCK_SIZE,
) -> DataFrame:
    """Find each user's approximate ``k`` nearest neighbours by cosine similarity.

    ``tolerance`` bounds the relative error: no omitted user's similarity exceeds that of the last returned neighbour
    by more than this fraction, so 0 gives exact results. Infinity runs only the initial blocked search, which is
    linear in the number of ratings but loses recall as the number of raters per item grows.
    """
    ratings = _read_latest_ratings(spark, data_dir)
    neighbours = similarity.nearest_users(ratings, k, block_size)
    if tolerance < math.inf:
        neighbours = prefix_join.refine_nearest_users(ratings, neighbours, k, tolerance)
    return neighbours.select("user_id", "neighbour_rank", "neighbour_id", "cosine")


@job
def user_cosine_neighbours(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Find each user's exact ``k`` nearest neighbours, regardless of skew in item popularity or user activity."""
    neighbours = prefix_join.exact_nearest_users(
        _read_latest_ratings(spark, data_dir), k
    )
    return neighbours.select(
        "user_id", "neighbour_rank", "neighbour_id", "shared_items", "cosine"
    )


@job
def predict_user_cf(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Predict holdout ratings from other users' mean-centred ratings, weighted by cosine distance and by similarity."""
    predictions = collaborative.predict_from_users(*_split_train_test(spark, data_dir))
    return publish_estimates(
        Report(spark, output_dir), predictions, "rating", *_PREDICTION_COLUMNS
    )


@job
def predict_item_cf(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Predict holdout ratings from the user's other ratings, weighted by item cosine distance and by similarity."""
    predictions = collaborative.predict_from_items(*_split_train_test(spark, data_dir))
    return publish_estimates(
        Report(spark, output_dir), predictions, "rating", *_PREDICTION_COLUMNS
    )


@job
def svd_recommend(
    spark: SparkSession, data_dir: str, *, rank: int = 20, output_dir: str | None = None
) -> DataFrame:
    """Predict holdout ratings from a truncated SVD of the zero-filled rating matrix."""
    predictions = svd.predict_from_svd(*_split_train_test(spark, data_dir), rank)
    return publish_estimates(
        Report(spark, output_dir), predictions, "rating", "prediction"
    )


@job
def recommend_unseen_items(
    spark: SparkSession,
    data_dir: str,
    *,
    list_length: int = 10,
    rank: int = 20,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish each user's top unrated items, scored by a truncated SVD of all ratings."""
    ratings = _read_latest_ratings(spark, data_dir).drop("review_id")
    recs = top_items.top_k_unrated_items(
        *svd.user_and_item_vectors(ratings, rank), ratings, list_length
    )
    return Report(spark, output_dir).publish(
        "recommendations", recs.select("user_id", "item_rank", "item_id", "score")
    )


@job
def factor_model_recommend(
    spark: SparkSession, data_dir: str, *, rank: int = 20, output_dir: str | None = None
) -> DataFrame:
    """Predict holdout ratings from user and item latent factors fitted on observed ratings only."""
    predictions = factors.predict_from_factors(
        *_split_train_test(spark, data_dir), rank
    )
    return publish_estimates(
        Report(spark, output_dir), predictions, "rating", "prediction"
    )
