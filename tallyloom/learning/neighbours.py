"""Euclidean k-nearest-neighbour search and majority-vote classification."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lead,
    lit,
    min_by,
    percentile,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyloom.functions.numeric import uniform_hash
from tallyloom.learning.cell_index import (
    CELLS_PER_REGION,
    PAIR_SCHEMA,
    ROWS_PER_CELL,
    CellIndex,
)
from tallyloom.operators.ordering import top_k_per_group
from tallyloom.workspace import literal_table


def nearest_neighbours(
    train: DataFrame,
    queries: DataFrame,
    k: int,
    reach: float = 1.0,
    rows_per_cell: int = ROWS_PER_CELL,
    cells_per_region: int = CELLS_PER_REGION,
) -> DataFrame:
    """Return each query's ``k`` nearest training examples, with their labels, ``distance`` and ``neighbour_rank``.

    Ties are broken by the smaller id. ``reach`` scales the distance bound used to prune cells, and 1 gives an exact
    result. A smaller value scans fewer cells, which is much cheaper in high dimensions and misses few neighbours.
    """
    train_count = train.count()
    if not train_count:
        return _empty_neighbours(train)
    index = CellIndex(train, train_count, rows_per_cell, cells_per_region)
    return _top_k_neighbours(
        index.candidates(
            *index.blocks(_limit_duplicate_points(train, k), queries), k, reach
        ),
        k,
    )


def nearest_neighbours_at_recall(
    train: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float,
    trials: int = 1_000,
    rows_per_cell: int = ROWS_PER_CELL,
    cells_per_region: int = CELLS_PER_REGION,
) -> DataFrame:
    """Run ``nearest_neighbours`` with the smallest ``reach`` that approximately achieves the target ``recall``.

    Recall at a fixed reach drops as the number of cells grows, so the reach is calibrated: an exact search on
    ``trials`` queries, sampled by id hash, gives the reach needed to find each true neighbour. A recall of 1 is exact.
    """
    if not 0 < recall <= 1:
        raise ValueError(f"The recall must lie above 0 and not above 1, got {recall}")
    if recall == 1:
        return nearest_neighbours(
            train, queries, k, 1.0, rows_per_cell, cells_per_region
        )
    train_count = train.count()
    if not train_count:
        return _empty_neighbours(train)
    index = CellIndex(train, train_count, rows_per_cell, cells_per_region)
    query_sample = queries.orderBy(uniform_hash(2, "id")).limit(trials)
    train_blocks, query_blocks, sample_blocks = index.blocks(
        _limit_duplicate_points(train, k), queries, query_sample
    )
    ground_truth = _top_k_neighbours(
        index.candidates(train_blocks, sample_blocks, k, 1.0, with_reach=True), k
    )
    reach = ground_truth.agg(coalesce(percentile("reach", recall), lit(1.0))).first()[0]
    logging.getLogger(__name__).info(
        "A recall of %.3f takes a reach of %.3f", recall, reach
    )
    return _top_k_neighbours(index.candidates(train_blocks, query_blocks, k, reach), k)


def _empty_neighbours(train: DataFrame) -> DataFrame:
    return literal_table(
        train.sparkSession, [], f"{PAIR_SCHEMA}, neighbour_rank int"
    ).drop("reach")


def _limit_duplicate_points(train: DataFrame, k: int) -> DataFrame:
    """Keep the first ``k`` duplicates of each point, identified by two hashes; the rest can never be in the top k."""
    return top_k_per_group(
        train, k, [xxhash64(lit(salt), "features") for salt in (0, 1)], ["id"]
    )


def _top_k_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(
        pairs, k, ["id"], ["distance", "neighbour_id"], "neighbour_rank"
    )


def compute_cumulative_votes(neighbours: DataFrame) -> DataFrame:
    """Return the majority ``prediction`` and its ``votes`` among the first k neighbours, for each query and ``k``.

    Ties are broken by the smallest label. ``is_last`` flags the row that includes all of the query's neighbours.
    """
    running_window = Window.partitionBy("id").orderBy("neighbour_rank")
    running_count = row_number().over(
        Window.partitionBy("id", "neighbour_label").orderBy("neighbour_rank")
    )
    top_vote = F.min(struct((-col("tally")).alias("deficit"), "neighbour_label")).over(
        running_window
    )
    cumulative_votes = neighbours.withColumn("tally", running_count).withColumn(
        "leader", top_vote
    )
    return cumulative_votes.select(
        "id",
        "label",
        col("neighbour_rank").alias("k"),
        col("leader.neighbour_label").alias("prediction"),
        (-col("leader.deficit")).alias("votes"),
        lead("neighbour_rank").over(running_window).isNull().alias("is_last"),
    )


def majority_vote(neighbours: DataFrame) -> DataFrame:
    """Return each query's most frequent neighbour label as ``prediction``, with its count as ``votes``."""
    vote_counts = neighbours.groupBy("id", "label", "neighbour_label").agg(
        count("*").cast("int").alias("votes")
    )
    majority_label = min_by("neighbour_label", struct(-col("votes"), "neighbour_label"))
    return vote_counts.groupBy("id", "label").agg(
        majority_label.alias("prediction"), F.max("votes").alias("votes")
    )


def compute_error_curve(neighbours: DataFrame, max_k: int) -> DataFrame:
    """Compute the error rate for every ``k`` up to ``max_k`` from a single search."""
    k_values = sequence("k", when(col("is_last"), max_k).otherwise(col("k")))
    total = count("*")
    errors = count_if(col("prediction") != col("label"))
    grouped_by_k = (
        compute_cumulative_votes(neighbours)
        .withColumn("k", explode(k_values))
        .groupBy("k")
    )
    return grouped_by_k.agg(
        total.alias("test_rows"),
        errors.alias("wrong_rows"),
        (errors / total).alias("error_rate"),
    )
