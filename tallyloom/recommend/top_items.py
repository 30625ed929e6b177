"""Exact top-k unrated items per user by dot product, without scoring every user-item pair.

Items are bucketed into pages by descending vector norm (Teflioudi, Gemulla and Mykytiuk, 2015). The first page sets
a score threshold for each user, which is used to prune pages whose norms are too small to reach it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    lit,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from tallyloom.functions.numeric import dot
from tallyloom.learning.arrays import to_matrix
from tallyloom.operators.joins import lookup_join, stack, with_chunks
from tallyloom.operators.ordering import top_k_per_group, with_row_index
from tallyloom.workspace import materialize

PAGE_ITEMS = 4_096
_USERS_PER_BATCH = 1_024
_SCORE_SCHEMA = "user_id bigint, item_id bigint, score double"


def _top_k_per_page(
    user_pages: DataFrame, pages: DataFrame, rated: DataFrame, k: int
) -> DataFrame:
    """Return the ``k`` highest-scoring unrated items for each user and ``page`` in ``user_pages``."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for users, items in zip(batch["users"], batch["items"]):
                (user_ids, user_vecs, rated_ids), (item_ids, item_vecs) = (
                    users.values.flatten(),
                    items.values.flatten(),
                )
                scores = to_matrix(user_vecs) @ to_matrix(item_vecs).T
                scores[
                    pc.list_parent_indices(rated_ids),
                    np.searchsorted(item_ids, rated_ids.flatten()),
                ] = -np.inf
                # Each page is sorted by item id, so ties resolve to the smallest id.
                for _ in range(min(k, len(item_ids))):
                    best_idx = np.arange(len(scores)), scores.argmax(axis=1)
                    columns = {
                        "user_id": user_ids,
                        "item_id": item_ids.take(best_idx[1]),
                        "score": scores[best_idx],
                    }
                    yield pa.record_batch(columns).filter(np.isfinite(scores[best_idx]))
                    scores[best_idx] = -np.inf

    chunked = with_chunks(user_pages, ["page"], "user_id", _USERS_PER_BATCH).join(
        rated, ["user_id", "page"], "left"
    )
    user_struct = struct("user_id", "vector", "seen")
    user_batches = chunked.groupBy("page", "chunk_no").agg(
        collect_list(user_struct).alias("users")
    )
    return lookup_join(user_batches, pages, "page").mapInArrow(
        score_batches, _SCORE_SCHEMA
    )


def top_k_unrated_items(
    users: DataFrame,
    items: DataFrame,
    ratings: DataFrame,
    k: int,
    page_items: int = PAGE_ITEMS,
) -> DataFrame:
    """Return the top ``k`` unrated items per ``user_id``, with ``item_id``, ``score`` and a 1-based ``item_rank``.

    Both ``users`` and ``items`` must have a ``vector`` column.
    """
    norm = sqrt(dot("vector", "vector"))
    order_by = [desc("score"), "item_id"]
    indexed_items = with_row_index(items, [norm.desc(), "item_id"], "place")
    indexed_items = indexed_items.withColumn("page", floor(col("place") / page_items))
    sorted_items = sort_array(collect_list(struct("item_id", "vector"))).alias("items")
    pages = materialize(
        indexed_items.groupBy("page").agg(sorted_items, F.max(norm).alias("longest"))
    )
    max_norms = np.sort(pages.select("longest").toArrow()["longest"])
    paged_ratings = lookup_join(
        ratings, indexed_items.select("item_id", "page"), "item_id"
    )
    rated = paged_ratings.groupBy("user_id", "page").agg(
        collect_list("item_id").alias("seen")
    )
    users = materialize(users)
    candidates = _top_k_per_page(users.withColumn("page", lit(0)), pages, rated, k)
    if len(max_norms) > 1:

        @arrow_udf("bigint")
        def count_pages_to_scan(required_norms: pa.Array) -> pa.Array:
            return pa.array(
                len(max_norms) - np.searchsorted(max_norms, required_norms.fill_null(0))
            )

        candidates = materialize(candidates)
        thresholds = candidates.groupBy("user_id").agg(
            when(count("*") == k, F.min("score")).alias("to_beat")
        )
        page_counts = users.join(thresholds, "user_id", "left").withColumn(
            "pages", count_pages_to_scan(try_divide("to_beat", norm))
        )
        remaining_pages = page_counts.filter("pages > 1").withColumn(
            "page", explode(sequence(lit(1), col("pages") - 1))
        )
        candidates = stack(
            [candidates, _top_k_per_page(remaining_pages, pages, rated, k)]
        )
    return top_k_per_group(candidates, k, ["user_id"], order_by, "item_rank")
