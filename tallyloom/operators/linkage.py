"""Average-linkage hierarchical clustering within each group, for the dendrograms of a clustered heat map.

Distances are computed in tiles and stored in a table. While a group has too many clusters for one task, Spark merges
all reciprocal nearest neighbors in parallel, which produces the same dendrogram as merging one pair at a time
(Sumengen et al., 2021). The remaining clusters are merged in a single task.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sort_array,
    sqrt,
    struct,
)

from tallyloom.functions.numeric import explode_range
from tallyloom.operators.joins import lookup_join, stack, with_chunks
from tallyloom.workspace import Scratch, materialize, materialize_summary, spread

MAX_MEMBERS_PER_TASK = 256

# Compare distances to this many decimal places so that floating-point error does not affect tie-breaking.
_DECIMALS = 9


def profile_pair_distances(
    cells: DataFrame, chunk_size: int = MAX_MEMBERS_PER_TASK
) -> DataFrame:
    """Compute the Euclidean ``distance`` between each pair of rows ``a < b`` in each ``group``'s square matrix.

    The matrix is given as ``row``, ``column`` and ``value``. Missing cells count as 0, but the diagonal is required.
    """
    diagonal = cells.filter(col("row") == col("column")).select("group", "row")
    members = materialize(with_chunks(diagonal, ["group"], "row", chunk_size))
    column_chunks = members.select(
        "group", col("row").alias("column"), col("chunk_no").alias("strip")
    )
    row_slices = lookup_join(cells, column_chunks, ["group", "column"]).groupBy(
        "group", "row", "strip"
    )
    row_slices = row_slices.agg(collect_list(struct("column", "value")).alias("cells"))
    row_slices = members.withColumn("strip", explode_range(col("chunk_count"))).join(
        row_slices, row_slices.columns[:3], "left"
    )
    tiles = row_slices.withColumn("partner", explode_range(col("chunk_count")))
    tiles = tiles.withColumn("chunks", sort_array(array("chunk_no", "partner")))
    schema = cells.select(
        "group", col("row").alias("a"), col("row").alias("b"), lit(0.0).alias("squares")
    ).schema
    tile_keys = ("group", "chunks", "strip")
    partial_sums = (
        spread(tiles, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(_tile_squared_distances, schema)
    )
    return partial_sums.groupBy("group", "a", "b").agg(
        sqrt(F.sum("squares")).alias("distance")
    )


def _tile_squared_distances(tile: pa.Table) -> pa.Table:
    tile = tile.sort_by("row")
    cells = tile["cells"].combine_chunks()
    column_labels, values = cells.flatten().flatten()
    column_indices = pc.rank(column_labels, tiebreaker="dense").to_numpy()
    matrix = np.zeros((len(tile), column_indices.max(initial=0) + 1))
    matrix[pc.list_parent_indices(cells), column_indices] = values
    squared_distances = np.array([((matrix - row) ** 2).sum(axis=1) for row in matrix])
    a, b = np.nonzero(
        np.triu(tile["partner"].to_numpy()[:, None] == tile["chunk_no"].to_numpy(), 1)
    )
    pairs = {
        "group": tile["group"].take(a),
        "a": tile["row"].take(a),
        "b": tile["row"].take(b),
    }
    return pa.table(pairs | {"squares": squared_distances[a, b]})


def _distance_sort_key() -> Column:
    return struct(F.round("distance", _DECIMALS), "a", "b", "distance")


def average_linkage(
    distances: DataFrame, max_members_per_task: int = MAX_MEMBERS_PER_TASK
) -> DataFrame:
    """Compute each ``group``'s cluster merges from the ``distance`` of all its pairs ``a < b``.

    Merges are numbered from 1 in ``merge_no``. Each cluster is labeled by its first member, and the distance between
    clusters is the mean pairwise distance between their members. The closest pair merges first, with ties broken by
    ``a`` and then ``b``. ``size`` is the number of members in the merged cluster.
    """
    singletons = {
        side: struct(col(side).alias("name"), lit(1).cast("bigint").alias("size"))
        for side in "ab"
    }
    with Scratch() as scratch:
        pairs, merges = (
            scratch.table(
                distances.withColumns(singletons).select("group", "a", "b", "distance")
            ),
            [],
        )
        while True:
            large_groups = materialize_summary(
                pairs.groupBy("group")
                .count()
                .filter(col("count") > math.comb(max_members_per_task, 2))
            )
            small_group_pairs = spread(
                lookup_join(pairs, large_groups, "group", "anti"), "group"
            )
            merges.append(
                small_group_pairs.groupBy("group").applyInArrow(
                    _merge_sequentially, pairs.schema
                )
            )
            if large_groups.isEmpty():
                break
            large_group_pairs = lookup_join(pairs, large_groups, "group", "semi")
            mutual_pairs = scratch.table(_find_mutual_nearest_pairs(large_group_pairs))
            merges = [scratch.table(stack([*merges, mutual_pairs]))]
            previous_pairs, pairs = pairs, scratch.table(
                _update_cluster_distances(large_group_pairs, mutual_pairs)
            )
            scratch.release(previous_pairs)
        # Average-linkage merge distances are non-decreasing, so sorting by distance restores the merge order.
        merge_no = (
            row_number()
            .over(Window.partitionBy("group").orderBy(_distance_sort_key()))
            .alias("merge_no")
        )
        labels = (col(side)["name"].alias(side) for side in "ab")
        size = col("a.size") + col("b.size")
        return materialize(
            stack(merges).select(
                "group", merge_no, *labels, "distance", size.alias("size")
            )
        )


def _find_mutual_nearest_pairs(pairs: DataFrame) -> DataFrame:
    endpoints = pairs.select(
        "group",
        explode(array("a", "b")).alias("end"),
        _distance_sort_key().alias("pair"),
    )
    nearest_pairs = (
        endpoints.groupBy("group", "end")
        .agg(F.min("pair").alias("pair"))
        .groupBy("group", "pair")
        .count()
    )
    return nearest_pairs.filter("count = 2").select(
        "group", "pair.a", "pair.b", "pair.distance"
    )


def _update_cluster_distances(pairs: DataFrame, merges: DataFrame) -> DataFrame:
    merged_cluster = col("a").withField("size", col("a.size") + col("b.size"))
    pairs = pairs.withColumn("weight", col("a.size") * col("b.size"))
    for side in "ab":
        cluster_map = merges.select(
            "group", explode(array("a", "b")).alias(side), merged_cluster.alias("union")
        )
        pairs = lookup_join(pairs, cluster_map, ["group", side], "left")
        pairs = pairs.withColumn(side, coalesce("union", side)).drop("union")
    grouped_pairs = pairs.filter("a != b").groupBy(
        "group", least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return grouped_pairs.agg(
        (F.sum(col("weight") * col("distance")) / F.sum("weight")).alias("distance")
    )


def _merge_sequentially(pairs: pa.Table) -> pa.Table:
    endpoints = pa.concat_arrays([pairs[side].combine_chunks() for side in "ab"])
    cluster_indices = (
        pc.rank(endpoints.field("name"), tiebreaker="dense").to_numpy().astype(np.int64)
        - 1
    )
    clusters = endpoints.take(
        np.unique(cluster_indices, return_index=True)[1]
    ).to_pylist()
    distances, (a, b) = np.full(
        (len(clusters), len(clusters)), np.inf
    ), cluster_indices.reshape(2, -1)
    distances[a, b] = distances[b, a] = pairs["distance"]
    merges = []
    for _ in clusters[1:]:
        a, b = divmod(distances.round(_DECIMALS).argmin(), len(clusters))
        merges.append(
            {
                "group": pairs["group"][0].as_py(),
                "a": clusters[a],
                "b": clusters[b],
                "distance": distances[a, b],
            }
        )
        sizes = clusters[a]["size"], clusters[b]["size"]
        clusters[a] = clusters[a] | {"size": sum(sizes)}
        distances[a] = distances[:, a] = (
            sizes[0] * distances[a] + sizes[1] * distances[b]
        ) / sum(sizes)
        distances[b] = distances[:, b] = np.inf
    return pa.Table.from_pylist(merges, pairs.schema)
