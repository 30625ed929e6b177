"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Edges point from a ``node`` to a smaller ``parent``. Both steps need only each node's minimum parent, which is an
aggregate, so adjacency lists are never collected; the joins let Spark split skewed, high-degree nodes across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tallyloom.operators.joins import lookup_join
from tallyloom.workspace import Scratch


def _min_parents(edges: DataFrame, join_key: str) -> DataFrame:
    return (
        edges.groupBy("node")
        .agg(F.min("parent").alias("smallest"))
        .withColumnRenamed("node", join_key)
    )


def large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = lookup_join(edges, _min_parents(edges, "parent"), "parent", "left")
    return joined.select("node", coalesce("smallest", "parent").alias("parent"))


def small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined = lookup_join(edges, _min_parents(edges, "node"), "node")
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    return joined.select(
        child.alias("node"), col("smallest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), count("*").alias("degree")
    )
    return degrees.filter("is_child = 1 AND degree > 1").count() == 0


def connected_components(pairs: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each connected ``node`` to its ``component``, identified by its minimum node. That node itself is omitted.

    ``pairs`` has two columns of non-null nodes, in either order; duplicates and self-loops are allowed. The number of
    iterations is logarithmic. Each is checkpointed to ``scratch``, so executor loss recomputes at most one iteration.
    """
    directed_edges = pairs.select(
        greatest(*pairs.columns).alias("node"), least(*pairs.columns).alias("parent")
    )
    edges = scratch.table(directed_edges.filter("node != parent").distinct())
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = scratch.table(small_star(large_star(edges)))
        scratch.release(previous_edges)
    return edges.withColumnRenamed("parent", "component")
