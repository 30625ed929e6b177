"""Gini decision trees and random forests of any depth (based on Panda, Herbach, Basu and Bayardo, 2009).

Nodes with too many rows for one task form each tree's *top tree* (``crowns``). Top trees are split level by level using
histograms computed for all trees in a single pass. The rows at each top-tree leaf are then shuffled to one task, which
grows the rest of the subtree. Tree size scales with the data, so subtrees are stored in a DataFrame. Scoring sends
small forests to every task, and streams the subtrees of larger forests through large partitions of rows.
"""

import math
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    asc_nulls_first,
    col,
    explode,
    length,
    lit,
    posexplode,
    size,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from tallyloom.functions.numeric import explode_range
from tallyloom.learning import trees
from tallyloom.learning.arrays import to_lists, to_matrix
from tallyloom.learning.training import with_prediction
from tallyloom.operators.joins import lookup_join, stack
from tallyloom.sources.reports import Report
from tallyloom.workspace import Scratch, cached, literal_table, materialize

ROWS_PER_TASK = 200_000
MAX_BROADCAST_BYTES = 32 << 20

# Approximate maximum number of feature values per task when scoring with a forest too large to broadcast.
LOT_VALUES = 8_000_000

# Top-tree splits use this many quantile bins per feature, estimated from a sample. Subtrees evaluate every split.
_BINS = 128
_QUANTILE_SAMPLE_SIZE = 10_000

# Rows traverse the top trees in chunks of this size, so the histograms are much smaller than the input.
_CHUNK_ROWS = 150_000

# Kept low so that each task can sort its rows in memory.
_SUBTREES_PER_TASK = 16

_SUBTREE_KEYS = ("tree", "node")
_SUBTREE_SCHEMA = "tree int, node int, nodes binary"
_TOP_TREE_SCHEMA = "tree int, classes int, nodes binary"
_POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(k)) for k in range(17)])

# Lookup table from hash prefix to bootstrap count; -1 where the prefix's hash range spans a CDF boundary.
_PREFIX_BITS = 12
_DRAWS_AT_PREFIX_BOUNDS = np.searchsorted(
    _POISSON_CDF, np.linspace(0, 1, (1 << _PREFIX_BITS) + 1)
)
_DRAWS_BY_PREFIX = np.where(
    np.diff(_DRAWS_AT_PREFIX_BOUNDS), -1, _DRAWS_AT_PREFIX_BOUNDS[:-1]
).astype(np.int8)


def _bootstrap_counts(ids: np.ndarray, seed: int, tree: int) -> np.ndarray:
    """Return each row's Poisson(1) bootstrap count for a tree. Hashing the IDs gives every pass the same sample."""
    salt, *multipliers = np.random.SeedSequence([seed, tree]).generate_state(
        4, np.uint64
    ) | np.uint64(1)
    hashes = ids.astype(np.uint64) + salt
    for multiplier in multipliers:
        hashes ^= hashes >> np.uint64(32)
        hashes *= multiplier
    draws = _DRAWS_BY_PREFIX.take(
        (hashes >> np.uint64(64 - _PREFIX_BITS)).view(np.int64)
    )
    unresolved = np.flatnonzero(draws < 0)
    draws[unresolved] = np.searchsorted(_POISSON_CDF, hashes[unresolved] / 2.0**64)
    return draws.view(np.uint8)


def _chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Combine Arrow batches into chunks and yield each chunk, its feature matrix and the transposed matrix."""

    def combine_batches() -> tuple[pa.Table, np.ndarray, np.ndarray]:
        chunk = pa.Table.from_batches(buffer)
        points = to_matrix(chunk["features"]).astype(np.float64)
        return chunk, points, np.ascontiguousarray(points.T)

    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        if (row_count := row_count + len(batch)) >= _CHUNK_ROWS:
            yield combine_batches()
            buffer, row_count = [], 0
    if row_count:
        yield combine_batches()


def _add_votes(
    votes: np.ndarray, nodes: np.ndarray, points: np.ndarray, row_indices: np.ndarray
) -> None:
    leaf_indices = trees.find_leaves(nodes, points.take(row_indices, axis=0))
    for class_totals, node_votes in zip(votes.T, nodes["votes"].T):
        class_totals[row_indices] += node_votes[leaf_indices]


def _build_subtree_batch(tree: int, nodes: Sequence[int], **columns) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "tree": np.full(len(nodes), tree, np.int32),
            "node": np.array(nodes, np.int32),
            **columns,
        }
    )


@dataclass(frozen=True)
class ForestLearner:
    """Trains ``tree_count`` trees, each on a bootstrap sample with sqrt(feature count) candidate features per node.

    If ``randomised`` is False, each tree uses every row once and considers every feature. Nodes are split until they
    reach ``max_depth`` or hold a single class or distinct point. No task receives more than ``task_rows`` rows.
    """

    tree_count: int = 100
    max_depth: float = math.inf
    randomised: bool = True
    classes: int = 2
    task_rows: int = ROWS_PER_TASK
    seed: int = 101

    def fit(self, examples: DataFrame) -> "Forest":
        spark = examples.sparkSession
        with cached(examples.select("id", "label", "features")) as train_df:
            crowns, final_leaves = [
                trees.leaves(np.zeros((1, self.classes)))
                for _ in range(self.tree_count)
            ], []
            depths = {(tree, 0): 0 for tree in range(self.tree_count)}
            if train_df.count() > self.task_rows:
                depths, final_leaves = self._grow_crowns(train_df, crowns)
            schema = "tree int, node int, points binary, tallies binary"
            blocks_df = train_df.mapInArrow(
                lambda batches: self._blocks(batches, crowns, depths), schema
            )
            num_partitions = max(
                spark.sparkContext.defaultParallelism, len(depths) // _SUBTREES_PER_TASK
            )
            grouped_blocks = blocks_df.repartition(
                num_partitions, *_SUBTREE_KEYS
            ).groupBy(*_SUBTREE_KEYS)
            subtrees_df = grouped_blocks.applyInArrow(
                lambda group: self._grow_subtree(group, depths), _SUBTREE_SCHEMA
            )
            return Forest(
                crowns,
                materialize(
                    subtrees_df.union(
                        literal_table(spark, final_leaves, _SUBTREE_SCHEMA)
                    )
                ),
            )

    def _tried(self, width: int) -> int:
        return math.isqrt(width) if self.randomised else width

    def _samples(
        self,
        chunk: pa.Table,
        columns: np.ndarray,
        crowns: list[np.ndarray],
        leaves: Collection,
    ) -> Iterator:
        """Yield each tree's index, its bootstrap counts and the sampled row indices at the requested ``leaves``."""
        ids = chunk["id"].to_numpy()
        for tree in sorted({tree for tree, _ in leaves}):
            draws = (
                _bootstrap_counts(ids, self.seed, tree)
                if self.randomised
                else np.ones(len(ids), np.uint8)
            )
            leaf_groups = trees.group_by_leaf(
                crowns[tree], columns, np.flatnonzero(draws > 0)
            )
            if leaf_rows := {
                node: rows for node, rows in leaf_groups if (tree, node) in leaves
            }:
                yield tree, draws, leaf_rows

    def _grow_crowns(
        self, train_df: DataFrame, crowns: list[np.ndarray]
    ) -> tuple[dict, list]:
        """Grow the top trees in place. Return the root depth of each subtree still to grow, and the final leaves."""
        sample = (
            train_df.orderBy(xxhash64(lit(self.seed), "id"))
            .limit(_QUANTILE_SAMPLE_SIZE)
            .toArrow()
        )
        edges = np.quantile(
            to_matrix(sample["features"]),
            np.arange(1, _BINS) / _BINS,
            axis=0,
            method="lower",
        ).T
        weights = [f"weight_{label}" for label in range(self.classes)]
        bins_schema = (
            "tree int, node int, feature bigint, bin bigint, low double, high double, "
        )
        bins_schema += ", ".join(f"{name} bigint" for name in weights)
        depths, final_leaves, frontier, depth = {}, [], [[0] for _ in crowns], 0
        while any(frontier):
            bins = train_df.mapInArrow(
                lambda batches: self._histograms(batches, crowns, frontier, edges),
                bins_schema,
            )
            bins = bins.groupBy(*_SUBTREE_KEYS, "feature", "bin").agg(
                F.min("low").alias("low"),
                F.max("high").alias("high"),
                array(*map(F.sum, weights)).alias("tallies"),
            )
            schema = "tree int, node int, feature bigint, threshold double, tallies array<bigint>"
            splits = (
                bins.groupBy(*_SUBTREE_KEYS)
                .applyInArrow(lambda group: self._best_cut(group), schema)
                .collect()
            )
            frontier = [[] for _ in crowns]
            for tree, node, feature, threshold, class_counts in sorted(splits):
                if (
                    feature < 0
                    or np.count_nonzero(class_counts) == 1
                    or depth >= self.max_depth
                ):
                    final_leaves.append(
                        (tree, node, trees.leaves(np.array([class_counts])).tobytes())
                    )
                elif sum(class_counts) <= self.task_rows:
                    depths[tree, node] = depth
                else:
                    left_child = len(crowns[tree]) + len(frontier[tree])
                    crowns[tree][node] = threshold, feature, left_child, 0
                    frontier[tree] += [left_child, left_child + 1]
            crowns[:] = [
                np.append(crown, np.zeros(len(nodes), crown.dtype))
                for crown, nodes in zip(crowns, frontier)
            ]
            depth += 1
        return depths, final_leaves

    def _histograms(
        self,
        batches: Iterator[pa.RecordBatch],
        crowns: list[np.ndarray],
        frontier: list[list[int]],
        edges: np.ndarray,
    ) -> Iterator[pa.RecordBatch]:
        frontier_keys = {
            (tree, node) for tree, nodes in enumerate(frontier) for node in nodes
        }
        for chunk, _, columns in _chunks(batches):
            bins = np.array([*map(np.searchsorted, edges, columns)])
            labels = chunk["label"].to_numpy()
            class_bins = bins + _BINS * np.arange(self.classes)[labels]
            for tree, draws, leaf_rows in self._samples(
                chunk, columns, crowns, frontier_keys
            ):
                rows, shape = np.concatenate([*leaf_rows.values()]), (
                    len(columns),
                    len(leaf_rows),
                    self.classes,
                    _BINS,
                )
                offsets = np.repeat(
                    np.arange(len(leaf_rows)) * self.classes * _BINS,
                    [*map(len, leaf_rows.values())],
                )
                sums, low, high = (
                    np.full((shape[0], math.prod(shape[1:])), fill)
                    for fill in (0, np.inf, -np.inf)
                )
                weights = draws.take(rows).astype(np.int64)
                for feature, column in enumerate(columns):
                    indices = class_bins[feature].take(rows) + offsets
                    values = column.take(rows)
                    np.add.at(sums[feature], indices, weights)
                    np.minimum.at(low[feature], indices, values)
                    np.maximum.at(high[feature], indices, values)
                features, nodes, bin_indices = nonempty = np.nonzero(
                    sums.reshape(shape).any(axis=2)
                )
                yield _build_subtree_batch(
                    tree,
                    np.array([*leaf_rows])[nodes],
                    feature=features,
                    bin=bin_indices,
                    low=low.reshape(shape).min(axis=2)[nonempty],
                    high=high.reshape(shape).max(axis=2)[nonempty],
                    **{
                        f"weight_{label}": sums.reshape(shape)[:, :, label][nonempty]
                        for label in range(self.classes)
                    },
                )

    def _best_cut(self, bins: pa.Table) -> pa.Table:
        """Return a node's weighted class counts and best split. The feature is -1 if all its points are identical."""
        bins = bins.sort_by([("feature", "ascending"), ("bin", "ascending")])
        feature, low, high = (
            bins[name].to_numpy() for name in ("feature", "low", "high")
        )
        class_counts = to_matrix(bins["tallies"])
        starts = np.flatnonzero(np.diff(feature, prepend=-1))
        is_splittable = low[starts] < np.maximum.reduceat(high, starts)
        purity, last = trees.find_best_splits(
            np.diff(starts, append=len(low)), low, class_counts.T
        )
        candidates = trees.sample_split_features(
            is_splittable, self._tried(len(starts)), self._chance(bins)
        )
        best = candidates[purity[candidates].argmax()]
        # If the node falls within a single bin, split at the midpoint so that it still shrinks.
        bounds = (
            (high[last[best]], low[last[best] + 1])
            if purity[best] >= 0
            else (low[last[best]], high[last[best]])
        )
        split = {
            "feature": [best if is_splittable.any() else -1],
            "threshold": [float(trees.between(*bounds))],
        }
        class_totals = [class_counts[feature == 0].sum(axis=0)]
        return pa.table(
            {
                "tree": bins["tree"][:1],
                "node": bins["node"][:1],
                **split,
                "tallies": class_totals,
            }
        )

    def _blocks(
        self, batches: Iterator[pa.RecordBatch], crowns: list[np.ndarray], depths: dict
    ) -> Iterator:
        for chunk, points, columns in _chunks(batches):
            one_hot_labels = np.eye(self.classes, dtype=np.uint8)[
                chunk["label"].to_numpy()
            ]
            for tree, draws, leaf_rows in self._samples(chunk, columns, crowns, depths):
                counts = one_hot_labels * draws[:, None]
                packed = (
                    [arr.take(rows, axis=0).tobytes() for rows in leaf_rows.values()]
                    for arr in (points, counts)
                )
                yield _build_subtree_batch(
                    tree, list(leaf_rows), **dict(zip(("points", "tallies"), packed))
                )

    def _grow_subtree(self, blocks: pa.Table, depths: dict) -> pa.Table:
        counts = np.frombuffer(
            b"".join(blocks["tallies"].to_pylist()), np.uint8
        ).reshape(-1, self.classes)
        points = np.frombuffer(b"".join(blocks["points"].to_pylist())).reshape(
            len(counts), -1
        )
        remaining_depth = (
            self.max_depth
            - depths[tuple(blocks[name][0].as_py() for name in _SUBTREE_KEYS)]
        )
        nodes = trees.grow(
            points,
            counts.astype(np.float64),
            self._tried(points.shape[1]),
            remaining_depth,
            self._chance(blocks),
        )
        return pa.table(
            {
                "tree": blocks["tree"][:1],
                "node": blocks["node"][:1],
                "nodes": [nodes.tobytes()],
            }
        )

    def _chance(self, node_table: pa.Table) -> np.random.Generator:
        return np.random.default_rng(
            [self.seed, *(node_table[name][0].as_py() for name in _SUBTREE_KEYS)]
        )


@dataclass(frozen=True)
class Forest:
    """A fitted forest: the top trees (``crowns``) and a materialised DataFrame of the subtrees below their leaves."""

    crowns: Sequence[np.ndarray]
    subtrees: DataFrame

    def predict(
        self, examples: DataFrame, max_shipped_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Add ``probabilities``, averaged over the trees, and the ``prediction``.

        ``max_shipped_bytes`` selects the execution plan and does not affect the result.
        """
        can_broadcast = (
            self.subtrees.agg(F.sum(length("nodes"))).first()[0] or 0
        ) <= max_shipped_bytes
        votes_df = (
            self._vote_in_place(examples)
            if can_broadcast
            else self._vote_at_subtrees(examples)
        )
        total_votes = aggregate("_votes", lit(0.0), lambda acc, votes: acc + votes)
        probabilities = when(
            total_votes > 0, transform("_votes", lambda votes: votes / total_votes)
        )
        return with_prediction(votes_df, probabilities).drop("_votes")

    def save(self, spark: SparkSession, folder: str) -> None:
        rows = [
            (tree, self._classes, crown.tobytes())
            for tree, crown in enumerate(self.crowns)
        ]
        tables = {
            "crowns": literal_table(spark, rows, _TOP_TREE_SCHEMA),
            "subtrees": self.subtrees,
        }
        Report(spark, folder).publish_all(tables)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Forest":
        report = Report(spark, folder)
        rows = sorted(report.read("crowns", _TOP_TREE_SCHEMA).collect())
        crowns = [
            np.frombuffer(nodes, trees.node_dtype(num_classes))
            for _, num_classes, nodes in rows
        ]
        return cls(crowns, report.read("subtrees", _SUBTREE_SCHEMA))

    @property
    def _classes(self) -> int:
        return self.crowns[0]["votes"].shape[1]

    def _vote_in_place(self, examples: DataFrame) -> DataFrame:
        crowns, num_classes = self.crowns, self._classes
        subtrees = {
            (tree, node): bytes(nodes) for tree, node, nodes in self.subtrees.collect()
        }

        @arrow_udf("array<bigint>")
        def compute_votes(features: pa.Array) -> pa.Array:
            points = to_matrix(features)
            votes = np.zeros((len(features), num_classes), np.int64)
            columns = np.ascontiguousarray(points.T, np.float64)
            for tree, crown in enumerate(crowns):
                for node, rows in trees.group_by_leaf(crown, columns):
                    if (tree, node) in subtrees:
                        _add_votes(
                            votes,
                            np.frombuffer(subtrees[tree, node], crown.dtype),
                            points,
                            rows,
                        )
            return to_lists(votes)

        return examples.withColumn("_votes", compute_votes("features"))

    def _vote_at_subtrees(self, examples: DataFrame) -> DataFrame:
        """Compute votes by partitioning nearby rows together and sending each partition the subtrees it reaches.

        Each task sums the votes for one partition (``lot``). If there are fewer partitions than cores, each
        partition's trees are sharded across several tasks (``share``).
        """
        crowns = self.crowns
        vote_cols = [f"votes_{label}" for label in range(self._classes)]
        positions = trees.depth_first_positions(crowns[0])

        @arrow_udf("bigint")
        def get_leaf_position(features: pa.Array) -> pa.Array:
            return pa.array(
                positions[trees.find_leaves(crowns[0], to_matrix(features))]
            )

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk, points, columns in _chunks(batches):
                reached_leaves = [
                    [node for node, _ in trees.group_by_leaf(crown, columns)]
                    for crown in crowns
                ]
                payload = {
                    "ids": [chunk["id"].to_numpy().tobytes()],
                    "points": [points.tobytes()],
                }
                yield pa.record_batch(
                    {
                        "lot": [chunk["lot"][0].as_py()],
                        **payload,
                        "reached": [reached_leaves],
                    }
                )

        def compute_votes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            votes = None
            records = (row for batch in batches for row in batch.to_pylist())
            for tree, group in groupby(records, itemgetter("tree")):
                if tree is None:
                    ids, points = map(
                        b"".join, zip(*map(itemgetter("ids", "points"), group))
                    )
                    ids = np.frombuffer(ids, np.int64)
                    points = np.frombuffer(points).reshape(len(ids), -1)
                    columns = np.ascontiguousarray(points.T)
                    votes = np.zeros((len(ids), len(vote_cols)), np.int64)
                    continue
                leaf_rows = dict(trees.group_by_leaf(crowns[tree], columns))
                for row in group:
                    _add_votes(
                        votes,
                        np.frombuffer(row["nodes"], crowns[0].dtype),
                        points,
                        leaf_rows[row["node"]],
                    )
            if votes is not None:
                yield from pa.table([ids, *votes.T], ["id", *vote_cols]).to_batches(
                    _CHUNK_ROWS
                )

        with Scratch() as scratch:
            df = scratch.table(examples.select(col("id").cast("bigint"), "features"))
            num_partitions = math.ceil(
                (df.agg(F.sum(size("features"))).first()[0] or 1) / LOT_VALUES
            )
            num_shards = min(
                len(crowns),
                math.ceil(
                    examples.sparkSession.sparkContext.defaultParallelism
                    / num_partitions
                ),
            )
            partitioned_df = df.withColumn(
                "position", get_leaf_position("features")
            ).repartitionByRange(num_partitions, "position", "id")
            schema = (
                "lot bigint, ids binary, points binary, reached array<array<bigint>>"
            )
            blocks_df = scratch.table(
                partitioned_df.withColumn("lot", spark_partition_id()).mapInArrow(
                    pack_blocks, schema
                )
            )
            keys_df = blocks_df.select(
                "lot", posexplode("reached").alias(*_SUBTREE_KEYS)
            )
            subtrees_df = lookup_join(
                keys_df.withColumn("node", explode("node")).distinct(),
                self.subtrees,
                _SUBTREE_KEYS,
            )
            replicated_df = blocks_df.drop("reached").withColumn(
                "share", explode_range(num_shards)
            )
            tasks_df = stack(
                [
                    replicated_df,
                    subtrees_df.withColumn("share", col("tree") % num_shards),
                ]
            )
            tasks_df = tasks_df.repartitionById(
                num_partitions * num_shards,
                (col("lot") * num_shards + col("share")).cast("int"),
            )
            schema = ", ".join(f"{name} bigint" for name in ("id", *vote_cols))
            votes_df = tasks_df.sortWithinPartitions(
                asc_nulls_first("tree")
            ).mapInArrow(compute_votes, schema)
            totals_df = materialize(
                votes_df.groupBy("id").agg(
                    array(*map(F.sum, vote_cols)).alias("_votes")
                )
            )
        return examples.join(totals_df, "id", "left").select(
            *examples.columns, "_votes"
        )
