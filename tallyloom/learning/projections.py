"""High-dimensional nearest-neighbour search using multi-probe LSH with random projections (Lv et al., 2007).

Each hash table buckets a point by which side it falls on of several random hyperplanes through the data's mean. A query
probes its own bucket and those across the nearest hyperplanes. The number of probes needed depends on the data, so it
is calibrated: probes are added until the target recall is reached against an exact search on a sample of queries. The
query and training rows of skewed buckets are split into chunks, which keeps tasks small without dropping candidates.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, explode, lit, pmod, xxhash64

from tallyloom.functions.numeric import explode_range
from tallyloom.learning.arrays import squared_distances, to_lists, to_matrix
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.ordering import top_k_per_group
from tallyloom.workspace import (
    Scratch,
    literal_table,
    materialize,
    materialize_summary,
    spread,
)

ROWS_PER_BUCKET = 256
ROWS_PER_CHUNK = 2_048

PAIR_SCHEMA = (
    "id bigint, label int, neighbour_id bigint, neighbour_label int, distance double"
)

# Sample sizes for the mean that centres the hyperplanes, and for the exact search that calibrates the probe count.
_CENTRE_SAMPLE_SIZE = 2_000
CALIBRATION_QUERIES = 300

_PROBES_PER_BATCH = 1_000_000
_TILE_KEYS = ("bucket", "query_lot", "train_lot")


@dataclass(frozen=True)
class Hashes:
    """Random-hyperplane hash functions.

    ``planes`` has shape (tables, bits, dimensions). With zero bits there is a single bucket and the search is exact.
    """

    centre: np.ndarray
    planes: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, num_tables: int, num_bits: int, seed: int
    ) -> "Hashes":
        planes = np.random.default_rng(seed).normal(
            size=(num_tables, num_bits, len(centre))
        )
        return cls(centre, planes / np.linalg.norm(planes, axis=2, keepdims=True))

    def buckets(self, points: np.ndarray, num_probes: int) -> np.ndarray:
        """Return each point's nearest ``num_probes`` buckets per table, by squared distance to the planes crossed."""
        num_tables, num_bits, _ = self.planes.shape
        margins = np.einsum("pd,tbd->ptb", points - self.centre, self.planes)
        buckets = (
            (margins > 0) @ (1 << np.arange(num_bits))
            + (np.arange(num_tables) << num_bits)
        )[:, :, None]
        costs = np.zeros(buckets.shape)
        for bit in range(num_bits):
            buckets = np.concatenate([buckets, buckets ^ (1 << bit)], axis=2)
            costs = np.concatenate(
                [costs, costs + margins[:, :, bit, None] ** 2], axis=2
            )
            best_indices = np.argsort(costs, axis=2, kind="stable")[:, :, :num_probes]
            buckets = np.take_along_axis(buckets, best_indices, 2)
            costs = np.take_along_axis(costs, best_indices, 2)
        return buckets.reshape(len(points), -1)


class SearchResult(NamedTuple):
    """The ``neighbours``, the estimated fraction of rows scanned per query (``share``), and the sample ``recall``."""

    neighbours: DataFrame
    share: float = 1.0
    recall: float = 1.0


def lsh_nearest_neighbours(
    train: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    num_tables: int = 4,
    bucket_rows: int = ROWS_PER_BUCKET,
    lot_rows: int = ROWS_PER_CHUNK,
    seed: int = 101,
) -> SearchResult:
    """Find each query's ``k`` nearest training examples, with the same schema as ``neighbours.nearest_neighbours``.

    The target ``recall`` is met approximately, but the returned distances are exact. Falls back to a blockwise
    brute-force search if ``recall`` is 1 or if hashing would read as many rows as a full scan.
    """
    if not 0 < recall <= 1:
        raise ValueError(f"The recall must be above 0 and at most 1, got {recall}")
    with Scratch() as scratch:
        # Keep the first k duplicates of each point, identified by two hashes; the rest can never be in the top k.
        feature_hashes = [xxhash64(lit(salt), "features") for salt in (0, 1)]
        train = scratch.table(
            top_k_per_group(train, k, feature_hashes, ["id"]).select(
                "id", "label", "features"
            )
        )
        train_count = train.count()
        query_sample = materialize_summary(
            _sample_examples(queries, CALIBRATION_QUERIES, seed)
        )
        if not train_count or query_sample.isEmpty():
            return SearchResult(
                literal_table(
                    train.sparkSession, [], f"{PAIR_SCHEMA}, neighbour_rank int"
                )
            )
        centre = to_matrix(
            _sample_examples(train, _CENTRE_SAMPLE_SIZE, seed).toArrow()["features"]
        ).mean(axis=0)
        single_bucket = Hashes.draw(centre, 1, 0, seed)
        num_bits = (train_count // bucket_rows).bit_length()
        if recall < 1 and num_tables < 2**num_bits:
            ground_truth = _search(
                train, query_sample, k, single_bucket, 1, lot_rows, scratch
            ).select("id", "neighbour_id")
            ground_truth = lookup_join(
                train.select(col("id").alias("neighbour_id"), "features"),
                materialize_summary(ground_truth),
                "neighbour_id",
            )
            ground_truth = lookup_join(
                ground_truth,
                query_sample.select("id", col("features").alias("query")),
                "id",
            ).toArrow()
            hashes, num_probes = Hashes.draw(centre, num_tables, num_bits, seed), 1
            while (scan_fraction := num_tables * num_probes / 2**num_bits) < 1:
                if (
                    sample_recall := _scanned_fraction(hashes, num_probes, ground_truth)
                ) >= recall:
                    neighbours = _search(
                        train, queries, k, hashes, num_probes, lot_rows, scratch
                    )
                    return SearchResult(
                        materialize(neighbours), scan_fraction, sample_recall
                    )
                num_probes = math.ceil(1.2 * num_probes)
        return SearchResult(
            materialize(_search(train, queries, k, single_bucket, 1, lot_rows, scratch))
        )


def _sample_examples(examples: DataFrame, sample_size: int, seed: int) -> DataFrame:
    return (
        examples.select("id", "label", "features")
        .orderBy(xxhash64(lit(seed), "id"))
        .limit(sample_size)
    )


def _scanned_fraction(hashes: Hashes, num_probes: int, pairs: pa.Table) -> float:
    hits = 0
    for batch in filter(
        len,
        pairs.to_batches(
            max(1, _PROBES_PER_BATCH // (num_probes * len(hashes.planes)))
        ),
    ):
        probed_buckets = hashes.buckets(to_matrix(batch["query"]), num_probes)
        neighbour_buckets = hashes.buckets(to_matrix(batch["features"]), 1)
        hits += (
            (probed_buckets == np.repeat(neighbour_buckets, num_probes, axis=1))
            .any(axis=1)
            .sum()
        )
    return float(hits / len(pairs))


def _filed(
    examples: DataFrame, hashes: Hashes, num_probes: int, scratch: Scratch
) -> DataFrame:
    """Return one row per example and ``bucket``. Rows are stored before the explode, so each example is stored once."""

    def assign_buckets(batches):
        step = max(1, _PROBES_PER_BATCH // (num_probes * len(hashes.planes)))
        for chunk in (
            batch[start : start + step]
            for batch in batches
            for start in range(0, len(batch), step)
        ):
            yield chunk.append_column(
                "buckets",
                to_lists(hashes.buckets(to_matrix(chunk["features"]), num_probes)),
            )

    schema = "id bigint, label int, features array<double>, buckets array<bigint>"
    bucketed = scratch.table(
        examples.select("id", "label", "features").mapInArrow(assign_buckets, schema)
    )
    return bucketed.withColumn("bucket", explode("buckets")).drop("buckets")


def _search(
    train: DataFrame,
    queries: DataFrame,
    k: int,
    hashes: Hashes,
    num_probes: int,
    lot_rows: int,
    scratch: Scratch,
) -> DataFrame:
    sides = {
        "query": _filed(queries, hashes, num_probes, scratch),
        "train": _filed(train, hashes, 1, scratch),
    }
    num_chunks = ceil(count("*") / lot_rows)
    query_counts, train_counts = (
        df.groupBy("bucket").agg(num_chunks.alias(f"{side}_lots"))
        for side, df in sides.items()
    )
    chunk_counts = materialize_summary(query_counts.join(train_counts, "bucket"))

    def group_by_tile(side: str, other_side: str):
        salted = lookup_join(sides[side], chunk_counts, "bucket").withColumn(
            f"{side}_lot", pmod(xxhash64("id"), f"{side}_lots")
        )
        replicated = salted.withColumn(
            f"{other_side}_lot", explode_range(col(f"{other_side}_lots"))
        )
        return spread(
            replicated.select(*_TILE_KEYS, "id", "label", "features"), *_TILE_KEYS
        ).groupBy(*_TILE_KEYS)

    cogrouped = group_by_tile("query", "train").cogroup(group_by_tile("train", "query"))
    pairs = cogrouped.applyInArrow(
        lambda query_tile, train_tile: _top_k_in_tile(query_tile, train_tile, k),
        PAIR_SCHEMA,
    )
    pairs = pairs.groupBy(pairs.columns[:-1]).agg(F.min("distance").alias("distance"))
    return top_k_per_group(
        pairs, k, ["id"], ["distance", "neighbour_id"], "neighbour_rank"
    )


def _top_k_in_tile(queries: pa.Table, train: pa.Table, k: int) -> pa.Table:
    train = train.sort_by("id")
    query_points = to_matrix(queries["features"])
    train_points = to_matrix(train["features"])
    centre = train_points.mean(axis=0)
    kth_index = min(k, len(train)) - 1
    approx_sq_dists = squared_distances(query_points - centre, train_points - centre)
    cutoff = np.abs(np.partition(approx_sq_dists, kth_index, axis=1)[:, kth_index])
    rows, columns = np.nonzero(
        approx_sq_dists
        <= (cutoff + 1e-9 * (cutoff + ((query_points - centre) ** 2).sum(axis=1)))[
            :, None
        ]
    )
    # Recompute distances from coordinate differences so that duplicate points get identical distances.
    distances = np.linalg.norm(query_points[rows] - train_points[columns], axis=1)
    top_k = np.lexsort((distances, rows))[
        np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    ]
    matches = queries.select(["id", "label"]).take(rows[top_k]), train.select(
        ["id", "label"]
    ).take(columns[top_k])
    names = ["id", "label", "neighbour_id", "neighbour_label", "distance"]
    return pa.table([*matches[0].columns, *matches[1].columns, distances[top_k]], names)
