"""Two-level Voronoi partitioning for k-nearest-neighbour search (based on Lu, Shen, Chen and Ooi, 2012).

Pivots partition the space into regions, and centres partition each region into cells. Both are fitted to samples with
k-means. Each point is compared with the pivots and one region's centres, each numbering about the square root of the
cell count. A query's home cell gives an upper bound on the distance to its k-th neighbour, so it only probes regions
and cells whose boundary lies within that bound. ``reach`` is the fraction of the bound within which to probe.

Each task holds one *shard* (the ``shelf`` column): the cells of one region, or a bounded subset of an oversized region.
Queries are streamed against it, so they are shuffled once per shard rather than once per cell, and each emits at most
k pairs. Queries search their home shard first, which shrinks their search radius for the other shards. Between the two
passes each query is stored once, regardless of how many shards it still has to probe.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from tallyloom.functions.numeric import explode_range, uniform_hash
from tallyloom.learning.arrays import squared_distances, to_matrix
from tallyloom.operators.joins import lookup_join, stack
from tallyloom.workspace import (
    is_small_local_table,
    literal_table,
    materialize,
    materialize_summary,
    run_concurrently,
)

ROWS_PER_CELL = 1_500

# Minimum cells per region. Splitting smaller regions saves less than the extra shuffle costs.
CELLS_PER_REGION = 256

# Approximate per-task limits: training points per shard, and queries per bucket (``lot``) sharing one shard replica.
SHELF_POINTS = 600_000
LOT_QUERIES = 250_000

# The ``reach`` column is the minimum reach at which the search would have found the pair.
PAIR_SCHEMA = "id bigint, label int, neighbour_id bigint, neighbour_label int, distance double, reach double"

_SAMPLES_PER_CELL = 50
_SAMPLES_PER_REGION = 200
_BLOCK_POINTS = 10_000
_MAX_MATRIX_ELEMENTS = 250_000
_MIN_QUERIES_PER_BATCH = 500
_ROUNDING_TOLERANCE = 1e-9

# Cells within this fraction of a query's radius are searched first, as their results prune many of the other cells.
_NEAR_FRACTION = 0.2

# ``place`` is a packed key: the region id in the high bits, and the cell id (0 for a whole region) in this many low bits.
_CELL_BITS = 32
_BLOCK_SCHEMA = "place bigint, block_no bigint, points binary"

# A search emits two row types: neighbour pairs, and blocks of pending queries whose ``place`` is their home shard.
_PAIR_COLUMNS = ["id", "label", "neighbour_id", "neighbour_label", "distance", "reach"]
_BLOCK_COLUMNS = ["place", "block_no", "points"]
_RESULT_TYPES = [
    "int64",
    "int32",
    "int64",
    "int32",
    "double",
    "double",
    "int64",
    "int64",
    "binary",
]

# Input row types, in the order a search task reads them.
_CENTRES, _CANDIDATES, _QUERIES = range(3)

# Batches of points, paired with each point's destination ``place``.
_Routes = Iterable[tuple[np.ndarray, np.ndarray]]


def _iter_chunk_slices(num_rows: int, partners: int) -> Iterator[slice]:
    """Split ``num_rows`` rows into slices whose distance matrix against ``partners`` points fits in the CPU cache."""
    chunk_size = max(1, _MAX_MATRIX_ELEMENTS // max(1, partners))
    return (
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    )


def _find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    chunks = _iter_chunk_slices(len(points), len(centres))
    return np.concatenate(
        [squared_distances(points[chunk], centres).argmin(axis=1) for chunk in chunks]
    )


def _fit_kmeans(points: np.ndarray, max_centres: int, steps: int) -> np.ndarray:
    """Fit up to ``max_centres`` k-means centres, initialized from the first points. They only affect search speed."""
    centres = points[:max_centres]
    for _ in range(steps):
        _, assignments, sizes = np.unique(
            _find_nearest_centres(points, centres),
            return_inverse=True,
            return_counts=True,
        )
        centres = np.column_stack(
            [np.bincount(assignments, column) / sizes for column in points.T]
        )
    return centres


def _rounding_error_bound(points: np.ndarray) -> np.ndarray:
    """Return a conservative bound on the error of ``squared_distances`` between each point and nearby points."""
    return _ROUNDING_TOLERANCE * (1 + np.einsum("ij,ij->i", points, points))


def _distance_lower_bounds(
    points: np.ndarray, centres: np.ndarray, target_ids: Sequence[int]
) -> np.ndarray:
    """Return lower bounds on the distance from each point to each target centre's cell, indexed by (target, point).

    A target's cell lies beyond the hyperplane that bisects the target centre and the point's nearest centre.
    """
    lower_bounds = np.empty((len(target_ids), len(points)))
    for rows in _iter_chunk_slices(len(points), len(centres)):
        sq_dists = squared_distances(points[rows], centres)
        nearest_ids, inverse = np.unique(sq_dists.argmin(axis=1), return_inverse=True)
        centre_dists = np.linalg.norm(
            centres[target_ids] - centres[nearest_ids, None], axis=2
        )[inverse]
        min_sq_dists = sq_dists.min(axis=1) + _rounding_error_bound(points[rows])
        lower_bounds[:, rows] = (
            (sq_dists[:, target_ids] - min_sq_dists[:, None])
            / (2 * centre_dists + _ROUNDING_TOLERANCE)
        ).T
    return lower_bounds


def _select_queries_within_reach(
    queries: np.ndarray, gaps: np.ndarray, reach: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the queries that must probe at distance lower bounds ``gaps``, and the reach each requires."""
    required_reach = gaps / queries["bound"]
    return (required_reach <= reach) & (gaps <= queries["radius"]), np.maximum(
        queries["reach"], required_reach
    )


def _search_radius(points: np.ndarray, squared_distance: np.ndarray) -> np.ndarray:
    """Convert each point's squared distance to a search radius, padded to allow for rounding error."""
    return np.sqrt(
        np.abs(squared_distance) * (1 + _ROUNDING_TOLERANCE)
        + _rounding_error_bound(points)
    )


def _rebatch(chunks: Iterable[tuple], size: int) -> Iterator[list[np.ndarray]]:
    """Concatenate tuples of equal-length arrays into batches of at least ``size`` rows; the last may be smaller."""
    buffer, num_rows = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_rows += len(chunk[0])
        if num_rows >= size:
            yield [np.concatenate(column) for column in zip(*buffer)]
            buffer, num_rows = [], 0
    if num_rows:
        yield [np.concatenate(column) for column in zip(*buffer)]


def _pack_blocks(routes: _Routes) -> Iterator[pa.RecordBatch]:
    """Serialize points into blocks grouped by ``place``, using each block's smallest id as its ``block_no``."""
    for points, places in _rebatch(routes, _BLOCK_POINTS):
        order = np.argsort(places, kind="stable")
        unique_places, offsets = np.unique(places[order], return_index=True)
        blocks = [block.tobytes() for block in np.split(points[order], offsets[1:])]
        block_numbers = np.minimum.reduceat(points["id"][order], offsets)
        yield pa.record_batch(
            {"place": unique_places, "block_no": block_numbers, "points": blocks}
        )


def _to_result_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Align a batch of pairs or blocks to the combined result schema, filling missing columns with nulls."""
    nulls = {
        name: pa.nulls(len(batch), dtype)
        for name, dtype in zip(_PAIR_COLUMNS + _BLOCK_COLUMNS, _RESULT_TYPES)
    }
    return pa.record_batch(nulls | dict(zip(batch.column_names, batch.columns)))


def _best(pairs: Sequence[np.ndarray], k: int) -> list[np.ndarray]:
    """Return the top ``k`` pairs per query, sorted by the first three columns: query row, distance and neighbour id."""
    rows, distances, ids = pairs[:3]
    sort_key = rows * len(rows) + np.unique(distances, return_inverse=True)[1]
    order = np.argsort(sort_key)
    equals_next = np.diff(sort_key[order]) == 0
    ties = np.flatnonzero(np.append(equals_next, False) | np.append(False, equals_next))
    order[ties] = order[ties][np.lexsort((ids[order[ties]], sort_key[order[ties]]))]
    top_k_indices = np.append(order[:k], order[k:][rows[order[k:]] != rows[order[:-k]]])
    return [column[top_k_indices] for column in pairs]


class _LocalIndex:
    """In-memory index of one shard: its ``(place, points)`` training ``blocks`` and its region's ``centres``."""

    def __init__(self, centres: np.ndarray, blocks: Sequence[tuple[int, np.ndarray]]):
        self._centres = centres
        self._blocks = [points for _, points in blocks]
        self._cells = [place % (1 << _CELL_BITS) for place, _ in blocks]
        self._largest = dict(sorted(blocks, key=lambda block: len(block[1])))

    def bounded(self, queries: np.ndarray, place: int, k: int) -> np.ndarray:
        """Return a copy of the queries with ``bound`` and ``radius`` set from the k-th nearest home cell candidate.

        Only the cell's largest block is used. If it has fewer than ``k`` points, the search is unbounded.
        """
        queries, candidates = queries.copy(), self._largest.get(place, ())
        queries["bound"] = np.inf
        for chunk in (
            queries[rows]
            for rows in _iter_chunk_slices(len(queries), len(candidates))
            if len(candidates) >= k
        ):
            kth_sq_dists = np.partition(
                squared_distances(chunk["x"], candidates["x"]), k - 1, axis=1
            )[:, k - 1]
            chunk["bound"] = _search_radius(chunk["x"], kth_sq_dists)
        queries["radius"] = queries["bound"]
        return queries

    def search(
        self, queries: np.ndarray, k: int, reach: float
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query's top ``k`` pairs within ``reach``, shrinking its ``radius`` in place as they are found."""
        lower_bounds = _distance_lower_bounds(queries["x"], self._centres, self._cells)
        top_k = None
        is_near = lower_bounds <= _NEAR_FRACTION * queries["radius"]
        for probe_mask in (is_near, ~is_near):
            for new_pairs in _rebatch(
                self._pairs(queries, lower_bounds, probe_mask, k, reach),
                2 * k * len(queries),
            ):
                top_k = _best(
                    [*map(np.append, top_k, new_pairs)] if top_k else new_pairs, k
                )
                counts = np.bincount(top_k[0], minlength=len(queries))
                kth_dists = top_k[1][np.cumsum(counts)[counts == k] - 1]
                queries["radius"][counts == k] = _search_radius(
                    queries["x"][counts == k], kth_dists**2
                )
        if top_k:
            rows, distances, ids, labels, reaches = top_k
            query_columns = queries["id"][rows], queries["label"][rows].astype(np.int32)
            yield pa.record_batch(
                [*query_columns, ids, labels.astype(np.int32), distances, reaches],
                _PAIR_COLUMNS,
            )

    def _pairs(
        self,
        queries: np.ndarray,
        gaps: np.ndarray,
        probe_mask: np.ndarray,
        k: int,
        reach: float,
    ) -> Iterator:
        points = np.ascontiguousarray(queries["x"])
        for candidates, lower_bounds, block_mask in zip(self._blocks, gaps, probe_mask):
            must_probe, reaches = _select_queries_within_reach(
                queries, lower_bounds, reach
            )
            query_rows, candidate_vectors = np.flatnonzero(
                must_probe & block_mask
            ), np.asfortranarray(candidates["x"])
            for chunk_rows in (
                query_rows[chunk]
                for chunk in _iter_chunk_slices(len(query_rows), len(candidates))
            ):
                in_radius = (
                    squared_distances(points[chunk_rows], candidate_vectors)
                    <= queries["radius"][chunk_rows, None] ** 2
                )
                rows, columns = np.divmod(np.flatnonzero(in_radius), len(candidates))
                rows = chunk_rows[rows]
                neighbours = candidates.take(columns)
                # Recompute from coordinate differences so that identical points get exactly equal distances.
                distances = np.linalg.norm(points[rows] - neighbours["x"], axis=1)
                pairs = (
                    rows,
                    distances,
                    neighbours["id"].copy(),
                    neighbours["label"].copy(),
                    reaches[rows],
                )
                yield _best(pairs, k) if len(rows) > 2 * k * len(chunk_rows) else pairs


class _SearchSteps:
    """Executor-side operations on batches of examples and blocks. The pivots are the only data it holds."""

    def __init__(self, pivots: np.ndarray):
        self.pivots = pivots
        self.vector = np.dtype(("<f8", pivots.shape[1:]))
        # ``bound`` is the distance to a query's k-th neighbour in its home cell, and ``radius`` the distance to the
        # k-th found so far. ``reach`` is the fraction of ``bound`` that was required to probe the current shard.
        search_state = [(name, "<f8") for name in ("bound", "radius", "reach")]
        self.point = np.dtype(
            [("id", "<i8"), ("label", "<i8"), *search_state, ("x", self.vector)]
        )

    def _rows(
        self, batches: Iterator[pa.RecordBatch], *columns: str
    ) -> Iterator[tuple]:
        dtypes = [self.vector if name == "centres" else self.point for name in columns]
        for batch in batches:
            for place, *blocks in zip(
                batch["place"].to_pylist(), *(batch[name] for name in columns)
            ):
                yield place, *map(
                    np.frombuffer,
                    (block.as_buffer() or b"" for block in blocks),
                    dtypes,
                )

    def fit_region(self, sample: pa.Table) -> pa.Table:
        """Fit a region's cell centres with a few k-means iterations on its sample."""
        points = to_matrix(sample.sort_by("luck")["features"])
        centres = _fit_kmeans(
            points, math.ceil(len(points) / _SAMPLES_PER_CELL), steps=3
        )
        return pa.table({"place": sample["place"][:1], "centres": [centres.tobytes()]})

    def to_own_region(self, examples: Iterator[pa.RecordBatch]) -> _Routes:
        for batch in examples:
            points = np.zeros(len(batch), self.point)
            points["id"], points["label"], points["x"] = (
                batch["id"],
                batch["label"],
                to_matrix(batch["features"]),
            )
            yield points, _find_nearest_centres(points["x"], self.pivots) << _CELL_BITS

    def to_own_cell(self, blocks: Iterator[pa.RecordBatch]) -> _Routes:
        for region_key, points, centres in self._rows(blocks, "points", "centres"):
            yield points, region_key + _find_nearest_centres(
                points["x"], centres if len(centres) else self.pivots[:1]
            )

    def joined_up(self, blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for place, group in groupby(self._rows(blocks, "points"), lambda row: row[0]):
            yield from _pack_blocks(
                (points, np.full(len(points), place)) for _, points in group
            )

    def search(
        self,
        shard_regions: np.ndarray,
        k: int,
        reach: float,
        is_home_shard: bool,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Search one shard. If ``is_home_shard``, also emit the queries that still have to probe other shards.

        ``shard_regions`` maps each shard id to its region id.
        """
        column_names = ("shelf", "kind", "place", "points")
        centres = self.pivots[:1]
        blocks = []
        rows = (
            row
            for batch in batches
            for row in zip(*(batch[name] for name in column_names))
        )
        for (shard_id, kind), group in groupby(
            rows, lambda row: (row[0].as_py(), row[1].as_py())
        ):
            dtype = self.vector if kind == _CENTRES else self.point
            decoded = (
                (place.as_py(), np.frombuffer(points.as_py(), dtype))
                for *_, place, points in group
            )
            if kind == _CENTRES:
                _, centres = next(decoded)
            elif kind == _CANDIDATES:
                blocks = list(decoded)
            else:
                index = _LocalIndex(centres, blocks)
                query_blocks = (
                    (index.bounded(points, place, k) if is_home_shard else points,)
                    for place, points in decoded
                )
                for (queries,) in _rebatch(
                    query_blocks, _MAX_MATRIX_ELEMENTS // max(k, 32)
                ):
                    yield from map(_to_result_batch, index.search(queries, k, reach))
                    if is_home_shard:
                        yield from map(
                            _to_result_batch,
                            _pack_blocks(
                                self._unfinished(
                                    queries, shard_id, shard_regions, reach
                                )
                            ),
                        )

    def to_other_shelves(
        self, shard_regions: np.ndarray, reach: float, blocks: Iterator[pa.RecordBatch]
    ) -> _Routes:
        for home_shard, queries in self._rows(blocks, "points"):
            for chunk, must_probe, reaches in self._visits(
                queries, home_shard, shard_regions, reach
            ):
                shard_ids, rows = np.nonzero(must_probe)
                routed_queries = chunk[rows]
                routed_queries["reach"] = reaches[shard_ids, rows]
                yield routed_queries, shard_ids

    def _unfinished(
        self,
        queries: np.ndarray,
        home_shard: int,
        shard_regions: np.ndarray,
        reach: float,
    ) -> _Routes:
        for chunk, must_probe, _ in self._visits(
            queries, home_shard, shard_regions, reach
        ):
            pending_queries = chunk[must_probe.any(axis=0)]
            yield pending_queries, np.full(len(pending_queries), home_shard)

    def _visits(
        self,
        queries: np.ndarray,
        home_shard: int,
        shard_regions: np.ndarray,
        reach: float,
    ) -> Iterator[tuple]:
        """Yield each chunk of queries with its probe mask and required reach, both indexed by (shard, query)."""
        for chunk in (
            queries[rows]
            for rows in _iter_chunk_slices(len(queries), len(shard_regions))
        ):
            must_probe, reaches = _select_queries_within_reach(
                chunk,
                _distance_lower_bounds(chunk["x"], self.pivots, shard_regions),
                reach,
            )
            must_probe[home_shard] = False
            yield chunk, must_probe, reaches


def _route_to_blocks(
    df: DataFrame, route_fn: Callable[[Iterator[pa.RecordBatch]], _Routes]
) -> DataFrame:
    return df.mapInArrow(lambda batches: _pack_blocks(route_fn(batches)), _BLOCK_SCHEMA)


class CellIndex:
    """Region and cell index for ``num_examples`` training examples. The driver holds only a small sample per region."""

    def __init__(
        self,
        train: DataFrame,
        num_examples: int,
        rows_per_cell: int,
        cells_per_region: int,
    ):
        num_cells = math.ceil(num_examples / rows_per_cell)
        sampled_rows = train.filter(
            uniform_hash(0, "id") < _SAMPLES_PER_CELL * num_cells / num_examples
        )
        sample = (
            sampled_rows.select("features")
            .distinct()
            .withColumn("luck", uniform_hash(1, "features"))
        )
        num_regions = math.ceil(
            num_cells / max(cells_per_region, math.isqrt(num_cells))
        )
        # Fit pivots with k-means: random pivots give skewed regions that split clusters, so queries probe more of them.
        points = to_matrix(
            sample.orderBy("luck")
            .limit(_SAMPLES_PER_REGION * num_regions)
            .toArrow()["features"]
        )
        self._steps = steps = _SearchSteps(_fit_kmeans(points, num_regions, steps=20))

        @arrow_udf("bigint")
        def assign_region(features: pa.Array) -> pa.Array:
            return pa.array(
                _find_nearest_centres(to_matrix(features), steps.pivots) << _CELL_BITS
            )

        by_region = sample.withColumn("place", assign_region("features")).groupBy(
            "place"
        )
        self._centres = materialize_summary(
            by_region.applyInArrow(
                lambda group: steps.fit_region(group), "place bigint, centres binary"
            )
        )

    def blocks(self, *dfs: DataFrame) -> list[DataFrame]:
        """Materialize each DataFrame of examples as blocks grouped by cell."""
        return run_concurrently(
            dfs[0].sparkSession,
            *(partial(materialize, self._by_cell(df)) for df in dfs),
        )

    def candidates(
        self,
        train_blocks: DataFrame,
        query_blocks: DataFrame,
        k: int,
        reach: float,
        with_reach: bool = False,
    ) -> DataFrame:
        """Return (query, training example) pairs that include each query's ``k`` nearest neighbours within ``reach``.

        The per-pair ``reach`` column is stored and returned only if ``with_reach`` is set.
        """
        columns = [name for name in _PAIR_COLUMNS if with_reach or name != "reach"]
        region = shiftright("place", _CELL_BITS)
        region_sizes = self._points_by(train_blocks, region)
        shard_counts = [
            math.ceil(region_sizes.get(i, 1) / SHELF_POINTS)
            for i in range(len(self._steps.pivots))
        ]
        layout = zip(
            range(len(shard_counts)), accumulate(shard_counts, initial=0), shard_counts
        )
        layout = literal_table(
            train_blocks.sparkSession,
            layout,
            "region bigint, first_shelf bigint, shelves int",
        )

        def assign_shards(blocks: DataFrame, offset: Column) -> DataFrame:
            joined_df = lookup_join(
                blocks.withColumn("region", region), layout, "region"
            ).withColumn("share", offset)
            return joined_df.select(
                *blocks.columns, (col("first_shelf") + col("share")).alias("shelf")
            )

        # Only skewed cells have full blocks, so hash those blocks across all of the region's shards.
        shard_key = when(
            self._block_size() >= _BLOCK_POINTS, xxhash64("block_no")
        ).otherwise(col("place"))
        centres = assign_shards(
            self._centres.withColumnRenamed("centres", "points"),
            explode_range(col("shelves")),
        )
        points = assign_shards(train_blocks, pmod(shard_key, "shelves"))
        shards = stack(
            [
                centres.withColumn("kind", lit(_CENTRES)),
                points.withColumn("kind", lit(_CANDIDATES)),
            ]
        )
        shard_regions = np.repeat(np.arange(len(shard_counts)), shard_counts)
        search = partial(self._steps.search, shard_regions, k, reach)
        first_pass = self._searched(
            shards,
            assign_shards(query_blocks, pmod("place", "shelves")),
            partial(search, True),
        )
        if sum(shard_counts) == 1:
            return first_pass.select(columns)
        first_pass = materialize(first_pass.select(*columns, *_BLOCK_COLUMNS))
        pending_queries = first_pass.filter(isnotnull("place")).select(_BLOCK_COLUMNS)
        routed_queries = _route_to_blocks(
            pending_queries, partial(self._steps.to_other_shelves, shard_regions, reach)
        )
        second_pass = self._searched(
            shards,
            routed_queries.withColumn("shelf", col("place")),
            partial(search, False),
        )
        return (
            first_pass.filter(isnull("place"))
            .select(columns)
            .union(second_pass.select(columns))
        )

    def _searched(
        self, shards: DataFrame, queries: DataFrame, search: Callable
    ) -> DataFrame:
        """Split each shard's queries into enough buckets to use all cores, then run ``search`` on each bucket.

        Each task receives one bucket (the ``lot`` column) and a replica of its shard.
        """
        spark = queries.sparkSession
        query_counts = self._points_by(queries, col("shelf"))
        bucket_size = np.clip(
            sum(query_counts.values()) / spark.sparkContext.defaultParallelism,
            _MIN_QUERIES_PER_BATCH,
            LOT_QUERIES,
        )
        bucket_counts = [
            max(1, round(count / bucket_size)) for count in query_counts.values()
        ]
        buckets = zip(query_counts, accumulate(bucket_counts, initial=0), bucket_counts)
        buckets = literal_table(
            spark, buckets, "shelf bigint, first_task int, lots int"
        )
        bucketed_queries = lookup_join(queries, buckets, "shelf").withColumn(
            "lot", pmod(F.hash("block_no"), "lots")
        )
        shard_replicas = lookup_join(shards, buckets, "shelf").withColumn(
            "lot", explode_range(col("lots"))
        )
        combined_df = stack(
            [shard_replicas, bucketed_queries.withColumn("kind", lit(_QUERIES))]
        )
        partitioned_df = combined_df.repartitionById(
            max(1, sum(bucket_counts)), col("first_task") + col("lot")
        )
        sorted_df = partitioned_df.sortWithinPartitions("kind", "place", "block_no")
        return sorted_df.mapInArrow(search, f"{PAIR_SCHEMA}, {_BLOCK_SCHEMA}")

    def _block_size(self) -> Column:
        return length("points") / self._steps.point.itemsize

    def _points_by(self, blocks: DataFrame, key: Column) -> dict[int, float]:
        return dict(
            sorted(blocks.groupBy(key).agg(F.sum(self._block_size())).collect())
        )

    def _by_cell(self, examples: DataFrame) -> DataFrame:
        region_blocks = self._with_centres(
            _route_to_blocks(
                examples.select("id", "label", "features"), self._steps.to_own_region
            )
        )
        return self._joined_up(_route_to_blocks(region_blocks, self._steps.to_own_cell))

    def _with_centres(self, blocks: DataFrame) -> DataFrame:
        return lookup_join(self._gathered(blocks), self._centres, "place", "left")

    def _gathered(self, blocks: DataFrame) -> DataFrame:
        """Compact region blocks, skipping the shuffle if the centres are broadcast.

        With a single region the blocks are already large and are returned unchanged.
        """
        return (
            self._joined_up(blocks, is_small_local_table(self._centres))
            if len(self._steps.pivots) > 1
            else blocks
        )

    def _joined_up(self, blocks: DataFrame, skip_shuffle: bool = False) -> DataFrame:
        """Compact small blocks with the same ``place``, so that data joined to them is sent once per full block."""
        partitioned_df = blocks if skip_shuffle else blocks.hint("rebalance", "place")
        sorted_df = partitioned_df.sortWithinPartitions("place", "block_no")
        return sorted_df.mapInArrow(partial(self._steps.joined_up), _BLOCK_SCHEMA)
