"""Partition the rating matrix into strips once, for repeated multiplication by vector tables.

A *strip* holds the ratings for a subset of users or items and is processed by one task. The ids of the other dimension
are hash-partitioned into blocks, and a *tile* is the intersection of a strip and a block. A vector table has one row
per block: ``block``, its ascending ``ids`` and their ``vectors``, both as compressed bytes. A vector is shuffled once
to each strip that needs it, regardless of how many of the strip's ratings reference it. Vectors can be quantized to a
*grid*, a step size per column, so that they use only the bits needed for their integer multiples of that step.
"""

import math
import struct
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from tallyloom.learning.arrays import to_lists, to_matrix
from tallyloom.operators.joins import stack
from tallyloom.workspace import Scratch

BLOCK_IDS = 4_096

# Approximate per-strip limits on ratings and on distinct ids of the strip dimension.
STRIP_RATINGS = 3_000_000
IDS_PER_STRIP = 250_000

# The vectors for this many ratings fit in the CPU cache.
RUN_LENGTH = 2_048

VECTOR_BLOCK_SCHEMA = "block int, ids binary, vectors binary"

# ``place`` is the index of the other dimension's id in the tile's ``ids``.
_CELL_TYPE = np.dtype([("id", "<i8"), ("rating", "<f8"), ("place", "<i4")])

# The header of encoded vectors stores their dtype and width.
_HEADER_FORMAT = "<3s xI"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)

Block = tuple[int, np.ndarray, np.ndarray]
QuantizationStep = np.ndarray | float | None


class Tile(NamedTuple):
    """The ``ids`` a strip references in a block, their ``vectors``, and the ``cells`` sorted by strip-dimension id."""

    block: int
    ids: np.ndarray
    vectors: np.ndarray
    cells: np.ndarray


def _compress_array(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress an array. Grouping bytes by position makes unused high-order bytes compress well."""
    byte_planes = values.ravel().view(np.uint8).reshape(-1, values.itemsize).T
    return values.nbytes.to_bytes(8, "little") + pa.compress(
        byte_planes.ravel(), "zstd", asbytes=True
    )


def _decompress_array(data: bytes, kind: DTypeLike = np.int64) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd"), np.uint8
    )
    return (
        np.stack(np.split(byte_planes, np.dtype(kind).itemsize), axis=1)
        .view(kind)
        .ravel()
    )


def _encode_vectors(vectors: np.ndarray, grid: QuantizationStep) -> bytes:
    """Serialize vectors as a header, the quantization steps (zeros if unquantized) and column-major values."""
    values = vectors.astype(np.float64, copy=False)
    steps = np.zeros(vectors.shape[1])
    if grid is not None:
        steps = np.maximum(grid, np.spacing(np.abs(values).max(axis=0)))
        quantized = np.rint(values / steps).astype(np.int64)
        # ZigZag encoding moves the sign to the lowest bit, so small negative numbers also need few bits.
        zigzag = (quantized << 1) ^ (quantized >> 63)
        values = zigzag.astype(np.min_scalar_type(zigzag.max()))
    return (
        struct.pack(_HEADER_FORMAT, values.dtype.str.encode(), len(steps))
        + steps.tobytes()
        + _compress_array(values.T)
    )


def _read_quantization_step(data: bytes) -> np.ndarray:
    return np.frombuffer(
        data, np.float64, struct.unpack_from(_HEADER_FORMAT, data)[1], _HEADER_BYTES
    )


def _decode_vectors(data: bytes) -> np.ndarray:
    (dtype, width), grid = struct.unpack_from(
        _HEADER_FORMAT, data
    ), _read_quantization_step(data)
    values = (
        _decompress_array(data[_HEADER_BYTES + grid.nbytes :], dtype.decode())
        .reshape(width, -1)
        .T.copy()
    )
    if values.dtype.kind == "f":
        return values
    return ((values >> 1) ^ -(values & 1)).view(f"i{values.itemsize}") * grid


def packed(
    block: int, ids: np.ndarray, vectors: np.ndarray, grid: QuantizationStep = None
) -> pa.RecordBatch:
    """Encode a block as one row of a vector table. Vectors are quantized only if ``grid`` is given."""
    return pa.record_batch(
        {
            "block": pa.array([block], pa.int32()),
            "ids": [_compress_array(ids)],
            "vectors": [_encode_vectors(vectors, grid)],
        }
    )


def unpack_blocks(batch: pa.RecordBatch | pa.Table) -> Iterator[Block]:
    for block, ids, vectors in zip(batch["block"], batch["ids"], batch["vectors"]):
        yield block.as_py(), _decompress_array(ids.as_py()), _decode_vectors(
            vectors.as_py()
        )


def blocks_to_rows(blocks: DataFrame, key: str) -> DataFrame:
    """Unpack vector blocks into one row of ``key`` and ``vector`` per id."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, ids, vectors in (
            block for batch in batches for block in unpack_blocks(batch)
        ):
            yield pa.record_batch({key: ids, "vector": to_lists(vectors)})

    return blocks.mapInArrow(unpack, f"{key} bigint, vector array<double>")


def multiply_blocks(
    blocks: DataFrame, matrix: np.ndarray, grid: QuantizationStep = None
) -> DataFrame:
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ids, vectors in (
            block for batch in batches for block in unpack_blocks(batch)
        ):
            yield packed(block, ids, vectors @ matrix, grid)

    return blocks.mapInArrow(multiply, VECTOR_BLOCK_SCHEMA)


def append_summed_parts(blocks: DataFrame, parts: DataFrame) -> DataFrame:
    """Concatenate each id's vector with the sum of its ``parts``, quantized to their coarsest grid.

    Each task holds only one part in memory at a time.
    """

    def sum_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoded = (
            (
                *next(unpack_blocks(row)),
                _read_quantization_step(row["vectors"][0].as_py()),
            )
            for row in _iter_single_row_batches(batches)
        )
        for block, block_rows in groupby(decoded, lambda part: part[0]):
            _, ids, vectors, base_grid = next(block_rows)
            sums = np.zeros(vectors.shape)
            coarsest_grid = np.zeros(len(base_grid))
            for _, part_ids, part_vectors, part_grid in block_rows:
                sums[np.searchsorted(ids, part_ids)] += part_vectors
                coarsest_grid = np.maximum(coarsest_grid, part_grid)
            yield packed(
                block,
                ids,
                np.hstack([vectors, sums]),
                np.append(base_grid, coarsest_grid),
            )

    rows = blocks.withColumn("is_part", lit(False)).union(
        parts.withColumn("is_part", lit(True))
    )
    return (
        rows.repartition("block")
        .sortWithinPartitions("block", "is_part")
        .mapInArrow(sum_parts, VECTOR_BLOCK_SCHEMA)
    )


def iter_run_indices(keys: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the indices of each run of equal ``keys``, batched into small matrices with one row per run.

    Runs longer than ``RUN_LENGTH`` are split across several matrices.
    """
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    lengths = np.diff(starts, append=len(keys))
    order = np.argsort(lengths, kind="stable")
    unique_lengths, first_indices = np.unique(lengths[order], return_index=True)
    for length, run_starts in zip(
        unique_lengths.tolist(), np.split(starts[order], first_indices[1:])
    ):
        batch_size = max(1, RUN_LENGTH // length)
        for first, offset in product(
            range(0, len(run_starts), batch_size), range(0, length, RUN_LENGTH)
        ):
            yield run_starts[first : first + batch_size, None] + np.arange(
                offset, min(length, offset + RUN_LENGTH)
            )


def _iter_single_row_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (batch[i : i + 1] for batch in batches for i in range(len(batch)))


def _pack_tile(ratings: pa.Table) -> pa.Table:
    ids, id_indices = np.unique(ratings["other"], return_inverse=True)
    cells = np.empty(len(ratings), _CELL_TYPE)
    cells["id"], cells["rating"], cells["place"] = (
        ratings["own"],
        ratings["rating"],
        id_indices,
    )
    cells = cells[np.lexsort((id_indices, cells["id"]))]
    compressed_columns = {
        "ids": [_compress_array(ids.astype(np.int64))],
        "cells": [_compress_array(cells)],
    }
    return pa.table(
        {
            "strip": ratings["strip"][:1],
            "block": ratings["block"][:1],
            **compressed_columns,
        }
    )


class RatingStrips:
    """Ratings hash-partitioned into strips on the ``by`` columns, the first of which is the strip dimension.

    ``other`` names the dimension that the vectors belong to, and ``other_ids`` is its approximate distinct id count.
    ``at_least`` is the minimum number of strips, to provide enough parallelism for CPU-bound work.
    """

    def __init__(
        self,
        ratings: DataFrame,
        by: Sequence[str],
        other: str,
        scratch: Scratch,
        at_least: int = 1,
    ):
        n_rows, n_own_ids, n_other_ids = ratings.agg(
            count("*"), *map(approx_count_distinct, (by[0], other))
        ).first()
        self._count = max(
            at_least,
            math.ceil(n_rows / STRIP_RATINGS),
            math.ceil(n_own_ids / IDS_PER_STRIP),
        )
        self.other_ids = n_other_ids
        self._other = col(other).cast("bigint").alias("other")
        self._block = pmod(
            F.hash(col(other).cast("bigint")), lit(n_other_ids // BLOCK_IDS + 1)
        ).alias("block")
        strip = pmod(xxhash64(*by), lit(self._count)).cast("int").alias("strip")
        cells = ratings.select(
            strip, self._block, col(by[0]).alias("own"), self._other, "rating"
        )
        tiles = cells.dropna(subset=["own", "other"]).groupBy("strip", "block")
        self._tiles = scratch.table(
            tiles.applyInArrow(
                _pack_tile, "strip int, block int, ids binary, cells binary"
            )
        )

    def noise(self, width: int, grid: QuantizationStep = None) -> DataFrame:
        """Generate blocks with a random Gaussian vector for each id of the other dimension."""

        def generate_block(rows: pa.Table) -> pa.Table:
            block = rows["block"][0].as_py()
            ids = np.unique(
                np.concatenate(
                    [_decompress_array(ids) for ids in rows["ids"].to_pylist()]
                )
            )
            return pa.table(
                packed(
                    block,
                    ids,
                    np.random.default_rng(block).normal(size=(len(ids), width)),
                    grid,
                )
            )

        return (
            self._tiles.select("block", "ids")
            .groupBy("block")
            .applyInArrow(generate_block, VECTOR_BLOCK_SCHEMA)
        )

    def as_blocks(self, vectors: DataFrame) -> DataFrame:
        """Pack the other dimension's vectors into blocks; the inverse of ``blocks_to_rows``.

        There is no shuffle, so a block may be split across several rows.
        """

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                block_ids, starts = np.unique(batch["block"], return_index=True)
                columns = batch["other"].to_numpy(), to_matrix(batch["vector"])
                yield from map(
                    packed,
                    block_ids,
                    *(np.split(column, starts[1:]) for column in columns),
                )

        rows = vectors.select(self._block, self._other, "vector")
        return rows.sortWithinPartitions("block").mapInArrow(pack, VECTOR_BLOCK_SCHEMA)

    def map(
        self,
        blocks: DataFrame,
        func: Callable[[Iterator[Tile]], Iterator[pa.RecordBatch]],
        schema: str,
        grid: QuantizationStep = None,
    ) -> DataFrame:
        """Apply ``func`` to each strip's tiles in block order. Every referenced id must have a vector in ``blocks``.

        ``grid`` is the step size that the vectors are already quantized to, if any.
        """

        def route_vectors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for has_vectors, rows in groupby(
                _iter_single_row_batches(batches),
                lambda row: row["vectors"][0].is_valid,
            ):
                if has_vectors:
                    ids, vectors = map(
                        np.concatenate,
                        zip(*(next(unpack_blocks(row))[1:] for row in rows)),
                    )
                    ids, vectors = np.sort(ids), vectors[np.argsort(ids)]
                    continue
                for row in rows:
                    encoded = _encode_vectors(
                        vectors[
                            np.searchsorted(
                                ids, _decompress_array(row["ids"][0].as_py())
                            )
                        ],
                        grid,
                    )
                    yield row.select(["strip", "block", "ids"]).append_column(
                        "vectors", pa.array([encoded])
                    )

        def decode_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Tile]:
            rows = _iter_single_row_batches(batches)
            for vector_row, tile_row in zip(rows, rows):
                yield Tile(
                    *next(unpack_blocks(vector_row)),
                    _decompress_array(tile_row["cells"][0].as_py(), _CELL_TYPE),
                )

        vectors_first = "block", isnull("vectors")
        requests = stack([blocks, self._tiles.drop("cells")]).repartition("block")
        routed = requests.sortWithinPartitions(*vectors_first).mapInArrow(
            route_vectors, f"strip int, {VECTOR_BLOCK_SCHEMA}"
        )
        strips = stack([routed, self._tiles.drop("ids")]).repartitionById(
            self._count, "strip"
        )
        return strips.sortWithinPartitions(*vectors_first).mapInArrow(
            lambda batches: func(decode_tiles(batches)), schema
        )
