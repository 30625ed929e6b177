"""Compare daily time series within peer groups.

Each series is collected into a single row, whose size is bounded by the number of days. A group may contain any number
of series, so groups are never collected this way.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    greatest,
    least,
    map_from_entries,
    map_zip_with,
    min_by,
    struct,
)

from tallyloom.functions.numeric import all_not_null, explode_range
from tallyloom.operators.joins import lookup_join, with_chunks
from tallyloom.workspace import spread


def _collect_series(
    df: DataFrame, group: str, series: str, day: str, value: str
) -> DataFrame:
    """Collect the distinct ``points`` of each group and series, deduplicating map-side before the shuffle."""
    point = struct(col(day).alias("day"), col(value).alias("value"))
    non_null_df = df.filter(all_not_null(group, series, day, value))
    return non_null_df.groupBy(group, series).agg(collect_set(point).alias("points"))


def spreads_to_reference(
    df: DataFrame, group: str, series: str, day: str, value: str
) -> DataFrame:
    """Compute each series' daily difference from its group's reference series (``lead``), the first in name order."""
    series_df = _collect_series(df, group, series, day, value)
    reference_df = series_df.groupBy(group).agg(
        F.min(series).alias("lead"), min_by("points", series).alias("lead_points")
    )
    aligned = map_zip_with(
        map_from_entries("points"),
        map_from_entries("lead_points"),
        lambda _, peer, reference: array(peer, reference),
    )
    peers_df = lookup_join(series_df, reference_df, group).filter(
        col(series) != col("lead")
    )
    peer = col("both")[0]
    reference = col("both")[1]
    return peers_df.select(
        group, series, "lead", explode(aligned).alias(day, "both")
    ).select(
        group,
        series,
        day,
        "lead",
        peer.alias(value),
        reference.alias("lead_value"),
        (peer - reference).alias("spread"),
    )


def peer_correlations(
    df: DataFrame, group: str, series: str, day: str, value: str, chunk_size: int = 128
) -> DataFrame:
    """Compute the ``correlation`` of each overlapping pair of series in a group over their ``shared_days``.

    Each group is split into chunks, and each pair of chunks forms a tile that one task processes with NumPy. This
    distributes large groups across tasks and avoids materializing a row per pair and day.
    """
    chunked_df = with_chunks(
        _collect_series(df, group, series, day, value), [group], series, chunk_size
    )
    tiles_df = chunked_df.withColumn(
        "partner", explode_range(col("chunk_count"))
    ).select(
        col(group).alias("group"),
        least("chunk_no", "partner").alias("first_chunk"),
        greatest("chunk_no", "partner").alias("second_chunk"),
        "chunk_no",
        col(series).alias("series"),
        "points",
    )
    dtypes = dict(df.dtypes)
    schema = f"group {dtypes[group]}, a {dtypes[series]}, b {dtypes[series]}, shared_days bigint, correlation double"
    tile_key = ("group", "first_chunk", "second_chunk")
    pairs_df = (
        spread(tiles_df, *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(_correlate_tile, schema)
    )
    return pairs_df.toDF(
        group, f"{series}_a", f"{series}_b", "shared_days", "correlation"
    )


def _correlate_tile(tile: pa.Table) -> pa.Table:
    tile = tile.sort_by("series")
    matrix = _build_day_matrix(tile["points"].combine_chunks())
    chunk_ids = tile["chunk_no"].to_numpy()
    a, b = np.triu_indices(len(tile), 1)
    if tile["first_chunk"][0] != tile["second_chunk"][0]:
        a, b = (indices[chunk_ids[a] != chunk_ids[b]] for indices in (a, b))
    shared_days = np.zeros(len(a), np.int64)
    correlation = np.zeros(len(a))
    block_size = max(1, 50_000 // max(1, matrix.shape[1]))
    for start in range(0, len(a), block_size):
        block = slice(start, start + block_size)
        shared_days[block], correlation[block] = _row_correlations(
            matrix[a[block]], matrix[b[block]]
        )
    pairs = {
        "group": tile["group"].take(a),
        "a": tile["series"].take(a),
        "b": tile["series"].take(b),
    }
    measures = {
        "shared_days": shared_days,
        "correlation": pa.array(correlation, from_pandas=True),
    }
    return pa.table(pairs | measures).filter(shared_days > 0)


def _build_day_matrix(series: pa.ListArray) -> np.ndarray:
    """Build a series-by-day matrix over the days present in at least two series. Missing values are NaN."""
    points = series.flatten()
    _, day_indices, day_counts = np.unique(
        points.field("day").cast(pa.int32()), return_inverse=True, return_counts=True
    )
    is_shared_day = day_counts > 1
    mask = is_shared_day[day_indices]
    matrix = np.full((len(series), is_shared_day.sum()), np.nan)
    row_indices = pc.list_parent_indices(series).to_numpy()
    matrix[row_indices[mask], (is_shared_day.cumsum() - 1)[day_indices[mask]]] = (
        points.field("value").to_numpy()[mask]
    )
    return matrix


def _row_correlations(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row-wise count of shared non-NaN columns and the correlation over them (NaN if either is constant)."""
    mask = ~(np.isnan(x) | np.isnan(y))
    shared_counts = mask.sum(axis=1)

    def center_rows(values: np.ndarray) -> np.ndarray:
        # Subtract the row maximum first so that a constant row becomes exactly zero.
        shifted = np.where(
            mask,
            values - values.max(axis=1, where=mask, initial=-np.inf, keepdims=True),
            0,
        )
        return np.where(
            mask, shifted - (shifted.sum(axis=1) / shared_counts)[:, None], 0
        )

    with np.errstate(invalid="ignore", divide="ignore"):
        x, y = center_rows(x), center_rows(y)
        correlation = (x * y).sum(axis=1) / (
            np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1)
        )
    return shared_counts, np.clip(correlation, -1, 1)
