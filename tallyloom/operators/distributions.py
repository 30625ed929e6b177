"""Aggregations for distribution plots. Non-finite values are ignored; ``by`` lists the facet columns."""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    stddev_pop,
    stddev_samp,
    struct,
    when,
)

from tallyloom.functions.numeric import (
    all_finite,
    bin_index,
    explode_range,
    finite_or_null,
    is_finite,
    ratio_or_zero,
    has_multiple_values,
)
from tallyloom.operators.joins import stack, join_group_summary
from tallyloom.workspace import materialize_summary

# Beyond this many bandwidths a Gaussian kernel is below 1e-42 of its peak, which is negligible at any row count.
_CURVE_KERNEL_CUTOFF = 14
_SMALLEST_KERNEL_SUM = 1e-12

# Binning points into cells an eighth of a bandwidth wide changes the density by less than 0.5% of its peak.
_CELLS_PER_BANDWIDTH = 8
_SURFACE_KERNEL_CUTOFF = 5

_BIN_PAIR_TYPE = "struct<measure_a:string, measure_b:string, bin_a:int, bin_b:int>"


def _finite_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[Column, Column]]:
    bounds_df = df.agg(
        *(
            array(F.min(finite_or_null(name)), F.max(finite_or_null(name)))
            for name in columns
        )
    )
    return {
        name: tuple(lit(bound).cast("double") for bound in bounds)
        for name, bounds in zip(columns, bounds_df.first())
    }


def histogram(
    df: DataFrame, value: str, bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows in equal-width bins over each facet's range, including empty bins.

    A facet with only one distinct value uses a range of width 1.
    """
    values = df.select(*by, value).filter(is_finite(value))
    padding = when(has_multiple_values(value), 0.0).otherwise(0.5)
    bounds = (F.min(value) - padding).alias("_low"), (F.max(value) + padding).alias(
        "_high"
    )
    facets = materialize_summary(values.groupBy(*by).agg(*bounds))
    low, high = col("_low"), col("_high")
    binned = join_group_summary(values, facets, by).withColumn(
        "bin_no", bin_index(value, low, high, bins)
    )
    all_bins = facets.dropna(subset="_low").withColumn("bin_no", explode_range(bins))
    counts = (
        stack([binned, all_bins])
        .groupBy(*facets.columns, "bin_no")
        .agg(count(value).alias("row_count"))
    )
    start = low + col("bin_no") * (high - low) / bins
    end = start + (high - low) / bins
    return counts.select(
        *by, "bin_no", start.alias("bin_start"), end.alias("bin_end"), "row_count"
    )


class _KdeAxis:
    """An evenly spaced grid axis for Gaussian KDE. Its bounds and bandwidth are columns of the facet table."""

    def __init__(self, name: str, size: int):
        self.size = size
        self.index = f"{name}_no"
        self._names = [f"_{name}_{suffix}" for suffix in ("low", "high", "bandwidth")]
        self.low, self.high, self.bandwidth = map(col, self._names)
        self._step = (self.high - self.low) / (size - 1)
        self.position = self.low + col(self.index) * self._step

    def defined_by(self, low: Column, high: Column, bandwidth: Column) -> list[Column]:
        return [
            expr.alias(name) for expr, name in zip((low, high, bandwidth), self._names)
        ]

    def spread(self, points: DataFrame, value: str, cutoff: float) -> DataFrame:
        """Explode each point to the grid positions within ``cutoff`` bandwidths, scaling ``_weight`` by the kernel."""
        offset = col(value) - self.low
        radius = cutoff * self.bandwidth
        first_index = greatest(floor((offset - radius) / self._step), lit(0)).cast(
            "int"
        )
        last_index = least(
            ceil((offset + radius) / self._step), lit(self.size - 1)
        ).cast("int")
        z = (self.position - col(value)) / self.bandwidth
        kernel = exp(-0.5 * z * z) / (self.bandwidth * math.sqrt(2 * math.pi))
        exploded = points.withColumn(
            self.index, explode(sequence(first_index, last_index))
        )
        return exploded.withColumn("_weight", col("_weight") * kernel)


def density_curve(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    grid_size: int = 100,
    margin: float = 2.0,
) -> DataFrame:
    """Compute an exact Gaussian kernel density estimate (KDE) using Silverman's bandwidth.

    The grid extends ``margin`` beyond the data. Each facet needs at least two distinct values.
    """
    values = df.select(*by, value).filter(is_finite(value))
    axis = _KdeAxis("grid", grid_size)
    bandwidth = when(
        has_multiple_values(value), stddev_pop(value) * (4 / (3 * count("*"))) ** 0.2
    )
    axis_exprs = axis.defined_by(
        F.min(value) - margin, F.max(value) + margin, bandwidth
    )
    facets = materialize_summary(
        values.groupBy(*by)
        .agg(*axis_exprs, count("*").alias("_count"))
        .filter(axis.bandwidth > 0)
    )
    kernels = axis.spread(
        join_group_summary(values, facets, by).withColumn("_weight", lit(1.0)),
        value,
        _CURVE_KERNEL_CUTOFF,
    )
    full_grid = facets.select(
        *by, explode_range(grid_size).alias(axis.index), lit(0.0).alias("_weight")
    )
    sums = stack([kernels.select(full_grid.columns), full_grid]).groupBy(
        *by, axis.index
    )
    total = F.sum("_weight")
    sums = sums.agg(
        when(total < _SMALLEST_KERNEL_SUM, 0.0).otherwise(total).alias("kernel_sum")
    )
    return join_group_summary(sums, facets, by).select(
        *by,
        axis.index,
        axis.position.alias("x"),
        axis.bandwidth.alias("bandwidth"),
        "kernel_sum",
        (col("kernel_sum") / col("_count")).alias("density"),
    )


def density_surface(
    df: DataFrame, x: str, y: str, by: Sequence[str] = (), grid_size: int = 50
) -> DataFrame:
    """Compute a bivariate KDE on a square grid using Scott's bandwidths. Each column needs two or more distinct values.

    Rows are pre-aggregated to the centroids of small cells, so kernel evaluation cost does not grow with the row count.
    """
    values = df.select(*by, col(x).alias("_x"), col(y).alias("_y")).filter(
        all_finite("_x", "_y")
    )
    axes = {"_x": _KdeAxis("x", grid_size), "_y": _KdeAxis("y", grid_size)}
    axis_exprs = []
    for value, axis in axes.items():
        bandwidth = when(
            has_multiple_values(value), stddev_samp(value) * count("*") ** (-1 / 6)
        )
        axis_exprs += axis.defined_by(F.min(value), F.max(value), bandwidth)
    facets = values.groupBy(*by).agg(*axis_exprs, count("*").alias("_count"))
    facets = materialize_summary(
        facets.filter((axes["_x"].bandwidth > 0) & (axes["_y"].bandwidth > 0))
    )

    cell_keys = [
        floor(_CELLS_PER_BANDWIDTH * (col(value) - axis.low) / axis.bandwidth)
        for value, axis in axes.items()
    ]
    kernels = join_group_summary(values, facets, by).groupBy(*by, *cell_keys)
    kernels = kernels.agg(
        avg("_x").alias("_x"), avg("_y").alias("_y"), count("*").alias("_weight")
    )
    kernels = join_group_summary(kernels, facets, by)
    full_grid = facets.select(*by, lit(0.0).alias("_weight"))
    for value, axis in axes.items():
        kernels = axis.spread(kernels, value, _SURFACE_KERNEL_CUTOFF)
        full_grid = full_grid.withColumn(axis.index, explode_range(grid_size))
    sums = stack([kernels.select(full_grid.columns), full_grid]).groupBy(
        *by, "x_no", "y_no"
    )
    return join_group_summary(
        sums.agg(F.sum("_weight").alias("_sum")), facets, by
    ).select(
        *by,
        "x_no",
        "y_no",
        axes["_x"].position.alias("x"),
        axes["_y"].position.alias("y"),
        (col("_sum") / col("_count")).alias("density"),
    )


def hexagonal_counts(
    df: DataFrame, x: str, y: str, grid_size: int, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per hexagonal bin (hexbin) on a grid ``grid_size`` hexagons wide.

    ``cell_x`` and ``cell_y`` are twice the grid coordinates of the bin center. The centers form two offset rectangular
    lattices, and each row is assigned to the nearer of its two candidate centers.
    """
    values = df.filter(all_finite(x, y))
    ranges = _finite_ranges(values, [x, y])
    u, v = (
        ratio_or_zero(
            num_cells * (col(name) - ranges[name][0]), ranges[name][1] - ranges[name][0]
        )
        for name, num_cells in ((x, grid_size), (y, int(grid_size / math.sqrt(3))))
    )
    scaled = values.select(*by, u.alias("_u"), v.alias("_v"))
    u, v = col("_u"), col("_v")
    corner = (floor(u + 0.5), floor(v + 0.5))
    midpoint = (floor(u) + 0.5, floor(v) + 0.5)
    corner_dist_sq, midpoint_dist_sq = (
        (u - cu) * (u - cu) + 3 * ((v - cv) * (v - cv)) for cu, cv in (corner, midpoint)
    )
    cell_x, cell_y = (
        (2 * when(corner_dist_sq < midpoint_dist_sq, a).otherwise(b)).cast("int")
        for a, b in zip(corner, midpoint)
    )
    return scaled.groupBy(*by, cell_x.alias("cell_x"), cell_y.alias("cell_y")).agg(
        count("*").alias("row_count")
    )


def pairwise_histograms(
    df: DataFrame, measures: Sequence[str], bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute a 2D histogram for each pair of measures in one pass. Bin edges are shared across facets."""
    names = sorted(measures)
    ranges = _finite_ranges(df, names)
    binned = df.select(
        *by,
        *(when(is_finite(n), bin_index(n, *ranges[n], bins)).alias(n) for n in names),
    )
    pairs = (
        struct(lit(a), lit(b), a, b).cast(_BIN_PAIR_TYPE)
        for a, b in combinations(names, 2)
    )
    cells = binned.select(*by, inline(array(*pairs))).dropna(subset=["bin_a", "bin_b"])
    return cells.groupBy("measure_a", "measure_b", *by, "bin_a", "bin_b").agg(
        count("*").alias("row_count")
    )
