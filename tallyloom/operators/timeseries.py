"""Trailing windows over daily time series. Inputs must have one row per series and day, with a non-null value."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    col,
    collect_set,
    desc,
    explode,
    floor,
    isnull,
    lag,
    row_number,
    stddev_samp,
    try_divide,
    unix_date,
    when,
)

from tallyloom.operators.joins import stack
from tallyloom.operators.ordering import top_k_per_group


def with_trailing_window(
    frame: DataFrame,
    series: str,
    day: str,
    lookback: int,
    columns: Callable[[WindowSpec], Mapping[str, Column]],
    segment_days: int | None = None,
) -> DataFrame:
    """Add window ``columns`` that look back at most ``lookback`` rows within each series.

    A series has one row per day, so the date range bounds each window partition regardless of table size. Set
    ``segment_days`` to also distribute a series across tasks, in segments padded with their preceding ``lookback`` rows.
    """
    if segment_days is None:
        return frame.withColumns(dict(columns(Window.partitionBy(series).orderBy(day))))

    segmented_df = frame.withColumn("_segment", floor(unix_date(day) / segment_days))
    overlap_df = top_k_per_group(
        segmented_df, lookback, [series, "_segment"], [desc(day)], "_from_end"
    ).drop("_from_end")
    lookahead_window = (
        Window.partitionBy(series).orderBy(day).rowsBetween(Window.currentRow, lookback)
    )
    overlap_df = overlap_df.withColumn(
        "_borrowers",
        array_remove(collect_set("_segment").over(lookahead_window), col("_segment")),
    )
    padded_df = stack(
        [segmented_df, overlap_df.withColumn("_segment", explode("_borrowers"))]
    )
    windowed_df = padded_df.withColumns(
        dict(columns(Window.partitionBy(series, "_segment").orderBy(day)))
    )
    return windowed_df.filter(isnull("_borrowers")).drop("_segment", "_borrowers")


def _over_full_window(aggregate: Column, window: WindowSpec, width: int) -> Column:
    return when(
        row_number().over(window) >= width,
        aggregate.over(window.rowsBetween(1 - width, 0)),
    )


def with_returns(
    frame: DataFrame, series: str, day: str, value: str, **options
) -> DataFrame:
    """Add ``daily_return``, the relative change from the previous row in the series, regardless of date gaps."""

    def build_returns(window: WindowSpec) -> dict[str, Column]:
        return {"daily_return": try_divide(value, lag(value).over(window)) - 1}

    return with_trailing_window(frame, series, day, 1, build_returns, **options)


def with_moving_averages(
    frame: DataFrame,
    series: str,
    day: str,
    value: str,
    widths: Sequence[int],
    **options,
) -> DataFrame:
    """Add a moving average ``mean_<width>`` for each window width in rows; null until the window is full."""

    def build_averages(window: WindowSpec) -> dict[str, Column]:
        return {
            f"mean_{width}": _over_full_window(F.sum(value), window, width) / width
            for width in widths
        }

    return with_trailing_window(
        frame, series, day, max(widths) - 1, build_averages, **options
    )


def with_bollinger_bands(
    frame: DataFrame,
    series: str,
    day: str,
    value: str,
    width: int = 20,
    deviations: float = 2.0,
    **options,
) -> DataFrame:
    """Add a moving average and bands ``deviations`` sample standard deviations above and below it."""

    def build_band_stats(window: WindowSpec) -> dict[str, Column]:
        return {
            "middle_band": _over_full_window(avg(value), window, width),
            "_margin": deviations
            * _over_full_window(stddev_samp(value), window, width),
        }

    middle = col("middle_band")
    margin = col("_margin")
    bands_df = with_trailing_window(
        frame, series, day, width - 1, build_band_stats, **options
    )
    return bands_df.withColumns(
        {"upper_band": middle + margin, "lower_band": middle - margin}
    ).drop("_margin")
