"""Returns, risk and peer comparisons of daily stock quotes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    isnotnull,
    lit,
    min_by,
    stddev_samp,
    struct,
    when,
)

from tallyloom.functions.dates import Day, DayRange
from tallyloom.functions.numeric import is_finite, pearson
from tallyloom.operators import distributions, linkage, peers, timeseries
from tallyloom.operators.joins import lookup_join
from tallyloom.plans import job
from tallyloom.sources.tables import read_table
from tallyloom.workspace import materialize

FISCAL_YEAR = DayRange.of("2018-04-01", "2019-03-31")

_SERIES_COLUMNS = ("ticker", "trade_date", "close_price")


def _read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_prices").filter(
        is_finite("close_price") & (col("close_price") > 0)
    )


def _read_close_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_quotes(spark, data_dir).select(*_SERIES_COLUMNS).distinct()


@job
def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative change in each ticker's closing price between consecutive valid quotes."""
    return timeseries.with_returns(
        _read_close_prices(spark, data_dir), *_SERIES_COLUMNS
    )


@job
def return_risk_summary(
    spark: SparkSession, data_dir: str, *, year: int = 2019
) -> DataFrame:
    """Summarize each ticker's highest close, worst and best days, and volatility overall and in one year.

    Ties for the worst or best day resolve to the earliest date.
    """
    ret = col("daily_return")
    day = col("trade_date")
    worst_day, best_day = (
        min_by(day, when(ret.isNotNull(), struct(sort_key, day)))
        for sort_key in (ret, -ret)
    )
    return (
        daily_returns(spark, data_dir)
        .groupBy("ticker")
        .agg(
            F.max("close_price").alias("max_close"),
            count(ret).alias("return_count"),
            worst_day.alias("worst_day"),
            best_day.alias("best_day"),
            stddev_samp(ret).alias("volatility"),
            stddev_samp(when(F.year(day) == year, ret)).alias(f"volatility_{year}"),
        )
    )


@job
def return_histograms(
    spark: SparkSession,
    data_dir: str,
    start: Day | None = None,
    end: Day | None = None,
    *,
    bins: int = 100,
) -> DataFrame:
    """Bin each ticker's daily returns in a date range. The first return may use a close from before the range."""
    returns = daily_returns(spark, data_dir).filter(
        FISCAL_YEAR.unless_given(start, end).holds_day("trade_date")
    )
    return distributions.histogram(returns, "daily_return", bins, ["ticker"])


@job
def moving_averages(
    spark: SparkSession,
    data_dir: str,
    start: Day | None = None,
    end: Day | None = None,
    *,
    widths: Sequence[int] = (13, 21, 30, 55),
) -> DataFrame:
    """Compute trailing moving averages of each ticker's closing price, excluding quotes before the range."""
    closes = _read_close_prices(spark, data_dir).filter(
        FISCAL_YEAR.unless_given(start, end).holds_day("trade_date")
    )
    return timeseries.with_moving_averages(closes, *_SERIES_COLUMNS, widths)


@job
def bollinger_bands(
    spark: SparkSession, data_dir: str, *, width: int = 20, deviations: float = 2.0
) -> DataFrame:
    """Compute the moving average and the upper and lower Bollinger Bands of each ticker's closing price."""
    return timeseries.with_bollinger_bands(
        _read_close_prices(spark, data_dir), *_SERIES_COLUMNS, width, deviations
    )


@job
def close_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the closing prices of each ticker pair in a basket over the days on which both were quoted."""
    return peers.peer_correlations(
        _read_quotes(spark, data_dir), "basket", *_SERIES_COLUMNS
    )


@job
def ticker_cluster_tree(
    spark: SparkSession,
    data_dir: str,
    *,
    task_members: int = linkage.MAX_MEMBERS_PER_TASK,
) -> DataFrame:
    """Cluster each basket's tickers hierarchically by correlation, returning one row per merge of two clusters.

    A ticker's profile is its correlation with every ticker in the basket: 1 with itself, and 0 where undefined.
    Clusters merge by average linkage on profile distances. ``task_members`` limits task size without affecting results.
    """
    correlations = close_correlation(spark, data_dir).filter(isnotnull("correlation"))
    pairs = [
        struct(col(f"ticker_{a}").alias("row"), col(f"ticker_{b}").alias("column"))
        for a, b in ("ab", "ba")
    ]
    tickers = (
        _read_quotes(spark, data_dir)
        .filter(isnotnull("basket"))
        .select("basket", "ticker")
        .distinct()
    )
    cells = correlations.select("basket", inline(array(*pairs)), "correlation")
    cells = materialize(
        cells.union(tickers.select("*", "ticker", lit(1.0))).toDF(
            "group", "row", "column", "value"
        )
    )
    merges = linkage.average_linkage(
        linkage.profile_pair_distances(cells, task_members), task_members
    )
    merges = merges.withColumn(
        "distance", when(col("distance") < 1e-9, 0.0).otherwise(col("distance"))
    )
    return merges.toDF(
        "basket", "merge_no", "cluster_a", "cluster_b", "distance", "ticker_count"
    )


@job
def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each ticker's daily returns with its basket's mean return.

    Using returns instead of prices prevents a shared trend from inflating the correlation.
    """
    returns = timeseries.with_returns(
        _read_quotes(spark, data_dir).select("basket", *_SERIES_COLUMNS).distinct(),
        *_SERIES_COLUMNS,
    )
    returns = materialize(returns.drop("close_price").dropna())
    basket_returns = returns.groupBy("basket", "trade_date").agg(
        avg("daily_return").alias("basket_return")
    )
    by_ticker = lookup_join(returns, basket_returns, ["basket", "trade_date"]).groupBy(
        "basket", "ticker"
    )
    correlation = pearson("daily_return", "basket_return")
    return by_ticker.agg(
        count("*").alias("return_count"), correlation.alias("correlation")
    )


@job
def series_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily closing price spread between each ticker and the first ticker in its basket."""
    spreads = peers.spreads_to_reference(
        _read_quotes(spark, data_dir), "basket", *_SERIES_COLUMNS
    )
    return spreads.withColumnsRenamed(
        {"lead": "lead_ticker", "lead_value": "lead_close"}
    )
