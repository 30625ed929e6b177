"""Deterministic random splits and samples based on a hash of each row's unique key.

Unlike ``DataFrame.sample``, results do not depend on row order or partitioning, so task retries and reruns
on rewritten files select the same rows.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, when, xxhash64

from tallyloom.functions.numeric import uniform_hash
from tallyloom.operators.ordering import first_rows


def random_split(key: str, test_fraction: float, seed: int) -> Column:
    """Label each row ``test`` with probability ``test_fraction``, otherwise ``train``."""
    if not 0 <= test_fraction <= 1:
        raise ValueError(
            f"The test share must lie between 0 and 1, got {test_fraction}"
        )
    return when(uniform_hash(seed, key) < test_fraction, "test").otherwise("train")


def split_where(frame: DataFrame, is_test: Column) -> tuple[DataFrame, DataFrame]:
    """Split into training and test sets. Every row is in exactly one of them."""
    return frame.filter(~is_test.eqNullSafe(True)), frame.filter(is_test)


def split_by_last_digit(
    frame: DataFrame, key: str, test_digits: int = 3
) -> tuple[DataFrame, DataFrame]:
    """Assign rows to the test set if the last digit of ``key`` is below ``test_digits``. Reproducible in any tool."""
    return split_where(frame, F.abs(col(key) % 10) < test_digits)


def _poisson_upper_bound(mean: float) -> int:
    """Return a bound ten standard deviations above a Poisson mean, plus a safety margin for small means."""
    return math.ceil(mean + 10 * math.sqrt(mean) + 50)


def sample_fraction(
    frame: DataFrame, key: str, fraction: float, seed: int
) -> DataFrame:
    """Sample each row ``fraction`` times on average, with replacement, adding ``draw_count`` to the sampled rows."""
    if fraction <= 0:
        raise ValueError(f"The fraction must be positive, got {fraction}")
    pmf = (
        math.exp(n * math.log(fraction) - fraction - math.lgamma(n + 1))
        for n in range(_poisson_upper_bound(fraction))
    )
    cdf = list(accumulate(pmf))
    uniform_value = uniform_hash(seed, key)
    draw_count = F.size(F.filter(lit(cdf), lambda bound: bound <= uniform_value))
    return frame.filter(uniform_value >= cdf[0]).withColumn(
        "draw_count", draw_count.cast("bigint")
    )


def sample_size(frame: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` times with replacement, adding ``draw_count`` to the sampled rows.

    A slightly larger Poisson sample is randomly downsampled to ``size``, which keeps the draws independent and uniform.
    """
    oversampled_df = sample_fraction(
        frame, key, _poisson_upper_bound(size) / max(frame.count(), 1), seed
    )
    draws_df = oversampled_df.withColumn(
        "draw_count", explode(sequence(lit(1), "draw_count"))
    )
    sampled_df = first_rows(
        draws_df, [xxhash64(key, "draw_count", lit(seed)), key], size
    )
    return sampled_df.groupBy(frame.columns).agg(count("*").alias("draw_count"))
