"""Numeric helpers: finiteness checks, money, deterministic randomness and aggregates that handle degenerate input."""

import math
import operator
from collections.abc import Iterable
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    covar_pop,
    explode,
    floor,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    stddev_pop,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tallyloom.functions import ColumnOrName, as_column

MONEY_TYPE = "decimal(18,2)"
POINT_VALUE = Decimal("0.01")


def is_finite(value: ColumnOrName) -> Column:
    """Test for finiteness: false for NaN and infinities, null for null. Spark sorts NaN above infinity."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def all_finite(*cols: ColumnOrName) -> Column:
    return all_of(map(is_finite, cols))


def all_not_null(*cols: ColumnOrName) -> Column:
    """Return true where all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return all_of(as_column(col).isNotNull() for col in cols)


def finite_or_null(value: ColumnOrName) -> Column:
    return when(is_finite(value), as_column(value))


def zero_if_null(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return zero_if_null(try_divide(numerator, denominator))


def to_money(amount: ColumnOrName) -> Column:
    """Cast an amount to ``MONEY_TYPE``, rounding to cents and treating null as 0."""
    return zero_if_null(amount).cast(MONEY_TYPE)


def points_to_money(points: ColumnOrName) -> Column:
    """Convert a signed number of points to its exact absolute monetary value."""
    return (F.abs(points) * POINT_VALUE).cast(MONEY_TYPE)


def parse_integer(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse an optionally signed string of digits as an integer; return null for other input or on overflow."""
    text = as_column(text)
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(data_type))


def uniform_hash(seed: int, *keys: ColumnOrName) -> Column:
    """Hash the seed and keys to a number in [0, 1) that is deterministic regardless of retries and row order."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(1 << 53)


def has_multiple_values(value: ColumnOrName) -> Column:
    """Aggregate: test for multiple distinct values. Variance is unreliable here, as rounding can make it nonzero."""
    return F.min(value) < F.max(value)


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate: return the Pearson correlation of two non-null columns, or null if either is constant."""
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        has_multiple_values(x) & has_multiple_values(y), clip(correlation, -1.0, 1.0)
    )


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def bin_index(value: ColumnOrName, low: Column, high: Column, num_bins: int) -> Column:
    """Return the zero-based equal-width bin index. The last bin includes ``high``; a zero-width range maps to bin 0."""
    index = floor(ratio_or_zero(num_bins * (as_column(value) - low), high - low))
    return least(index, lit(num_bins - 1)).cast("int")


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the dot product of two arrays, or null if either is null."""
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def explode_range(count: Column | int) -> Column:
    """Generate one row per integer from 0 to ``count - 1``. ``count`` must be positive."""
    return explode(sequence(lit(0), lit(count) - 1))
