"""Date, date range and epoch time helpers. All are independent of the session time zone."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    lit,
    regexp_extract,
    second,
    try_make_timestamp_ntz,
    unix_date,
    when,
)

from tallyloom.functions import ColumnOrName, as_column

Day = date | str

WEEKDAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

_SHORT_US_TIMESTAMP_PATTERN = (
    r"(?i)\A(\d{1,2})/(\d{1,2})/(\d\d) (0?[1-9]|1[0-2]):(\d\d) ([AP])M\z"
)


def _as_date(day: Day) -> date:
    if isinstance(day, str):
        return date.fromisoformat(day)
    return day.date() if isinstance(day, datetime) else day


@dataclass(frozen=True)
class DayRange:
    """A range of calendar days from ``start`` to ``end``, inclusive."""

    start: date
    end: date

    def __post_init__(self):
        if self.end < self.start:
            raise ValueError(
                f"The range ends on {self.end}, before it starts on {self.start}"
            )

    @classmethod
    def of(cls, start: Day, end: Day | None = None) -> "DayRange":
        """Create a range from dates or ISO strings. ``end`` defaults to ``start``."""
        return cls(_as_date(start), _as_date(start if end is None else end))

    @classmethod
    def if_given(cls, start: Day | None, end: Day | None) -> "DayRange | None":
        """Create a range from optional bounds, or return None if neither is given."""
        if start is None and end is not None:
            raise ValueError("An end day needs a start day")
        return None if start is None else cls.of(start, end)

    def unless_given(self, start: Day | None, end: Day | None) -> "DayRange":
        """Create a range from optional bounds, falling back to this range if neither is given."""
        return self.if_given(start, end) or self

    def __len__(self) -> int:
        return (self.end - self.start).days + 1

    def __iter__(self):
        return (self.start + timedelta(days=offset) for offset in range(len(self)))

    def holds_day(self, day: ColumnOrName) -> Column:
        return as_column(day).between(self.start, self.end)

    def holds_time(self, ts: ColumnOrName) -> Column:
        """Test the uncast column against the half-open interval ``[start, end + 1 day)`` to cover the whole end day."""
        ts = as_column(ts)
        return (ts >= timestamp_literal(self.start)) & (
            ts < timestamp_literal(self.end + timedelta(days=1))
        )

    def calendar(self, spark: SparkSession, column_name: str) -> DataFrame:
        """Return a date spine with one row per day in the range."""
        offsets = spark.range(len(self), numPartitions=1)
        return offsets.select(
            date_add(lit(self.start), col("id").cast("int")).alias(column_name)
        )


def timestamp_literal(value: date | datetime | str) -> Column:
    """Return a ``timestamp_ntz`` literal. Timezone-aware datetimes are converted to UTC."""
    if isinstance(value, datetime) and value.tzinfo:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(str(value)).cast("timestamp_ntz")


def cast_to_date(ts: ColumnOrName) -> Column:
    return as_column(ts).cast("date")


def to_epoch_nanoseconds(utc_ts: ColumnOrName) -> Column:
    """Convert a UTC ``timestamp_ntz`` to nanoseconds since the Unix epoch, truncated to whole seconds."""
    epoch_days = unix_date(cast_to_date(utc_ts)).cast("bigint")
    return (
        epoch_days * 86_400
        + F.hour(utc_ts) * 3_600
        + F.minute(utc_ts) * 60
        + second(utc_ts)
    ) * 1_000_000_000


def parse_short_us_timestamp(text: ColumnOrName) -> Column:
    """Parse a string like ``2/14/19 3:05 PM`` as ``timestamp_ntz``, assuming years 20xx; return null if invalid."""
    month, day, year, hour, minute = (
        regexp_extract(text, _SHORT_US_TIMESTAMP_PATTERN, group).try_cast("int")
        for group in range(1, 6)
    )
    pm_offset = when(
        regexp_extract(text, _SHORT_US_TIMESTAMP_PATTERN, 6).isin("P", "p"), 12
    ).otherwise(0)
    return try_make_timestamp_ntz(
        year + 2000, month, day, hour % 12 + pm_offset, minute, lit(0)
    )
