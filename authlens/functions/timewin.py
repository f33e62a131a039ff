"""Rolling look-back windows, absolute ranges and time-bucket labels.

Every operator takes an explicit ``as_of`` instant instead of reading the wall
clock, so a report can be replayed.  A row is inside a look-back window of
length ``w`` when its time is ``>= as_of - w``; there is no upper bound, so rows
stamped after ``as_of`` count, and NULL times never do.  The bounds are
literals, so Catalyst folds them and pushes the comparison into the parquet
scan.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UTC = timezone.utc

# Look-back lengths of the report periods.
PERIODS = {
    "hour": timedelta(hours=1),
    "day": timedelta(hours=24),
    "week": timedelta(days=7),
    "month": timedelta(days=30),
}

# Periods each report family accepts.
SUMMARY_PERIODS = ("day", "week", "month")
SECURITY_PERIODS = ("hour", "day", "week")
TREND_PERIODS = ("hour", "day", "week", "month")

# Bucket label per trend period: minute for the last hour, hour for a day,
# calendar date for a week or a month.
TREND_LABELS = {
    "hour": "yyyy-MM-dd HH:mm",
    "day": "yyyy-MM-dd HH:00",
    "week": "yyyy-MM-dd",
    "month": "yyyy-MM-dd",
}
HOUR_LABEL = "yyyy-MM-dd HH:00"
DATE_LABEL = "yyyy-MM-dd"


def instant(value: datetime | str) -> datetime:
    """An aware UTC datetime from a datetime (naive means UTC) or ISO text."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def ts(value: datetime | str) -> Column:
    """Timestamp literal for an instant."""
    return F.lit(instant(value))


def period_length(period: str, allowed: tuple[str, ...]) -> timedelta:
    """Look-back length of ``period``; ValueError when the report does not allow it."""
    if period not in allowed:
        raise ValueError(f"period must be one of {', '.join(allowed)}; got {period!r}")
    return PERIODS[period]


def day_column(column: str) -> str:
    """Name of the UTC-date partition column derived from time column ``column``
    in tables laid out by day (see :func:`authlens.sources.layout.write_by_day`)."""
    return f"{column}_day"


def _day_bounds(df: DataFrame, column: str, start: datetime | None,
                end: datetime | None) -> DataFrame:
    """Add the date bounds implied by a time bound when the table is laid out
    by day, so Spark prunes whole day folders before reading any file."""
    day = day_column(column)
    if day not in df.columns:
        return df
    if start is not None:
        df = df.where(F.col(day) >= F.lit(instant(start).date()))
    if end is not None:
        df = df.where(F.col(day) <= F.lit(instant(end).date()))
    return df


def look_back(df: DataFrame, column: str, as_of: datetime | str, window: timedelta,
              bounded: bool = False) -> DataFrame:
    """Rows whose ``column`` is at or after ``as_of - window`` (and at or before
    ``as_of`` too when ``bounded``, for replaying a past moment exactly)."""
    start = instant(as_of) - window
    cond = F.col(column) >= ts(start)
    if bounded:
        cond = cond & (F.col(column) <= ts(as_of))
    return _day_bounds(df, column, start, instant(as_of) if bounded else None).where(cond)


def in_range(df: DataFrame, column: str, start: datetime | str,
             end: datetime | str) -> DataFrame:
    """Rows whose ``column`` lies in ``[start, end]``; NULL times excluded."""
    return _day_bounds(df, column, instant(start), instant(end)).where(
        F.col(column).between(ts(start), ts(end)))


def default_range(as_of: datetime | str, start=None, end=None) -> tuple[datetime, datetime]:
    """The absolute range of reports and exports: by default the 24 hours up to as_of."""
    end = instant(end) if end is not None else instant(as_of)
    start = instant(start) if start is not None else instant(as_of) - PERIODS["day"]
    return start, end


def utc_wall_clock(column: str | Column) -> Column:
    """The UTC wall-clock time of a timestamp, as a zone-less timestamp.

    Counted from the epoch, so that it doesn't pass through the session zone,
    whose wall clock repeats or skips an hour when daylight saving changes.
    """
    c = F.col(column) if isinstance(column, str) else column
    return F.timestamp_add("MICROSECOND", F.unix_micros(c.cast("timestamp")),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


WALL_CLOCK = "yyyy-MM-dd HH:mm:ss"


def label(column: str | Column, pattern: str) -> Column:
    """Text label of a timestamp's UTC wall clock: the start of ``WALL_CLOCK``,
    then literal text, e.g. 'yyyy-MM-dd HH:00'."""
    shown = len(os.path.commonprefix([pattern, WALL_CLOCK]))
    text = F.substring(utc_wall_clock(column).cast("string"), 1, shown)
    return F.concat(text, F.lit(pattern[shown:])) if pattern[shown:] else text


def utc_date(column: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.to_date(utc_wall_clock(column))


# Bucket lengths in microseconds; UTC minutes, hours and days all start at
# whole multiples since the epoch.
MINUTE_US = 60_000_000
HOUR_US = 3_600_000_000
DAY_US = 86_400_000_000

# Bucket length per trend period (the label pattern above shows the same unit).
TREND_BUCKETS = {"hour": MINUTE_US, "day": HOUR_US, "week": DAY_US, "month": DAY_US}


def floor_to(column: str | Column, length_us: int) -> Column:
    """Start of the UTC bucket of ``length_us`` microseconds holding the timestamp.

    Pure integer arithmetic, so grouping on it hashes an 8-byte value instead
    of a formatted string; format the few resulting buckets afterwards.
    """
    c = F.col(column) if isinstance(column, str) else column
    micros = F.unix_micros(c)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(length_us)))


def hour_start(column: str | Column) -> Column:
    """Start of the UTC hour holding the timestamp, independent of the session zone."""
    return floor_to(column, HOUR_US)


def event_rank(time: str = "timestamp", row_id: str = "id") -> Column:
    """Place of a row in the order of (time, id) as one number.  Unlike a struct, it can
    be aggregated without sorting."""
    micros = F.unix_micros(time).cast("decimal(38,0)")
    return (micros * F.lit("1e19").cast("decimal(20,0)")).cast("decimal(38,0)") + F.col(row_id)
