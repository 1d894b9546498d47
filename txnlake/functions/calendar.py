"""Calendar and time arithmetic on UTC timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(ts: Column) -> Column:
    """First instant of the UTC month, as a timestamp."""
    return F.date_trunc("month", ts)


def day_start(ts: Column) -> Column:
    """Midnight of the UTC day, as a timestamp."""
    return F.date_trunc("day", ts)


def day_of_week_sunday0(d: Column) -> Column:
    """Weekday with Sunday = 0 ... Saturday = 6 (Spark's dayofweek has Sunday = 1)."""
    return F.dayofweek(d) - 1


def is_weekend(d: Column) -> Column:
    return day_of_week_sunday0(d).isin(0, 6)


def month_name(d: Column) -> Column:
    """Full English month name, such as 'January'."""
    return F.date_format(d, "MMMM")


def day_name(d: Column) -> Column:
    """Full English day name, such as 'Monday'."""
    return F.date_format(d, "EEEE")


def minute_boundaries_crossed(start: Column, end: Column) -> Column:
    """Whole minutes between the minute-truncated bounds: 00:00:59 to 00:01:01 is 1."""
    micros = F.unix_micros(F.date_trunc("minute", end)) - F.unix_micros(F.date_trunc("minute", start))
    return F.floor(micros / F.lit(60_000_000)).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """end - start in seconds with microsecond fractions, as double."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return micros.cast("double") / F.lit(1_000_000.0)


def tumbling_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``seconds`` that holds ``ts``."""
    width = seconds * 1_000_000
    return F.timestamp_micros(F.unix_micros(ts) - F.pmod(F.unix_micros(ts), F.lit(width)))
