"""Calendar and day-count functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of_month(c: Column | str) -> Column:
    """Day of month, 1 to 31; NULL for a NULL date."""
    return F.dayofmonth(_c(c))


def iso_week(c: Column | str) -> Column:
    """ISO-8601 week, 1 to 53 (2021-01-03 is week 53); NULL for a NULL date."""
    return F.weekofyear(_c(c))


def iso_year(c: Column | str) -> Column:
    """ISO-8601 week-numbering year (2024-12-30 belongs to 2025)."""
    return F.extract(F.lit("YEAROFWEEK"), _c(c))


def month_of_year(c: Column | str) -> Column:
    """Month, 1 to 12; NULL for a NULL date."""
    return F.month(_c(c))


def promotion_flag(c: Column | str) -> Column:
    """1 when the discount is positive, else 0, also for NULL."""
    return F.when(_c(c) > 0, F.lit(1)).otherwise(F.lit(0))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Whole elapsed days from ``start`` to ``end``, rounded down, as bigint.

    Dates subtract exactly; timestamps count whole 24-hour spans, so 23:00 to
    01:00 the next day is 0 and the reverse is -1.
    """
    s, e = _c(start), _c(end)
    micros = F.timestamp_diff("MICROSECOND", s.cast("timestamp_ntz"), e.cast("timestamp_ntz"))
    return F.floor(micros / F.lit(86_400_000_000)).cast("bigint")


def to_day(c: Column | str) -> Column:
    """Drop the time of day; text must parse as a date or the query fails (ANSI)."""
    return F.to_date(_c(c))
