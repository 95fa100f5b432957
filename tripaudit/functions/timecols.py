"""Date and time expressions on wall-clock (time-zone-free) timestamps."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` with microsecond fractions.

    Plain wall-clock difference: negative when time runs backwards, no
    daylight-saving adjustment, NULL when either side is NULL.
    """
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1e6)


def weekday_sunday0(ts: Column) -> Column:
    """Weekday with Sunday 0 through Saturday 6, as bigint."""
    return (F.dayofweek(ts) - 1).cast("bigint")


def add_years(ts: Column, years: int) -> Column:
    """Move a timestamp by whole calendar years; 29 February becomes the 28th."""
    return ts + F.make_ym_interval(F.lit(years), F.lit(0))


def ntz_literal(year: int, month: int, day: int = 1) -> Column:
    """Midnight of a calendar day as a timestamp_ntz literal."""
    return F.expr(f"TIMESTAMP_NTZ '{year:04d}-{month:02d}-{day:02d} 00:00:00'")


def month_start_after(year: int, month: int) -> Column:
    """Midnight of the first day after ``year``-``month``."""
    return ntz_literal(year + month // 12, month % 12 + 1)


def in_months(ts: Column, years: Iterable[int], first_month: int, last_month: int) -> Column:
    """``ts`` falls in months ``first_month..last_month`` of one of ``years``.

    Written as half-open timestamp ranges rather than ``year(ts) = y`` so the
    predicate reaches the Parquet scan as min/max filters.
    """
    ranges = [(ts >= ntz_literal(y, first_month)) & (ts < month_start_after(y, last_month))
              for y in sorted(set(years))]
    return reduce(lambda a, b: a | b, ranges)


def microseconds(ts: Column) -> Column:
    """Microseconds from the start of 1970 to a wall-clock timestamp."""
    return F.timestamp_diff("MICROSECOND", ntz_literal(1970, 1), ts)


def next_full_minute(ts: Column) -> Column:
    """Number, counted from 1970, of the first full minute at or after ``ts``."""
    return F.ceil(microseconds(ts) / F.lit(6e7))


def at_minute(number: Column) -> Column:
    """The timestamp of a full minute counted from 1970."""
    return F.timestamp_add("MINUTE", number.cast("int"), ntz_literal(1970, 1))
