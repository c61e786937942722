"""Partition minutes: from the five path strings to an instant, and back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PARTITION_COLUMNS = ("year", "month", "day", "hour", "minute")


def partition_minute(year="year", month="month", day="day", hour="hour", minute="minute") -> Column:
    """UTC instant year-month-day hour:minute:00 from partition strings read as
    integers (zero padding optional); NULL when they form no valid date-time."""
    parts = [F.col(c) if isinstance(c, str) else c for c in (year, month, day, hour, minute)]
    ints = [p.try_cast("int") for p in parts]
    return F.try_make_timestamp(*ints, F.lit(0), F.lit("UTC"))


def minute_keys(ts: Column) -> list[Column]:
    """Five zero-padded UTC partition strings (year, month, day, hour, minute) of an instant."""
    fmts = ("yyyy", "MM", "dd", "HH", "mm")
    return [F.date_format(ts, f).alias(name) for f, name in zip(fmts, PARTITION_COLUMNS)]


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC (the session time zone is UTC)."""
    return F.to_date(ts)
