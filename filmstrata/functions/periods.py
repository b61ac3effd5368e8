"""Arithmetic on ``timestamp_ntz`` columns. Results do not depend on the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to_month(timestamp: Column) -> Column:
    """Return the first day of the timestamp's calendar month."""
    return F.trunc(timestamp.cast("date"), "month")


def truncate_to_week(timestamp: Column) -> Column:
    """Return the Monday of the timestamp's week."""
    return F.trunc(timestamp.cast("date"), "week")


def lags_by_more_than(end: Column, start: Column, delay: timedelta) -> Column:
    """Check whether ``end`` is more than ``delay`` after ``start``; null if either is null."""
    return end - start > F.lit(delay)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")


def epoch_seconds(timestamp: Column) -> Column:
    """Return the number of whole seconds since the Unix epoch."""
    return seconds_between(F.lit("1970-01-01").cast("timestamp_ntz"), timestamp)


def time_bucket_index(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return F.floor(epoch_seconds(timestamp) / width.total_seconds())
