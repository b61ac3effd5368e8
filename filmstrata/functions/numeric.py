"""Expressions over numeric columns."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(number: Column) -> Column:
    """Return false for infinities and NaN (which Spark sorts above infinity), and null for null."""
    return (number > -math.inf) & (number < math.inf)


def finite_or_null(number: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    value = number.cast("double")
    # inf - inf is NaN. Avoiding a conditional lets Spark evaluate an expensive input only once.
    return F.nanvl(value - (value - value), F.lit(None))


def row_weight(weight_col: str | None) -> Column:
    """Return the row's frequency weight from ``weight_col``, or 1 if no column is given."""
    return (F.col(weight_col) if weight_col else F.lit(1)).cast("bigint")


def total(number: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(number), F.lit(0))


def clamp(number: Column, low: float, high: float) -> Column:
    """Clamp a number to the range ``[low, high]``, preserving nulls."""
    return F.when(number < low, low).when(number > high, high).otherwise(number)


def floor_to_multiple(number: Column, step: int) -> Column:
    """Round an integer down to a multiple of ``step``."""
    return F.try_subtract(number, F.pmod(number, F.lit(step)))


def bin_index(value: Column, edges: Sequence[float]) -> Column:
    """Return the index of the value's bin ``[edges[i], edges[i + 1])``; outer bins are unbounded.

    Uses binary search over the edges, because dividing by the bin width would assign some values
    that fall exactly on an edge to the adjacent bin.
    """

    def binary_search(low: int, high: int) -> Column:
        if low >= high:
            return F.lit(low)
        mid = (low + high + 1) // 2
        is_below = value < edges[mid]
        return F.when(is_below, binary_search(low, mid - 1)).otherwise(
            binary_search(mid, high)
        )

    return binary_search(0, len(edges) - 2)
