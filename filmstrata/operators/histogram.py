"""Histograms with equal-width bins."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.constants import collection_literal
from filmstrata.functions.numeric import bin_index, finite_or_null
from filmstrata.operators.dedup import COPIES, deduplicate_with_counts
from filmstrata.operators.moments import describe_numbers

# The number of bins in the rating histogram.
DEFAULT_NUM_BINS = 20


@dataclass(frozen=True)
class ColumnStats:
    """Count, minimum, maximum and sample standard deviation of a column's finite values."""

    count: int
    low: float | None
    high: float | None
    std_dev: float | None

    @property
    def varies(self) -> bool:
        """Whether there are at least two distinct values."""
        return self.low != self.high


def compute_column_stats(
    df: DataFrame, column: str, weight: str | None = None
) -> ColumnStats:
    """Compute a column's summary statistics, with an optional frequency ``weight``. Runs one job."""
    value = finite_or_null(F.col(column))
    if weight is None:
        summary = df.agg(
            F.count(value), F.min(value), F.max(value), F.stddev_samp(value)
        )
        return ColumnStats(*summary.first())
    weighted_summary = describe_numbers(df, [column], weight=weight)
    return ColumnStats(
        *weighted_summary.select(
            "value_count", "min_value", "max_value", "std_dev"
        ).first()
    )


def equal_width_bin_edges(
    low: float | None, high: float | None, bins: int = DEFAULT_NUM_BINS
) -> list[float]:
    """Return equal-width bin edges from ``low`` to ``high``, padded by 0.5 per side if they match."""
    if bins < 1:
        raise ValueError("a histogram needs at least one bin")
    if low is None or high is None:
        return []
    if low == high:
        low, high = low - 0.5, high + 0.5
    width = (high - low) / bins
    return [low + i * width for i in range(bins)] + [float(high)]


def histogram(
    df: DataFrame,
    column: str,
    edges: Sequence[float] | None = None,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return ``bin_no``, edges, ``row_count`` and ``share`` per group and bin, including empty bins.

    Bins are half-open, except the last, which includes its upper edge. If ``edges`` is omitted,
    an initial pass computes equal-width bins across all groups. Empty ``edges`` produce no rows.
    """
    if edges is None:
        stats = compute_column_stats(df, column)
        edges = equal_width_bin_edges(stats.low, stats.high)
    value = F.col(column)
    in_range = df.filter(value.between(edges[0], edges[-1]) if edges else F.lit(False))
    counts = deduplicate_with_counts(
        in_range.withColumn("_bin", bin_index(value, edges)), [*by, "_bin"], weight
    )
    groups = counts.groupBy(*by).agg(
        F.map_from_entries(F.collect_list(F.struct("_bin", COPIES))).alias("_counts"),
        F.sum(COPIES).alias("_rows"),
    )

    starts = collection_literal(edges[:-1], "array<double>")
    ends = collection_literal(edges[1:], "array<double>")
    row_count = F.coalesce(F.col("_counts")[F.col("bin_no")], F.lit(0))
    return groups.select("*", F.posexplode(starts).alias("bin_no", "bin_start")).select(
        *by,
        "bin_no",
        "bin_start",
        F.get(ends, "bin_no").alias("bin_end"),
        row_count.alias("row_count"),
        F.try_divide(row_count, "_rows").alias("share"),
    )
