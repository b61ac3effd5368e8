"""Exact quantiles and boxplot statistics.

Rows are aggregated into value counts before sorting. This avoids Spark's built-in ``percentile``,
which holds all distinct values of a group in the memory of a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.numeric import is_finite, total
from filmstrata.operators.dedup import COPIES, deduplicate_with_counts
from filmstrata.operators.joins import join_group_summary
from filmstrata.operators.ranking import with_cumulative_counts
from filmstrata.operators.reshape import create_literal_df, unpivot_numeric

# Distance from the box to the outlier fences, in interquartile ranges.
IQR_MULTIPLIER = 1.5

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count rows as ``copies`` per group, ``column_name`` and finite ``value``."""
    values = unpivot_numeric(df, columns, [*by, weight] if weight else by)
    non_null = values.filter(F.col("value").isNotNull())
    return deduplicate_with_counts(non_null, [*by, "column_name", "value"], weight)


def quantile(fraction: float, rows_below: Column, row_count: Column) -> Column:
    """Build an aggregate over cumulative value counts for the value at ``fraction * (n - 1)``."""
    position = (row_count - 1) * fraction
    lower = F.max(F.when(rows_below <= F.floor(position), F.col("value")))
    upper = F.max(F.when(rows_below <= F.ceil(position), F.col("value")))
    return lower + (upper - lower) * F.max(position % 1)


def compute_quantiles(
    counts: DataFrame, by: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    """Compute the named quantiles per group from value counts, using linear interpolation."""
    position_cols = F.col("rows_below"), F.col("group_rows")
    agg_exprs = [
        quantile(fraction, *position_cols).alias(name)
        for name, fraction in fractions.items()
    ]
    return with_cumulative_counts(counts, "value", by).groupBy(*by).agg(*agg_exprs)


def compute_fences(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the quartiles, ``fence_low`` and ``fence_high`` per group from value counts."""
    fence_offset = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    return compute_quantiles(counts, by, QUARTILES).withColumns(
        {
            "fence_low": F.col("q1") - fence_offset,
            "fence_high": F.col("q3") + fence_offset,
        }
    )


def flag_inliers(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join value counts to :func:`compute_fences` and flag values ``inside`` their group's fences."""
    is_inlier = F.col("value").between(F.col("fence_low"), F.col("fence_high"))
    return join_group_summary(counts, compute_fences(counts, by), by).withColumn(
        "inside", is_inlier
    )


def boxplot(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute the count, quartiles, whiskers and outlier count per group and column.

    A whisker ends at the most extreme value within its fence, and never inside the box. Without
    grouping, a column that has no values still produces a row.
    """
    keys = [*by, "column_name"]
    inlier_value = F.when(F.col("inside"), F.col("value"))
    stats = (
        flag_inliers(value_counts(df, columns, by, weight), keys)
        .groupBy(*keys)
        .agg(
            F.sum(COPIES).alias("value_count"),
            *[F.max(name).alias(name) for name in QUARTILES],
            F.min(F.least(inlier_value, "q1")).alias("whisker_low"),
            F.max(F.greatest(inlier_value, "q3")).alias("whisker_high"),
            total(F.when(~F.col("inside"), F.col(COPIES))).alias("outlier_count"),
        )
    )
    if by:
        return stats
    all_columns = create_literal_df(df.sparkSession, column_name=columns)
    return all_columns.join(stats, "column_name", "left").fillna(
        0, ["value_count", "outlier_count"]
    )


def find_outliers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return outlier rows, once per outlying column, with ``column_name``, ``value`` and ``side``.

    The two fences per column are collected and inlined as literals, so the second scan needs no
    join and can skip Parquet row groups that contain no outliers.
    """
    fence_rows = compute_fences(value_counts(df, columns), ["column_name"]).collect()
    bounds = {row.column_name: (row.fence_low, row.fence_high) for row in fence_rows}

    candidates, outlier_conditions = [], []
    for name in columns:
        value, (low, high) = F.col(name), bounds.get(name, (None, None))
        side = F.when(value < low, "low").when(value > high, "high")
        outlier_conditions += [value < low, value > high]
        candidates.append(
            F.struct(
                F.lit(name).alias("column_name"),
                value.alias("value"),
                side.alias("side"),
            )
        )
    return (
        df.filter(reduce(or_, outlier_conditions))
        .select("*", F.inline(F.array(*candidates)))
        .filter(F.col("side").isNotNull() & is_finite(F.col("value")))
    )
