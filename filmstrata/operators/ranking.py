"""Ranking operators that avoid sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmstrata.operators.dedup import COPIES
from filmstrata.operators.joins import join_group_summary

# Values are bucketed into log-scale blocks, which requires no scan of the data. The 32-bit integer
# range maps to about 44,000 blocks, each spanning about 0.1% of its magnitude.
_BLOCKS_PER_LOG_UNIT = 1024

_TOP_N_SALT_BUCKETS = 256


def with_cumulative_counts(
    counts: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``rows_below`` and ``group_rows`` to value counts (one row per group and finite value).

    The cumulative sum has two levels: counts are accumulated within each block, and only the
    block totals are sorted across the whole group.
    """
    value = F.col(value_col)
    block = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BLOCKS_PER_LOG_UNIT)
    bucketed = counts.withColumn("_block", block)

    def sum_preceding(column: str, window: Window) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(column).over(running_window) - F.col(column)

    group_window = Window.partitionBy(*by)
    block_totals = bucketed.groupBy(*by, "_block").agg(
        F.sum(COPIES).alias("_block_rows")
    )
    offsets = block_totals.select(
        *by,
        "_block",
        sum_preceding("_block_rows", group_window.orderBy("_block")).alias("_offset"),
        F.sum("_block_rows").over(group_window).alias("group_rows"),
    )
    offset_in_block = sum_preceding(
        COPIES, Window.partitionBy(*by, "_block").orderBy(value_col)
    )
    return (
        join_group_summary(bucketed, offsets, [*by, "_block"])
        .withColumn("rows_below", F.col("_offset") + offset_in_block)
        .drop("_block", "_offset")
    )


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``limit`` rows of each group, ranked from 1.

    Each task emits at most ``limit`` rows per group. With very many tasks that can still overload
    a single reducer, so rows are ranked within salt buckets first.
    """

    def keep_top_n(candidates: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, rank).filter(F.col(rank_col) <= limit)

    salted = df.withColumn("_share", F.spark_partition_id() % _TOP_N_SALT_BUCKETS)
    return keep_top_n(keep_top_n(salted, [*by, "_share"]), by).drop("_share")


def preview(df: DataFrame, rows: int = 20) -> DataFrame:
    """Return a deterministic preview with ``row_no``, sorted by all columns with nulls last.

    A scan of only the first column finds its upper bound within the preview. Filtering on that
    bound lets Parquet skip irrelevant row groups through predicate pushdown.
    """
    order_by = [F.col(name).asc_nulls_last() for name in df.columns]
    first_rows = df.select(df.columns[0]).orderBy(order_by[0]).take(rows)
    if first_rows and first_rows[-1][0] is not None:
        df = df.filter(F.col(df.columns[0]) <= F.lit(first_rows[-1][0]))
    row_no = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(rows).select(row_no.alias("row_no"), *df.columns)
