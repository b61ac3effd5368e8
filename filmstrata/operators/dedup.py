"""Detect and remove duplicate rows and duplicate keys.

These operators use aggregations rather than window functions. Partial aggregation runs before the
shuffle, so even a heavily skewed key reaches its reducer as one row per map task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.numeric import row_weight, total

COPIES = "copies"

# Maximum ratio of a task's row count, including duplicates, to the mean distinct rows per task.
_MAX_LOAD_FACTOR = 1.2

# Maximum number of buckets in the skew check, which bounds the size of its shuffle.
_MAX_BUCKETS = 1000


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Drop exact duplicate rows. Nulls compare equal, as do NaNs, and 0.0 equals -0.0."""
    return df.distinct()


def deduplicate_with_counts(
    df: DataFrame, columns: Sequence[str] | None = None, weight: str | None = None
) -> DataFrame:
    """Return the distinct rows of ``columns`` (default: all), with their counts in ``copies``."""
    if columns is None:
        columns = [name for name in df.columns if name != weight]
    return df.groupBy(*columns).agg(F.sum(row_weight(weight)).alias(COPIES))


def duplicate_report(df: DataFrame) -> DataFrame:
    """Return one row with the row counts before and after deduplication, computed in one pass."""
    rows_before = total(COPIES)
    rows_after = F.count("*")
    return deduplicate_with_counts(df).agg(
        rows_before.alias("rows_before"),
        rows_after.alias("rows_after"),
        (rows_before - rows_after).alias("rows_removed"),
        (rows_before > rows_after).alias("has_duplicates"),
    )


def has_duplicate_skew(df: DataFrame, columns: Sequence[str]) -> bool:
    """Return whether duplicates on ``columns`` would overload a task without pre-aggregation.

    The cause can be one large group of duplicates or many small ones. Only these columns are
    read, and only counts are shuffled.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_counts = (
        df.select(F.xxhash64(*columns).alias("group"))
        .groupBy(F.pmod("group", F.lit(min(num_partitions, _MAX_BUCKETS))))
        .agg(
            F.count("*").alias("rows"), F.approx_count_distinct("group").alias("groups")
        )
    )
    return bool(
        bucket_counts.agg(F.max("rows") > _MAX_LOAD_FACTOR * F.avg("groups")).first()[0]
    )


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the first row per key, sorted ascending by ``order_by`` with nulls first.

    The remaining columns break ties. ``count_as`` adds a column with the key's row count.
    """
    return _deduplicate_by_key(df, keys, order_by, F.min, count_as)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Like :func:`first_per_key`, but return the last row per key."""
    return _deduplicate_by_key(df, keys, order_by, F.max, count_as)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column], Column],
    count_as: str | None,
) -> DataFrame:
    row = F.struct(
        *order_by, *[name for name in df.columns if name not in (*keys, *order_by)]
    )
    grouped = df.groupBy(*keys).agg(
        agg_fn(row).alias("_chosen"), F.count("*").alias("_rows")
    )
    columns = [
        name if name in keys else F.col("_chosen")[name].alias(name)
        for name in df.columns
    ]
    return grouped.select(
        *columns, *([F.col("_rows").alias(count_as)] if count_as else [])
    )
