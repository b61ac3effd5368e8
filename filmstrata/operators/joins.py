"""Joins on keys that may be null, duplicated, or heavily skewed (e.g. a third of all rows).

Nothing here forces a broadcast. Spark broadcasts a side whose size is under its threshold and
otherwise shuffles both; adaptive query execution (AQE) then splits skewed partitions across tasks.
AQE can only split a side that is shuffled for the join itself, and never the right side of a left
join. The operators are designed around these two limitations.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstrata.functions.numeric import total
from filmstrata.functions.periods import time_bucket_index
from filmstrata.operators import skew
from filmstrata.operators.dedup import COPIES, deduplicate_with_counts
from filmstrata.operators.reshape import union_all
from filmstrata.session import with_defaults

# Eight bits per key give a 2% false positive rate, which rises once the filter hits its 32 MB cap.
_FILTER_BITS_PER_KEY = 8
_MAX_FILTER_BITS = 2**28


def bloom_filter_joins(
    spark: SparkSession, key_count: int
) -> AbstractContextManager[None]:
    """Return a context manager that enables runtime Bloom filters for inner and semi joins.

    Spark builds a filter from the right side's keys (about ``key_count``) and drops most unmatched
    left rows before the shuffle; the join result stays exact. This only applies when the right
    side is a scan with a predicate other than a null check.
    """
    expected_items = min(max(key_count, 1), _MAX_FILTER_BITS)
    settings = {
        "applicationSideScanSizeThreshold": 0,
        "creationSideThreshold": 2**62,
        "expectedNumItems": expected_items,
        "maxNumItems": _MAX_FILTER_BITS,
        "numBits": min(expected_items * _FILTER_BITS_PER_KEY, _MAX_FILTER_BITS),
        "maxNumBits": _MAX_FILTER_BITS,
    }
    prefix = "spark.sql.optimizer.runtime.bloomFilter."
    return with_defaults(
        spark, {prefix + name: str(value) for name, value in settings.items()}
    )


def join_on_key(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Equi-join on ``key``. Null keys never match; ``how="left"`` keeps unmatched left rows.

    A left join first detects hot keys on the right side and salts them.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    salt_counts = skew.compute_salt_counts(right, key) if how == "left" else {}
    if not salt_counts:
        return left.join(right, key, how)

    # Salting by partition ID spreads even identical rows and is stable across task retries.
    salt = skew.assign_salt(key, salt_counts, F.spark_partition_id())
    salted_right = right.withColumns({"_salt": salt, "_found": F.lit(True)})
    replicated_left = left.withColumn("_salt", skew.explode_salts(key, salt_counts))
    # A hot key always has matches, so drop replicas that hit an empty salt bucket.
    keep_row = F.col("_found") | (skew.get_salt_count(key, salt_counts) == 1)
    return (
        replicated_left.join(salted_right, [key, "_salt"], "left")
        .filter(keep_row)
        .drop("_salt", "_found")
    )


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_cols: tuple[str, str],
    within: timedelta,
) -> DataFrame:
    """Join on ``key`` where the right timestamp is in ``[left time, left time + within)``.

    Time buckets of length ``within`` are added to the join key. Each left row probes only its own
    bucket and the next, so it is never compared with the full history of a hot key.
    """
    left_time, right_time = map(F.col, time_cols)
    left_bucket = time_bucket_index(left_time, within)
    return (
        left.withColumn("_slice", F.explode(F.array(left_bucket, left_bucket + 1)))
        .join(
            right.withColumn("_slice", time_bucket_index(right_time, within)),
            [key, "_slice"],
        )
        .filter((right_time >= left_time) & (right_time - left_time < F.lit(within)))
        .drop("_slice")
    )


def join_with_counts(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the inner join as distinct rows with counts, for computing weighted statistics.

    Each side is deduplicated first, so m duplicates matching n duplicates produce one row with
    ``copies`` = m * n. Select only the columns needed: fewer columns mean fewer distinct rows.
    """
    left_counts = deduplicate_with_counts(left).withColumnRenamed(
        COPIES, "_left_copies"
    )
    return (
        left_counts.join(deduplicate_with_counts(right), key)
        .withColumn(COPIES, F.col(COPIES) * F.col("_left_copies"))
        .drop("_left_copies")
    )


def join_group_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's single summary row, using null-safe key equality.

    The null-safe condition also guards against skew. With plain equality Spark would reuse the
    partitioning of the aggregation behind ``summary``, and AQE could not split a skewed group.
    """
    aliases = {key: f"_summary_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(summary.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def count_rows_per_join_key(
    left: DataFrame, right: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Return ``left_rows``, ``right_rows`` and a ``matched`` flag for each join key.

    Additional ``aggregates`` are computed per key over the union of both sides.
    """
    left_rows = F.count_if("_is_left")
    right_rows = F.count_if(~F.col("_is_left"))
    by_key = _union_join_sides(left, right).groupBy(key)
    return by_key.agg(
        left_rows.alias("left_rows"),
        right_rows.alias("right_rows"),
        (F.col(key).isNotNull() & (left_rows > 0) & (right_rows > 0)).alias("matched"),
        *aggregates,
    )


def weight_by_match_count(
    left: DataFrame, right: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Union the matched rows of both sides, with each row's match count as ``copies``.

    Each column's weighted distribution equals its distribution in the inner join, while the row
    count is at most that of both inputs combined. Per-key ``aggregates`` are added to each row.
    """
    key_counts = count_rows_per_join_key(left, right, key, *aggregates).filter(
        "matched"
    )
    match_count = F.when(F.col("_is_left"), F.col("right_rows")).otherwise(
        F.col("left_rows")
    )
    return (
        join_group_summary(_union_join_sides(left, right), key_counts, [key])
        .withColumn(COPIES, match_count)
        .drop("_is_left", "left_rows", "right_rows", "matched")
    )


def join_retention(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Summarize an inner join's size, row loss and fan-out in one row, without running it."""
    left_rows = F.col("left_rows")
    right_rows = F.col("right_rows")
    matched = F.col("matched")
    joined_rows = total(F.when(matched, left_rows * right_rows))
    return count_rows_per_join_key(left, right, key).agg(
        total(left_rows).alias("left_rows"),
        total(right_rows).alias("right_rows"),
        joined_rows.alias("joined_rows"),
        total(F.when(~matched, left_rows)).alias("unmatched_left_rows"),
        total(F.when(~matched, right_rows)).alias("unmatched_right_rows"),
        (joined_rows - total(F.when(matched, left_rows))).alias("extra_rows"),
        F.try_divide(joined_rows, total(left_rows)).alias("retention"),
    )


def find_unmatched_keys(
    left: DataFrame,
    right: DataFrame,
    key: str,
    table_names: tuple[str, str] = ("left", "right"),
) -> DataFrame:
    """Return the unmatched join keys of each side, with ``table_name`` and ``row_count``."""
    count_cols = [
        F.col("left_rows").alias(table_names[0]),
        F.col("right_rows").alias(table_names[1]),
    ]
    return (
        count_rows_per_join_key(left, right, key)
        .filter(~F.col("matched"))
        .unpivot(key, count_cols, "table_name", "row_count")
        .filter(F.col("row_count") > 0)
        .select("table_name", key, "row_count")
    )


def _union_join_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    sides = ((left, True), (right, False))
    return union_all(
        side.withColumn("_is_left", F.lit(is_left)) for side, is_left in sides
    )
