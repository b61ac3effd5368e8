"""Approximate aggregations that shuffle bounded-size sketches instead of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmstrata.functions.constants import collection_literal
from filmstrata.functions.numeric import finite_or_null, row_weight, total
from filmstrata.functions.periods import truncate_to_month
from filmstrata.operators.reshape import create_literal_df

# A distinct-count sketch of 2^14 entries has a standard error of 0.8%.
_LG_NOM_ENTRIES = 14


def approx_key_uniqueness(df: DataFrame, key: Column | str) -> DataFrame:
    """Return one row with the exact row count and the approximate count of distinct non-null keys.

    A theta sketch keeps the smallest hashes, so row order and duplicates do not affect the result.
    """
    estimate = F.theta_sketch_estimate(F.theta_sketch_agg(key, _LG_NOM_ENTRIES))
    return df.agg(
        F.count("*").alias("total_rows"), estimate.alias("approx_distinct_keys")
    )


def build_daily_key_sketches(df: DataFrame, key: str, time_col: str) -> DataFrame:
    """Compute the exact ``row_count`` and an HLL ``sketch`` of the keys (a few KB) per ``day``."""
    return df.groupBy(F.col(time_col).cast("date").alias("day")).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(key, _LG_NOM_ENTRIES).alias("sketch"),
    )


def estimate_distinct_keys_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Roll up :func:`build_daily_key_sketches` to daily, monthly and total row and key counts."""
    grain = (
        F.when(F.grouping("day") == 0, "day")
        .when(F.grouping("month") == 0, "month")
        .otherwise("total")
    )
    return (
        daily_sketches.withColumn("month", truncate_to_month(F.col("day")))
        .rollup("month", "day")
        .agg(
            grain.alias("grain"),
            F.coalesce("day", "month").alias("period_start"),
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_keys"),
        )
        .drop("month", "day")
    )


def approx_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    weight: str | None = None,
    rank_error: float = 0.001,
) -> DataFrame:
    """Return the approximate percentile and exact ``value_count`` for each column and ``pct``.

    Spark's quantile sketch is unweighted, so one sketch is built per bit of the weight, over the
    rows with that bit set. Evenly spaced quantiles of each sketch are then weighted by 2^bit.
    Sketching and quantile spacing each use a quarter of ``rank_error``, a fraction of the count.
    """
    num_points = round(2 / rank_error)
    probabilities = collection_literal(
        [(i + 0.5) / num_points for i in range(num_points)], "array<double>"
    )

    def summarize_column(name: str) -> Column:
        value = finite_or_null(F.col(name))
        return F.struct(
            F.lit(name).alias("column_name"),
            (F.count(value) * F.expr("shiftleft(1L, _digit)")).alias("rows"),
            F.percentile_approx(value, probabilities, 2 * num_points).alias("points"),
        )

    sketches = (
        df.select(*columns, row_weight(weight).alias("_weight"))
        .withColumn(
            "_digit", F.explode(F.sequence(F.lit(0), F.floor(F.log2("_weight") + 0.5)))
        )
        .withColumn("_digit", F.col("_digit").cast("int"))
        .filter(F.getbit("_weight", "_digit") == 1)
        .groupBy("_digit")
        .agg(F.array(*map(summarize_column, columns)).alias("summaries"))
        .select(F.inline("summaries"))
    )
    column_names_df = create_literal_df(df.sparkSession, column_name=columns)
    points = sketches.unionByName(column_names_df, allowMissingColumns=True).select(
        "column_name", "rows", F.posexplode_outer("points").alias("place", "value")
    )

    # A column has at most 63 sketches, so its points fit in a single task.
    window = Window.partitionBy("column_name")
    weight_sum = F.sum(F.col("rows").cast("double"))
    cdf = F.try_divide(
        weight_sum.over(window.orderBy("value")), weight_sum.over(window)
    )
    return (
        points.withColumn("_reached", cdf * 100)
        .withColumn("pct", F.explode(collection_literal(percentiles, "array<int>")))
        .groupBy("column_name", "pct")
        .agg(
            total(F.when(F.col("place") == 0, F.col("rows"))).alias("value_count"),
            F.min(F.when(F.col("_reached") >= F.col("pct"), F.col("value"))).alias(
                "approx_value"
            ),
        )
    )


def find_frequent_keys(df: DataFrame, key: str, share: float) -> DataFrame:
    """Find keys in at least ``share`` of non-null-key rows, with ``row_count`` and ``total_rows``.

    A Misra-Gries pass finds at most 2 / share candidates, which bounds the broadcast size, and has
    no false negatives. A second pass counts the candidates exactly and groups all other keys
    together, so neither pass shuffles the full key set. ``share`` must be at least 0.0002.
    """
    keys = df.select(key).filter(F.col(key).isNotNull())
    freq_items = keys.freqItems([key], share / 2).toDF("candidates")
    candidates = F.broadcast(
        freq_items.select(F.explode("candidates").alias("_candidate"))
    )
    counts = (
        keys.join(candidates, F.col(key) == F.col("_candidate"), "left")
        .groupBy(F.col("_candidate").alias(key))
        .agg(F.count("*").alias("row_count"))
    )
    collected = counts.agg(
        F.collect_list(F.struct(key, "row_count")).alias("counts"),
        F.sum("row_count").alias("total_rows"),
    )
    return collected.select(F.inline("counts"), "total_rows").filter(
        F.col(key).isNotNull() & (F.col("row_count") >= share * F.col("total_rows"))
    )
