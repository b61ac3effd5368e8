"""Iteratively remove outliers using the boxplot (IQR) rule until none remain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from filmstrata.operators.boxplot import (
    IQR_MULTIPLIER,
    QUARTILES,
    quantile,
    value_counts,
)
from filmstrata.operators.dedup import COPIES
from filmstrata.operators.joins import join_group_summary
from filmstrata.operators.ranking import with_cumulative_counts
from filmstrata.operators.reshape import union_all
from filmstrata.sources.scratch import Workspace, materialize


def trim_outliers(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Return each group's inlier count and range, and how many ``rounds`` removed outliers.

    Rows are reduced to value counts and sorted once. Inliers always form a contiguous range, so
    each iteration writes only one row per group, and converged groups are not processed again.
    """
    keys = [*by, "column_name"]
    with Workspace() as workspace:
        counts = workspace.store(
            with_cumulative_counts(value_counts(df, [column], by), "value", keys)
        )
        remaining = counts.withColumns(
            {"start": F.lit(0), "kept_count": F.col("group_rows")}
        )
        converged, removed_outliers = [], True
        while removed_outliers:
            observation = Observation()
            ranges = _compute_inlier_range(remaining, keys).observe(
                observation, F.bool_or("shrank").alias("any")
            )
            ranges = workspace.store(ranges)
            converged.append(
                ranges.filter("NOT shrank").withColumn("rounds", F.lit(len(converged)))
            )
            remaining = join_group_summary(
                counts, ranges.filter("shrank").drop("group_rows"), keys
            )
            remaining = remaining.filter(
                F.col("value").between(F.col("min_kept"), F.col("max_kept"))
            )
            removed_outliers = observation.get["any"]

        data_type = df.schema[column].dataType
        result = union_all(converged).select(
            *by,
            "rounds",
            "kept_count",
            (F.col("group_rows") - F.col("kept_count")).alias("removed_count"),
            F.col("min_kept").cast(data_type),
            F.col("max_kept").cast(data_type),
        )
        return materialize(result)


def _compute_inlier_range(remaining: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's next inlier range from the ``kept_count`` values at offset ``start``."""
    rows_below = F.col("rows_below") - F.col("start")
    row_count = F.col("kept_count")
    q1, q3 = (quantile(QUARTILES[name], rows_below, row_count) for name in ("q1", "q3"))
    margin = IQR_MULTIPLIER * (q3 - q1)
    fences = remaining.groupBy(*keys).agg(
        (q1 - margin).alias("low"), (q3 + margin).alias("high")
    )
    return (
        join_group_summary(remaining, fences, keys)
        .filter(F.col("value").between(F.col("low"), F.col("high")))
        .groupBy(*keys, "group_rows")
        .agg(
            (F.sum(COPIES) < F.max("kept_count")).alias("shrank"),
            F.min("rows_below").alias("start"),
            F.sum(COPIES).alias("kept_count"),
            F.min("value").alias("min_kept"),
            F.max("value").alias("max_kept"),
        )
    )
