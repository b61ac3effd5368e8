"""Gaussian kernel density estimation."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.numeric import finite_or_null, row_weight
from filmstrata.operators.dedup import COPIES, deduplicate_with_counts
from filmstrata.operators.histogram import ColumnStats, compute_column_stats

# The number of points at which plotting tools usually evaluate the curve.
DEFAULT_NUM_POINTS = 200

# Replacing a cell's values with their mean gives a relative kernel error of at most about
# u^2 / (8 * 64^2) at u bandwidths: under 0.3% up to u = 9, beyond which the kernel is negligible.
_CELLS_PER_BANDWIDTH = 64


def estimate_density(
    df: DataFrame,
    column: str,
    stats: ColumnStats | None = None,
    num_points: int = DEFAULT_NUM_POINTS,
    exact: bool = True,
    weight: str | None = None,
) -> DataFrame:
    """Estimate ``density`` at evenly spaced values ``x`` from the column's minimum to its maximum.

    The bandwidth follows Scott's rule. Kernels are evaluated per distinct value, not per row.
    For high-cardinality columns, ``exact=False`` first bins values into cells much narrower than
    the bandwidth. Returns no rows if there are fewer than two distinct values.
    """
    if num_points < 2:
        raise ValueError("a curve needs at least two points")
    stats = stats or compute_column_stats(df, column, weight)
    if not stats.varies:
        point_no = F.lit(0).alias("point_no")
        placeholder = F.lit(0.0)
        return df.limit(0).select(
            point_no, placeholder.alias("x"), placeholder.alias("density")
        )

    bandwidth = stats.std_dev * stats.count ** (-1 / 5)
    values = (
        df.select(finite_or_null(F.col(column)), row_weight(weight))
        .toDF("value", COPIES)
        .dropna()
    )
    if exact:
        centres = deduplicate_with_counts(values, weight=COPIES)
    else:
        cell = F.floor((F.col("value") - stats.low) / bandwidth * _CELLS_PER_BANDWIDTH)
        mean = F.sum(F.col("value") * F.col(COPIES)) / F.sum(COPIES)
        centres = values.groupBy(cell).agg(
            mean.alias("value"), F.sum(COPIES).alias(COPIES)
        )

    x = stats.low + F.col("point_no") * ((stats.high - stats.low) / (num_points - 1))
    distance = (x - F.col("value")) / bandwidth
    kernel_sum = F.sum(F.col(COPIES) * F.exp(-distance * distance / 2))
    return (
        centres.withColumn(
            "point_no", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1)))
        )
        .groupBy("point_no")
        .agg(
            (kernel_sum / (stats.count * bandwidth * math.sqrt(2 * math.pi))).alias(
                "density"
            )
        )
        .select("point_no", x.alias("x"), "density")
    )
