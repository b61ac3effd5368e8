"""Single-pass means, variances and covariances of a table or a join.

The result is a *moments table* with one row per group and column pair: ``column_x``,
``column_y``, ``pair_count``, ``mean_x``, ``variance_x``, ``variance_y`` and ``covariance``. A pair
uses the rows where both values are finite. Variances are population variances and are exactly 0
for a constant column. Without grouping columns, every pair gets a row even if the input is empty.

Spark's variance and covariance are numerically stable but unweighted, so they are computed per
distinct weight and then pooled. A total weight of n allows at most sqrt(2n) distinct weights.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmstrata.functions.constants import collection_literal
from filmstrata.functions.numeric import finite_or_null, row_weight, total
from filmstrata.operators.dedup import COPIES
from filmstrata.operators.reshape import create_literal_df, union_all

ColumnPair = tuple[str, str]


def all_pairs(columns: Sequence[str]) -> list[ColumnPair]:
    """Return all unordered column pairs, including each column paired with itself."""
    return list(combinations_with_replacement(columns, 2))


def compute_moments(
    df: DataFrame,
    pairs: Sequence[ColumnPair],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute the moments table of a DataFrame."""
    return _aggregate_moments(df, pairs, by, weight, {}).drop("min_x", "max_x")


def compute_join_moments(
    left: DataFrame,
    right: DataFrame,
    key: str,
    pairs: Sequence[ColumnPair],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the moments table of an inner join, grouped by columns of ``left``.

    The full join is never materialized, so the cost stays linear even if a key is hot on both
    sides. The right side is pre-aggregated per key, and the join result is aggregated again per
    combination of left values.
    """
    left_columns = [
        name for name in _get_pair_columns(pairs) if name not in right.columns
    ]
    right_columns = [name for name in _get_pair_columns(pairs) if name in right.columns]
    cov_cols = {
        pair: f"_scatter_{index}" for index, pair in enumerate(all_pairs(right_columns))
    }

    weighted_right = right.select(
        key,
        F.lit(1).alias(COPIES),
        *[finite_or_null(F.col(name)).alias(name) for name in right_columns],
        *[F.lit(0.0).alias(name) for name in cov_cols.values()],
    )
    joined = left.join(
        _preaggregate_rows(weighted_right, [key], right_columns, cov_cols), key
    )
    preaggregated = _preaggregate_rows(
        joined, [*by, *left_columns], right_columns, cov_cols
    )
    return _aggregate_moments(preaggregated, pairs, by, COPIES, cov_cols).drop(
        "min_x", "max_x"
    )


def describe_numbers(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute count, mean, sample stddev, min and max of finite values per group and column."""
    count = F.col("pair_count")
    return _aggregate_moments(
        df, [(name, name) for name in columns], by, weight, {}
    ).select(
        *by,
        F.col("column_x").alias("column_name"),
        count.alias("value_count"),
        F.col("mean_x").alias("mean"),
        F.sqrt(F.try_divide(F.col("variance_x") * count, count - 1)).alias("std_dev"),
        F.col("min_x").alias("min_value"),
        F.col("max_x").alias("max_value"),
    )


def _get_pair_columns(pairs: Sequence[ColumnPair]) -> list[str]:
    return list(dict.fromkeys(name for pair in pairs for name in pair))


def _preaggregate_rows(
    weighted: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    cov_cols: Mapping[ColumnPair, str],
) -> DataFrame:
    """Aggregate rows with the same keys, weight and null pattern into their means.

    Within-group covariances are stored in ``cov_cols`` so they can be added back later using the
    law of total covariance.
    """

    def varies(name: str) -> Column:
        return F.min(name) < F.max(name)

    means = [F.when(varies(n), F.avg(n)).otherwise(F.min(n)).alias(n) for n in columns]
    covariances = [
        (
            F.when(varies(x) & varies(y), F.covar_pop(x, y)).otherwise(0.0)
            + F.avg(name)
        ).alias(name)
        for (x, y), name in cov_cols.items()
    ]
    return (
        weighted.groupBy(*keys, F.col(COPIES).alias("_weight"), *map(F.isnull, columns))
        .agg(F.sum(COPIES).alias(COPIES), *means, *covariances)
        .select(*keys, COPIES, *columns, *cov_cols.values())
    )


def _aggregate_moments(
    df: DataFrame,
    pairs: Sequence[ColumnPair],
    by: Sequence[str],
    weight: str | None,
    cov_cols: Mapping[ColumnPair, str],
) -> DataFrame:
    """Compute weighted moments; ``cov_cols`` names pre-aggregated rows' covariance columns."""
    weighted = df.withColumn("_weight", row_weight(weight))
    strata = (
        _explode_pairs(weighted, pairs, [*by, "_weight"], cov_cols)
        .groupBy(*by, "_pair", "_weight")
        .agg(
            (F.count("_x") * F.col("_weight")).alias("rows"),
            (F.covar_pop("_x", "_y") + F.avg("_xy")).alias("covariance"),
            *_marginal_aggregates("x"),
            *_marginal_aggregates("y"),
        )
    )
    if not by:
        strata = union_all(
            [strata, create_literal_df(df.sparkSession, _pair=range(len(pairs)))]
        )

    names = collection_literal(pairs, "array<array<string>>")[F.col("_pair")]
    pooled = _pool_moments(strata, [*by, "_pair"])
    stat_cols = pooled.columns[len(by) + 1 :]
    return pooled.select(
        *by, names[0].alias("column_x"), names[1].alias("column_y"), *stat_cols
    )


def _explode_pairs(
    df: DataFrame,
    pairs: Sequence[ColumnPair],
    id_cols: Sequence[str],
    cov_cols: Mapping[ColumnPair, str],
) -> DataFrame:
    """Unpivot to one row per pair, null if incomplete. Narrow aggregates stay within codegen."""
    zero = F.lit(0.0)

    def within_cov(x: str, y: str) -> Column | str:
        return cov_cols.get((x, y)) or cov_cols.get((y, x), zero)

    fields = [
        field
        for index, (x, y) in enumerate(pairs)
        for field in (
            F.lit(index),
            x,
            y,
            within_cov(x, x),
            within_cov(y, y),
            within_cov(x, y),
        )
    ]
    value_cols = ["_x", "_y", "_xx", "_yy", "_xy"]
    stacked = F.stack(F.lit(len(pairs)), *fields).alias("_pair", *value_cols)
    finite_df = df.withColumns(
        {name: finite_or_null(F.col(name)) for name in _get_pair_columns(pairs)}
    )
    is_complete = F.isnotnull("_x") & F.isnotnull("_y")
    return finite_df.select(*id_cols, stacked).withColumns(
        {name: F.when(is_complete, F.col(name)) for name in value_cols}
    )


def _marginal_aggregates(axis: str) -> list[Column]:
    value = F.col(f"_{axis}")
    within_variance = F.avg(f"_{axis}{axis}")
    return [
        F.avg(value).alias(f"mean_{axis}"),
        (F.var_pop(value) + within_variance).alias(f"variance_{axis}"),
        F.min(value).alias(f"min_{axis}"),
        F.max(value).alias(f"max_{axis}"),
        (within_variance > 0).alias(f"scatters_{axis}"),
    ]


def _pool_moments(strata: DataFrame, keys: Sequence[str]) -> DataFrame:
    row_count = F.col("rows")
    window = Window.partitionBy(*keys)

    def mean_offset(axis: str) -> Column:
        mean = F.col(f"mean_{axis}")
        return mean - F.sum(row_count * mean).over(window) / F.sum(row_count).over(
            window
        )

    def weighted_mean(value: Column) -> Column:
        return F.sum(row_count * value) / F.sum(row_count)

    def total_variance(axis: str) -> Column:
        variance = weighted_mean(
            F.col(f"variance_{axis}") + F.col(f"offset_{axis}") ** 2
        )
        varies = (F.min(f"min_{axis}") < F.max(f"max_{axis}")) | F.bool_or(
            f"scatters_{axis}"
        )
        return F.when(~varies, 0.0).otherwise(variance).alias(f"variance_{axis}")

    return (
        strata.withColumns({"offset_x": mean_offset("x"), "offset_y": mean_offset("y")})
        .groupBy(*keys)
        .agg(
            total(row_count).alias("pair_count"),
            weighted_mean(F.col("mean_x")).alias("mean_x"),
            total_variance("x"),
            total_variance("y"),
            weighted_mean(
                F.col("covariance") + F.col("offset_x") * F.col("offset_y")
            ).alias("covariance"),
            F.min("min_x").alias("min_x"),
            F.max("max_x").alias("max_x"),
        )
    )
