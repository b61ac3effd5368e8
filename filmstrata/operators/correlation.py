"""Pearson and Spearman correlation. Each column pair uses the rows where both values are finite."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.constants import collection_literal
from filmstrata.functions.numeric import clamp, finite_or_null, total
from filmstrata.operators.dedup import COPIES
from filmstrata.operators.joins import join_group_summary, weight_by_match_count
from filmstrata.operators.moments import ColumnPair
from filmstrata.operators.ranking import with_cumulative_counts
from filmstrata.operators.reshape import create_literal_df, union_all
from filmstrata.sources.scratch import materialize


def correlations(moments: DataFrame) -> DataFrame:
    """Compute Pearson's ``r`` for each row of a moments table; null if a column is constant."""
    r = _correlation_coefficient(
        F.col("covariance"), F.col("variance_x"), F.col("variance_y")
    )
    return moments.withColumn("r", r).drop(
        "mean_x", "variance_x", "variance_y", "covariance"
    )


def correlation_matrix(moments: DataFrame) -> DataFrame:
    """Build the full correlation matrix from pairwise moments, mirroring pairs to ensure symmetry."""
    x, y = F.col("column_x"), F.col("column_y")
    cells = F.array_distinct(F.array(F.array(x, y), F.array(y, x)))
    mirrored = correlations(moments).withColumn("cell", F.explode(cells))
    return mirrored.select(
        F.col("cell")[0].alias("column_x"),
        F.col("cell")[1].alias("column_y"),
        "pair_count",
        F.when(x == y, F.round("r")).otherwise(F.col("r")).alias("r"),
    )


def compute_join_rank_correlations(
    left: DataFrame, right: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Compute Spearman's ``rho`` for each column pair of an inner join, averaging tied ranks.

    The joined rows are never materialized or sorted. Ranks are derived from each value's frequency
    in the join, then joined back to the rows of each side. For columns from different sides, a
    key's sum of rank products equals the product of its two rank sums.
    """

    def select_numeric(df: DataFrame) -> DataFrame:
        return df.select(
            key,
            *[finite_or_null(F.col(n)).alias(n) for n in columns if n in df.columns],
        )

    def is_same_side(x: str, y: str) -> bool:
        return (x in left.columns) == (y in left.columns)

    def joined_row_count(x: str, y: str) -> Column:
        """Return the number of joined rows that pair this row's x with a non-null y."""
        return (
            F.when(F.isnotnull(y), F.col(COPIES))
            if is_same_side(x, y)
            else F.col("_filled")[y]
        )

    def sum_rank_products(x: str, y: str) -> Column:
        rank_x = F.col(f"_ranks_{x}")[y]
        rank_y = F.col(f"_ranks_{y}")[x]
        return (
            F.sum(rank_x * rank_y * F.col(COPIES))
            if is_same_side(x, y)
            else F.sum(rank_x) * F.sum(rank_y)
        )

    non_null_counts = F.struct(*[F.count(name).alias(name) for name in columns]).alias(
        "_filled"
    )
    rows = materialize(
        weight_by_match_count(
            select_numeric(left), select_numeric(right), key, non_null_counts
        )
    )
    ranks = materialize(_centred_ranks(rows, columns, joined_row_count))
    for name in columns:
        column_ranks = ranks.filter(F.col("column") == name).select("value", "ranks")
        rows = join_group_summary(
            rows, column_ranks.toDF(name, f"_ranks_{name}"), [name], "left"
        )

    pairs = list(combinations(columns, 2))
    sums_by_key = rows.groupBy(key).agg(
        F.array(*starmap(sum_rank_products, pairs)).alias("sums")
    )
    products = sums_by_key.select(F.posexplode("sums").alias("pair", "xy"))
    pair_names = collection_literal(pairs, "array<array<string>>")[F.col("pair")]
    return (
        union_all([products, _rank_squares(ranks, pairs)])
        .groupBy("pair")
        .agg(
            pair_names[0].alias("column_x"),
            pair_names[1].alias("column_y"),
            total("rows").alias("pair_count"),
            _correlation_coefficient(F.sum("xy"), F.sum("xx"), F.sum("yy")).alias(
                "rho"
            ),
        )
        .drop("pair")
    )


def _centred_ranks(
    df: DataFrame, columns: Sequence[str], weight_fn: Callable[[str, str], Column]
) -> DataFrame:
    """Compute ``ranks`` and ``weights`` per ``column`` and ``value``, keyed by the paired column.

    The mean rank is subtracted, so ranks are exact as doubles and all 0 for a constant column.
    """

    def build_entry(x: str) -> Column:
        weights = F.array(*[weight_fn(x, y) for y in columns])
        return F.struct(
            F.lit(x).alias("column"), F.col(x).alias("value"), weights.alias("weights")
        )

    def pivot_by_partner(value: Column) -> Column:
        return F.struct(
            *[F.max(F.when(F.col("partner") == y, value)).alias(y) for y in columns]
        )

    marginal_counts = (
        df.select(F.inline(F.array(*map(build_entry, columns))))
        .dropna(subset=["value"])
        .groupBy("column", "value")
        .agg(*[F.sum(F.col("weights")[i]).alias(y) for i, y in enumerate(columns)])
        .unpivot(["column", "value"], list(columns), "partner", COPIES)
        .filter(F.col(COPIES) > 0)
    )
    rank = F.col("rows_below") + (F.col(COPIES) - F.col("group_rows")) / 2
    return (
        with_cumulative_counts(marginal_counts, "value", ["column", "partner"])
        .groupBy("column", "value")
        .agg(
            pivot_by_partner(rank).alias("ranks"),
            pivot_by_partner(F.col(COPIES)).alias("weights"),
        )
    )


def _rank_squares(ranks: DataFrame, pairs: Sequence[ColumnPair]) -> DataFrame:
    """Return partial sums of ``rows`` and squared ranks for every ``pair``, including empty ones."""

    def weight(x: str, y: str) -> Column:
        return F.when(F.col("column") == x, F.col("weights")[y])

    def weighted_square(x: str, y: str) -> Column:
        return weight(x, y) * F.col("ranks")[y] ** 2

    terms = [
        F.struct(
            weight(x, y).alias("rows"),
            weighted_square(x, y).alias("xx"),
            weighted_square(y, x).alias("yy"),
        )
        for x, y in pairs
    ]
    terms_by_value = ranks.select(F.posexplode(F.array(*terms)).alias("pair", "terms"))
    all_pairs = create_literal_df(ranks.sparkSession, pair=range(len(pairs)))
    return union_all([terms_by_value.select("pair", "terms.*"), all_pairs])


def _correlation_coefficient(
    cross_term: Column, squares_x: Column, squares_y: Column
) -> Column:
    return clamp(
        F.try_divide(cross_term, F.sqrt(squares_x) * F.sqrt(squares_y)), -1.0, 1.0
    )
