"""Counts by category: bar charts, crosstabs and co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmstrata.operators.dedup import COPIES, deduplicate_with_counts
from filmstrata.operators.joins import join_group_summary


def ranked_counts(df: DataFrame, column: str, count_as: str = "row_count") -> DataFrame:
    """Count rows per value, including null, most frequent first; ties share a ``count_rank``."""
    counts = deduplicate_with_counts(df, [column])
    # The unpartitioned window ranks only distinct counts, of which n rows have at most sqrt(2n).
    preceding_window = Window.orderBy(F.desc(COPIES)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = F.coalesce(F.sum("count").over(preceding_window), F.lit(0)) + 1
    ranks = (
        counts.groupBy(COPIES)
        .count()
        .select(COPIES, rank.cast("int").alias("count_rank"))
    )
    return (
        join_group_summary(counts, ranks, [COPIES])
        .withColumnRenamed(COPIES, count_as)
        .orderBy("count_rank", F.col(column).asc_nulls_last())
    )


def crosstab_with_totals(
    df: DataFrame, col1: str, col2: str, grains: tuple[str, str]
) -> DataFrame:
    """Cross-tabulate two columns as counts and shares, with subtotals and a grand total.

    ``grain`` distinguishes subtotals from nulls in the data. It is ``cell``, ``total``, or the
    name in ``grains`` for the column that the subtotal is grouped by.
    """
    cells = deduplicate_with_counts(df, [col1, col2])
    grain = F.get(F.lit(["cell", *grains, "total"]), F.grouping_id().cast("int"))
    total_rows = df.agg(F.count("*")).scalar()
    return (
        cells.cube(col1, col2)
        .agg(grain.alias("grain"), F.sum(COPIES).alias("row_count"))
        .select(
            "grain",
            col1,
            col2,
            "row_count",
            (F.col("row_count") / total_rows).alias("share"),
        )
    )


def co_occurrence(df: DataFrame, basket: str, item: str) -> DataFrame:
    """Compute basket counts and lift for each pair of items that share a basket.

    Intended for low-cardinality items, such as genres. To avoid a self-join, baskets are first
    deduplicated by item set, and each distinct set generates only pairs that appear in the result.
    """
    items = F.array_sort(F.collect_set(item)).alias("items")
    itemsets = deduplicate_with_counts(df.groupBy(basket).agg(items), ["items"]).filter(
        F.size("items") > 0
    )
    exploded = itemsets.select(
        "items", COPIES, F.posexplode("items").alias("place", "item_a")
    )
    later_items = F.slice("items", F.col("place") + 2, F.size("items"))
    pairs = (
        exploded.select("item_a", F.explode(later_items).alias("item_b"), COPIES)
        .groupBy("item_a", "item_b")
        .agg(F.sum(COPIES).alias("baskets_both"))
    )
    item_counts = deduplicate_with_counts(exploded, ["item_a"], COPIES)
    for side in ("a", "b"):
        pairs = join_group_summary(
            pairs, item_counts.toDF(f"item_{side}", f"baskets_{side}"), [f"item_{side}"]
        )

    total_baskets = itemsets.agg(F.sum(COPIES)).scalar()
    lift = (
        F.col("baskets_both") / F.col("baskets_a") * total_baskets / F.col("baskets_b")
    )
    return pairs.withColumn("lift", lift)
