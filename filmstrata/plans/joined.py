"""Joins between titles and ratings. Join keys must match exactly, and null keys never match."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.numeric import finite_or_null, is_finite
from filmstrata.functions.rows import null_count
from filmstrata.operators.dedup import first_per_key, last_per_key
from filmstrata.operators.joins import (
    join_with_counts,
    join_on_key,
    weight_by_match_count,
)
from filmstrata.operators.moments import ColumnPair, compute_join_moments
from filmstrata.schemas import KEY


def gold_rows(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Build gold as the inner join of titles and ratings. Duplicate keys fan out."""
    return join_on_key(titles, ratings, KEY)


def count_gold_rows(
    titles: DataFrame, ratings: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count gold rows by key and ``columns`` as ``copies``, for use in statistics."""

    def select_columns(df: DataFrame) -> DataFrame:
        return df.select(
            *[name for name in df.columns if name == KEY or name in columns]
        )

    return join_with_counts(select_columns(titles), select_columns(ratings), KEY)


def compute_gold_marginals(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return weighted rows with the same marginal distributions as gold, avoiding join fan-out."""
    return weight_by_match_count(titles, ratings, KEY)


def compute_gold_moments(
    titles: DataFrame,
    ratings: DataFrame,
    pairs: Sequence[ColumnPair],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute moments of gold column pairs, grouped by title columns, avoiding join fan-out."""
    return compute_join_moments(titles, ratings, KEY, pairs, by)


def build_gold_with_unrated(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Left join titles to ratings; ``has_rating`` is false for unmatched title rows."""
    flagged_ratings = ratings.withColumn("has_rating", F.lit(True))
    return join_on_key(titles, flagged_ratings, KEY, how="left").fillna(
        False, ["has_rating"]
    )


def build_gold_by_unique_key(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Join each key's most complete title row to its most-voted rating, highest score on ties.

    Deduplication partitions each side by key, so the join needs no additional shuffle.
    """
    value_columns = [name for name in titles.columns if name != KEY]
    null_flags = {f"_no_{name}": F.isnull(name) for name in value_columns}
    flagged_titles = titles.withColumns(
        {"_nulls": null_count(value_columns), **null_flags}
    )
    # Sort by each column's null flag before the column itself, so nulls sort last.
    sort_order = ["_nulls", *chain.from_iterable(zip(null_flags, value_columns))]
    best_titles = first_per_key(flagged_titles, [KEY], sort_order).select(
        *titles.columns
    )

    cleaned_ratings = ratings.withColumn(
        "averagerating", finite_or_null(F.col("averagerating"))
    )
    best_ratings = last_per_key(cleaned_ratings, [KEY], ["numvotes", "averagerating"])
    return gold_rows(best_titles, best_ratings)


def filter_finite_scores(ratings: DataFrame) -> DataFrame:
    """Keep the rating rows whose score is a finite number."""
    return ratings.filter(is_finite(F.col("averagerating")))
