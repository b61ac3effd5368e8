"""Catalog views and reports by genre, title type and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmstrata.operators.ranking import preview
from filmstrata.plans import insights, joined
from filmstrata.sources.tables import read_catalog, read_table


def preview_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five titles, ordered deterministically by key and then all other columns."""
    return preview(read_table(spark, data_dir, "catalog_titles"), rows=5)


def gold_keep_all_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table, including unrated titles."""
    return joined.build_gold_with_unrated(*read_catalog(spark, data_dir))


def gold_one_row_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table with one row per key by deduplicating both sides before the join."""
    return joined.build_gold_by_unique_key(*read_catalog(spark, data_dir))


def genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row count, mean score and vote-weighted score per genre, using all of a title's genres."""
    return insights.summarize_genre_ratings(*read_catalog(spark, data_dir))


def rating_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of rated titles per type and decade, showing where the gold join drops rows."""
    return insights.compute_rating_coverage(*read_catalog(spark, data_dir))


def yearly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row count, votes, mean score and five-year moving average per type and release year."""
    trend = insights.compute_yearly_trend(*read_catalog(spark, data_dir), span_years=5)
    return trend.withColumnRenamed("moving_rating", "five_year_rating")


def top_titles_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated titles with at least 100 votes for each first genre."""
    return insights.get_top_titles_per_genre(
        *read_catalog(spark, data_dir), places=10, min_votes=100
    )


def weighted_rating_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 titles per type, shrinking scores with few votes towards the mean."""
    return insights.rank_by_weighted_rating(
        *read_catalog(spark, data_dir), places=50, prior_votes=1000
    )


def genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for genre pairs."""
    return insights.compute_genre_affinity(
        read_table(spark, data_dir, "catalog_titles")
    )


def same_work_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group keys that may refer to the same work, which exact deduplication cannot detect."""
    return insights.find_duplicate_works(read_table(spark, data_dir, "catalog_titles"))
