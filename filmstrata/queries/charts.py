"""Queries that prepare data for bar charts, histograms, density curves, heatmaps and boxplots."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstrata.operators.boxplot import boxplot, find_outliers
from filmstrata.operators.correlation import (
    correlation_matrix,
    correlations,
    compute_join_rank_correlations,
)
from filmstrata.operators.counting import crosstab_with_totals, ranked_counts
from filmstrata.operators.dedup import COPIES, deduplicate_with_counts
from filmstrata.operators.density import estimate_density
from filmstrata.operators.histogram import (
    DEFAULT_NUM_BINS,
    histogram,
    compute_column_stats,
)
from filmstrata.operators.moments import all_pairs
from filmstrata.operators.trimming import trim_outliers
from filmstrata.plans.figures import YEAR_COLUMNS
from filmstrata.plans.joined import count_gold_rows, compute_gold_moments
from filmstrata.schemas import KEY, MEASURES
from filmstrata.sources.scratch import materialize
from filmstrata.sources.tables import read_catalog, read_table


def titles_by_first_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles per first genre, ranked by descending count."""
    return ranked_counts(
        read_table(spark, data_dir, "catalog_titles"), "genre_1", "title_count"
    )


def titles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles per type, ranked by descending count."""
    return ranked_counts(
        read_table(spark, data_dir, "catalog_titles"), "titletype", "title_count"
    )


def type_genre_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles by type and first genre, with subtotals for each and a grand total."""
    titles = read_table(spark, data_dir, "catalog_titles")
    totals = crosstab_with_totals(
        titles, "titletype", "genre_1", grains=("type", "genre")
    )
    return totals.withColumnsRenamed(
        {"row_count": "title_count", "share": "title_share"}
    )


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a score histogram with 20 equal-width bins from the minimum to the maximum."""
    bins = histogram(read_table(spark, data_dir, "catalog_ratings"), "averagerating")
    return bins.withColumnRenamed("row_count", "rating_count").drop("share")


def rating_histogram_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a score histogram for each title type in the gold table, using the same 20 bins."""
    columns = ["titletype", "averagerating"]
    gold_counts = count_gold_rows(*read_catalog(spark, data_dir), columns)
    # Both the bin edges and the bins use these counts; materialize them so the join runs once.
    score_counts = materialize(deduplicate_with_counts(gold_counts, columns, COPIES))
    bins = histogram(
        score_counts, "averagerating", by=["titletype"], weight=COPIES
    ).drop("bin_end")
    return bins.withColumnsRenamed({"row_count": "rating_count", "share": "type_share"})


def rating_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the score density curve, with scaled counts for overlaying it on the histogram."""
    ratings = read_table(spark, data_dir, "catalog_ratings")
    stats = compute_column_stats(ratings, "averagerating")
    histogram_area = (
        stats.count * (stats.high - stats.low) / DEFAULT_NUM_BINS
        if stats.varies
        else 0.0
    )
    curve = estimate_density(ratings, "averagerating", stats).withColumnRenamed(
        "x", "rating"
    )
    return curve.withColumn("scaled_count", F.col("density") * histogram_area)


def gold_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix for the six numeric gold columns."""
    return correlation_matrix(
        compute_gold_moments(*read_catalog(spark, data_dir), all_pairs(MEASURES))
    )


def correlation_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gold correlations per title type, since pooling types can mask or induce them."""
    pairs = list(combinations(MEASURES, 2))
    return correlations(
        compute_gold_moments(*read_catalog(spark, data_dir), pairs, by=["titletype"])
    )


def gold_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman correlations on gold, so extreme vote counts and runtimes do not dominate."""
    return compute_join_rank_correlations(*read_catalog(spark, data_dir), KEY, MEASURES)


def year_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for the start and end years."""
    return boxplot(read_table(spark, data_dir, "catalog_titles"), YEAR_COLUMNS)


def year_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles that are outliers in the year boxplot."""
    outliers = find_outliers(
        read_table(spark, data_dir, "catalog_titles"), YEAR_COLUMNS
    )
    year_value = F.col("value").alias("year_value")
    return outliers.select("column_name", KEY, "primarytitle", year_value, "side")


def runtime_boxplot_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute runtime quartiles, whiskers and outlier counts per title type."""
    titles = read_table(spark, data_dir, "catalog_titles")
    return boxplot(titles, ["runtimeminutes"], by=["titletype"]).drop("column_name")


def trim_runtime_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize runtimes per title type after iteratively removing outliers until none remain."""
    titles = read_table(spark, data_dir, "catalog_titles")
    return trim_outliers(titles, "runtimeminutes", by=["titletype"])
