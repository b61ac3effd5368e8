"""Compute the data for the five exploratory figures as one small table for any plotting tool."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.concurrency import run_concurrently
from filmstrata.operators.boxplot import boxplot
from filmstrata.operators.correlation import correlation_matrix
from filmstrata.operators.dedup import COPIES, deduplicate_with_counts
from filmstrata.operators.density import estimate_density
from filmstrata.operators.histogram import (
    equal_width_bin_edges,
    histogram,
    compute_column_stats,
)
from filmstrata.operators.moments import all_pairs
from filmstrata.operators.reshape import stack, union_all
from filmstrata.plans.joined import compute_gold_moments
from filmstrata.schemas import MEASURES
from filmstrata.sources.layers import Layer
from filmstrata.sources.scratch import Workspace, materialize

FIGURE_TABLE = "figure_data"

# Columns shown in the year boxplot.
YEAR_COLUMNS = ["startyear", "endyear"]

_BOX_STATS = ["q1", "median", "q3", "whisker_low", "whisker_high"]


def figure_data(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Build the long-format figure data: one ``amount`` per ``figure``, ``label`` and ``stat``.

    * ``histogram`` and ``density``: distribution of all scores; the label is the bin or point.
    * ``genres`` and ``types``: counts of all titles by first genre and by type.
    * ``correlation``: Pearson's r within gold; label and stat name the two columns.
    * ``boxplot``: the start and end years of all titles.
    """
    builders = {
        "scores": partial(_build_score_figures, ratings),
        "titles": partial(_build_title_figures, titles),
        "gold": partial(_build_gold_figures, titles, ratings),
    }
    return union_all(run_concurrently(titles.sparkSession, builders).values())


def store_figures(titles: DataFrame, ratings: DataFrame, figures: Layer) -> int:
    """Overwrite the figure data table and return its row count."""
    return figures.write(figure_data(titles, ratings), FIGURE_TABLE)


def _build_score_figures(ratings: DataFrame) -> DataFrame:
    with Workspace() as workspace:
        score_counts = workspace.store(
            deduplicate_with_counts(ratings, ["averagerating"])
        )
        stats = compute_column_stats(score_counts, "averagerating", COPIES)
        edges = equal_width_bin_edges(stats.low, stats.high)
        bins = histogram(score_counts, "averagerating", edges, weight=COPIES)
        density = estimate_density(score_counts, "averagerating", stats, weight=COPIES)
        return _materialize_figures(
            histogram=_to_figure_rows(bins, "bin_no", F.lit("count"), "row_count"),
            density=_to_figure_rows(density, "point_no", F.lit("density"), "density"),
        )


def _build_title_figures(titles: DataFrame) -> DataFrame:
    if "genre_1" not in titles.columns:
        titles = titles.withColumn("genre_1", F.lit(None).cast("string"))
    # All three figures share this aggregate, so Spark scans and shuffles only once.
    title_counts = deduplicate_with_counts(
        titles, ["genre_1", "titletype", *YEAR_COLUMNS]
    )
    year_boxplots = boxplot(title_counts, YEAR_COLUMNS, weight=COPIES)
    box_stats = year_boxplots.unpivot("column_name", _BOX_STATS, "stat", "value")

    def count_titles_by(column: str) -> DataFrame:
        return _to_figure_rows(
            deduplicate_with_counts(title_counts, [column], COPIES),
            column,
            F.lit("count"),
            COPIES,
        )

    return _materialize_figures(
        genres=count_titles_by("genre_1"),
        types=count_titles_by("titletype"),
        boxplot=_to_figure_rows(box_stats, "column_name", F.col("stat"), "value"),
    )


def _build_gold_figures(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    correlations = correlation_matrix(
        compute_gold_moments(titles, ratings, all_pairs(MEASURES))
    )
    return _materialize_figures(
        correlation=_to_figure_rows(correlations, "column_x", F.col("column_y"), "r")
    )


def _materialize_figures(**figures: DataFrame) -> DataFrame:
    return materialize(stack(figures, "figure"))


def _to_figure_rows(
    df: DataFrame, label_column: str, stat: Column, amount_column: str
) -> DataFrame:
    return df.select(
        F.col(label_column).cast("string").alias("label"),
        stat.alias("stat"),
        F.col(amount_column).cast("double").alias("amount"),
    )
