"""Catalog reports: comparisons by genre, type and year, and title rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmstrata.functions.lists import nullify_duplicate_entries
from filmstrata.functions.numeric import floor_to_multiple, total
from filmstrata.functions.text import normalize_text
from filmstrata.operators.components import (
    connected_components,
    build_edges_by_attributes,
)
from filmstrata.operators.counting import co_occurrence
from filmstrata.operators.dedup import last_per_key
from filmstrata.operators.joins import join_group_summary
from filmstrata.operators.ranking import top_n_per_group
from filmstrata.plans.joined import filter_finite_scores
from filmstrata.schemas import GENRE_PREFIX, KEY
from filmstrata.sources.scratch import materialize


def summarize_genre_ratings(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute gold row count, mean and vote-weighted score per genre, across all genre columns."""
    votes = F.greatest(F.col("numvotes"), F.lit(0))
    return (
        join_group_summary(titles, _aggregate_ratings_by_key(ratings, votes), [KEY])
        .withColumn("genre", F.explode(_distinct_genres(titles)))
        .dropna(subset=["genre"])
        .groupBy("genre")
        .agg(
            F.sum("ratings").alias("gold_rows"),
            (F.sum("scores") / F.sum("ratings")).alias("mean_rating"),
            F.sum("votes").alias("total_votes"),
            F.try_divide(F.sum("voted_scores"), F.sum("votes")).alias(
                "weighted_rating"
            ),
        )
    )


def compute_yearly_trend(
    titles: DataFrame, ratings: DataFrame, span_years: int = 5
) -> DataFrame:
    """Compute gold row count, votes, mean score and its moving average by type and release year."""
    titles_with_year = titles.select(KEY, "titletype", "startyear").dropna(
        subset=["startyear"]
    )
    yearly_totals = (
        join_group_summary(
            titles_with_year,
            _aggregate_ratings_by_key(ratings, F.col("numvotes")),
            [KEY],
        )
        .groupBy("titletype", "startyear")
        .agg(*[F.sum(name).alias(name) for name in ("ratings", "scores", "votes")])
    )
    # Each window partition has one row per year, regardless of how many titles the type has.
    year_window = Window.partitionBy("titletype").orderBy(
        F.col("startyear").cast("bigint")
    )
    rolling_window = year_window.rangeBetween(1 - span_years, 0)
    return yearly_totals.select(
        "titletype",
        "startyear",
        F.col("ratings").alias("gold_rows"),
        F.col("votes").alias("total_votes"),
        (F.col("scores") / F.col("ratings")).alias("mean_rating"),
        (
            F.sum("scores").over(rolling_window) / F.sum("ratings").over(rolling_window)
        ).alias("moving_rating"),
    )


def compute_rating_coverage(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute the share of title rows that have a rating, and so reach gold, by type and decade."""
    rated_keys = (
        ratings.select(KEY).dropna().distinct().withColumn("_rated", F.lit(True))
    )
    decade = floor_to_multiple(F.col("startyear"), 10).alias("decade")
    return (
        join_group_summary(titles, rated_keys, [KEY], "left")
        .groupBy("titletype", decade)
        .agg(F.count("*").alias("title_rows"), F.count("_rated").alias("rated_rows"))
        .withColumn("rated_share", F.col("rated_rows") / F.col("title_rows"))
    )


def get_top_titles_per_genre(
    titles: DataFrame, ratings: DataFrame, places: int = 10, min_votes: int = 100
) -> DataFrame:
    """Return the top-rated distinct titles per first genre with at least ``min_votes`` votes.

    Both sides are deduplicated before the join, so duplicate keys do not cause fan-out.
    """
    eligible_ratings = filter_finite_scores(ratings).filter(
        F.col("numvotes") >= min_votes
    )
    best_ratings = last_per_key(eligible_ratings, [KEY], ["averagerating", "numvotes"])
    unique_titles = (
        titles.filter(F.col("genre_1") != "")
        .groupBy(KEY, "genre_1")
        .agg(F.min("primarytitle").alias("primarytitle"))
    )
    sort_order = [F.desc("averagerating"), F.desc("numvotes"), F.asc(KEY)]
    top_titles = top_n_per_group(
        unique_titles.join(best_ratings, KEY), ["genre_1"], sort_order, places
    )
    return top_titles.select(
        "genre_1", "place", KEY, "primarytitle", "averagerating", "numvotes"
    )


def rank_by_weighted_rating(
    titles: DataFrame, ratings: DataFrame, places: int = 50, prior_votes: int = 1000
) -> DataFrame:
    """Return the top titles per type by Bayesian average, which discounts scores with few votes.

    A title's most-voted score is shrunk toward the mean score of its type, with a prior weight of
    ``prior_votes``. Unlike a minimum vote threshold, this keeps every rated title eligible.
    """
    ratings_with_votes = filter_finite_scores(ratings).filter(F.col("numvotes") > 0)
    most_voted = last_per_key(ratings_with_votes, [KEY], ["numvotes", "averagerating"])
    unique_titles = titles.groupBy(KEY, "titletype").agg(
        F.min("primarytitle").alias("primarytitle")
    )
    rated_titles = materialize(unique_titles.join(most_voted, KEY))
    type_means = rated_titles.groupBy("titletype").agg(
        F.avg("averagerating").alias("type_mean")
    )

    weighted_sum = (
        F.col("averagerating") * F.col("numvotes") + F.col("type_mean") * prior_votes
    )
    scored_titles = join_group_summary(
        rated_titles, type_means, ["titletype"]
    ).withColumn(
        "weighted_rating", weighted_sum / (F.col("numvotes") + float(prior_votes))
    )
    top_titles = top_n_per_group(
        scored_titles, ["titletype"], [F.desc("weighted_rating"), F.asc(KEY)], places
    )
    return top_titles.select(
        "titletype",
        "place",
        KEY,
        "primarytitle",
        "averagerating",
        "numvotes",
        "weighted_rating",
    )


def compute_genre_affinity(titles: DataFrame) -> DataFrame:
    """Compute co-occurrence counts and lift for genre pairs. Titles are counted by distinct key."""
    title_genres = titles.select(
        KEY, F.explode(_distinct_genres(titles)).alias("genre")
    ).dropna()
    pairs = co_occurrence(title_genres, KEY, "genre")
    return pairs.toDF(
        "genre_a", "genre_b", "titles_both", "titles_a", "titles_b", "lift"
    )


def find_duplicate_works(titles: DataFrame) -> DataFrame:
    """Cluster keys that may refer to the same work: same type, same year and a shared name.

    Primary and original titles can match each other, ignoring surrounding spaces and ASCII case.
    """
    match_columns = ["titletype", "startyear"]
    names = F.array("primarytitle", F.nullif("originaltitle", "primarytitle"))
    normalized_names = (
        titles.dropna(subset=[KEY, *match_columns])
        .select(KEY, *match_columns, F.explode(names).alias("name"))
        .filter(F.trim("name") != "")
        .withColumn("name", normalize_text(F.col("name")))
    )
    components = connected_components(
        build_edges_by_attributes(normalized_names, KEY, ["name", *match_columns])
    )
    return components.withColumnRenamed("node", KEY)


def _distinct_genres(titles: DataFrame) -> Column:
    prefix = f"{GENRE_PREFIX}_"
    return nullify_duplicate_entries(
        [name for name in titles.columns if name.startswith(prefix)]
    )


def _aggregate_ratings_by_key(ratings: DataFrame, votes: Column) -> DataFrame:
    """Aggregate ratings with finite scores by key, so each title row joins to at most one row."""
    score = F.col("averagerating")
    return (
        filter_finite_scores(ratings.dropna(subset=[KEY]))
        .groupBy(KEY)
        .agg(
            F.count("*").alias("ratings"),
            F.sum(score).alias("scores"),
            total(votes).alias("votes"),
            F.sum(score * votes).alias("voted_scores"),
        )
    )
