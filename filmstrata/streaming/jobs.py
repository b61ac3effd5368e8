"""Streaming jobs. Each takes a run config, an output folder and its inputs, and starts a query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from filmstrata.schemas import KEY, SCORE_RANGE
from filmstrata.sources.keyed import KeyedTable
from filmstrata.streaming import transforms
from filmstrata.streaming.io import StreamRun
from filmstrata.streaming.live_bins import LiveHistogram
from filmstrata.streaming.pairing import RatingPairs


def silver_titles(run: StreamRun, output: str, title_feed: DataFrame) -> StreamingQuery:
    """Append cleaned, deduplicated titles to a Parquet table."""
    return run.append(transforms.distinct_titles(title_feed), output)


def current_ratings(
    run: StreamRun, output: str, rating_feed: DataFrame
) -> StreamingQuery:
    """Upsert each title's latest rating into a table keyed by title."""
    table = KeyedTable(rating_feed.sparkSession, output, KEY)
    return run.upsert(transforms.latest_ratings(rating_feed), table)


def gold_ratings(
    run: StreamRun, output: str, rating_feed: DataFrame, titles: DataFrame
) -> StreamingQuery:
    """Append each rating record, joined to the stored titles, to a Parquet table."""
    return run.append(transforms.ratings_with_titles(rating_feed, titles), output)


def first_week_ratings(
    run: StreamRun, output: str, title_feed: DataFrame, rating_feed: DataFrame
) -> StreamingQuery:
    """Join title records to the following week's ratings and append to :class:`RatingPairs`."""
    pairs = RatingPairs(title_feed.sparkSession, output)
    return run.each_batch(
        transforms.timely_records(title_feed, rating_feed), pairs.add_batch
    )


def feed_quality(run: StreamRun, output: str, rating_feed: DataFrame) -> StreamingQuery:
    """Upsert counts of nulls and late records into a table keyed by ``feed_date``."""
    table = KeyedTable(rating_feed.sparkSession, output, "feed_date")
    return run.upsert(transforms.daily_quality(rating_feed), table)


def live_histogram(
    run: StreamRun, output: str, rating_feed: DataFrame
) -> StreamingQuery:
    """Maintain current title scores and per-bin title counts for :func:`read_live_histogram`."""
    histogram = LiveHistogram(rating_feed.sparkSession, output)
    return run.each_batch(
        transforms.latest_scores(rating_feed, *SCORE_RANGE), histogram.add_batch
    )


def read_live_histogram(spark: SparkSession, output: str) -> DataFrame:
    """Read the bins as of the last completed batch of :func:`live_histogram`."""
    return LiveHistogram(spark, output).read()
