"""Transformations for the streaming jobs. Results are independent of micro-batch boundaries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.lists import split_list
from filmstrata.functions.periods import lags_by_more_than
from filmstrata.operators.cleaning import clean_columns
from filmstrata.operators.reshape import stack
from filmstrata.plans import feeds
from filmstrata.schemas import GENRES, KEY, RATINGS, TITLES

# Allowed lateness: records arriving more than this long after publication are not paired.
MAX_DELAY = timedelta(days=3)

# Number of salt buckets used to spread a heavily duplicated title record across tasks.
_COPY_SALTS = 1024


def distinct_titles(title_feed: DataFrame) -> DataFrame:
    """Clean and deduplicate titles, dropping withdrawals and splitting genres into ``genre_list``.

    Duplicates may arrive arbitrarily far apart, so state never expires. It stores a 32-byte digest
    per title instead of the full row. A salted first pass spreads skewed duplicates across tasks.
    """
    cleaned_df = clean_columns(feeds.drop_withdrawn(title_feed), TITLES)
    digest = F.unhex(F.sha2(F.to_json(F.struct(*TITLES.names)), 256))
    salt = F.pmod(F.xxhash64("change_id"), _COPY_SALTS)
    return (
        cleaned_df.select(*TITLES.names, digest.alias("_digest"), salt.alias("_salt"))
        .dropDuplicates(["_digest", "_salt"])
        .dropDuplicates(["_digest"])
        .withColumn("genre_list", split_list(F.col(GENRES)))
        .drop(GENRES, "_digest", "_salt")
    )


def latest_ratings(rating_feed: DataFrame) -> DataFrame:
    """Return each title's latest valid record, however late it arrives, and its ``record_count``.

    State is one row per title, and partial aggregation reduces skewed keys before the shuffle.
    """
    records = feeds.get_valid_ratings(rating_feed).select(
        *RATINGS.names, "published_at", "update_id"
    )
    return feeds.get_latest_records(records, "update_id", count_as="record_count")


def latest_scores(
    rating_feed: DataFrame, min_score: float, max_score: float
) -> DataFrame:
    """Return each title's latest score in the inclusive range, even if its votes are invalid."""
    in_range_df = feeds.get_valid_scores(rating_feed).filter(
        F.col("averagerating").between(min_score, max_score)
    )
    return feeds.get_latest_records(in_range_df, "update_id").select(
        KEY, "averagerating"
    )


def ratings_with_titles(rating_feed: DataFrame, titles: DataFrame) -> DataFrame:
    """Join each cleaned rating record to every stored title row with the same key.

    The join is stateless, so adaptive query execution plans each batch and splits skewed keys.
    """
    joined_df = clean_columns(rating_feed, RATINGS).join(titles, KEY)
    return joined_df.select(
        "update_id",
        KEY,
        "titletype",
        "startyear",
        "genre_1",
        "averagerating",
        "numvotes",
    )


def timely_records(
    title_feed: DataFrame, rating_feed: DataFrame, max_delay: timedelta = MAX_DELAY
) -> DataFrame:
    """Union both cleaned feeds, keeping records that have a key and arrived within ``max_delay``.

    The ``feed`` column is ``titles`` or ``ratings``. Withdrawals are excluded.
    """
    title_changes = clean_columns(feeds.drop_withdrawn(title_feed), TITLES)
    is_late = lags_by_more_than(F.col("received_at"), F.col("published_at"), max_delay)
    return (
        stack(
            {"titles": title_changes, "ratings": clean_columns(rating_feed, RATINGS)},
            "feed",
        )
        .filter(F.isnotnull(KEY) & ~is_late)
        .select(
            "feed",
            "change_id",
            "update_id",
            "published_at",
            "titletype",
            *RATINGS.names,
        )
    )


def daily_quality(
    rating_feed: DataFrame, late_after: timedelta = timedelta(days=1)
) -> DataFrame:
    """Count records, nulls and late records per publication date, falling back to arrival date.

    There is no watermark, so late records are always counted. State is one row per day.
    """
    published_at = F.col("published_at")
    received_at = F.col("received_at")
    is_late = lags_by_more_than(received_at, published_at, late_after)
    return (
        clean_columns(rating_feed, RATINGS)
        .groupBy(F.coalesce(published_at, received_at).cast("date").alias("feed_date"))
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(F.isnull(KEY)).alias("null_keys"),
            F.count_if(F.isnull("averagerating")).alias("null_ratings"),
            F.count_if(F.isnull("numvotes")).alias("null_votes"),
            F.count_if(is_late).alias("late_records"),
        )
    )
