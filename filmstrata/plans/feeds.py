"""Validate and deduplicate the title and rating feeds, and split them into monthly deliveries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filmstrata.functions.periods import truncate_to_month, truncate_to_week
from filmstrata.operators.cleaning import clean_columns, clean_and_drop_invalid
from filmstrata.operators.dedup import (
    COPIES,
    first_per_key,
    has_duplicate_skew,
    last_per_key,
)
from filmstrata.operators.history import build_validity_intervals
from filmstrata.schemas import KEY, RATINGS, TITLES
from filmstrata.sources.scratch import split_by

# A delivery is the batch of records received in one calendar month, identified by its first day.
DELIVERY_MONTH_COLUMN = "delivery_month"

_SCORE_SCHEMA = StructType([RATINGS[KEY], RATINGS["averagerating"]])
_VOTES_SCHEMA = StructType([RATINGS[KEY], RATINGS["numvotes"]])


def get_valid_ratings(feed: DataFrame) -> DataFrame:
    """Return the cleaned rating records that have a key, a score and a vote count."""
    return clean_and_drop_invalid(feed, RATINGS)


def get_valid_scores(feed: DataFrame) -> DataFrame:
    """Return the cleaned rating records that have a key and a score, without ``numvotes``."""
    return clean_and_drop_invalid(feed.drop("numvotes"), _SCORE_SCHEMA)


def get_valid_titles(feed: DataFrame) -> DataFrame:
    """Return the cleaned title records that have a key, including withdrawals."""
    return clean_columns(feed, TITLES).dropna(subset=[KEY])


def drop_withdrawn(titles: DataFrame) -> DataFrame:
    """Keep the title records where ``withdrawn`` is false or null."""
    return titles.filter(~F.col("withdrawn").eqNullSafe(True))


def get_recency_columns(id_column: str) -> list[str]:
    """Return the columns that order a key's records: publication time (nulls first), then id."""
    return ["published_at", id_column]


def get_latest_records(
    records: DataFrame,
    id_column: str,
    group_columns: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Return the latest record per key and ``group_columns``, regardless of arrival time."""
    # The aggregate sorts on an 8-byte prefix where it can. Keys share a prefix, but hashes don't.
    hashed = records.drop("received_at").withColumn(
        "_hash", F.xxhash64(KEY, *group_columns)
    )
    return last_per_key(
        hashed, ["_hash", KEY, *group_columns], get_recency_columns(id_column), count_as
    ).drop("_hash")


def with_delivery_month(records: DataFrame) -> DataFrame:
    """Add the delivery month, derived from ``received_at``."""
    return records.withColumn(
        DELIVERY_MONTH_COLUMN, truncate_to_month(F.col("received_at"))
    )


def deliveries(records: DataFrame) -> dict[date, DataFrame]:
    """Split the records by delivery month, oldest first. The feed is read only once."""
    return split_by(with_delivery_month(records), DELIVERY_MONTH_COLUMN)


def get_net_changes(records: DataFrame, id_column: str) -> dict[date, DataFrame]:
    """Split like :func:`deliveries`, keeping only the latest record per key in each delivery."""
    return split_by(
        get_latest_records(
            with_delivery_month(records), id_column, [DELIVERY_MONTH_COLUMN]
        ),
        DELIVERY_MONTH_COLUMN,
    )


def deduplicate_feed(feed: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate ignoring id and arrival time; keep the first received and count ``copies``."""
    payload_columns = [
        name for name in feed.columns if name not in (id_column, "received_at")
    ]
    return first_per_key(
        feed, payload_columns, ["received_at", id_column], count_as=COPIES
    )


def rating_history(feed: DataFrame) -> DataFrame:
    """Build the validity intervals of each title's scores, based on publication time.

    Among a title's records with the same timestamp, the highest id wins. An initial job checks
    whether there are enough such duplicates to justify an extra shuffle to pre-aggregate them.
    """
    timestamped = feed.filter(F.isnotnull("published_at"))
    scores = get_valid_scores(timestamped)
    if has_duplicate_skew(timestamped, [KEY, "published_at"]):
        latest_score = F.max_by("averagerating", "update_id").alias("averagerating")
        deduplicated = scores.groupBy(KEY, "published_at").agg(latest_score)
        return build_validity_intervals(
            deduplicated, KEY, "published_at", "averagerating"
        )
    return build_validity_intervals(
        scores, KEY, "published_at", "averagerating", id_column="update_id"
    )


def compute_weekly_vote_gains(feed: DataFrame) -> DataFrame:
    """Compute the latest vote total and its growth per title and publication week.

    Records hold running totals and are never summed. ``vote_gain`` is measured against the title's
    ``previous_week`` with a record, however far back, and ``gain_per_week`` averages it over the
    elapsed weeks. The gain is negative if the source removed votes.
    """
    timestamped = feed.filter(F.isnotnull("published_at")).drop("averagerating")
    vote_totals = clean_and_drop_invalid(timestamped, _VOTES_SCHEMA).filter(
        F.col("numvotes") >= 0
    )
    weekly = vote_totals.withColumn(
        "week_start", truncate_to_week(F.col("published_at"))
    )
    # Each window partition has one row per week, regardless of how many updates the title has.
    week_window = Window.partitionBy(KEY).orderBy("week_start")
    previous_week = F.lag("week_start").over(week_window)
    vote_gain = F.col("numvotes").cast("bigint") - F.lag("numvotes").over(week_window)
    return get_latest_records(weekly, "update_id", ["week_start"]).select(
        KEY,
        "week_start",
        "numvotes",
        previous_week.alias("previous_week"),
        vote_gain.alias("vote_gain"),
        (vote_gain / (F.datediff("week_start", previous_week) / 7)).alias(
            "gain_per_week"
        ),
    )
