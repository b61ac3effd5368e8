"""Month-end snapshots of the gold table, based on publication time.

Each title and rating row has a validity period. The tables are joined once and each joined row is
exploded over the months in which both periods overlap, which avoids a separate join per month.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmstrata.concurrency import run_concurrently
from filmstrata.functions.constants import collection_literal
from filmstrata.operators.joins import join_group_summary
from filmstrata.operators.reshape import union_all
from filmstrata.plans import feeds
from filmstrata.plans.joined import gold_rows
from filmstrata.plans.silver import split_genres
from filmstrata.schemas import KEY
from filmstrata.sources.partitions import overwrite_partitioned
from filmstrata.sources.scratch import Workspace

MONTH_END_COLUMN = "month_end"

# Validity bounds are days since the Unix epoch. These sentinels mark an unbounded start and end.
_EVER, _STILL = -(2**31), 2**31 - 1


def store_month_end_snapshots(
    titles: DataFrame,
    ratings: DataFrame,
    title_feed: DataFrame,
    rating_feed: DataFrame,
    path: str,
) -> None:
    """Overwrite the snapshot table with one gold partition per month with published feed records.

    In each snapshot, a key's latest record as of month end replaces its silver rows, regardless of
    arrival time. A record with no publication time sorts as oldest and is eligible in every month.
    """
    publication_times = union_all(
        [feed.select("published_at") for feed in (title_feed, rating_feed)]
    )
    title_changes = split_genres(feeds.get_valid_titles(title_feed))
    rating_updates = feeds.get_valid_ratings(rating_feed)
    with Workspace() as workspace:
        tasks = {
            "titles": partial(
                _build_validity_periods, workspace, titles, title_changes, "change_id"
            ),
            "ratings": partial(
                _build_validity_periods, workspace, ratings, rating_updates, "update_id"
            ),
            "months": publication_times.agg(F.collect_set(_month_end())).first,
        }
        results = run_concurrently(titles.sparkSession, tasks)
        title_versions = feeds.drop_withdrawn(results["titles"]).drop("withdrawn")
        validity_renames = {"since": "rated_since", "until": "rated_until"}
        rating_versions = results["ratings"].withColumnsRenamed(validity_renames)

        valid_from = F.greatest("since", "rated_since")
        valid_to = F.least("until", "rated_until")
        months = collection_literal(results["months"][0], "array<int>")
        valid_months = F.filter(
            months, lambda month: (month >= valid_from) & (month < valid_to)
        )
        gold = (
            gold_rows(title_versions, rating_versions)
            .withColumn(MONTH_END_COLUMN, F.explode(valid_months))
            .withColumn(MONTH_END_COLUMN, F.date_from_unix_date(MONTH_END_COLUMN))
            .drop(*validity_renames, *validity_renames.values())
        )
        overwrite_partitioned(gold, path, MONTH_END_COLUMN)


def _month_end() -> Column:
    return F.unix_date(F.last_day(F.col("published_at").cast("date")))


def _build_validity_periods(
    workspace: Workspace, base_df: DataFrame, records: DataFrame, id_column: str
) -> DataFrame:
    """Return base rows and the latest record per key and month, valid over ``[since, until)``."""
    monthly_records = records.withColumn(
        "since", F.coalesce(_month_end(), F.lit(_EVER))
    )
    # The window processes one row per key and month, however often a title is updated.
    key_window = Window.partitionBy(KEY).orderBy("since")
    versions = workspace.store(
        feeds.get_latest_records(monthly_records, id_column, ["since"])
        .withColumn("until", F.lead("since", default=_STILL).over(key_window))
        .drop(*feeds.get_recency_columns(id_column))
    )
    first_changes = versions.groupBy(KEY).agg(F.min("since").alias("until"))
    base_versions = join_group_summary(base_df, first_changes, [KEY], "left").fillna(
        _STILL, ["until"]
    )
    return workspace.store(
        union_all([base_versions.withColumn("since", F.lit(_EVER)), versions])
    )
