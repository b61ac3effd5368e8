"""Source data quality reports: malformed files, near-miss keys, arrival delays and drift."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmstrata.functions.periods import seconds_between
from filmstrata.functions.text import normalize_text
from filmstrata.operators.boxplot import compute_quantiles
from filmstrata.operators.dedup import deduplicate_with_counts
from filmstrata.operators.histogram import equal_width_bin_edges, histogram
from filmstrata.operators.joins import join_group_summary, count_rows_per_join_key
from filmstrata.operators.reshape import stack
from filmstrata.plans import feeds
from filmstrata.plans.quarantine import validate_lines, count_line_statuses
from filmstrata.schemas import KEY, SCORE_RANGE

_DELAY_QUANTILES = {
    "median_seconds": 0.5,
    "p95_seconds": 0.95,
    "p99_seconds": 0.99,
    "max_seconds": 1.0,
}


def summarize_file_health(lines: DataFrame) -> DataFrame:
    """Return line counts by status and the record rejection rate for each file in a dump."""
    rejected_count = F.col("rejected_lines")
    return (
        validate_lines(lines)
        .groupBy("dataset", "file_name")
        .agg(*count_line_statuses())
        .withColumn(
            "rejected_share",
            F.try_divide(rejected_count, rejected_count + F.col("accepted_lines")),
        )
    )


def find_near_miss_keys(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Find rating keys that fail to match a title only because of case or surrounding spaces.

    ``candidates`` counts the title keys that match once normalized; ``title_key`` is the smallest.
    """
    key_counts = count_rows_per_join_key(titles, ratings, KEY).dropna(subset=[KEY])
    key_counts = key_counts.withColumn("_spelling", normalize_text(F.col(KEY)))
    candidates = (
        key_counts.filter(F.col("left_rows") > 0)
        .groupBy("_spelling")
        .agg(F.min(KEY).alias("title_key"), F.count("*").alias("candidates"))
    )
    return join_group_summary(
        key_counts.filter(F.col("left_rows") == 0), candidates, ["_spelling"]
    ).select(KEY, F.col("right_rows").alias("rating_rows"), "title_key", "candidates")


def compute_arrival_delays(feeds_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact publication-to-arrival delay quantiles per feed and delivery month.

    Delays are measured in whole seconds.
    """
    delay = seconds_between(F.col("published_at"), F.col("received_at")).cast("double")
    records = feeds.with_delivery_month(stack(feeds_by_name, "feed_name"))
    group_columns = ["feed_name", feeds.DELIVERY_MONTH_COLUMN]
    delays = records.select(*group_columns, delay.alias("value")).dropna()
    return compute_quantiles(
        deduplicate_with_counts(delays), group_columns, _DELAY_QUANTILES
    )


def compute_score_drift(rating_feed: DataFrame) -> DataFrame:
    """Measure the drift in each delivery's score histogram relative to the previous delivery.

    Only a title's latest score in each delivery is used, so frequently updated titles carry no
    extra weight. ``shifted_share`` is the total variation distance: the fraction of titles that
    would have to change bins for the two histograms to match.
    """
    scores = feeds.get_valid_scores(rating_feed).filter(
        F.col("averagerating").between(*SCORE_RANGE)
    )
    latest = feeds.get_latest_records(
        feeds.with_delivery_month(scores), "update_id", [feeds.DELIVERY_MONTH_COLUMN]
    )
    bins = histogram(
        latest,
        "averagerating",
        equal_width_bin_edges(*SCORE_RANGE),
        by=[feeds.DELIVERY_MONTH_COLUMN],
    )
    previous_share = F.lag("share").over(
        Window.partitionBy("bin_no").orderBy(feeds.DELIVERY_MONTH_COLUMN)
    )
    return (
        bins.withColumn("shift", F.abs(F.col("share") - previous_share) / 2)
        .groupBy(feeds.DELIVERY_MONTH_COLUMN)
        .agg(
            F.sum("row_count").alias("title_count"),
            F.sum("shift").alias("shifted_share"),
        )
    )
