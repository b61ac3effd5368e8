"""Test that rating history deduplicates redelivered records by title and publication time."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrame, SparkSession

from filmstrata.plans import feeds
from filmstrata.schemas import RATING_FEED
from filmstrata.session import configured
from tests.support import LARGE_SCALE_CONF, assert_rows, physical_plan, recorded_events

ROWS = 60_000


def make_constant_score_feed(
    spark: SparkSession, title: str = "id % 500", second: str = "id"
) -> DataFrame:
    """Build a constant-rating feed. ``title`` and ``second`` are SQL expressions over ``id``."""
    return spark.range(ROWS, numPartitions=4).selectExpr(
        "id AS update_id",
        "TIMESTAMP_NTZ '2025-02-01' AS received_at",
        f"timestampadd(SECOND, {second}, TIMESTAMP_NTZ '2025-01-01') AS published_at",
        f"concat('tt', {title}) AS tconst",
        "'7.5' AS averagerating",
        "'10' AS numvotes",
    )


def test_low_duplicate_rate_adds_no_shuffle_or_sort(spark):
    feed_df = make_constant_score_feed(spark)
    history_df = feeds.rating_history(
        feed_df.union(feed_df.filter("update_id % 50 = 0"))
    )
    plan = physical_plan(history_df)
    assert (plan.count("Exchange"), plan.count("Sort [")) == (2, 2)
    assert_rows(history_df.select("record_count"), [(ROWS // 500,)] * 500)


@pytest.mark.parametrize(
    ("title", "second", "counted"),
    [
        pytest.param("if(id % 3 = 0, 0, id)", "id", ROWS, id="a busy title"),
        pytest.param(
            "if(id % 10 = 0, 0, id)", "0", ROWS * 9 // 10 + 1, id="one record resent"
        ),
        pytest.param("id DIV 5", "0", ROWS // 5, id="all records resent"),
    ],
)
def test_shuffle_reads_are_not_skewed(spark, tmp_path, title, second, counted):
    with configured(spark, LARGE_SCALE_CONF), recorded_events(
        spark, tmp_path
    ) as events:
        intervals = feeds.rating_history(
            make_constant_score_feed(spark, title, second)
        ).collect()
    assert sum(interval.record_count for interval in intervals) == counted
    avg_rows_per_partition = counted / int(
        LARGE_SCALE_CONF["spark.sql.shuffle.partitions"]
    )
    assert (
        max(events.per_task("Shuffle Read Metrics", "Total Records Read"))
        < 2 * avg_rows_per_partition
    )


@pytest.mark.parametrize(
    "second", ["id", "0"], ids=["among few copies", "among many copies"]
)
def test_handles_ties_nulls_and_duplicate_ids(spark, frame, second):
    ts = [
        datetime(2025, 1, 1) + timedelta(minutes=minutes)
        for minutes in (0, 1, 2, 30, 31)
    ]
    # The malformed records are synthetic.
    records = [
        *[(1, ts[0], "a", "7.5")] * 2,
        (9, ts[1], "a", " 7.50 "),
        (2, ts[1], "a", "1.0"),
        (None, ts[1], "a", "2.0"),
        (10, ts[1], "a", "7,5"),
        (1, ts[2], "a", "8"),
        (3, ts[3], "a", "8.0"),
        (4, ts[4], "a", "7.5"),
        (5, None, "a", "3.0"),
        (6, ts[4], "a", None),
        (None, ts[0], "b", "4.0"),
        (7, ts[1], "b", "5.0"),
        *[(8, ts[0], key, "6.0") for key in (None, "", "\\N")],
    ]
    edge_case_df = frame(
        RATING_FEED, [(update_id, ts[4], *rest, None) for update_id, *rest in records]
    )
    expected = [
        ("a", ts[0], ts[2], 7.5, 2),
        ("a", ts[2], ts[4], 8.0, 2),
        ("a", ts[4], None, 7.5, 1),
        ("b", ts[0], ts[1], None, 1),
        ("b", ts[1], None, 5.0, 1),
    ]
    history_df = feeds.rating_history(
        edge_case_df.union(make_constant_score_feed(spark, second=second))
    )
    assert_rows(history_df.filter("tconst IS NULL OR tconst NOT LIKE 'tt%'"), expected)


def test_empty_feed_produces_no_intervals(frame):
    assert_rows(feeds.rating_history(frame(RATING_FEED, [])), [])
