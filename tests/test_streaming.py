"""Streaming jobs neither lose nor duplicate records across restarts or out-of-order arrivals."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstrata.queries import streams_sql
from filmstrata.session import configured
from filmstrata.sources.keyed import KeyedTable
from filmstrata.sources.tables import read_table, read_tables
from filmstrata.streaming import jobs
from filmstrata.streaming.io import StreamRun, read_inbox
from filmstrata.streaming.live_bins import LiveHistogram
from filmstrata.streaming.pairing import RatingPairs
from tests.support import assert_matches_sql, assert_rows, recorded_events

RECORDS_SCHEMA = (
    "feed string, change_id bigint, update_id bigint, published_at timestamp_ntz, tconst string, "
    "titletype string, averagerating double, numvotes int"
)
START = datetime(2025, 1, 6)

# Lower the threshold so that only batches of a few records are broadcast.
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "16k"}


def appended(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output)


def keyed(key: str, spark: SparkSession, output: str) -> DataFrame:
    return KeyedTable(spark, output, key).read()


def paired(spark: SparkSession, output: str) -> DataFrame:
    return RatingPairs(spark, output).read()


# Job name -> (input feeds, output reader, SQL for the expected final result).
JOBS = {
    "silver_titles": (["title_feed"], appended, streams_sql.STREAM_BRONZE_TO_SILVER),
    "gold_ratings": (["rating_feed"], appended, streams_sql.STREAM_GOLD_JOIN),
    "feed_quality": (
        ["rating_feed"],
        partial(keyed, "feed_date"),
        streams_sql.STREAM_FEED_QUALITY,
    ),
    "current_ratings": (
        ["rating_feed"],
        partial(keyed, "tconst"),
        streams_sql.STREAM_LATEST_RATINGS,
    ),
    "live_histogram": (
        ["rating_feed"],
        jobs.read_live_histogram,
        streams_sql.STREAM_RATING_HISTOGRAM,
    ),
    "first_week_ratings": (
        ["title_feed", "rating_feed"],
        paired,
        streams_sql.STREAM_TITLE_RATING_JOIN,
    ),
}


def remove_batch_commit(checkpoint_dir: Path, batch_id: int) -> None:
    """Simulate a failure after a batch is written but before it is committed to the checkpoint."""
    for file_name in (str(batch_id), f".{batch_id}.crc"):
        (checkpoint_dir / "commits" / file_name).unlink()


@pytest.mark.parametrize("name", JOBS)
def test_batch_replay_and_out_of_order_data_do_not_affect_output(
    spark, odd_dir, tmp_path, name
):
    feed_names, read_output, expected_sql = JOBS[name]
    feeds, job = read_tables(spark, odd_dir, *feed_names), getattr(jobs, name)
    if job is jobs.gold_ratings:
        job = partial(job, titles=read_table(spark, odd_dir, "catalog_titles"))
    checkpoint_dir = tmp_path / "checkpoint"
    output = str(tmp_path / "output")

    def write_input_and_run_job(id_parity: int) -> None:
        streams = {}
        for feed_name, feed_df in feeds.items():
            inbox = str(tmp_path / feed_name)
            feed_df.filter(F.col(feed_df.columns[0]) % 2 == id_parity).write.parquet(
                inbox, "append"
            )
            streams[feed_name] = read_inbox(spark, inbox, feed_df.schema)
        job(
            StreamRun(str(checkpoint_dir), partitions=2), output, **streams
        ).awaitTermination()

    write_input_and_run_job(0)
    remove_batch_commit(checkpoint_dir, 0)
    write_input_and_run_job(1)
    assert_matches_sql(read_output(spark, output), expected_sql, odd_dir)


def test_running_stream_updates_table_without_changing_session_conf(
    spark, odd_dir, tmp_path
):
    feed_df = read_table(spark, odd_dir, "rating_feed")
    inbox = str(tmp_path / "inbox")
    output = str(tmp_path / "output")
    feed_df.limit(0).write.parquet(inbox)
    config = StreamRun(
        str(tmp_path / "checkpoint"), interval="100 milliseconds", partitions=1
    )
    conf_before = spark.conf.getAll
    query = jobs.feed_quality(config, output, read_inbox(spark, inbox, feed_df.schema))
    try:
        assert spark.conf.getAll == conf_before
        for append_count in (1, 2):
            feed_df.write.parquet(inbox, "append")
            query.processAllAvailable()
            record_count = (
                keyed("feed_date", spark, output).agg(F.sum("record_count")).first()[0]
            )
            assert record_count == append_count * feed_df.count()
    finally:
        query.stop()


def make_title_and_rating_rows(
    record_id: int, key: str, published_at: datetime
) -> list[tuple]:
    return [
        ("titles", record_id, None, published_at, key, "movie", None, None),
        ("ratings", None, record_id, published_at, key, None, 7.5, 10),
    ]


def count_shuffled_rows(events) -> int:
    return sum(events.per_task("Shuffle Write Metrics", "Shuffle Records Written"))


def test_small_batch_updates_histogram_without_shuffling_existing_titles(
    spark, frame, tmp_path
):
    histogram = LiveHistogram(spark, str(tmp_path / "output"))
    keys_df = spark.range(50_000).select(F.col("id").cast("string").alias("tconst"))
    for batch_id, score in enumerate([9.0, 1.0]):
        histogram.add_batch(keys_df.withColumn("averagerating", F.lit(score)), batch_id)

    batch_df = frame("tconst string, averagerating double", [("1", 10.0), ("new", 1.2)])
    with configured(spark, LOW_BROADCAST_THRESHOLD_CONF), recorded_events(
        spark, tmp_path
    ) as events:
        histogram.add_batch(batch_df, 2)
    assert count_shuffled_rows(events) < 100
    histogram.add_batch(batch_df, 2)
    assert_rows(
        histogram.read().filter("title_count != 0"), [(2, 1.0, 50_000), (19, 9.5, 1)]
    )
    assert len(histogram.superseded_folders()) == 2


def test_small_batch_joins_without_shuffling_history(spark, frame, tmp_path):
    pairs = RatingPairs(spark, str(tmp_path / "output"))
    history = [
        record
        for n in range(30_000)
        for record in make_title_and_rating_rows(n, str(n), START)
    ]
    pairs.add_batch(frame(RECORDS_SCHEMA, history), 0)
    with configured(spark, LOW_BROADCAST_THRESHOLD_CONF), recorded_events(
        spark, tmp_path
    ) as events:
        pairs.add_batch(
            frame(RECORDS_SCHEMA, make_title_and_rating_rows(-1, "7", START)), 1
        )
    assert count_shuffled_rows(events) < 100

    def read_title_pairs() -> DataFrame:
        return pairs.read().filter("tconst = '7'").select("change_id", "update_id")

    assert_rows(read_title_pairs(), [(7, 7), (7, -1), (-1, 7), (-1, -1)])
    (tmp_path / "output" / "pairs" / "batch=1" / "_SUCCESS").unlink()
    assert_rows(read_title_pairs(), [(7, 7)])


def test_compacted_and_expired_batches_are_listed_as_superseded(spark, frame, tmp_path):
    pairs = RatingPairs(spark, str(tmp_path))
    days = range(18)
    for day in [*days, days[-1]]:
        pairs.add_batch(
            frame(
                RECORDS_SCHEMA,
                make_title_and_rating_rows(day, "tt1", START + timedelta(day)),
            ),
            day,
        )
    expected = [
        (title_day, day)
        for title_day in days
        for day in days
        if 0 <= day - title_day < 7
    ]
    assert_rows(pairs.read().select("change_id", "update_id"), expected)

    compacted = set(pairs.superseded_folders(START + timedelta(25)))
    assert compacted == {
        f"{tmp_path}/records/batches=1/first={day}" for day in range(16)
    }
    expired = (
        set(pairs.superseded_folders(START + timedelta(25, seconds=1))) - compacted
    )
    assert expired == {f"{tmp_path}/records/batches=16/first=0"}
