"""Queries that replay stored feeds through the streaming jobs, restarting after each batch."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from filmstrata.schemas import KEY
from filmstrata.sources.keyed import KeyedTable
from filmstrata.sources.scratch import make_scratch_folder
from filmstrata.sources.tables import read_table, read_tables
from filmstrata.streaming import jobs
from filmstrata.streaming.backfill import backfill
from filmstrata.streaming.pairing import RatingPairs


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate incoming title records, split their genres and append to silver."""
    return spark.read.parquet(
        _run_streaming_job(spark, data_dir, jobs.silver_titles, "title_feed")
    )


def stream_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest rating for each title, handling late and duplicate records."""
    output_path = _run_streaming_job(
        spark, data_dir, jobs.current_ratings, "rating_feed"
    )
    return KeyedTable(spark, output_path, KEY).read()


def stream_gold_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the rating stream to the static titles table and append the result to gold."""
    job = partial(
        jobs.gold_ratings, titles=read_table(spark, data_dir, "catalog_titles")
    )
    return spark.read.parquet(_run_streaming_job(spark, data_dir, job, "rating_feed"))


def stream_title_rating_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the two streams, matching title inserts and updates to the following week's ratings."""
    output_path = _run_streaming_job(
        spark, data_dir, jobs.first_week_ratings, "title_feed", "rating_feed"
    )
    return RatingPairs(spark, output_path).read()


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null values and late records in the rating stream per day."""
    output_path = _run_streaming_job(spark, data_dir, jobs.feed_quality, "rating_feed")
    return KeyedTable(spark, output_path, "feed_date").read()


def stream_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the rating histogram incrementally, rebinning a title when its rating changes."""
    output_path = _run_streaming_job(
        spark, data_dir, jobs.live_histogram, "rating_feed"
    )
    return jobs.read_live_histogram(spark, output_path)


def _run_streaming_job(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., StreamingQuery],
    *feed_names: str,
) -> str:
    """Replay the named feeds through a streaming job and return its new output folder."""
    output_path = make_scratch_folder(spark)
    backfill(spark, job, read_tables(spark, data_dir, *feed_names), output_path)
    return output_path
