"""Source data quality checks and load audits that run alongside the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmstrata.operators.validation import find_changed_keys
from filmstrata.plans import lineage, merges, monitoring
from filmstrata.schemas import KEY
from filmstrata.sources.keyed import KeyedTable
from filmstrata.sources.scratch import make_scratch_folder
from filmstrata.sources.tables import (
    read_with_merged_schema,
    read_catalog,
    read_table,
    read_tables,
)


def bronze_file_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count skipped, accepted and rejected lines per raw file to find files needing redelivery."""
    return monitoring.summarize_file_health(read_table(spark, data_dir, "bronze_lines"))


def trace_lines_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the lineage of each raw line to gold or to the step that drops it."""
    return lineage.trace_lines(read_table(spark, data_dir, "bronze_lines"))


def near_miss_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ratings dropped from gold only because their join key differs in case or spaces."""
    return monitoring.find_near_miss_keys(*read_catalog(spark, data_dir))


def silver_title_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles added, removed or changed by the title feed merge, with the changed columns."""
    before_df = read_with_merged_schema(spark, data_dir, "catalog_titles")
    table = KeyedTable(spark, make_scratch_folder(spark), KEY)
    merges.start_titles(table, before_df)
    merges.merge_titles(table, read_table(spark, data_dir, "title_feed"))
    return find_changed_keys(
        before_df, merges.read_current_titles(table).drop("change_id"), KEY
    )


def feed_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival latency per feed and month to help set a late-data threshold."""
    return monitoring.compute_arrival_delays(
        read_tables(spark, data_dir, "title_feed", "rating_feed")
    )


def rating_drift_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the rating distribution between consecutive monthly deliveries."""
    return monitoring.compute_score_drift(read_table(spark, data_dir, "rating_feed"))
