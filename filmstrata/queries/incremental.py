"""Incremental loads that update stored tables from monthly feed deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StringType, StructField, StructType

from filmstrata import schemas
from filmstrata.operators.reshape import align_to_schema
from filmstrata.plans import feeds, merges, partitioned, snapshots
from filmstrata.plans.joined import gold_rows
from filmstrata.schemas import KEY
from filmstrata.sources.keyed import KeyedTable
from filmstrata.sources.layers import Layer
from filmstrata.sources.partitions import read_partitioned
from filmstrata.sources.scratch import make_scratch_folder
from filmstrata.sources.tables import read_catalog, read_table, read_tables

_MERGED_TITLES_SCHEMA = StructType(
    [*schemas.CATALOG_TITLES, schemas.TITLE_FEED["change_id"]]
)
_DELIVERY_GENRES_SCHEMA = (
    "change_id bigint, delivery_month date, delivery_width int, "
    "genre_1 string, genre_2 string, genre_3 string, genre_4 string, genre_5 string"
)
_MONTH_END_GOLD_SCHEMA = StructType(
    [
        StructField(snapshots.MONTH_END_COLUMN, DateType()),
        *schemas.CATALOG_TITLES,
        StructField("genre_4", StringType()),
        StructField("genre_5", StringType()),
        *schemas.RATINGS.fields[1:],
    ]
)


def upsert_silver_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the rating feed into the silver ratings table and return the result."""
    table = KeyedTable(spark, make_scratch_folder(spark), KEY)
    merges.initialize_ratings(table, read_table(spark, data_dir, "catalog_ratings"))
    merges.merge_ratings(table, read_table(spark, data_dir, "rating_feed"))
    return merges.current_ratings(table)


def merge_silver_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge inserts, updates and deletes into the silver titles table and return the result."""
    table = KeyedTable(spark, make_scratch_folder(spark), KEY)
    merges.start_titles(table, read_table(spark, data_dir, "catalog_titles"))
    merges.merge_titles(table, read_table(spark, data_dir, "title_feed"))
    return align_to_schema(merges.read_current_titles(table), _MERGED_TITLES_SCHEMA)


def refresh_gold_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh gold incrementally from both feeds. The returned table matches a full rebuild."""
    tables = merges.IncrementalGold.under(spark, make_scratch_folder(spark))
    tables.start(*read_catalog(spark, data_dir))
    tables.apply(**read_tables(spark, data_dir, "title_feed", "rating_feed"))
    return align_to_schema(tables.gold.read(), schemas.GOLD)


def refresh_gold_one_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write gold partitioned by type, refresh only the movie ratings, and return all partitions."""
    path = make_scratch_folder(spark)
    partitioned.store_gold_by_type(gold_rows(*read_catalog(spark, data_dir)), path)
    partitioned.refresh_type_partition(
        path, "movie", read_table(spark, data_dir, "rating_feed")
    )
    gold_df = partitioned.read_gold_by_type(spark, path)
    return gold_df.select(KEY, "titletype", "primarytitle", "averagerating", "numvotes")


def append_widened_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append deliveries, evolving the schema as genre lists grow, and return the genre columns."""
    path = make_scratch_folder(spark)
    output_schema = StructType.fromDDL(_DELIVERY_GENRES_SCHEMA)
    feed = read_table(spark, data_dir, "title_feed")
    deliveries = feeds.deliveries(feed)
    for month, delivery_df in deliveries.items():
        partitioned.write_delivery_partition(path, month, delivery_df)
    # An empty feed writes no partitions, so there is no table to read back.
    return align_to_schema(
        partitioned.read_deliveries(spark, path) if deliveries else feed, output_schema
    )


def rating_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each title's rating history with validity intervals (SCD Type 2)."""
    history = feeds.rating_history(read_table(spark, data_dir, "rating_feed"))
    silver = Layer(make_scratch_folder(spark))
    silver.write(history, "rating_history")
    return silver.read(spark, "rating_history", history.schema)


def gold_as_of_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write month-end gold snapshots by publication date and return them with five genre columns."""
    path = make_scratch_folder(spark)
    feed_tables = read_tables(spark, data_dir, "title_feed", "rating_feed")
    snapshots.store_month_end_snapshots(
        *read_catalog(spark, data_dir), **feed_tables, path=path
    )
    return align_to_schema(read_partitioned(spark, path), _MONTH_END_GOLD_SCHEMA)


def weekly_vote_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's week-over-week change in vote count, including decreases."""
    return feeds.compute_weekly_vote_gains(read_table(spark, data_dir, "rating_feed"))
