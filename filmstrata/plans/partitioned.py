"""Tables updated one partition at a time: gold by title type, and titles by delivery month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstrata.operators.cleaning import clean_columns
from filmstrata.operators.joins import join_group_summary
from filmstrata.operators.reshape import max_list_length
from filmstrata.plans import feeds
from filmstrata.plans.silver import split_genres
from filmstrata.schemas import GENRES, KEY, TITLES
from filmstrata.sources import filesystem
from filmstrata.sources.partitions import (
    to_partition_value,
    overwrite_partitioned,
    read_partitioned,
    replace_partitions,
)

TYPE_PARTITION_COLUMN = "type"


def store_gold_by_type(gold: DataFrame, path: str) -> None:
    """Overwrite the gold table with one partition per title type, including null."""
    with_partition = gold.withColumn(
        TYPE_PARTITION_COLUMN, to_partition_value(F.col("titletype"))
    )
    overwrite_partitioned(with_partition, path, TYPE_PARTITION_COLUMN)


def read_gold_by_type(spark: SparkSession, path: str) -> DataFrame:
    """Read all partitions of the gold table and drop the partition column."""
    return read_partitioned(spark, path).drop(TYPE_PARTITION_COLUMN)


def refresh_type_partition(
    path: str, titletype: str | None, rating_feed: DataFrame
) -> None:
    """Update the rows of one title type with the latest valid rating for each key, if any.

    Only that type's partition is read and replaced, and no rows are inserted or deleted.
    """
    gold = read_partitioned(rating_feed.sparkSession, path)
    partition = gold.filter(
        F.col(TYPE_PARTITION_COLUMN)
        == to_partition_value(F.lit(titletype).cast("string"))
    )

    rating_columns = ["averagerating", "numvotes"]
    latest = feeds.get_latest_records(feeds.get_valid_ratings(rating_feed), "update_id")
    joined = join_group_summary(
        partition,
        latest.select(KEY, F.struct(*rating_columns).alias("_fresh")),
        [KEY],
        "left",
    )
    refreshed = joined.withColumns(
        {name: F.coalesce(f"_fresh.{name}", name) for name in rating_columns}
    )
    replace_partitions(refreshed.drop("_fresh"), path, TYPE_PARTITION_COLUMN)


def write_delivery_partition(path: str, month: date, delivery: DataFrame) -> int:
    """Clean a month's title records, split their genres and write them to that month's partition.

    The partition is overwritten even if the delivery is empty; other months are left untouched.
    Returns the number of genre columns the delivery required.
    """
    cleaned = clean_columns(delivery, TITLES)
    genre_width = max_list_length(cleaned, GENRES)
    titles = split_genres(
        cleaned.withColumn("delivery_width", F.lit(genre_width)), genre_width
    )
    titles.write.parquet(
        filesystem.join(path, f"{feeds.DELIVERY_MONTH_COLUMN}={month}"), "overwrite"
    )
    return genre_width


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read all deliveries with schema merging; columns missing from a delivery are null."""
    return spark.read.option("mergeSchema", True).parquet(path)
