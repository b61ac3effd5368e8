"""Readers for the input tables, each stored as ``<name>.parquet`` in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmstrata import schemas
from filmstrata.sources import filesystem

TABLE_SCHEMAS = {
    "bronze_lines": schemas.LINES,
    "bronze_lines_later": schemas.LINES,
    "bronze_titles": schemas.RAW_TITLES,
    "bronze_ratings": schemas.RAW_RATINGS,
    "catalog_titles": schemas.CATALOG_TITLES,
    "catalog_ratings": schemas.RATINGS,
    "title_feed": schemas.TITLE_FEED,
    "rating_feed": schemas.RATING_FEED,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    path = filesystem.join(data_dir, f"{name}.parquet")
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def read_with_merged_schema(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, merging the schemas of its files to include undeclared columns."""
    return spark.read.parquet(
        filesystem.join(data_dir, f"{name}.parquet"), mergeSchema=True
    )


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read multiple input tables into a dict keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def read_catalog(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the silver titles and ratings tables."""
    return (
        read_table(spark, data_dir, "catalog_titles"),
        read_table(spark, data_dir, "catalog_ratings"),
    )
