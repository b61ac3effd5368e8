"""Data profiling queries: types, summary statistics, nulls, duplicates, keys and join retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstrata.functions.parsing import empty_to_null
from filmstrata.operators import cleaning, dedup, joins, profile, validation
from filmstrata.operators.moments import describe_numbers
from filmstrata.operators.reshape import stack
from filmstrata.plans.joined import compute_gold_marginals
from filmstrata.schemas import KEY, MEASURES, RATINGS, TITLES
from filmstrata.sources.tables import read_with_merged_schema, read_catalog, read_tables

# Target schema of each bronze table after cleaning.
_BRONZE_SCHEMAS = {"bronze_titles": TITLES, "bronze_ratings": RATINGS}
_CATALOG_TABLES = ("catalog_titles", "catalog_ratings")


def infer_bronze_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each bronze column, both including and excluding null markers."""

    def infer_types(df: DataFrame) -> DataFrame:
        layout = profile.declared_layout(df.schema)
        return profile.profile_columns(df, layout, profile.inferred_types).drop(
            "data_type"
        )

    return stack(
        {
            name: infer_types(df)
            for name, df in read_tables(spark, data_dir, *_BRONZE_SCHEMAS).items()
        }
    )


def silver_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position, type, nullability and null count of every column in the silver files."""
    tables = {
        name: read_with_merged_schema(spark, data_dir, name) for name in _CATALOG_TABLES
    }
    return stack({name: profile.schema_report(df) for name, df in tables.items()})


def describe_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min and max of each bronze column."""
    tables = read_tables(spark, data_dir, *_BRONZE_SCHEMAS)
    return stack(
        {
            name: profile.profile_columns(df, profile.text_summary)
            for name, df in tables.items()
        }
    )


def describe_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min and max of each numeric gold column."""
    marginals = compute_gold_marginals(*read_catalog(spark, data_dir))
    return describe_numbers(marginals, MEASURES, weight=dedup.COPIES)


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check key uniqueness in each bronze table by comparing distinct key and row counts."""
    tables = read_tables(spark, data_dir, *_BRONZE_SCHEMAS)
    key = empty_to_null(F.col(KEY))
    return stack({name: profile.key_uniqueness(df, key) for name, df in tables.items()})


def null_counts_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per bronze column before and after cleaning to expose null markers."""
    return stack(
        {
            name: profile.profile_columns(
                df, profile.null_counts_before_after_cleaning(_BRONZE_SCHEMAS[name])
            )
            for name, df in read_tables(spark, data_dir, *_BRONZE_SCHEMAS).items()
        }
    )


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exact duplicate rows that the silver job removes from each table."""
    return stack(
        {
            name: dedup.duplicate_report(
                cleaning.clean_columns(df, _BRONZE_SCHEMAS[name])
            )
            for name, df in read_tables(spark, data_dir, *_BRONZE_SCHEMAS).items()
        }
    )


def genre_list_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by genre list length to determine how many genre columns silver needs."""
    tables = read_tables(spark, data_dir, "bronze_titles", "title_feed")
    return stack(
        {name: profile.count_list_lengths(df, "genres") for name, df in tables.items()}
    )


def cast_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw values that become null or are truncated when cast."""
    target_schemas = {**_BRONZE_SCHEMAS, "rating_feed": RATINGS}
    tables = read_tables(spark, data_dir, *target_schemas)
    return stack(
        {
            name: cleaning.count_cast_losses(df, target_schemas[name])
            for name, df in tables.items()
        }
    )


def join_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows retained, dropped and added by fan-out when joining titles to ratings."""
    return joins.join_retention(*read_catalog(spark, data_dir), KEY).withColumnsRenamed(
        {
            "left_rows": "title_rows",
            "right_rows": "rating_rows",
            "joined_rows": "gold_rows",
            "unmatched_left_rows": "unmatched_title_rows",
            "unmatched_right_rows": "unmatched_rating_rows",
        }
    )


def conflicting_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that still have multiple rows after deduplication, and the columns that differ."""
    tables = read_tables(spark, data_dir, *_CATALOG_TABLES)
    return stack(
        {name: validation.conflicting_keys(df, KEY) for name, df in tables.items()}
    )


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys dropped by the gold join: titles without a rating and ratings without a title."""
    return joins.find_unmatched_keys(
        *read_catalog(spark, data_dir), KEY, _CATALOG_TABLES
    )
