"""Approximate and sampling queries for cases where exact results are too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstrata.functions.parsing import known, empty_to_null
from filmstrata.operators import sketches
from filmstrata.operators.dedup import COPIES
from filmstrata.operators.density import estimate_density
from filmstrata.operators.reshape import stack
from filmstrata.operators.sampling import sample_join
from filmstrata.plans.joined import compute_gold_marginals
from filmstrata.schemas import KEY, MEASURES
from filmstrata.sources.layers import Layer
from filmstrata.sources.scratch import make_scratch_folder
from filmstrata.sources.tables import read_catalog, read_table, read_tables


def approx_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts with approximate distinct key counts for both raw tables and both feeds."""
    table_names = ("bronze_titles", "bronze_ratings", "title_feed", "rating_feed")
    tables = read_tables(spark, data_dir, *table_names)
    key = empty_to_null(F.col(KEY))
    return stack(
        {name: sketches.approx_key_uniqueness(df, key) for name, df in tables.items()}
    )


def approx_distinct_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct rated titles per day, per month and overall from stored daily sketches."""
    daily_sketches = sketches.build_daily_key_sketches(
        _read_ratings_with_key(spark, data_dir), KEY, "received_at"
    )
    sketch_layer = Layer(make_scratch_folder(spark))
    sketch_layer.write(daily_sketches, "rated_titles_per_day")
    stored_sketches = sketch_layer.read(
        spark, "rated_titles_per_day", daily_sketches.schema
    )
    estimates = sketches.estimate_distinct_keys_by_period(stored_sketches)
    return estimates.withColumnsRenamed(
        {"row_count": "record_count", "approx_keys": "approx_titles"}
    )


def approx_gold_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles, p1 and p99 of the numeric gold columns, with at most 0.1% rank error."""
    marginals = compute_gold_marginals(*read_catalog(spark, data_dir))
    return sketches.approx_percentiles(marginals, MEASURES, [1, 25, 50, 75, 99], COPIES)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that account for at least 0.15% of the rating feed and would skew joins."""
    hot_keys = sketches.find_frequent_keys(
        _read_ratings_with_key(spark, data_dir), KEY, share=0.0015
    )
    return hot_keys.toDF(KEY, "approx_records", "total_records")


def approx_vote_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of log10 vote counts, with error within 1% of the peak density."""
    ratings_with_votes = read_table(spark, data_dir, "catalog_ratings").filter(
        F.col("numvotes") >= 1
    )
    log_votes = ratings_with_votes.select(F.log10("numvotes").alias("log_votes"))
    curve = estimate_density(log_votes, "log_votes", exact=False)
    return curve.toDF("point_no", "log_votes", "approx_density")


def gold_plot_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 200 gold rows per title type, with weights, for scatter plots."""
    titles, ratings = read_catalog(spark, data_dir)
    plot_titles = titles.select("titletype", KEY, "startyear", "runtimeminutes")
    sample = sample_join(plot_titles, ratings, KEY, by=["titletype"], size=200)
    type_rows = F.col("group_rows").alias("type_rows")
    return sample.select(
        *plot_titles.columns, "averagerating", "numvotes", type_rows, "weight"
    )


def _read_ratings_with_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_feed").filter(
        known(F.col(KEY)).isNotNull()
    )
