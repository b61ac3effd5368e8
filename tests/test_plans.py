"""Query plans scale to large tables through pruned scans, partial aggregation and skew handling."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata import queries
from filmstrata.operators import joins
from filmstrata.operators.correlation import compute_join_rank_correlations
from filmstrata.operators.dedup import COPIES, deduplicate_with_counts
from filmstrata.operators.moments import describe_numbers, compute_join_moments
from filmstrata.operators.sampling import sample_join
from filmstrata.plans import feeds
from filmstrata.session import configured
from filmstrata.sources.keyed import KeyedTable
from filmstrata.sources.tables import read_table
from tests.support import LARGE_SCALE_CONF, final_plan, physical_plan

ROWS = 90_000

QUERIES = queries.get_queries_by_name()


@pytest.fixture
def skewed(spark) -> Iterator[DataFrame]:
    """Yield a DataFrame in which every third row has key 0 and all other keys are unique."""
    row_id = F.col("id")
    with configured(spark, LARGE_SCALE_CONF):
        yield spark.range(ROWS, numPartitions=8).select(
            F.when(row_id % 3 == 0, 0).otherwise(row_id).alias("key"),
            F.hash(row_id).alias("x"),
        )


def untruncated_plan(df: DataFrame) -> str:
    with configured(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        return physical_plan(df)


def scanned_columns(df: DataFrame) -> set[str]:
    read_schemas = ",".join(
        re.findall(r"ReadSchema: struct<(.*)>", untruncated_plan(df))
    )
    return set(re.findall(r"(\w+):", read_schemas))


@pytest.mark.parametrize(
    "name", ["approx_gold_quantiles", "approx_hot_keys", "gold_plot_sample"]
)
def test_approximate_queries_avoid_cartesian_and_nested_loop_joins(
    spark, odd_dir, name
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin",
        untruncated_plan(QUERIES[name](spark, odd_dir)),
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("titles_by_type", {"titletype"}),
        ("join_retention", {"tconst"}),
        ("year_boxplot", {"startyear", "endyear"}),
        ("rating_histogram", {"averagerating"}),
        ("rating_coverage", {"tconst", "titletype", "startyear"}),
    ],
)
def test_unused_columns_are_pruned(spark, sample_dir, name, columns):
    assert scanned_columns(QUERIES[name](spark, sample_dir)) == columns


@pytest.mark.parametrize(
    "name", ["describe_gold", "gold_correlation_matrix", "approx_gold_quantiles"]
)
def test_gold_statistics_do_not_scan_primary_title(spark, sample_dir, name):
    assert "primarytitle" not in scanned_columns(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("top_titles_per_genre", r"GreaterThanOrEqual\(numvotes"),
        ("year_outliers", r"LessThan(OrEqual)?\(endyear"),
    ],
)
def test_filters_are_pushed_down(spark, sample_dir, name, condition):
    assert re.search(
        f"PushedFilters: .*{condition}",
        untruncated_plan(QUERIES[name](spark, sample_dir)),
    )


def test_feed_is_parsed_once_and_partially_aggregated_before_single_shuffle(
    spark, sample_dir
):
    valid_df = feeds.get_valid_ratings(read_table(spark, sample_dir, "rating_feed"))
    _, before_shuffle = untruncated_plan(
        feeds.get_latest_records(valid_df, "update_id")
    ).split("Exchange")
    assert "partial_max" in before_shuffle
    assert before_shuffle.count("RLIKE") == 2


def test_skew_join_splits_hot_key_on_either_side(spark, skewed):
    unique_keys = spark.range(ROWS).toDF("key")
    assert "skew=true" in final_plan(joins.join_on_key(skewed, unique_keys, "key"))
    assert "skew=true" in final_plan(joins.join_on_key(unique_keys, skewed, "key"))


def test_group_summary_join_splits_hot_key(skewed):
    assert "skew=true" in final_plan(
        joins.join_group_summary(
            skewed, deduplicate_with_counts(skewed, ["key"]), ["key"]
        )
    )


def test_read_after_upsert_splits_hot_key(spark, skewed, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key")
    table.overwrite(skewed)
    table.upsert(skewed.filter(F.col("key") == 1))
    with configured(spark, {"spark.sql.files.minPartitionNum": "8"}):
        assert "skew=true" in final_plan(table.read())


def test_left_join_salts_hot_key_on_right_side(spark, skewed):
    joined_df = joins.join_on_key(spark.range(ROWS).toDF("key"), skewed, "key", "left")
    rows_per_task = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == ROWS + ROWS // 3 - 1
    assert max(rows_per_task) < ROWS / 5


def test_join_statistics_scale_to_a_billion_pairs(skewed):
    right = skewed.withColumnRenamed("x", "y")
    num_pairs = (ROWS // 3) ** 2 + ROWS * 2 // 3
    assert joins.join_retention(skewed, right, "key").first().joined_rows == num_pairs
    assert (
        compute_join_moments(skewed, right, "key", [("x", "y")]).first().pair_count
        == num_pairs
    )
    weighted_df = joins.weight_by_match_count(skewed, right, "key")
    assert (
        describe_numbers(weighted_df, ["y"], weight=COPIES).first().value_count
        == num_pairs
    )
    assert (
        compute_join_rank_correlations(skewed, right, "key", ["x", "y"])
        .first()
        .pair_count
        == num_pairs
    )
    sample = sample_join(
        skewed.withColumn("kind", F.lit(0)), right, "key", ["kind"], size=5
    )
    assert [row.group_rows for row in sample.collect()] == [num_pairs] * 5
