"""Test that estimates and samples stay within their documented bounds against exact results."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmstrata.operators import sketches
from filmstrata.operators.sampling import sample_join, sample_per_group
from filmstrata.queries import estimates
from filmstrata.queries.sql_fragments import GOLD, text
from tests.brute_force import kernel_density
from tests.support import assert_rows, connect_duckdb, exact

KEYED_FEED = f"(SELECT * FROM rating_feed WHERE {text('tconst')} IS NOT NULL)"


def about(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def assert_percentile_rank(
    value: float, pct: int, values: np.ndarray, weights: np.ndarray
) -> None:
    total_weight = weights.sum()
    assert value in values
    assert weights[values < value].sum() <= (pct / 100 + 0.001) * total_weight + 1
    assert weights[values <= value].sum() >= (pct / 100 - 0.001) * total_weight - 1


def test_distinct_keys_per_table(spark, on_all_data):
    def check(data_dir: str) -> None:
        actual = estimates.approx_key_uniqueness(spark, data_dir).collect()
        assert len(actual) == 4
        for table_name, row_count, key_count in actual:
            sql = (
                f"SELECT count(*), count(DISTINCT nullif(tconst, '')) FROM {table_name}"
            )
            exact_row_count, exact_key_count = exact(sql, data_dir).iloc[0]
            assert (row_count, key_count) == (exact_row_count, about(exact_key_count))

    on_all_data(check)


def test_duplicates_do_not_affect_high_cardinality_estimate(spark):
    keys_df = spark.range(200_000).select(F.col("id").cast("string").alias("key"))
    baseline = sketches.approx_key_uniqueness(keys_df, "key").first()
    with_duplicates = sketches.approx_key_uniqueness(
        keys_df.union(keys_df).repartition(3), "key"
    ).first()
    assert (
        baseline.approx_distinct_keys
        == with_duplicates.approx_distinct_keys
        == about(200_000)
    )


def test_distinct_titles_per_period(spark, on_all_data):
    sql = f"""SELECT CASE grouping(month, day) WHEN 0 THEN 'day' WHEN 1 THEN 'month'
                          ELSE 'total' END,
                     coalesce(day, month), count(*), count(DISTINCT tconst)
              FROM (SELECT *, received_at::DATE AS day, date_trunc('month', day)::DATE AS month
                    FROM {KEYED_FEED})
              GROUP BY ROLLUP (month, day) HAVING count(*) > 0"""

    def check(data_dir: str) -> None:
        with connect_duckdb(data_dir) as connection:
            expected = {
                row[:2]: (row[2], about(row[3]))
                for row in connection.sql(sql).fetchall()
            }
        actual = estimates.approx_distinct_by_period(spark, data_dir).collect()
        assert len(actual) == len(expected)
        assert {row[:2]: row[2:] for row in actual} == expected

    on_all_data(check)


def test_gold_quantile_rank_error_is_within_tolerance(spark, on_all_data):
    def check(data_dir: str) -> None:
        gold_pdf = exact(f"SELECT * FROM {GOLD}", data_dir)
        actual = estimates.approx_gold_quantiles(spark, data_dir).collect()
        assert len(actual) == 30
        for column, pct, count, value in actual:
            values = gold_pdf[column].to_numpy(float, na_value=np.nan)
            values = values[np.isfinite(values)]
            assert count == len(values)
            if count:
                assert_percentile_rank(value, pct, values, np.ones(count))
            else:
                assert value is None

    on_all_data(check)


def test_quantiles_respect_heavy_tailed_weights(frame):
    rng = np.random.default_rng(3)
    values = rng.normal(size=40_000)
    weights = (rng.pareto(0.6, 40_000) + 1).astype(int)
    weighted_df = frame(
        "x double, copies bigint", zip(values.tolist(), weights.tolist())
    )
    for row in sketches.approx_percentiles(
        weighted_df, ["x"], [1, 25, 50, 75, 99], "copies"
    ).collect():
        assert row.value_count == weights.sum()
        assert_percentile_rank(row.approx_value, row.pct, values, weights)


def test_detects_all_hot_keys_with_exact_counts(spark, on_all_data):
    def check(data_dir: str) -> None:
        counts = Counter(exact(f"SELECT tconst FROM {KEYED_FEED}", data_dir).tconst)
        total_rows = counts.total()
        expected = [
            (key, n, total_rows)
            for key, n in counts.items()
            if n >= 0.0015 * total_rows
        ]
        assert_rows(estimates.approx_hot_keys(spark, data_dir), expected)

    on_all_data(check)


def test_vote_density_error_is_within_one_percent_of_peak(spark, on_all_data):
    def check(data_dir: str) -> None:
        votes = exact(
            "SELECT numvotes FROM catalog_ratings WHERE numvotes >= 1", data_dir
        ).numvotes
        actual = (
            estimates.approx_vote_density(spark, data_dir)
            .orderBy("point_no")
            .toPandas()
        )
        if votes.empty:
            assert actual.empty
            return
        grid_points, density = kernel_density(np.log10(votes.to_numpy(float)))
        np.testing.assert_allclose(actual.log_votes, grid_points)
        np.testing.assert_allclose(
            actual.approx_density, density, rtol=0, atol=density.max() / 100
        )

    on_all_data(check)


def test_plot_sample_is_drawn_from_gold_without_replacement(spark, on_all_data):
    sql = f"""SELECT titletype, tconst, startyear, runtimeminutes, averagerating, numvotes
              FROM {GOLD}"""

    def normalize_row(row: tuple) -> str:
        # Compare by repr because NaN != NaN. Adding zero normalizes -0.0 to 0.0.
        return repr(
            [value + 0 if isinstance(value, float) else value for value in row[:6]]
        )

    def check(data_dir: str) -> None:
        with connect_duckdb(data_dir) as connection:
            gold_rows = connection.sql(sql).fetchall()
        sample = estimates.gold_plot_sample(spark, data_dir).collect()
        assert Counter(map(normalize_row, sample)) <= Counter(
            map(normalize_row, gold_rows)
        )
        type_counts = Counter(row[0] for row in gold_rows)
        expected = {
            (title_type, n, n / min(n, 200)): min(n, 200)
            for title_type, n in type_counts.items()
        }
        assert (
            Counter((row.titletype, row.type_rows, row.weight) for row in sample)
            == expected
        )

    on_all_data(check)


def test_group_sample_respects_weights_and_is_independent_of_partitioning(frame):
    rows = [
        (group, item, 1 if item else 10) for group in range(300) for item in range(21)
    ]
    weighted_df = frame("kind int, item int, copies bigint", rows)
    sample = sample_per_group(weighted_df, ["kind"], size=6).collect()
    assert np.mean([row.item == 0 for row in sample]) == pytest.approx(1 / 3, abs=0.04)
    assert_rows(sample_per_group(weighted_df.repartition(5), ["kind"], size=6), sample)


def test_join_sample_is_uniform_over_row_subsets(frame):
    # Sample 2 of the 7 joined rows per group: a 2x3 many-to-many match plus a one-to-one match.
    groups = range(4200)
    left_rows = [
        (group, 2 * group + (name == "c"), name) for group in groups for name in "abc"
    ]
    right_rows = [
        (2 * group + (name == "z"), name) for group in groups for name in "wxyz"
    ]
    sample = sample_join(
        frame("kind int, key int, first string", left_rows),
        frame("key int, second string", right_rows),
        "key",
        by=["kind"],
        size=2,
    ).toPandas()
    subset_counts = Counter(
        (sample["first"] + sample["second"]).groupby(sample.kind).apply(frozenset)
    )
    assert len(subset_counts) == 21 and all(
        len(subset) == 2 for subset in subset_counts
    )
    assert list(subset_counts.values()) == pytest.approx([200] * 21, abs=55)
