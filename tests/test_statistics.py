"""The statistics used in plots match NumPy and pandas, including on numerical edge cases."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from filmstrata.operators.boxplot import boxplot
from filmstrata.operators.correlation import (
    correlation_matrix,
    correlations,
    compute_join_rank_correlations,
)
from filmstrata.operators.density import estimate_density
from filmstrata.operators.histogram import equal_width_bin_edges, histogram
from filmstrata.operators.moments import (
    all_pairs,
    describe_numbers,
    compute_join_moments,
    compute_moments,
)
from filmstrata.operators.regression import fit_linear_regression
from filmstrata.operators.trimming import trim_outliers
from tests.brute_force import kernel_density, trim
from tests.support import assert_rows


@pytest.fixture
def random() -> np.random.Generator:
    return np.random.default_rng(7)


def test_histogram_matches_numpy_for_values_on_bin_edges(frame):
    values = [n / 10 for n in range(10, 101)]
    counts, edges = np.histogram(values, 20)
    bins = histogram(frame("x double", [*values, None, math.nan, math.inf]), "x")
    expected = zip(range(20), edges[:-1].tolist(), edges[1:].tolist(), counts.tolist())
    assert sorted(map(tuple, bins.drop("share").collect())) == list(expected)


def test_histogram_centers_bins_on_constant_value(frame):
    bins = sorted(histogram(frame("x double", [3.0, 3.0]), "x").collect())
    assert (bins[0].bin_start, bins[-1].bin_end) == (2.5, 3.5)
    assert [row.row_count for row in bins] == np.histogram([3.0, 3.0], 20)[0].tolist()


def test_histogram_excludes_values_outside_explicit_edges(frame):
    bins = histogram(
        frame("x double", [-1.0, 0.0, 5.0, 10.0, 11.0]),
        "x",
        equal_width_bin_edges(0, 10, 2),
    )
    assert_rows(bins.select("bin_no", "row_count"), [(0, 1), (1, 2)])


@pytest.mark.parametrize(("exact", "tolerance"), [(True, 1e-12), (False, 0.003)])
def test_density_matches_brute_force_kde(frame, random, exact, tolerance):
    values = random.lognormal(size=3000)
    curve = estimate_density(frame("x double", values.tolist()), "x", exact=exact)
    actual = curve.orderBy("point_no").toPandas()
    grid, density = kernel_density(values)
    np.testing.assert_allclose(actual.x, grid)
    np.testing.assert_allclose(
        actual.density, density, rtol=0, atol=tolerance * density.max()
    )


def test_density_is_empty_for_constant_column(frame):
    assert estimate_density(frame("x double", [0.1] * 3), "x").count() == 0


def test_weighted_quartiles_match_expanded_rows(frame, random):
    values = random.normal(0, 1e4, 500)
    weights = random.integers(1, 9, 500)
    weighted_df = frame(
        "x double, copies bigint", zip(values.tolist(), weights.tolist())
    )
    stats = boxplot(weighted_df, ["x"], weight="copies").first()
    assert stats.value_count == weights.sum()
    expected = np.percentile(values.repeat(weights), [25, 50, 75])
    assert [stats.q1, stats.median, stats.q3] == pytest.approx(expected)


def test_whiskers_never_end_inside_interquartile_range(frame):
    stats = boxplot(frame("x int", [0, 100, 100, 100]), ["x"])
    assert_rows(stats, [("x", 4, 75.0, 100.0, 100.0, 75.0, 100.0, 1)])


def test_outlier_trimming_matches_brute_force(frame, random):
    groups = {
        "wide": random.lognormal(4, 0.6, 150).astype(int).tolist(),
        None: [1, 2, 2, 3, 90],
    }
    df = frame(
        "kind string, x int", [(kind, x) for kind, xs in groups.items() for x in xs]
    )
    trimmed_df = trim_outliers(df, "x", ["kind"])
    assert_rows(trimmed_df, [(kind, *trim(values)) for kind, values in groups.items()])


def test_correlation_uses_pairwise_complete_rows(frame, random):
    pandas_df = pd.DataFrame(
        random.integers(0, 6, (200, 3)), columns=["a", "b", "c"], dtype=float
    )
    pandas_df = pandas_df.mask(random.random(pandas_df.shape) < 0.3)
    df = frame("a double, b double, c double", pandas_df.itertuples(index=False))

    pearson = correlation_matrix(compute_moments(df, all_pairs(df.columns))).drop(
        "pair_count"
    )
    assert_rows(pearson, [(*pair, r) for pair, r in pandas_df.corr().stack().items()])


def test_join_rank_correlations_match_materialized_join(frame, random):
    def build_join_side(*names: str) -> pd.DataFrame:
        values = pd.DataFrame(
            random.integers(0, 6, (50, 2)), columns=names, dtype=float
        )
        return values.mask(random.random(values.shape) < 0.3).assign(
            key=random.integers(0, 20, 50)
        )

    left = build_join_side("a", "b")
    right = build_join_side("c", "d")
    columns = ["a", "c", "b", "d"]
    actual = compute_join_rank_correlations(
        frame("a double, b double, key bigint", left.itertuples(index=False)),
        frame("c double, d double, key bigint", right.itertuples(index=False)),
        "key",
        columns,
    )
    spearman = left.merge(right, on="key").corr("spearman")
    expected = [(x, y, spearman[x][y]) for x, y in combinations(columns, 2)]
    assert_rows(actual.drop("pair_count"), expected)


def test_join_moments_handle_duplicate_keys_large_offsets_and_constants(frame, random):
    left = pd.DataFrame(
        {"key": random.integers(0, 9, 60), "x": 2e9 + random.integers(0, 3, 60)}
    )
    right = pd.DataFrame(
        {"key": random.integers(0, 9, 60), "y": random.random(60), "flat": 7.1}
    )
    moments = compute_join_moments(
        frame("key bigint, x double", left.itertuples(index=False)),
        frame("key bigint, y double, flat double", right.itertuples(index=False)),
        "key",
        [("x", "y"), ("x", "flat")],
    )
    actual = {row.column_y: row for row in correlations(moments).collect()}
    joined_df = left.merge(right)
    assert actual["y"].pair_count == len(joined_df)
    assert actual["y"].r == pytest.approx(
        (joined_df.x - 2e9).corr(joined_df.y), abs=1e-6
    )
    assert actual["flat"].r is None


def test_stddev_is_null_for_single_value(frame):
    stats = describe_numbers(frame("a int, b double", [(4, math.nan)]), ["a", "b"])
    assert_rows(
        stats, [("a", 1, 4.0, None, 4.0, 4.0), ("b", 0, None, None, None, None)]
    )


def fit(frame, rows):
    df = frame("a double, b double, y double", rows)
    return fit_linear_regression(
        compute_moments(df, all_pairs(df.columns)), "y", ["a", "b"]
    )


def test_regression_recovers_known_coefficients(frame, random):
    model = fit(
        frame, [(a, b, 3 + 2 * a - b) for a, b in random.random((20, 2)).tolist()]
    )
    assert model.coefficients == pytest.approx({"intercept": 3, "a": 2, "b": -1})
    assert model.r_squared == pytest.approx(1)


def test_collinear_predictors_yield_null_coefficients(frame, random):
    model = fit(frame, [(a, 5 - 2 * a, y) for a, y in random.random((20, 2)).tolist()])
    assert (model.row_count, model.r_squared) == (20, None)
    assert set(model.coefficients.values()) == {None}


def test_constant_target_fits_intercept_with_null_r_squared(frame, random):
    model = fit(frame, [(a, b, 7.1) for a, b in random.random((20, 2)).tolist()])
    assert model.coefficients == pytest.approx({"intercept": 7.1, "a": 0, "b": 0})
    assert model.r_squared is None
