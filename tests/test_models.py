"""Models outperform their baselines on held-out titles, with no leakage into training."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.models import genres, ratings, runtimes, segments
from filmstrata.models.additive import AdditiveModel
from filmstrata.models.holdout import is_held_out
from filmstrata.queries import learning
from filmstrata.queries.sql_fragments import GOLD
from filmstrata.schemas import CATALOG_TITLES, RATINGS
from filmstrata.sources.layers import Layer
from filmstrata.sources.tables import read_catalog
from tests.support import assert_rows, exact

SCORES = (
    f"SELECT tconst, averagerating AS label FROM {GOLD} WHERE isfinite(averagerating)"
)
RUNTIMES = "SELECT tconst, runtimeminutes AS label FROM catalog_titles WHERE runtimeminutes > 0"
GENRES = "SELECT tconst, genre_1 AS label FROM catalog_titles WHERE genre_1 <> ''"


@pytest.fixture
def output(tmp_path) -> Layer:
    return Layer(str(tmp_path))


def split(
    labels_sql: str, data_dir: str, predictions: pd.DataFrame
) -> tuple[pd.Series, pd.DataFrame]:
    """Return the training labels and the held-out rows joined to their predictions."""
    labels_df = exact(labels_sql, data_dir).dropna()
    holdout_mask = labels_df.tconst.str.endswith(("0", "5"))
    return labels_df.label[~holdout_mask], labels_df[holdout_mask].merge(
        predictions, "left", "tconst"
    )


def corrupt_held_out_rows(df: DataFrame, **values) -> DataFrame:
    """Overwrite the given columns in held-out rows."""
    corrupted = {
        name: F.when(is_held_out(), value).otherwise(df[name])
        for name, value in values.items()
    }
    return df.withColumns(corrupted)


def assert_same_predictions(actual: DataFrame, expected: pd.DataFrame) -> None:
    assert_rows(
        actual.drop("row_use"), expected.drop(columns="row_use").itertuples(index=False)
    )


def test_learns_every_level_of_high_cardinality_feature(spark):
    level = F.col("id") % 3000
    df = spark.range(150_000).select(level.alias("trait"), (level % 7).alias("label"))
    model = AdditiveModel.fit(df, ["trait"])
    assert model.effects.count() == 3000
    assert model.predict(df.distinct()).where("abs(prediction - label) > 0.3").isEmpty()


def test_backfitting_separates_effects_of_correlated_features(frame):
    rows = [
        (a, b, 2.0 * a + b, 3000 if a == b else 1000) for a in (0, 1) for b in (0, 1)
    ]
    df = frame("a int, b int, label double, copies int", rows)
    predictions = (
        AdditiveModel.fit(df, ["a", "b"], "copies", sweeps=3).predict(df).toPandas()
    )
    np.testing.assert_allclose(predictions.prediction, predictions.label, atol=0.03)


def test_all_title_versions_are_used_for_training_and_prediction(spark, frame, output):
    def predict(*titles: tuple[str, str]) -> dict[str, float]:
        df = frame(CATALOG_TITLES, [(*title, *[None] * 9) for title in titles])
        ratings.estimate_ratings(
            df, frame(RATINGS, [("t1", 9.0, 1), ("t2", 3.0, 1)] * 5), output
        )
        return dict(output.read(spark, ratings.TABLE).drop("row_use").collect())

    # The 15 gold rows have a mean of 7. A level with five rows is shrunk halfway to that mean.
    rated_titles = [("t1", "movie"), ("t1", "game"), ("t2", "short")]
    actual = predict(*rated_titles, ("t3", "game"), ("t4", "game"), ("t4", "short"))
    assert actual == {"t3": 8.0, "t4": 6.5}
    assert predict(rated_titles[0], rated_titles[2], ("t3", "game")) == {"t3": 6.0}


def test_rating_model_beats_baseline_without_leakage(spark, sample_dir, output):
    titles, ratings_df = read_catalog(spark, sample_dir)
    report = ratings.estimate_ratings(titles, ratings_df, output)
    predictions = output.read(spark, ratings.TABLE).toPandas()
    train_labels, test_df = split(SCORES, sample_dir, predictions)

    rmse = np.sqrt(np.mean((test_df.label - test_df.predicted_rating) ** 2))
    baseline = np.sqrt(np.mean((test_df.label - train_labels.mean()) ** 2))
    assert rmse <= 0.9 * baseline
    assert list(report.values()) == pytest.approx([len(test_df), rmse, baseline])

    ratings.estimate_ratings(
        titles, corrupt_held_out_rows(ratings_df, averagerating=1.0), output
    )
    assert_same_predictions(output.read(spark, ratings.TABLE), predictions)


def test_runtime_model_beats_baseline_without_leakage(spark, sample_dir, output):
    titles, _ = read_catalog(spark, sample_dir)
    report = runtimes.predict_runtimes(titles, output)
    predictions = output.read(spark, runtimes.TABLE).toPandas()
    train_labels, test_df = split(RUNTIMES, sample_dir, predictions)

    median_error = (test_df.label - test_df.predicted_minutes).abs().median()
    baseline = (test_df.label - train_labels.median()).abs().median()
    assert median_error <= 0.6 * baseline
    assert list(report.values()) == pytest.approx(
        [len(test_df), median_error, baseline], rel=0.02
    )

    runtimes.predict_runtimes(
        corrupt_held_out_rows(titles, runtimeminutes=9999), output
    )
    assert_same_predictions(output.read(spark, runtimes.TABLE), predictions)


def test_genre_model_beats_baseline_without_leakage(spark, sample_dir, output):
    titles, _ = read_catalog(spark, sample_dir)
    report = genres.predict_genres(titles, output)
    predictions = output.read(spark, genres.OUTPUT_TABLE).toPandas()
    train_labels, test_df = split(GENRES, sample_dir, predictions)

    accuracy = np.mean(test_df.label == test_df.predicted_genre)
    baseline = np.mean(test_df.label == train_labels.mode()[0])
    assert accuracy >= baseline + 0.15
    assert set(predictions.predicted_genre) <= set(train_labels)
    assert list(report.values()) == pytest.approx([len(test_df), accuracy, baseline])

    corrupted_df = corrupt_held_out_rows(titles, genre_1="Spoilt").drop(
        "genre_2", "genre_3"
    )
    genres.predict_genres(corrupted_df, output)
    assert_same_predictions(output.read(spark, genres.OUTPUT_TABLE), predictions)


@pytest.mark.parametrize(
    ("query", "labels", "unlabelled"),
    [
        pytest.param(learning.predict_ratings, SCORES, "unrated", id="ratings"),
        pytest.param(learning.impute_runtime, RUNTIMES, "missing", id="runtimes"),
        pytest.param(learning.predict_first_genre, GENRES, "missing", id="genres"),
    ],
)
def test_one_prediction_per_unlabelled_or_held_out_key(
    spark, on_all_data, query, labels, unlabelled
):
    sql = f"""SELECT DISTINCT tconst, if(label IS NULL, '{unlabelled}', 'test')
              FROM catalog_titles LEFT JOIN ({labels}) USING (tconst)
              WHERE tconst IS NOT NULL AND (label IS NULL OR right(tconst, 1) IN ('0', '5'))"""

    def check(data_dir: str) -> None:
        predictions = query(spark, data_dir).dropna().select("tconst", "row_use")
        assert_rows(predictions, exact(sql, data_dir).itertuples(index=False))

    on_all_data(check)


def test_linear_fit_matches_least_squares_solution(spark, on_all_data):
    sql = f"""SELECT 1 AS intercept, numvotes, startyear, runtimeminutes, isadult, averagerating
              FROM {GOLD} WHERE isfinite(averagerating)"""

    def check(data_dir: str) -> None:
        features = exact(sql, data_dir).dropna().astype(float)
        labels = features.pop("averagerating")
        coefficients, r_squared = [None] * 5, None
        if len(labels):
            scale = features.abs().max()
            scaled_coefs, (rss,), *_ = np.linalg.lstsq(features / scale, labels)
            coefficients, r_squared = scaled_coefs / scale, 1 - rss / len(
                labels
            ) / labels.var(ddof=0)
        expected = [
            (*term, len(labels), r_squared)
            for term in zip(features.columns, coefficients)
        ]
        assert_rows(learning.rating_linear_fit(spark, data_dir), expected)

    on_all_data(check)


def test_segments_are_compact_and_match_report(spark, sample_dir, output):
    report = segments.segment_titles(*read_catalog(spark, sample_dir), output)
    df = output.read(spark, segments.TABLE).toPandas()
    features = [
        df.averagerating,
        np.log(df.numvotes),
        df.startyear,
        np.log(df.runtimeminutes),
    ]
    points = np.column_stack([(x - x.mean()) / x.std(ddof=0) for x in features])
    centroids = np.array(
        [points[df.segment == segment].mean(axis=0) for segment in range(8)]
    )

    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == df.segment) >= 0.95
    assert ((points - centroids[df.segment]) ** 2).sum() <= 0.45 * (points**2).sum()
    reported = pd.DataFrame(report["segments"])
    assert reported["size"].tolist() == np.bincount(df.segment).tolist()
    np.testing.assert_allclose(reported.iloc[:, 2:], centroids)
    assert report["converged"]


def test_reports_non_convergence_at_max_iterations(spark, sample_dir, output):
    report = segments.segment_titles(
        *read_catalog(spark, sample_dir), output, max_iterations=2
    )
    assert (report["iterations"], report["converged"]) == (2, False)


def test_every_gold_row_with_valid_features_gets_a_segment(spark, on_all_data):
    sql = f"""SELECT tconst, averagerating, numvotes, startyear, runtimeminutes FROM {GOLD}
              WHERE isfinite(averagerating) AND numvotes > 0 AND runtimeminutes > 0
                AND startyear IS NOT NULL"""

    def check(data_dir: str) -> None:
        actual = learning.cluster_gold_titles(spark, data_dir).where(
            F.col("segment").between(0, 7)
        )
        assert_rows(
            actual.drop("segment"), exact(sql, data_dir).itertuples(index=False)
        )

    on_all_data(check)


def test_all_segments_are_populated_despite_extreme_year_outlier(frame, output):
    years = [*range(1900, 2020), 2 * 10**9]
    titles = frame(
        "tconst string, startyear int, runtimeminutes int",
        [(str(y), y, 90) for y in years],
    )
    constant_ratings = frame(RATINGS, [(str(year), 7.1, 10) for year in years])
    assert (
        len(segments.segment_titles(titles, constant_ratings, output)["segments"]) == 8
    )
