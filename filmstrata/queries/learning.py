"""ML queries. Each predictive model logs its holdout error and saves it with its predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstrata.models import genres, ratings, runtimes, segments
from filmstrata.operators.moments import all_pairs
from filmstrata.operators.regression import fit_linear_regression
from filmstrata.operators.reshape import create_literal_df
from filmstrata.plans.joined import compute_gold_moments, filter_finite_scores
from filmstrata.sources.layers import Layer
from filmstrata.sources.scratch import make_scratch_folder
from filmstrata.sources.tables import read_catalog, read_table


def rating_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of rating on votes, year, runtime and the adult flag."""
    feature_columns = ["numvotes", "startyear", "runtimeminutes", "isadult"]
    titles_df, ratings_df = read_catalog(spark, data_dir)
    moments = compute_gold_moments(
        titles_df.dropna(subset=feature_columns[1:]),
        filter_finite_scores(ratings_df).dropna(subset=["numvotes"]),
        all_pairs([*feature_columns, "averagerating"]),
    )
    fit = fit_linear_regression(moments, "averagerating", feature_columns)
    terms_df = create_literal_df(
        spark, term=fit.coefficients.keys(), coefficient=fit.coefficients.values()
    )
    return terms_df.select(
        "term",
        F.col("coefficient").cast("double"),
        F.lit(fit.row_count).cast("bigint").alias("row_count"),
        F.lit(fit.r_squared).cast("double").alias("r_squared"),
    )


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings for unrated titles and for the holdout set."""
    output = Layer(make_scratch_folder(spark))
    ratings.estimate_ratings(*read_catalog(spark, data_dir), output)
    return output.read(spark, ratings.TABLE)


def impute_runtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the runtime for titles missing one and for the holdout set."""
    output = Layer(make_scratch_folder(spark))
    runtimes.predict_runtimes(read_table(spark, data_dir, "catalog_titles"), output)
    return output.read(spark, runtimes.TABLE)


def predict_first_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the first genre for titles missing one and for the holdout set."""
    output = Layer(make_scratch_folder(spark))
    genres.predict_genres(read_table(spark, data_dir, "catalog_titles"), output)
    return output.read(spark, genres.OUTPUT_TABLE)


def cluster_gold_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster rated titles into eight segments by rating, popularity, age and runtime."""
    output = Layer(make_scratch_folder(spark))
    segments.segment_titles(*read_catalog(spark, data_dir), output, segments=8)
    return output.read(spark, segments.TABLE)
