"""Cluster rated titles into segments by score, popularity, year and runtime, using k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.operators.dedup import COPIES, deduplicate_with_counts
from filmstrata.plans.joined import gold_rows, filter_finite_scores
from filmstrata.schemas import KEY
from filmstrata.sources.layers import Layer, Report
from filmstrata.sources.scratch import Workspace, materialize_with_count

TABLE = "title_segments"


def segment_titles(
    titles: DataFrame,
    ratings: DataFrame,
    output: Layer,
    segments: int = 8,
    seed: int = 0,
    max_iterations: int = 100,
) -> Report:
    """Write the ``segment`` of each gold row that has a score, a year, votes and a runtime.

    The model is fitted on all distinct points, weighted by row count. Reports each segment's size
    and centroid, in standard deviations from the overall mean, and whether the fit ``converged``
    before reaching ``max_iterations``.
    """
    spark = titles.sparkSession
    gold = gold_rows(
        titles.filter(F.col("startyear").isNotNull() & (F.col("runtimeminutes") > 0)),
        filter_finite_scores(ratings).filter(F.col("numvotes") > 0),
    )
    columns = [KEY, "averagerating", "numvotes", "startyear", "runtimeminutes"]
    df, row_count = materialize_with_count(gold.select(*columns))

    scaled_features = _standardize_features(df)
    iterations = 0
    if row_count:
        features = array_to_vector(F.array(*scaled_features.values())).alias("features")
        k_means = KMeans(
            k=segments, seed=seed, maxIter=max_iterations, tol=0.01, weightCol=COPIES
        )
        with Workspace() as workspace:
            points = workspace.store(deduplicate_with_counts(df.drop(KEY)))
            model = k_means.fit(points.select(features, COPIES))
        iterations = model.summary.numIter
        predictions = model.transform(df.select("*", features))
        assignments = predictions.select(*columns, F.col("prediction").alias("segment"))
    else:
        assignments = df.withColumn("segment", F.lit(0))
    output.write(assignments, TABLE)

    means = [F.avg(feature).alias(name) for name, feature in scaled_features.items()]
    stored = output.read(spark, TABLE, assignments.schema)
    profiles = (
        stored.groupBy("segment").agg(F.count("*").alias("size"), *means).collect()
    )
    report = {
        "segments": [profile.asDict() for profile in sorted(profiles)],
        "iterations": iterations,
        "converged": iterations < max_iterations,
    }
    return output.publish_report(spark, TABLE, report)


def _standardize_features(df: DataFrame) -> dict[str, Column]:
    """Return the four features scaled to zero mean and unit variance, or 0 if constant."""
    features = {
        "score": F.col("averagerating"),
        "log_votes": F.log("numvotes"),
        "year": F.col("startyear"),
        "log_runtime": F.log("runtimeminutes"),
    }

    def mean_and_std_dev(feature: Column) -> Column:
        return F.struct(
            F.avg(feature),
            F.when(F.min(feature) < F.max(feature), F.stddev_pop(feature)),
        )

    stats = df.agg(*map(mean_and_std_dev, features.values())).first()
    return {
        name: (feature - mean) / std_dev if std_dev else F.lit(0.0)
        for (name, feature), (mean, std_dev) in zip(features.items(), stats)
    }
