"""Predict ratings for the unrated titles that the gold join drops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.numeric import clamp, total
from filmstrata.models import holdout
from filmstrata.models.additive import AdditiveModel
from filmstrata.models.features import catalog_features, runtime_bucket
from filmstrata.operators.dedup import COPIES, deduplicate_with_counts
from filmstrata.operators.joins import join_group_summary
from filmstrata.plans.joined import filter_finite_scores
from filmstrata.schemas import KEY
from filmstrata.sources.layers import Layer, Report
from filmstrata.sources.scratch import materialize

TABLE = "predicted_ratings"

# The minimum and maximum vote, which bound every average rating.
_RATING_RANGE = (1.0, 10.0)


def estimate_ratings(titles: DataFrame, ratings: DataFrame, output: Layer) -> Report:
    """Write a ``predicted_rating`` for each unrated or held-out key, using only title features.

    The model is trained on all gold rows of the remaining keys, and row-level predictions are
    averaged per key. Reports the RMSE on the held-out gold rows, along with the RMSE of a
    baseline that always predicts the training mean.
    """
    features = {**catalog_features(), "length": runtime_bucket()}
    examples = materialize(
        _build_examples(titles.withColumns(features).select(KEY, *features), ratings)
    )
    training = holdout.get_training_rows(examples)
    model = AdditiveModel.fit(training, list(features), weight="gold_rows")

    mean_prediction = F.sum(F.col("prediction") * F.col(COPIES)) / F.sum(COPIES)
    estimate = clamp(
        F.coalesce(mean_prediction, F.lit(sum(_RATING_RANGE) / 2)), *_RATING_RANGE
    )
    tagged_examples = examples.select(
        "*", holdout.row_use(F.isnotnull("label"), "unrated")
    )
    predictions = materialize(
        model.predict(tagged_examples.dropna(subset=["row_use"]))
        .groupBy(KEY, "row_use", "label", "scatter")
        .agg(
            F.round(estimate, 4).alias("predicted_rating"),
            F.sum("gold_rows").alias("gold_rows"),
        )
    )
    output.write(predictions.select(KEY, "row_use", "predicted_rating"), TABLE)

    def weighted_mean(value: Column) -> Column:
        return F.sum(F.col("gold_rows") * value) / F.sum("gold_rows")

    def rmse(prediction: Column) -> Column:
        return F.sqrt(
            weighted_mean((prediction - F.col("label")) ** 2 + F.col("scatter"))
        )

    baseline = training.agg(weighted_mean(F.col("label"))).scalar()
    metrics = predictions.filter(F.col("row_use") == holdout.TEST).agg(
        total("gold_rows").alias("held_out_rows"),
        rmse(F.col("predicted_rating")).alias("rmse"),
        rmse(baseline).alias("baseline_rmse"),
    )
    return output.publish_report(titles.sparkSession, TABLE, metrics.first().asDict())


def _build_examples(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the distinct rows of each key, with their ``copies`` and ``gold_rows`` counts.

    ``label`` and ``scatter`` are the mean and variance of the key's scores, if it has any.
    """
    score = F.col("averagerating")
    agg_exprs = [F.avg(score).alias("label"), F.var_pop(score).alias("scatter")]
    scores = (
        filter_finite_scores(ratings)
        .groupBy(KEY)
        .agg(*agg_exprs, F.count("*").alias("rating_rows"))
    )
    examples = join_group_summary(
        deduplicate_with_counts(titles.dropna(subset=[KEY])), scores, [KEY], "left"
    )
    return examples.withColumn("gold_rows", F.col(COPIES) * F.col("rating_rows"))
