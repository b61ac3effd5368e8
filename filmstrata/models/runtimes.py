"""Predict the runtimes that are null after cleaning."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.numeric import clamp
from filmstrata.models import holdout
from filmstrata.models.additive import AdditiveModel
from filmstrata.models.features import catalog_features
from filmstrata.schemas import KEY
from filmstrata.sources.layers import Layer, Report

TABLE = "predicted_runtimes"

# From one minute to the maximum value the runtime column can hold.
_LOG_RUNTIME_RANGE = (0.0, math.log(2**31 - 1))


def predict_runtimes(titles: DataFrame, output: Layer) -> Report:
    """Write ``predicted_minutes`` for each held-out key and each key without a positive runtime.

    The model fits log runtimes, so feature effects are multiplicative and outliers have little
    influence. Reports the median absolute error on the held-out rows, along with that of a
    baseline that always predicts the training median. All medians are approximate.
    """
    spark = titles.sparkSession
    minutes = F.col("runtimeminutes")
    features = catalog_features()
    label = F.when(minutes > 0, F.log(minutes))
    examples = titles.dropna(subset=[KEY]).withColumns({**features, "label": label})
    training = holdout.get_training_rows(examples)
    model = AdditiveModel.fit(training, list(features))

    log_estimate = F.coalesce(F.avg("prediction"), F.lit(0.0))
    predictions = (
        model.predict(examples)
        .groupBy(KEY)
        .agg(
            holdout.row_use(F.count("label") > 0, "missing"),
            F.round(F.exp(clamp(log_estimate, *_LOG_RUNTIME_RANGE)), 2).alias(
                "predicted_minutes"
            ),
        )
        .dropna(subset=["row_use"])
    )
    output.write(predictions, TABLE)

    def median_absolute_error(prediction: Column) -> Column:
        return F.percentile_approx(F.abs(prediction - minutes), 0.5)

    baseline = training.agg(F.percentile_approx(minutes, 0.5).cast("double")).scalar()
    results = holdout.join_holdout_predictions(
        examples, output.read(spark, TABLE, predictions.schema)
    )
    metrics = results.agg(
        F.count("*").alias("held_out_rows"),
        median_absolute_error(F.col("predicted_minutes")).alias("median_error"),
        median_absolute_error(baseline).alias("baseline_median_error"),
    )
    return output.publish_report(spark, TABLE, metrics.first().asDict())
