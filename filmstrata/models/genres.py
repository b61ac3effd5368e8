"""Predict the first genre for titles that have none.

The model is a decision list (Yarowsky, 1994): each word or attribute yields a rule that predicts
its most frequent genre, and a title is classified by its most reliable matching rule. Rules are
applied with a join, so neither the vocabulary size nor the number of genres needs a limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.parsing import empty_to_null
from filmstrata.models import holdout
from filmstrata.models.features import tokenize_title_names, runtime_bucket, terms
from filmstrata.operators.dedup import COPIES, deduplicate_with_counts
from filmstrata.schemas import KEY
from filmstrata.sources.layers import Layer, Report
from filmstrata.sources.scratch import materialize

OUTPUT_TABLE = "predicted_genres"

# Smoothing pseudo-count of negative examples per rule, so a word seen once is not fully reliable.
_PRIOR_ROWS = 4


def predict_genres(titles: DataFrame, output: Layer) -> Report:
    """Write a ``predicted_genre`` for each held-out key and each key without a first genre.

    Reports accuracy on the holdout set alongside that of a majority-class baseline.
    """
    spark = titles.sparkSession
    label = empty_to_null(F.col("genre_1"))
    runtime_feature = F.concat_ws(" ", "titletype", runtime_bucket())
    examples = titles.dropna(subset=[KEY]).withColumns(
        {"label": label, "length": runtime_feature}
    )
    train_df = holdout.get_training_rows(examples)

    # The default rule predicts the most frequent genre, so less reliable rules can never apply.
    default_rule = (
        deduplicate_with_counts(train_df, ["label"])
        .agg(*_build_rule_aggregates())
        .first()
    )
    default_genre = F.lit(default_rule.genre).cast("string")
    rules = (
        deduplicate_with_counts(train_df.select(_explode_features(), "label"))
        .groupBy("clue")
        .agg(*_build_rule_aggregates())
    )
    rules = materialize(rules.filter(F.col("reliability") > default_rule.reliability))

    rule_predictions = (
        examples.filter(F.isnull("label") | holdout.is_held_out())
        .select(KEY, _explode_features())
        .join(rules, "clue")
        .groupBy(KEY)
        .agg(F.max_by("genre", F.struct("reliability", "genre")).alias("genre"))
    )
    keys_to_predict = (
        examples.groupBy(KEY)
        .agg(holdout.row_use(F.count("label") > 0, "missing"))
        .dropna()
    )
    predictions = keys_to_predict.join(rule_predictions, KEY, "left").select(
        KEY, "row_use", F.coalesce("genre", default_genre).alias("predicted_genre")
    )
    output.write(predictions, OUTPUT_TABLE)

    def accuracy(prediction: Column) -> Column:
        return F.avg((prediction == F.col("label")).cast("double"))

    holdout_df = holdout.join_holdout_predictions(
        examples, output.read(spark, OUTPUT_TABLE, predictions.schema)
    )
    metrics = holdout_df.agg(
        F.count("*").alias("held_out_rows"),
        accuracy(F.col("predicted_genre")).alias("accuracy"),
        accuracy(default_genre).alias("baseline_accuracy"),
    )
    return output.publish_report(spark, OUTPUT_TABLE, metrics.first().asDict())


def _explode_features() -> Column:
    """Explode a title's attributes and the distinct words of its names into a ``clue`` column."""
    attributes = terms(["titletype", "isadult", "length"])
    return F.explode(F.array_union(attributes, tokenize_title_names())).alias("clue")


def _build_rule_aggregates() -> list[Column]:
    """Build aggregates over label counts: the most frequent ``genre`` and its ``reliability``."""
    return [
        F.max_by("label", F.struct(COPIES, "label")).alias("genre"),
        (F.max(COPIES) / (F.sum(COPIES) + _PRIOR_ROWS)).alias("reliability"),
    ]
