"""Split titles into training and holdout sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.schemas import KEY

TEST = "test"


def is_held_out() -> Column:
    """Return whether the key is in the holdout set, i.e. ends in 0 or 5.

    Splitting by key keeps duplicates of a title in the same split.
    """
    return F.col(KEY).endswith("0") | F.col(KEY).endswith("5")


def get_training_rows(examples: DataFrame) -> DataFrame:
    """Return the labelled rows that are not in the holdout set."""
    return examples.filter(F.isnotnull("label") & ~is_held_out())


def row_use(has_label: Column, unlabelled_tag: str) -> Column:
    """Tag a key with the reason it needs a prediction: unlabelled or held out; null otherwise."""
    return F.when(~has_label, unlabelled_tag).when(is_held_out(), TEST).alias("row_use")


def join_holdout_predictions(examples: DataFrame, predictions: DataFrame) -> DataFrame:
    """Join the labelled holdout rows to their predictions by key."""
    return examples.filter(F.isnotnull("label") & is_held_out()).join(predictions, KEY)
