"""Categorical features for titles, such as type and decade."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from filmstrata.functions.numeric import floor_to_multiple
from filmstrata.schemas import CATALOG_GENRES


def catalog_features() -> dict[str, Column]:
    """Return the title type, adult flag, genre and decade features."""
    base_features = {
        name: F.col(name) for name in ["titletype", "isadult", *CATALOG_GENRES]
    }
    return {**base_features, "decade": floor_to_multiple(F.col("startyear"), 10)}


def runtime_bucket() -> Column:
    """Bucket the runtime on a log scale in steps of about 28%; null unless it is positive."""
    minutes = F.col("runtimeminutes")
    return F.when(minutes > 0, F.floor(F.log(minutes) * 4))


def term(trait: str) -> Column:
    """Encode a feature as ``name=level``.

    Null maps to an empty level, since a missing value is itself informative.
    """
    return F.concat(
        F.lit(f"{trait}="), F.coalesce(F.col(trait).cast("string"), F.lit(""))
    )


def terms(features: Sequence[str]) -> Column:
    """Return an array of the features, each encoded with :func:`term`."""
    return F.array(*map(term, features))


def tokenize_title_names() -> Column:
    """Split the primary and original titles into one array of words, without normalization."""
    alternate_title = F.nullif("originaltitle", "primarytitle")
    return F.split(F.concat_ws(" ", "primarytitle", alternate_title), " ")
