"""Detect and repair raw titles where a missing field shifted later values one column left."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.parsing import empty_to_null
from filmstrata.schemas import GENRES, RAW_TITLES

# Fields whose absence is detectable, because the next field has a distinguishable format.
_POSSIBLY_MISSING_COLUMNS = ("originaltitle", "isadult")


def repair_shifted_fields(titles: DataFrame) -> DataFrame:
    """Add ``status`` and ``lost_column`` to raw titles, and realign shifted values where safe.

    ``originaltitle`` is considered missing if it contains the adult flag, and ``isadult`` if it
    contains a year. If the last field is empty, the row is ``repaired`` and the missing field is set
    to null. The row is marked ``suspect`` and left unchanged if the last field is populated, or if
    no shift is detected but the runtime starts with a letter. All other rows are ``intact``. Values
    remain raw strings, and repeating the repair does not change any field.
    """
    missing_column = F.when(
        _is_flag("originaltitle") & ~_is_flag("isadult"), "originaltitle"
    ).when(_matches_prefix("isadult", " *[0-9]{4} *\\z"), "isadult")
    is_shifted = F.isnotnull("lost_column")
    status = (
        F.when(is_shifted & empty_to_null(F.col(GENRES)).isNull(), "repaired")
        .when(is_shifted | _matches_prefix("runtimeminutes", "[A-Za-z]"), "suspect")
        .otherwise("intact")
    )
    columns = RAW_TITLES.names
    indices = [
        F.when(F.col("lost_column") == name, columns.index(name))
        for name in _POSSIBLY_MISSING_COLUMNS
    ]
    missing_index = F.when(F.col("status") == "repaired", F.coalesce(*indices))
    repaired_columns = {
        name: F.when(missing_index == index, None)
        .when(missing_index < index, F.col(prev_name))
        .otherwise(F.col(name))
        for index, (prev_name, name) in enumerate(zip(columns, columns[1:]), start=1)
    }
    flagged = titles.select(*columns, missing_column.alias("lost_column")).withColumn(
        "status", status
    )
    return flagged.withColumns(repaired_columns).select(
        *columns, "status", "lost_column"
    )


def _is_flag(column: str) -> Column:
    return _matches_prefix(column, " *[01]([.]0*)? *\\z")


def _matches_prefix(column: str, pattern: str) -> Column:
    """Check whether the value starts with the regex ``pattern``; false for null."""
    return F.col(column).rlike(f"\\A{pattern}").eqNullSafe(True)
