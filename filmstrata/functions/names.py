"""Quoting for column names that come from data and may contain any character."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a column by its quoted name, so dots are not parsed as struct field access."""
    return F.col("`" + name.replace("`", "``") + "`")
