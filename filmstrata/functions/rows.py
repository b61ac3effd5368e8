"""Row-wise expressions over multiple columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_count(columns: Sequence[str]) -> Column:
    """Count how many of the given columns are null in each row."""
    return sum((F.isnull(name).cast("int") for name in columns), F.lit(0))
