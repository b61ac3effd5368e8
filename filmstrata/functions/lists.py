"""Expressions for lists stored as a delimited string or across multiple columns."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_list(text: Column, separator: str = ",") -> Column:
    """Split on a literal separator, preserving whitespace and empty entries."""
    return F.split(text, re.escape(separator), -1)


def list_length(text: Column, separator: str = ",") -> Column:
    """Return the number of entries in a delimited string, or 0 for null."""
    return F.coalesce(F.array_size(split_list(text, separator)), F.lit(0))


def nullify_duplicate_entries(columns: Sequence[str]) -> Column:
    """Combine string columns into an array, setting empty strings and later duplicates to null."""
    entries = []
    for index, name in enumerate(columns):
        entry = F.col(name)
        distinct_checks = [
            ~entry.eqNullSafe(F.col(previous)) for previous in columns[:index]
        ]
        entries.append(F.when(reduce(and_, distinct_checks, entry != ""), entry))
    return F.array(*entries).cast("array<string>")
