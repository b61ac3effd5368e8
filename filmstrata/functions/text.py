"""Expressions over string columns."""

from __future__ import annotations

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters, leaving other letters unchanged."""
    return F.translate(F.trim(text), ascii_uppercase, ascii_lowercase)


def lower_ascii(text: str) -> str:
    """Lowercase the ASCII letters in a Python string."""
    return text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def equals_ignore_case(text: Column, word: str) -> Column:
    """Check whether the text equals ``word``, ignoring ASCII case."""
    return text.rlike(rf"(?i)\A{re.escape(word)}\z")
