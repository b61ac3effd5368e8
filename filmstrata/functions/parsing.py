"""Parse raw string fields, handling null markers and malformed numbers.

Every cast is guarded by a regex check. The regex defines the valid number format and keeps the many
missing values from reaching ``try_cast``, which incurs the cost of an exception on each failure.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType, StringType

# The source data encodes missing values as a backslash followed by a capital N.
NULL_MARKER = "\\N"

# Candidate types for schema inference, from narrowest to widest.
TYPE_WIDENING_ORDER = ("int", "bigint", "double", "string")

_INTEGER_PATTERN = "[+-]?[0-9]+"
_DECIMAL_PATTERN = _INTEGER_PATTERN + "(?:[.][0-9]*)?"
_SCIENTIFIC_PATTERN = _DECIMAL_PATTERN + "(?:[eE][+-]?[0-9]+)?"


def _matches_numeric_pattern(text: Column, pattern: str) -> Column:
    # Every character that can start a number sorts before ":", so other strings skip the regex.
    # Anchor with \z because $ would also accept a trailing newline.
    return (text < ":") & text.rlike(rf"\A{pattern}\z")


def _integer_part(number: Column, data_type: DataType | str) -> Column:
    return F.substring_index(number, ".", 1).try_cast(data_type)


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def known(text: Column, null_marker: str = NULL_MARKER) -> Column:
    """Replace empty strings and exact matches of the null marker with null."""
    return F.when((text != "") & (text != null_marker), text)


def is_number(text: Column) -> Column:
    """Check whether the text is a plain decimal in ASCII digits, ignoring surrounding spaces."""
    return _matches_numeric_pattern(text, f" *{_DECIMAL_PATTERN} *")


def to_integer(text: Column, data_type: DataType | str = "int") -> Column:
    """Parse an integer, truncating any fraction; return null on malformed input or overflow."""
    return F.when(is_number(text), _integer_part(text, data_type))


def to_fractional(text: Column, data_type: DataType | str = "double") -> Column:
    """Parse a number including its fractional part; return null on malformed input."""
    return F.when(is_number(text), text.try_cast(data_type))


def parse_scientific(text: Column) -> Column:
    """Parse a number like :func:`to_fractional`, but also accept scientific notation."""
    return F.when(
        _matches_numeric_pattern(text, f" *{_SCIENTIFIC_PATTERN} *"),
        text.try_cast("double"),
    )


def parse_field(
    text: Column, data_type: DataType, null_marker: str = NULL_MARKER
) -> Column:
    """Parse a raw field as ``data_type``; return null if it is missing or malformed."""
    if isinstance(data_type, StringType):
        return known(text, null_marker)
    if isinstance(data_type, IntegralType):
        return F.when(text != null_marker, to_integer(text, data_type))
    if isinstance(data_type, FractionalType):
        return F.when(text != null_marker, to_fractional(text, data_type))
    return known(text, null_marker).try_cast(data_type)


def classify_cast_loss(
    text: Column, data_type: DataType, null_marker: str = NULL_MARKER
) -> Column:
    """Classify a numeric cast's data loss: ``not_a_number``, ``overflow``, ``fraction`` or null."""
    loss = F.when(known(text, null_marker).isNull(), None).when(
        ~is_number(text), "not_a_number"
    )
    if isinstance(data_type, IntegralType):
        loss = loss.when(_integer_part(text, data_type).isNull(), "overflow")
        loss = loss.when(text.contains(".") & text.rlike("[.]0*[1-9]"), "fraction")
    return loss


def infer_type_index(text: Column) -> Column:
    """Return the ``TYPE_WIDENING_ORDER`` index of the narrowest type for the untrimmed text."""
    integer_type_index = (
        F.when(text.try_cast("int").isNotNull(), 0)
        .when(text.try_cast("bigint").isNotNull(), 1)
        .otherwise(2)
    )
    return (
        F.when(_matches_numeric_pattern(text, _INTEGER_PATTERN), integer_type_index)
        .when(_matches_numeric_pattern(text, _SCIENTIFIC_PATTERN), 2)
        .when(text.isNotNull(), 3)
    )
