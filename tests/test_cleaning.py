"""Tests for type casting, list splitting and deduplication. Malformed values are synthetic."""

from __future__ import annotations

import math
import re
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from filmstrata.functions import numeric, parsing
from filmstrata.operators import dedup, reshape
from filmstrata.operators.cleaning import clean_columns, clean_and_drop_invalid
from filmstrata.schemas import RATINGS, RAW_RATINGS
from tests.support import assert_rows


def test_numeric_parsing_matches_reference_for_short_strings(frame):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product(" +-.07e\n", repeat=length)
    ]

    def expected_row(text: str) -> tuple:
        if not re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]*)? *", text):
            return text, None, None
        return text, int(float(text)), float(text)

    text = F.col("text")
    parsed_cols = [parsing.to_integer(text), parsing.to_fractional(text)]
    assert_rows(
        frame("text string", texts).select(text, *parsed_cols), map(expected_row, texts)
    )


def test_classifies_integer_cast_loss(frame):
    cases = [
        ("2147483647", 2147483647, None),
        ("-2147483648.0", -2147483648, None),
        ("2147483648", None, "overflow"),
        ("99999999999.5", None, "overflow"),
        (" -1.09 ", -1, "fraction"),
        ("١٢", None, "not_a_number"),
        ("1,204", None, "not_a_number"),
        ("\\N", None, None),
        ("", None, None),
        (None, None, None),
    ]
    text = F.col("text")
    result_cols = [
        parsing.parse_field(text, IntegerType()),
        parsing.classify_cast_loss(text, IntegerType()),
    ]
    assert_rows(
        frame("text string", [case[0] for case in cases]).select(text, *result_cols),
        cases,
    )


def test_null_marker_must_match_entire_field(frame):
    raw_df = frame("name string", ["\\N", "", " \\N", "a\\Nb", "NULL", " x "])
    expected = [(None,), (None,), (" \\N",), ("a\\Nb",), ("NULL",), (" x ",)]
    assert_rows(clean_columns(raw_df, raw_df.schema), expected)


def test_supports_numeric_null_marker(frame):
    raw_df = frame("votes string, name string", [("-1", "-1"), ("3", "\\N")])
    schema = StructType.fromDDL("votes int, name string")
    assert_rows(clean_columns(raw_df, schema, marker="-1"), [(None, None), (3, "\\N")])


def test_cleaning_is_idempotent(frame):
    cleaned_df = clean_columns(
        frame(RAW_RATINGS, [("tt1", "7.50", "012"), ("\\N", "7,5", "")]), RATINGS
    )
    assert_rows(
        clean_columns(cleaned_df, RATINGS), [("tt1", 7.5, 12), (None, None, None)]
    )


def test_column_resolution_is_case_insensitive_like_spark(frame):
    raw_df = frame(
        "tconst string, averageRating string, numVotes int", [("tt1", "7.5", 3)]
    )
    assert clean_columns(raw_df, RATINGS).schema == RATINGS


def test_valid_rows_preserve_extra_columns_and_column_order(frame):
    rows = [(1, "tt1", "7.5", "3"), (2, "tt1", "NaN", "3"), (3, "", "7.5", "3")]
    raw_df = frame("id int, tconst string, averagerating string, numvotes string", rows)
    assert_rows(clean_and_drop_invalid(raw_df, RATINGS), [(1, "tt1", 7.5, 3)])


def test_finite_or_null_replaces_only_nan_and_infinity(frame):
    values = [1.5, -0.0, 1.7e308, math.nan, math.inf, -math.inf, None]
    actual = (
        frame("x double", values).select(numeric.finite_or_null(F.col("x"))).collect()
    )
    assert [repr(value) for (value,) in actual] == [
        "1.5",
        "-0.0",
        "1.7e+308",
        *["None"] * 4,
    ]


def test_longest_list_determines_column_count(frame):
    df = frame("id int, tags string", [(1, "A, B"), (2, "A,,"), (3, None), (4, "")])
    wide_df = reshape.split_list_to_columns(df, "tags", "tag")
    assert wide_df.columns == ["id", "tag_1", "tag_2", "tag_3"]
    expected = [
        (1, "A", " B", None),
        (2, "A", "", ""),
        (3, None, None, None),
        (4, "", None, None),
    ]
    assert_rows(wide_df, expected)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_split_adds_no_columns_for_empty_or_all_null_input(frame, rows):
    assert reshape.split_list_to_columns(
        frame("id int, tags string", rows), "tags", "tag"
    ).columns == ["id"]


def test_separator_is_literal_not_regex(frame):
    exploded_df = reshape.explode_list(
        frame("tags string", ["a|b.c|"]), "tags", "place", "tag", "|"
    )
    assert_rows(exploded_df, [(1, "a"), (2, "b.c"), (3, "")])


def test_deduplicates_nulls_nans_and_signed_zeros(frame):
    df = frame("x double", [None, None, math.nan, math.nan, 0.0, -0.0, 1.0])
    assert dedup.drop_duplicate_rows(df).count() == 4
    assert_rows(dedup.duplicate_report(df), [(7, 4, 3, True)])


def test_first_and_last_per_key_take_all_values_from_one_row(frame):
    rows = [
        ("a", None, "x"),
        ("a", 1, None),
        ("a", 1, "y"),
        ("a", 0, "z"),
        (None, 5, "n"),
    ]
    df = frame("key string, rank int, text string", rows)
    assert_rows(
        dedup.first_per_key(df, ["key"], ["rank"]), [("a", None, "x"), (None, 5, "n")]
    )
    last_df = dedup.last_per_key(df, ["key"], ["rank"], count_as="rows")
    assert_rows(last_df, [("a", 1, "y", 4), (None, 5, "n", 1)])
