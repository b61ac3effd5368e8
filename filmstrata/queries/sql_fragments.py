"""Shared SQL fragments for the DuckDB queries, implemented independently of the Spark code."""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

NUMBER_PATTERN = "[+-]?[0-9]+([.][0-9]*)?"
SCIENTIFIC_PATTERN = NUMBER_PATTERN + "([eE][+-]?[0-9]+)?"

TITLE_STRING_COLUMNS = ["tconst", "titletype", "primarytitle", "originaltitle"]
TITLE_INTEGER_COLUMNS = ["isadult", "startyear", "endyear", "runtimeminutes"]
RAW_COLUMNS = {
    "titles": [*TITLE_STRING_COLUMNS, *TITLE_INTEGER_COLUMNS, "genres"],
    "ratings": ["tconst", "averagerating", "numvotes"],
}
CATALOG_COLUMNS = [
    *TITLE_STRING_COLUMNS,
    *TITLE_INTEGER_COLUMNS,
    "genre_1",
    "genre_2",
    "genre_3",
]
MEASURES = [
    "averagerating",
    "numvotes",
    "startyear",
    "endyear",
    "runtimeminutes",
    "isadult",
]


def text(column: str) -> str:
    """Return SQL that converts empty strings and the null marker to NULL."""
    return rf"nullif(nullif({column}, ''), '\N')"


def clean_integer(column: str) -> str:
    """Return SQL that parses a string column as an integer, or NULL if invalid."""
    return f"try_cast(regexp_extract({column}, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1) AS INTEGER)"


def double(column: str, pattern: str = NUMBER_PATTERN) -> str:
    """Return SQL that parses a string column as a double, or NULL if invalid."""
    return f"try_cast(regexp_extract({column}, '^ *({pattern}) *$', 1) AS DOUBLE)"


def lower(column: str) -> str:
    """Return SQL that lowercases ASCII letters only."""
    return f"translate({column}, '{ascii_uppercase}', '{ascii_lowercase}')"


def normalize_text(column: str) -> str:
    """Return SQL that trims surrounding spaces and lowercases ASCII letters."""
    return lower(f"trim({column}, ' ')")


def union_all(statements: Iterable[str]) -> str:
    """Combine SQL statements with ``UNION ALL BY NAME``."""
    return "\nUNION ALL BY NAME\n".join(f"({statement})" for statement in statements)


TITLE_FIELDS = ", ".join([*TITLE_STRING_COLUMNS, *TITLE_INTEGER_COLUMNS])
CLEAN_TITLE = ", ".join(
    f"{clean_integer(name) if name in TITLE_INTEGER_COLUMNS else text(name)} AS {name}"
    for name in RAW_COLUMNS["titles"]
)
CLEAN_RATING = (
    f"{text('tconst')} AS tconst, {double('averagerating')} AS averagerating, "
    f"{clean_integer('numvotes')} AS numvotes"
)
SPLIT_GENRES = ", ".join(
    f"string_split(genres, ',')[{i}] AS genre_{i}" for i in (1, 2, 3)
)

CLEAN_TITLE_FEED = f"(SELECT change_id, received_at, published_at, withdrawn, {CLEAN_TITLE} FROM title_feed)"
CLEAN_RATING_FEED = (
    f"(SELECT update_id, received_at, published_at, {CLEAN_RATING} FROM rating_feed)"
)
DELIVERY_MONTH = "date_trunc('month', received_at)::DATE AS delivery_month"

NEWEST_RATINGS = f"""(
    SELECT tconst, averagerating, numvotes, published_at, update_id,
           count(*) OVER (PARTITION BY tconst) AS record_count
    FROM {CLEAN_RATING_FEED}
    WHERE tconst IS NOT NULL AND averagerating IS NOT NULL AND numvotes IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY tconst ORDER BY published_at DESC NULLS LAST, update_id DESC) = 1
)"""

GOLD = "(SELECT * FROM catalog_titles JOIN catalog_ratings USING (tconst))"

IS_RECORD = "trim(raw_line, ' ' || chr(9)) <> '' AND split_part(raw_line, chr(9), 1) <> 'tconst'"


def select_fields_by_position(dataset: str) -> str:
    """Return a subquery that parses a ``bronze_lines`` dataset into string columns by position."""
    fields = ", ".join(
        f"nullif(string_split(raw_line, chr(9))[{position}], '') AS {name}"
        for position, name in enumerate(RAW_COLUMNS[dataset], start=1)
    )
    return f"(SELECT {fields} FROM bronze_lines WHERE dataset = '{dataset}' AND {IS_RECORD})"


def select_fields_by_header(table: str, dataset: str) -> str:
    """Return a subquery that parses a dataset's raw lines using each file's header row."""
    fields = ", ".join(
        f"nullif(string_split(line, chr(9))[list_position(names, '{name}')], '') AS {name}"
        for name in RAW_COLUMNS[dataset]
    )
    return rf"""(
    SELECT * FROM (
        SELECT {fields} FROM (
            SELECT line, row_number() OVER in_file AS place,
                   string_split({lower("first(line) OVER in_file")}, chr(9)) AS names
            FROM (SELECT *, regexp_replace(raw_line, '\r\z', '') AS line FROM {table})
            WHERE dataset = '{dataset}'
            WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no, line_id))
        WHERE place > 1 AND trim(line, ' ' || chr(9)) <> '')
    WHERE {lower("tconst")} IS DISTINCT FROM 'tconst')"""
