"""Explicit schemas for the title and rating tables, so jobs can skip schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEY = "tconst"
GENRES = "genres"
GENRE_PREFIX = "genre"

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_TIME = TimestampNTZType()


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


def to_string_schema(schema: StructType) -> StructType:
    """Return a schema with the same column names, all typed as strings."""
    return StructType([StructField(name, _TEXT) for name in schema.names])


def genre_columns(num_genres: int) -> list[str]:
    """Return the numbered column names for a list of ``num_genres`` genres."""
    return [f"{GENRE_PREFIX}_{position}" for position in range(1, num_genres + 1)]


_TITLE_FIELDS = _fields(
    tconst=_TEXT,
    titletype=_TEXT,
    primarytitle=_TEXT,
    originaltitle=_TEXT,
    isadult=_INT,
    startyear=_INT,
    endyear=_INT,
    runtimeminutes=_INT,
)
_FEED_TIMES = _fields(received_at=_TIME, published_at=_TIME)

TITLES = StructType(_TITLE_FIELDS + _fields(genres=_TEXT))
RATINGS = StructType(_fields(tconst=_TEXT, averagerating=DoubleType(), numvotes=_INT))
RAW_TITLES = to_string_schema(TITLES)
RAW_RATINGS = to_string_schema(RATINGS)

# Schema of each dataset in a dump, after cleaning.
DATASETS = {"titles": TITLES, "ratings": RATINGS}

CATALOG_GENRES = genre_columns(3)
CATALOG_TITLES = StructType(
    _TITLE_FIELDS + [StructField(name, _TEXT) for name in CATALOG_GENRES]
)
GOLD = StructType(CATALOG_TITLES.fields + RATINGS.fields[1:])

# Numeric columns of the gold table, in correlation heatmap order.
MEASURES = [
    "averagerating",
    "numvotes",
    "startyear",
    "endyear",
    "runtimeminutes",
    "isadult",
]

# Lower and upper bounds of the rating scale.
SCORE_RANGE = (0.0, 10.0)

LINES = StructType(
    _fields(
        line_id=_LONG, file_name=_TEXT, dataset=_TEXT, line_no=_LONG, raw_line=_TEXT
    )
)
TITLE_FEED = StructType(
    _fields(change_id=_LONG)
    + _FEED_TIMES
    + _fields(withdrawn=BooleanType())
    + RAW_TITLES.fields
)
RATING_FEED = StructType(_fields(update_id=_LONG) + _FEED_TIMES + RAW_RATINGS.fields)
