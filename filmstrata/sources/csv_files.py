"""Read and write CSV with a header, using a dialect that round-trips typed tables losslessly.

By default, Spark trims whitespace, conflates empty strings with nulls and splits rows at embedded
line breaks. This dialect preserves all three: null is an empty field, an empty string is a pair of
quotes, and quotes are doubled as in RFC 4180. Spark CSV options in ``options`` take precedence.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from filmstrata.functions.names import named

_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Files with quoted line breaks are not splittable, so cap their size to limit work per read task.
_WRITE_OPTIONS = {**_DIALECT, "maxRecordsPerFile": 1_000_000}

# An empty field is always read as null. A quoted empty string is preserved only if it differs
# from nullValue, so use a sentinel that never occurs in the data.
_READ_OPTIONS = {
    **_DIALECT,
    "nullValue": uuid.uuid4().hex,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, **options: str) -> None:
    """Write a DataFrame as CSV, overwriting ``path``."""
    if len(df.columns) == 1 and "nullValue" not in options:
        raise ValueError(
            "a single column needs a nullValue: its nulls would be blank lines"
        )
    df.write.mode("overwrite").options(**{**_WRITE_OPTIONS, **options}).csv(path)


def has_line_break(df: DataFrame) -> Column:
    """Flag rows with a line break in any string column. Only these require ``multiLine``."""
    concatenated = F.concat_ws(
        "", *[named(name) for name, dtype in df.dtypes if dtype == "string"]
    )
    return concatenated.contains("\n") | concatenated.contains("\r")


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType, **options: str
) -> DataFrame:
    """Read :func:`write_csv` output, failing if a header or value does not match the schema."""
    return spark.read.schema(schema).options(**{**_READ_OPTIONS, **options}).csv(path)


def schema_from_header(
    spark: SparkSession, path: str, known_fields: StructType, **options: str
) -> StructType:
    """Build a schema from the header, using types from ``known_fields`` and defaulting to string.

    Reads only the header row, and suits tables whose column count depends on the data. Names
    are matched case-insensitively and take the casing used in ``known_fields``.
    """
    fields_by_name = {field.name.lower(): field for field in known_fields}
    header = spark.read.options(**{**_DIALECT, **options}).csv(path).columns
    return StructType(
        [fields_by_name.get(n.lower(), StructField(n, StringType())) for n in header]
    )
