"""Column-level data profiling.

A *measure* maps a column name to named aggregates. :func:`profile_columns` evaluates any set of
measures over all columns in one scan, so adding measures does not add passes over the data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from filmstrata.functions.lists import list_length
from filmstrata.functions.names import named
from filmstrata.functions.numeric import finite_or_null
from filmstrata.functions.parsing import (
    TYPE_WIDENING_ORDER,
    NULL_MARKER,
    parse_scientific,
    known,
    empty_to_null,
    parse_field,
    infer_type_index,
)

Measure = Callable[[str], dict[str, Column]]


def profile_columns(df: DataFrame, *measures: Measure) -> DataFrame:
    """Return one row per column with ``column_name`` and the statistics of every measure."""

    def build_profile(name: str) -> Column:
        stats = {
            stat: value for measure in measures for stat, value in measure(name).items()
        }
        fields = [value.alias(stat) for stat, value in stats.items()]
        return F.struct(F.lit(name).alias("column_name"), *fields)

    # Parse before aggregating so that parsing uses codegen. Spark prunes any unused columns.
    numeric_cols = {
        _numeric_column_name(name): finite_or_null(
            parse_scientific(named(name).cast("string"))
        )
        for name in df.columns
    }
    profiles = F.array(*[build_profile(name) for name in df.columns])
    return (
        df.withColumns(numeric_cols)
        .agg(profiles.alias("entries"))
        .select(F.inline("entries"))
    )


def profile_report(df: DataFrame, *measures: Measure) -> dict[str, dict]:
    """Run :func:`profile_columns` and collect the statistics, keyed by column name."""
    rows = [row.asDict() for row in profile_columns(df, *measures).collect()]
    return {stats.pop("column_name"): stats for stats in rows}


def null_count(name: str) -> dict[str, Column]:
    """Measure the row count and null count of a column of any type."""
    return {"total_rows": F.count("*"), "null_count": F.count_if(named(name).isNull())}


def text_summary(name: str) -> dict[str, Column]:
    """Measure count, min and max of raw strings, and mean and stddev of the numeric ones."""
    text = empty_to_null(named(name))
    number = named(_numeric_column_name(name))
    return {
        "value_count": F.count(text),
        "mean": F.avg(number),
        "std_dev": F.stddev_samp(number),
        "min_text": F.min(text),
        "max_text": F.max(text),
    }


def typed_summary(schema: StructType) -> Measure:
    """Build a measure of non-null, null and distinct counts, plus numeric min, max and mean."""

    def measure(name: str) -> dict[str, Column]:
        value = named(name)
        is_numeric = isinstance(schema[name].dataType, NumericType)
        number = finite_or_null(value if is_numeric else F.lit(None))
        return {
            "value_count": F.count(value),
            "null_count": F.count("*") - F.count(value),
            "distinct_values": F.count_distinct(value),
            "min_number": F.min(number),
            "max_number": F.max(number),
            "mean": F.avg(number),
        }

    return measure


def infer_narrowest_type(text: Column) -> Column:
    """Aggregate to the first type in ``TYPE_WIDENING_ORDER`` fitting all values; string if empty."""
    return F.coalesce(
        F.get(F.lit(list(TYPE_WIDENING_ORDER)), F.max(infer_type_index(text))),
        F.lit("string"),
    )


def inferred_types(name: str) -> dict[str, Column]:
    """Infer the narrowest type of a raw string column, with and without null markers."""
    text = named(name)
    narrowest_type = infer_narrowest_type(known(text))
    return {
        "inferred_type": F.when(F.bool_or(text == NULL_MARKER), "string").otherwise(
            narrowest_type
        ),
        "type_without_unknown": narrowest_type,
    }


def null_counts_before_after_cleaning(schema: StructType) -> Measure:
    """Build a measure of missing values in raw strings, before and after parsing to ``schema``."""

    def measure(name: str) -> dict[str, Column]:
        text, row_count = named(name), F.count("*")
        return {
            "total_rows": row_count,
            "nulls_before": row_count - F.count(empty_to_null(text)),
            "nulls_after": row_count
            - F.count(parse_field(text, schema[name].dataType)),
        }

    return measure


def longest_list(column: str) -> Measure:
    """Build a measure of the max delimited list length in raw ``column``; null for other columns."""

    def measure(name: str) -> dict[str, Column]:
        max_length = F.coalesce(F.max(list_length(known(named(name)))), F.lit(0))
        return {
            "longest_list": max_length if name == column else F.lit(None).cast("int")
        }

    return measure


def declared_layout(schema: StructType) -> Measure:
    """Build a measure of each column's 1-based position and data type in ``schema``."""

    def measure(name: str) -> dict[str, Column]:
        return {
            "column_no": F.lit(schema.names.index(name) + 1),
            "data_type": F.lit(schema[name].dataType.simpleString()),
        }

    return measure


def nullability(schema: StructType) -> Measure:
    """Build a measure of whether each column is nullable in ``schema``."""
    return lambda name: {"nullable": F.lit(schema[name].nullable)}


def schema_report(df: DataFrame) -> DataFrame:
    """Return the position, data type, nullability and null count of each column."""
    return profile_columns(
        df, declared_layout(df.schema), nullability(df.schema), null_count
    )


def describe_schema(schema: StructType) -> list[dict]:
    """List each column's position, name, type and nullability for a job report. Reads no data."""
    return [
        {
            "column_no": position,
            "column_name": field.name,
            "data_type": field.dataType.simpleString(),
            "nullable": field.nullable,
        }
        for position, field in enumerate(schema, start=1)
    ]


def key_uniqueness(df: DataFrame, key: Column | str) -> DataFrame:
    """Return one row comparing the row count with the exact count of distinct non-null keys."""
    row_count = F.count("*")
    key_count = F.count_distinct(key)
    return df.agg(
        row_count.alias("total_rows"),
        key_count.alias("distinct_keys"),
        (row_count == key_count).alias("is_unique"),
    )


def count_list_lengths(raw_df: DataFrame, column: str) -> DataFrame:
    """Count rows by the length of a raw delimited list, adding the overall ``max_length``."""
    length = list_length(known(F.col(column))).alias("list_length")
    counts = raw_df.groupBy(length).agg(F.count("*").alias("row_count"))
    # The max list length bounds the number of distinct lengths, so they fit in one row.
    collected = counts.agg(
        F.collect_list(F.struct(*counts.columns)).alias("lengths"),
        F.max("list_length").alias("max_length"),
    )
    return collected.select(F.inline("lengths"), "max_length")


def _numeric_column_name(name: str) -> str:
    return f"_number_{name}"
