"""Cast raw string columns to their declared types and report lossy casts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from filmstrata.functions.parsing import NULL_MARKER, classify_cast_loss, parse_field
from filmstrata.operators.reshape import with_columns_no_pushdown


def clean_column(
    df: DataFrame, field: StructField, marker: str = NULL_MARKER
) -> Column:
    """Convert the ``field`` column to its declared type, parsing strings and casting other types."""
    column = F.col(field.name)
    (source_field,) = df.select(column).schema
    if isinstance(source_field.dataType, StringType):
        return parse_field(column, field.dataType, marker)
    return column.try_cast(field.dataType)


def clean_columns(
    df: DataFrame, schema: StructType, marker: str = NULL_MARKER
) -> DataFrame:
    """Convert the columns in ``schema`` to their declared types; other columns pass through.

    Empty strings, the null marker and malformed numbers become null, fractions are truncated in
    integer columns, and all other strings are unchanged. Cleaning is idempotent.
    """
    return df.withColumns(
        {field.name: clean_column(df, field, marker) for field in schema}
    )


def clean_and_drop_invalid(
    raw: DataFrame, schema: StructType, marker: str = NULL_MARKER
) -> DataFrame:
    """Like :func:`clean_columns`, but also drop rows left with a null in any ``schema`` column."""
    cleaned = {field.name: clean_column(raw, field, marker) for field in schema}
    return with_columns_no_pushdown(raw, cleaned).dropna(subset=schema.names)


def count_cast_losses(
    raw: DataFrame, schema: StructType, marker: str = NULL_MARKER
) -> DataFrame:
    """Count rows for each raw value of a numeric column that cleaning sets to null or truncates."""
    loss_structs = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.col(field.name).alias("raw_value"),
            classify_cast_loss(F.col(field.name), field.dataType, marker).alias("loss"),
        )
        for field in schema
        if isinstance(field.dataType, NumericType)
    ]
    return (
        raw.select(F.inline(F.array(*loss_structs)))
        .filter(F.col("loss").isNotNull())
        .groupBy("column_name", "raw_value", "loss")
        .agg(F.count("*").alias("row_count"))
    )
