"""Reshape DataFrames: split or explode delimited lists, unpivot columns and union tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filmstrata.functions.lists import list_length, split_list
from filmstrata.functions.numeric import finite_or_null


def max_list_length(df: DataFrame, column: str, separator: str = ",") -> int:
    """Return the max delimited list length, or 0 if there are no lists. Triggers a Spark job."""
    return df.agg(F.max(list_length(F.col(column), separator))).first()[0] or 0


def split_list_to_columns(
    df: DataFrame,
    column: str,
    prefix: str,
    width: int | None = None,
    separator: str = ",",
) -> DataFrame:
    """Replace a delimited list with columns ``prefix_1`` to ``prefix_<width>``, padded with nulls.

    ``width`` defaults to the max list length, which requires an extra scan of the column.
    """
    if width is None:
        width = max_list_length(df, column, separator)
    element_cols = {
        f"{prefix}_{index + 1}": F.get(column, index) for index in range(width)
    }
    split_df = df.withColumn(column, split_list(F.col(column), separator))
    return split_df.withColumns(element_cols).drop(column)


def concat_list_columns(
    df: DataFrame, prefix: str, column: str, separator: str = ","
) -> DataFrame:
    """Invert :func:`split_list_to_columns`. The list is null if its first element is missing."""
    element_cols = list(
        takewhile(df.columns.__contains__, (f"{prefix}_{n}" for n in count(1)))
    )
    has_list = F.isnotnull(element_cols[0]) if element_cols else F.lit(False)
    return df.withColumn(
        column, F.when(has_list, F.concat_ws(separator, *element_cols))
    ).drop(*element_cols)


def explode_list(
    df: DataFrame, column: str, pos_col: str, element_col: str, separator: str = ","
) -> DataFrame:
    """Explode a delimited list into rows with 1-based positions. Null lists produce no rows."""
    exploded = F.posexplode(split_list(F.col(column), separator)).alias(
        pos_col, element_col
    )
    return df.select("*", exploded).withColumn(pos_col, F.col(pos_col) + 1).drop(column)


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value`` (a finite double or null)."""
    values = [finite_or_null(F.col(name)).alias(name) for name in columns]
    return df.unpivot(list(id_cols), values, "column_name", "value")


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but block predicate pushdown on expensive columns.

    Spark would inline their expressions into a downstream filter and re-evaluate them for each
    predicate. It cannot push through a generator, so the columns come from a single-row one.
    """
    row = F.struct(*[column.alias(name) for name, column in columns.items()])
    passthrough_cols = [name for name in df.columns if name not in columns]
    output_cols = dict.fromkeys([*df.columns, *columns])
    return df.select(*passthrough_cols, F.inline(F.array(row))).select(*output_cols)


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema``, dropping extra ones and filling missing ones with null."""
    missing_fields = [field for field in schema if field.name not in df.columns]
    null_cols = {
        field.name: F.lit(None).cast(field.dataType) for field in missing_fields
    }
    return df.withColumns(null_cols).select(*schema.names)


def create_literal_df(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Create a small DataFrame from literal values given per column, such as report labels."""
    arrays = [F.lit(list(values)).alias(name) for name, values in columns.items()]
    return spark.range(1, numPartitions=1).select(F.inline(F.arrays_zip(*arrays)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def stack(dfs: Mapping[str, DataFrame], label_col: str = "table_name") -> DataFrame:
    """Like :func:`union_all`, but prepend a column with each source DataFrame's name."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
