"""Partitioned Parquet tables with static and dynamic partition overwrite."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filmstrata.sources import filesystem

# An empty partitioned table has no data files to infer its schema from.
_SCHEMA_FILE = "_schema.json"


def to_partition_value(column: Column) -> Column:
    """Convert a string to a safe partition value, hashing all but short alphanumeric names.

    Partitioning by the raw value would conflate empty strings with nulls and fail on values that
    exceed the file name length limit.
    """
    return (
        F.when(column.isNull(), "_null")
        .when(column.rlike(r"\A[A-Za-z][A-Za-z0-9]{0,63}\z"), column)
        .otherwise(F.concat(F.lit("_"), F.sha2(column, 256)))
    )


def overwrite_partitioned(df: DataFrame, path: str, partition_column: str) -> None:
    """Overwrite the whole table without a shuffle, so large partitions are written in parallel."""
    _write(df, path, [partition_column], "static")
    filesystem.write_text(
        df.sparkSession, filesystem.join(path, _SCHEMA_FILE), df.schema.json()
    )


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of a completed :func:`overwrite_partitioned` using its saved schema."""
    schema_dict = json.loads(
        filesystem.read_text(spark, filesystem.join(path, _SCHEMA_FILE))
    )
    return spark.read.schema(StructType.fromJson(schema_dict)).parquet(path)


def iter_complete_partitions(
    spark: SparkSession, path: str, partition_column: str
) -> Iterator[str]:
    """Yield the ``partition_column=N`` paths that have a ``_SUCCESS`` marker, by descending N."""
    prefix = f"{partition_column}="
    names = [
        name for name in filesystem.list_names(spark, path) if name.startswith(prefix)
    ]
    for name in sorted(names, key=lambda name: -int(name.removeprefix(prefix))):
        if filesystem.is_complete(spark, filesystem.join(path, name)):
            yield filesystem.join(path, name)


def replace_partitions(df: DataFrame, path: str, *partition_columns: str) -> None:
    """Overwrite only the partitions present in ``df``, leaving all other files untouched.

    Partitions are swapped only after every task has finished, so ``df`` can safely read from them.
    """
    _write(df, path, partition_columns, "dynamic")


def _write(
    df: DataFrame, path: str, partition_columns: Sequence[str], overwrite_mode: str
) -> None:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", overwrite_mode)
    writer.partitionBy(*partition_columns).parquet(path)
