"""Materialize intermediate tables to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from contextlib import AbstractContextManager, ExitStack
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from filmstrata.session import SKEW_DEFAULTS, with_defaults
from filmstrata.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Small row groups keep read parallelism high even when only a few tasks wrote the data.
_WRITE_OPTIONS = {"parquet.block.size": 8 * 2**20}

# Once a table is materialized, its upstream shuffle files only waste executor disk space.
_WRITE_DEFAULTS = {
    **SKEW_DEFAULTS,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    It may be unset only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="filmstrata-"))
    return sc.getCheckpointDir()


def make_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the checkpoint folder, deleted when the application exits."""
    return filesystem.make_temporary_folder(
        spark, get_checkpoint_folder(spark), "filmstrata"
    )


def staging_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Provide a scratch folder that is deleted on context exit. Results must not depend on it."""
    return filesystem.temporary_folder(
        spark, get_checkpoint_folder(spark), "filmstrata"
    )


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which writes split skewed partitions and clean up shuffle files."""
    return with_defaults(spark, _WRITE_DEFAULTS)


def write_scratch(
    df: DataFrame, path: str, folders_by: str | list[str] | None = None
) -> None:
    """Write a DataFrame to a new path as short-lived Parquet tuned for parallel reads."""
    with shuffle_cleanup(df.sparkSession):
        df.write.options(**_WRITE_OPTIONS).parquet(path, partitionBy=folders_by)


def materialize(df: DataFrame, folders_by: str | None = None) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to a scratch folder.

    Unlike a checkpoint, the Parquet copy supports column pruning and has accurate size statistics,
    which Spark uses to decide whether to broadcast it in a later join.
    """
    path = filesystem.join(make_scratch_folder(df.sparkSession), "rows")
    write_scratch(df, path, folders_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count observed during the write."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, F.count("*").alias("rows")))
    return materialized_df, observation.get["rows"]


def split_by(df: DataFrame, column: str) -> dict[Any, DataFrame]:
    """Split a DataFrame by a non-null, low-cardinality column, such as month, in ascending order.

    The input is materialized once, and each returned DataFrame reads only its own partition.
    """
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, F.collect_set(column).alias("values")), column
    )
    values = sorted(observation.get["values"])
    return {
        value: materialized_df.filter(F.col(column) == value).drop(column)
        for value in values
    }


class Workspace(ExitStack):
    """Context manager for a job's intermediate tables. Unreleased tables are deleted on exit."""

    def __init__(self) -> None:
        super().__init__()
        self._folders: dict[DataFrame, ExitStack] = {}

    def store(
        self, df: DataFrame, folders_by: str | list[str] | None = None
    ) -> DataFrame:
        """Like :func:`materialize`, for a table that the job's final result does not read from."""
        spark = df.sparkSession
        cleanup_stack = self.enter_context(ExitStack())
        path = filesystem.join(
            cleanup_stack.enter_context(staging_folder(spark)), "rows"
        )
        write_scratch(df, path, folders_by)
        materialized_df = spark.read.schema(df.schema).parquet(path)
        self._folders[materialized_df] = cleanup_stack
        return materialized_df

    def store_counting(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Like :meth:`store`, but also return the row count observed during the write."""
        observation = Observation()
        materialized_df = self.store(
            df.observe(observation, F.count("*").alias("rows"))
        )
        return materialized_df, observation.get["rows"]

    def release(self, *dfs: DataFrame) -> None:
        """Delete the files backing DataFrames returned by :meth:`store`."""
        for df in dfs:
            self._folders.pop(df).close()
