"""A merge-on-read Parquet table that supports upserts by key without a full rewrite.

Each write goes to a new commit folder, ``full/_commit=N`` or ``changes/_commit=N``, and becomes
visible once Spark writes its ``_SUCCESS`` marker. Interrupted writes are therefore ignored, and
files are never removed while a reader is using them. The current state is the latest base (full)
commit, minus the keys replaced by later change commits, plus the rows those commits add. Only one
writer per table is supported, but another job may compact it concurrently.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filmstrata.sources import filesystem
from filmstrata.sources.layers import IncompleteTableError
from filmstrata.sources.scratch import Workspace

KeyRange = tuple[Any, Any]

_FULL, _CHANGES = "full", "changes"
_COMMIT = "_commit"
_ACTION = "_action"

# Files are sorted by key so that key range scans can skip row groups outside the range.
_WRITE_OPTIONS = {"parquet.block.size": 16 * 2**20}


def store_with_key_range(
    workspace: Workspace, df: DataFrame, key: str, partition_by: list[str] | None = None
) -> tuple[DataFrame, KeyRange]:
    """Materialize a DataFrame and return it with its key range, for :meth:`KeyedTable.read`."""
    observation = Observation()
    observed_df = df.observe(
        observation, F.min(key).alias("low"), F.max(key).alias("high")
    )
    materialized_df = workspace.store(observed_df, partition_by)
    return materialized_df, (observation.get["low"], observation.get["high"])


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table at ``path``. Accumulated changes slow reads until :meth:`compact`."""

    spark: SparkSession
    path: str
    key: str
    # Schema cache by folder. Committed folders are immutable, so each schema is read at most once.
    _schemas: dict[str, StructType] = field(
        default_factory=dict, kw_only=True, repr=False
    )
    # The base commit and change commits that a snapshot is pinned to.
    _pinned: tuple[int, list[int]] | None = field(
        default=None, kw_only=True, repr=False
    )

    def exists(self) -> bool:
        """Return whether the table has a completed commit."""
        return self._last_full() is not None

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self._write(self._sorted(df), _FULL)

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows, replacing all existing rows per key. Keys must be non-null and unique."""
        if self.exists():
            self._write_changes(self._sorted(df).withColumn(_ACTION, F.lit("upsert")))
        else:
            self.overwrite(df)

    def replace(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Delete all rows for the given non-null keys and insert ``df`` in a single commit."""
        # Sort the keys before the union pads them to the full row width.
        deletes_df = self._sorted(keys_df.select(self.key)).withColumn(
            _ACTION, F.lit("delete")
        )
        inserts_df = self._sorted(df).withColumn(_ACTION, F.lit("insert"))
        self._write_changes(
            inserts_df.unionByName(deletes_df, allowMissingColumns=True)
        )

    def read(
        self, keys_df: DataFrame | None = None, key_range: KeyRange | None = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered by key, merging schemas across commits.

        ``key_range`` is an inclusive (min, max) key filter that is pushed down to the scan.
        """
        base_commit, change_commits = self._current_commits()
        added_df, tombstones_df = self._read_commits(base_commit, change_commits)
        added_df = self._narrowed(added_df, keys_df, key_range)
        if tombstones_df is not None:
            tombstones_df = self._narrowed(tombstones_df, keys_df, key_range).toDF(
                "_cleared_key", "_cleared_by"
            )
            same_key = F.col(self.key) == F.col("_cleared_key")
            is_superseded = same_key & (F.col(_COMMIT) < F.col("_cleared_by"))
            # Rows in the latest commit cannot be superseded, so they skip the anti join.
            is_latest_commit = F.col(_COMMIT) == change_commits[-1]
            retained_df = added_df.filter(~is_latest_commit).join(
                tombstones_df, is_superseded, "left_anti"
            )
            added_df = retained_df.unionByName(added_df.filter(is_latest_commit))
        return added_df.drop(_COMMIT)

    def read_versions(self) -> DataFrame:
        """Read current rows and those superseded since the latest base commit, without a join."""
        added_df, _ = self._read_commits(*self._current_commits())
        return added_df.drop(_COMMIT)

    def read_last_change(self) -> DataFrame:
        """Read the rows added by the latest change. For use by the writer after it commits."""
        changes_df = self._read(_CHANGES, [self._commits(_CHANGES)[-1]])
        return changes_df.filter(F.col(_ACTION) != "delete").drop(_ACTION, _COMMIT)

    def snapshot(self) -> KeyedTable:
        """Return a snapshot for reading, pinned to the current commits to exclude later writes."""
        commits = self._current_commits()
        return KeyedTable(
            self.spark, self.path, self.key, _schemas=self._schemas, _pinned=commits
        )

    def compact(self, min_changes: int = 1) -> int:
        """Compact change commits if there are at least ``min_changes``; return the number merged.

        The new base commit takes the last merged change's number, so later changes still apply.
        """
        _, change_commits = self._current_commits()
        if len(change_commits) < max(min_changes, 1):
            return 0
        # A change committed just before this read is included, then reapplied idempotently.
        self._write_folder(
            self._sorted(self.read()),
            self._folder(_FULL, change_commits[-1]),
            "overwrite",
        )
        return len(change_commits)

    def superseded_folders(self) -> list[str]:
        """List folders superseded by the latest base commit and eligible for retention cleanup."""
        base_commit, _ = self._current_commits()
        return [
            self._folder(commit_type, commit)
            for commit_type in (_FULL, _CHANGES)
            for commit in self._commits(commit_type)
            if commit <= base_commit and (commit_type, commit) != (_FULL, base_commit)
        ]

    def _narrowed(
        self, df: DataFrame, keys_df: DataFrame | None, key_range: KeyRange | None
    ) -> DataFrame:
        if key_range is not None:
            df = df.filter(F.col(self.key).between(*key_range))
        return (
            df
            if keys_df is None
            else df.join(keys_df.select(self.key), self.key, "left_semi")
        )

    def _read_commits(
        self, base_commit: int, change_commits: list[int]
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the commits' added rows and key tombstones (None if there are no changes)."""
        base_df = self._read(_FULL, [base_commit])
        if not change_commits:
            return base_df, None
        changes_df = self._read(_CHANGES, change_commits)
        added_df = changes_df.filter(F.col(_ACTION) != "delete").drop(_ACTION)
        tombstones_df = changes_df.filter(F.col(_ACTION) != "insert").select(
            self.key, _COMMIT
        )
        return base_df.unionByName(added_df, allowMissingColumns=True), tombstones_df

    def _read(self, commit_type: str, commits: list[int]) -> DataFrame:
        folders = [self._folder(commit_type, commit) for commit in commits]
        for folder in set(folders) - set(self._schemas):
            self._schemas[folder] = self.spark.read.parquet(folder).schema
        columns = {
            column.name: column
            for folder in folders
            for column in self._schemas[folder]
        }
        reader = self.spark.read.schema(StructType(list(columns.values())))
        return reader.option(
            "basePath", filesystem.join(self.path, commit_type)
        ).parquet(*folders)

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(self.key)

    def _write(self, df: DataFrame, commit_type: str) -> None:
        started_commits = self._commits(_FULL) + self._commits(_CHANGES)
        self._write_folder(
            df, self._folder(commit_type, max(started_commits, default=0) + 1), "error"
        )

    def _write_folder(self, df: DataFrame, folder: str, mode: str) -> None:
        df.write.options(**_WRITE_OPTIONS).parquet(folder, mode)
        self._schemas[folder] = df.schema

    def _write_changes(self, changes_df: DataFrame) -> None:
        if not self.exists():
            raise IncompleteTableError(f"no complete table at {self.path}")
        self._write(changes_df, _CHANGES)

    def _folder(self, commit_type: str, commit: int) -> str:
        return filesystem.join(self.path, commit_type, f"{_COMMIT}={commit}")

    def _commits(self, commit_type: str) -> list[int]:
        names = filesystem.list_names(
            self.spark, filesystem.join(self.path, commit_type)
        )
        prefix = f"{_COMMIT}="
        return sorted(
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        )

    def _is_complete(self, commit_type: str, commit: int) -> bool:
        return filesystem.is_complete(self.spark, self._folder(commit_type, commit))

    def _last_full(self) -> int | None:
        commits_desc = reversed(self._commits(_FULL))
        return next(
            (commit for commit in commits_desc if self._is_complete(_FULL, commit)),
            None,
        )

    def _current_commits(self) -> tuple[int, list[int]]:
        if self._pinned is not None:
            return self._pinned
        base_commit = self._last_full()
        if base_commit is None:
            raise IncompleteTableError(f"no complete table at {self.path}")
        change_commits = [
            commit for commit in self._commits(_CHANGES) if commit > base_commit
        ]
        return base_commit, [
            commit for commit in change_commits if self._is_complete(_CHANGES, commit)
        ]
