"""Join title records to the ratings published soon after them, regardless of arrival order.

Records are buffered in Parquet folders. Each batch is joined only to records published in the time
range it can match, and that filter is pushed down to the scan. Spark's stream-stream join would
put every rating through the state store, at a far higher cost, and could not split a skewed key
across tasks. These are regular joins, replanned for each batch: small batches are broadcast,
skewed keys are split, and there is no watermark to drop records.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from filmstrata.operators.joins import interval_join
from filmstrata.schemas import KEY, RATINGS
from filmstrata.sources import filesystem
from filmstrata.sources.partitions import iter_complete_partitions
from filmstrata.streaming.transforms import MAX_DELAY

_PAIRS_SCHEMA = (
    "change_id bigint, update_id bigint, tconst string, titletype string, "
    "averagerating double, numvotes int"
)
_RECORDS_SCHEMA = f"feed string, published_at timestamp_ntz, {_PAIRS_SCHEMA}"

# Batches per folder at each compaction tier. Completed folders are compacted into the next tier.
_FOLDER_SIZES = (1, 16, 256)
_WRITE_OPTIONS = {"parquet.block.size": 16 * 2**20}


@dataclass(frozen=True)
class RatingPairs:
    """The tables under ``path``: the joined ``pairs`` and their buffered input ``records``."""

    spark: SparkSession
    path: str
    within: timedelta = timedelta(days=7)

    def add_batch(self, records: DataFrame, batch_id: int) -> None:
        """Store a batch of records from both feeds and append the newly matched pairs.

        Both writes overwrite folders named after the batch ID, so replays are idempotent.
        """
        self._merge_finished(batch_id)
        batch_folder = self._folder(1, batch_id)
        observation = Observation()
        self._write(
            records.observe(
                observation,
                *_published_at_bounds("titles"),
                *_published_at_bounds("ratings"),
            ),
            batch_folder,
        )
        bounds = {
            name: F.lit(ts).cast("timestamp_ntz")
            for name, ts in observation.get.items()
        }

        prior_folders = self._folders_before(batch_id)
        interval = F.lit(self.within)
        published_at = F.col("published_at")
        after_titles = published_at.between(
            bounds["first_titles"], bounds["last_titles"] + interval
        )
        before_ratings = published_at.between(
            bounds["first_ratings"] - interval, bounds["last_ratings"]
        )
        new_title_pairs = self._pair(
            self._read([batch_folder], "titles"),
            self._read([*prior_folders, batch_folder], "ratings").filter(after_titles),
        )
        new_rating_pairs = self._pair(
            self._read(prior_folders, "titles").filter(before_ratings),
            self._read([batch_folder], "ratings"),
        )
        pairs_folder = filesystem.join(self.path, "pairs", f"batch={batch_id}")
        new_title_pairs.union(new_rating_pairs).write.parquet(pairs_folder, "overwrite")

    def read(self) -> DataFrame:
        """Read the pairs from all completed batches."""
        folders = iter_complete_partitions(
            self.spark, filesystem.join(self.path, "pairs"), "batch"
        )
        return self.spark.read.schema(_PAIRS_SCHEMA).parquet(*folders)

    def superseded_folders(self, processed_until: datetime) -> list[str]:
        """List record folders safe to expire once arrivals up to ``processed_until`` are processed.

        These have been compacted into a larger folder, or any further match would arrive too late.
        """
        cutoff = F.lit(str(processed_until - MAX_DELAY - self.within)).cast(
            "timestamp_ntz"
        )
        superseded = []
        for size in _FOLDER_SIZES:
            for folder in iter_complete_partitions(
                self.spark, self._shelf(size), "first"
            ):
                start_id = int(folder.rpartition("=")[2])
                larger_folders = [
                    self._folder(n, start_id - start_id % n)
                    for n in _FOLDER_SIZES
                    if n > size
                ]
                is_compacted = any(
                    filesystem.is_complete(self.spark, path) for path in larger_folders
                )
                unexpired_df = self._read([folder]).filter(
                    F.col("published_at") >= cutoff
                )
                if is_compacted or unexpired_df.isEmpty():
                    superseded.append(folder)
        return superseded

    def _merge_finished(self, batch_id: int) -> None:
        for source_size, size in pairwise(_FOLDER_SIZES):
            target_folder = self._folder(size, batch_id - size)
            if (
                batch_id
                and batch_id % size == 0
                and not filesystem.is_complete(self.spark, target_folder)
            ):
                source_folders = self._stored(
                    source_size, range(batch_id - size, batch_id, source_size)
                )
                self._write(self._read(source_folders), target_folder)

    def _folders_before(self, batch_id: int) -> list[str]:
        """Return the smallest set of folders that covers all earlier batches."""
        folders, start_id = [], 0
        for size in reversed(_FOLDER_SIZES):
            end_id = batch_id - batch_id % size
            folders += self._stored(size, range(start_id, end_id, size))
            start_id = end_id
        return folders

    def _stored(self, size: int, start_ids: range) -> list[str]:
        folders = [self._folder(size, start_id) for start_id in start_ids]
        return [
            folder for folder in folders if filesystem.is_complete(self.spark, folder)
        ]

    def _shelf(self, size: int) -> str:
        return filesystem.join(self.path, "records", f"batches={size}")

    def _folder(self, size: int, start_id: int) -> str:
        return filesystem.join(self._shelf(size), f"first={start_id}")

    def _write(self, records: DataFrame, folder: str) -> None:
        sorted_df = records.sortWithinPartitions("feed", "published_at")
        sorted_df.write.options(**_WRITE_OPTIONS).parquet(folder, "overwrite")

    def _read(self, folders: list[str], feed: str | None = None) -> DataFrame:
        records = self.spark.read.schema(_RECORDS_SCHEMA).parquet(*folders)
        return records.filter(F.col("feed") == feed) if feed else records

    def _pair(self, title_changes: DataFrame, ratings: DataFrame) -> DataFrame:
        pairs = interval_join(
            title_changes.select(
                "change_id", KEY, "titletype", F.col("published_at").alias("since")
            ),
            ratings.select("update_id", *RATINGS.names, "published_at"),
            KEY,
            ("since", "published_at"),
            self.within,
        )
        return pairs.select(
            "change_id", "update_id", KEY, "titletype", "averagerating", "numvotes"
        )


def _published_at_bounds(feed: str) -> list[Column]:
    """Build aggregates for a feed's minimum and maximum ``published_at``, cast to strings."""
    published_at = F.when(F.col("feed") == feed, F.col("published_at"))
    bounds = {"first": F.min(published_at), "last": F.max(published_at)}
    return [ts.cast("string").alias(f"{bound}_{feed}") for bound, ts in bounds.items()]
