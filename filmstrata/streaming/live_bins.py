"""A histogram of current title scores, updated incrementally from each batch of score changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstrata.operators.histogram import equal_width_bin_edges, histogram
from filmstrata.operators.reshape import union_all
from filmstrata.schemas import KEY, SCORE_RANGE
from filmstrata.sources import filesystem
from filmstrata.sources.keyed import KeyedTable, KeyRange, store_with_key_range
from filmstrata.sources.layers import IncompleteTableError
from filmstrata.sources.partitions import iter_complete_partitions
from filmstrata.sources.scratch import Workspace

_BINS_SCHEMA = "bin_no int, bin_start double, title_count bigint"


class LiveHistogram:
    """The ``scores`` and ``bins`` tables under ``path``, tied to a single checkpoint.

    The bins cover the full score range, so their edges stay fixed as records arrive.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._bins = filesystem.join(path, "bins")
        self.scores = KeyedTable(spark, filesystem.join(path, "scores"), KEY)

    def add_batch(self, updates: DataFrame, batch_id: int) -> None:
        """Move each title in the batch from its stored score's bin to its new score's bin.

        The bins are written under the batch ID before the scores are upserted, so a replayed batch
        finds either the completed bins or the previous scores needed to recompute them.
        """
        with Workspace() as workspace:
            updates, key_range = store_with_key_range(workspace, updates, KEY)
            if not filesystem.is_complete(self._spark, self._folder(batch_id)):
                bins = self._moved_bins(updates, key_range, batch_id)
                bins.write.parquet(self._folder(batch_id), "overwrite")
            self.scores.upsert(updates)

    def read(self) -> DataFrame:
        """Read the bins as of the last completed batch."""
        latest_path = next(
            iter_complete_partitions(self._spark, self._bins, "batch"), None
        )
        if latest_path is None:
            raise IncompleteTableError(f"no finished batch in {self._bins}")
        return self._spark.read.schema(_BINS_SCHEMA).parquet(latest_path)

    def superseded_folders(self) -> list[str]:
        """List folders that are safe to expire because no reader or replayed batch needs them."""
        _, *older_folders = iter_complete_partitions(self._spark, self._bins, "batch")
        return [*older_folders, *self.scores.superseded_folders()]

    def _moved_bins(
        self, updates: DataFrame, key_range: KeyRange, batch_id: int
    ) -> DataFrame:
        weighted_dfs = [updates.withColumn("title_count", F.lit(1))]
        if batch_id:
            previous_bins = self._spark.read.schema(_BINS_SCHEMA).parquet(
                self._folder(batch_id - 1)
            )
            retractions = self.scores.read(updates, key_range).withColumn(
                "title_count", F.lit(-1)
            )
            weighted_dfs = [
                previous_bins.withColumnRenamed("bin_start", "averagerating"),
                retractions,
                *weighted_dfs,
            ]
        edges = equal_width_bin_edges(*SCORE_RANGE)
        bins = histogram(
            union_all(weighted_dfs), "averagerating", edges, weight="title_count"
        )
        return bins.select(
            "bin_no", "bin_start", F.col("row_count").alias("title_count")
        )

    def _folder(self, batch_id: int) -> str:
        return filesystem.join(self._bins, f"batch={batch_id}")
