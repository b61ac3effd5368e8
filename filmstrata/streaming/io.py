"""Streaming sources and sinks. Every sink resumes without losing or duplicating records."""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from filmstrata.session import configured, get_unset_defaults
from filmstrata.sources.keyed import KeyedTable

STREAM_DEFAULTS = {
    # Use RocksDB because the state has one entry per title and outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the row count would add a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# A query copies the session config on startup, so queries must start one at a time.
_STREAM_START_LOCK = threading.Lock()


def read_inbox(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files arriving in a folder or its subfolders, using the given schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(path)


@dataclass(frozen=True)
class StreamRun:
    """Run settings for a streaming query: its checkpoint location and trigger ``interval``.

    Without an interval, the query processes the available data and stops, like a scheduled job.
    ``partitions`` overrides the session's shuffle partition count; if neither is set, there is
    one per core. Each partition opens a state store in every batch, and the count is fixed for the
    lifetime of the checkpoint.
    """

    checkpoint: str
    interval: str | None = None
    partitions: int | None = None

    def append(self, df: DataFrame, path: str) -> StreamingQuery:
        """Append to a Parquet table. Readers see only the files of committed batches."""
        writer = (
            df.writeStream.outputMode("append").format("parquet").option("path", path)
        )
        return self._start(df.sparkSession, writer)

    def upsert(self, df: DataFrame, table: KeyedTable) -> StreamingQuery:
        """Upsert each batch's updated aggregate rows into a table.

        The rows are totals rather than increments, so replaying a batch after a restart is
        idempotent.
        """
        return self.each_batch(df, lambda batch_df, batch_id: table.upsert(batch_df))

    def each_batch(
        self, df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call an idempotent writer with each batch's new or updated rows and its batch ID."""
        writer = df.writeStream.outputMode("update").foreachBatch(write_batch)
        return self._start(df.sparkSession, writer)

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with _STREAM_START_LOCK, configured(spark, self._settings(spark)):
            return writer.trigger(**trigger).start(checkpointLocation=self.checkpoint)

    def _settings(self, spark: SparkSession) -> dict[str, str]:
        num_cores = str(spark.sparkContext.defaultParallelism)
        settings = get_unset_defaults(
            spark, {**STREAM_DEFAULTS, _SHUFFLE_PARTITIONS_KEY: num_cores}
        )
        if self.partitions:
            settings[_SHUFFLE_PARTITIONS_KEY] = str(self.partitions)
        return settings
