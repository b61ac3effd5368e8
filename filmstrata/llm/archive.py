"""A content-addressed archive of WARC records: every distinct payload is stored once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstrata.functions.names import named
from filmstrata.llm.frames import salted_left_join
from filmstrata.sources import filesystem
from filmstrata.sources.scratch import shuffle_cleanup

_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": 16 * 2**20}


@dataclass(frozen=True)
class WarcArchive:
    """A WARC archive stored as two Parquet tables in one directory.

    ``payloads`` stores each distinct ``payload``, keyed by its SHA-256 ``digest``. ``heads`` has
    one row per record: its exact header bytes, its payload digest and any other input columns.
    """

    folder: str

    def write(self, records: DataFrame) -> None:
        """Write records (``head``, ``payload``) to a directory with no existing archive.

        Payloads are deduplicated by their bytes rather than their digests, with map-side
        deduplication before the shuffle. A null head or payload is stored as empty bytes.
        Duplicate records each keep their row. An input column named ``digest`` is dropped.
        """
        reserved_names = ("head", "payload", "digest")
        passthrough_cols = [
            named(name)
            for name in records.columns
            if name.lower() not in reserved_names
        ]
        header, payload = (
            F.coalesce(named(name), F.lit(b"")) for name in ("head", "payload")
        )
        digest = _digest(payload).alias("digest")
        payloads_df = records.select(payload.alias("payload")).distinct()
        self._store(payloads_df.select(digest, "payload"), "payloads")
        self._store(
            records.select(*passthrough_cols, header.alias("head"), digest), "heads"
        )

    def read(self, spark: SparkSession, where: Column | None = None) -> DataFrame:
        """Reconstruct the original records, optionally filtered by a predicate on ``heads``.

        Each payload is verified against its digest. A corrupt or missing payload fails the job.
        """
        headers_df = self._load(spark, "heads")
        payloads_df = self._load(spark, "payloads")
        digest_matches = _digest(F.col("payload")) == F.col("digest")
        verified_df = payloads_df.select(
            "digest", F.when(digest_matches, F.col("payload")).alias("payload")
        )
        payload_error = F.raise_error(
            F.concat(F.lit("payload is damaged or missing: "), F.hex("digest"))
        )
        filtered_df = headers_df if where is None else headers_df.filter(where)
        joined_df = salted_left_join(filtered_df, verified_df, "digest")
        return joined_df.withColumn(
            "payload", F.coalesce("payload", payload_error)
        ).drop("digest")

    def _store(self, df: DataFrame, name: str) -> None:
        with shuffle_cleanup(df.sparkSession):
            df.write.options(**_WRITE_OPTIONS).parquet(
                filesystem.join(self.folder, name)
            )

    def _load(self, spark: SparkSession, name: str) -> DataFrame:
        path = filesystem.join(self.folder, name)
        if not filesystem.is_complete(spark, path):
            raise FileNotFoundError(f"{path} was not written to the end")
        return spark.read.parquet(path)


def _digest(payload: Column) -> Column:
    return F.unhex(F.sha2(payload, 256))
