"""Incrementally update silver and gold from feed deliveries, without a full reload.

A merge writes only the keys that change. Each merged row keeps its record's publication time and
id, and a withdrawn title remains as a tombstone. A late-arriving older record therefore cannot
overwrite or restore a row, so merges are idempotent and deliveries can be applied in any order.

The merge functions take raw feed records from one delivery or a backlog. They commit one delivery
at a time, so an interruption leaves the table as of the last committed delivery.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from filmstrata.concurrency import run_concurrently
from filmstrata.operators.joins import bloom_filter_joins
from filmstrata.operators.reshape import align_to_schema, union_all
from filmstrata.plans import feeds
from filmstrata.plans.joined import gold_rows
from filmstrata.plans.silver import split_genres
from filmstrata.schemas import KEY, RATING_FEED, TITLE_FEED
from filmstrata.session import SKEW_DEFAULTS, with_defaults
from filmstrata.sources import filesystem
from filmstrata.sources.keyed import KeyedTable, KeyRange, store_with_key_range
from filmstrata.sources.scratch import Workspace

# Feed metadata columns stored with each merged row.
_TITLE_METADATA_FIELDS = [
    TITLE_FEED[name] for name in ("published_at", "change_id", "withdrawn")
]
_RATING_METADATA_FIELDS = [RATING_FEED[name] for name in ("published_at", "update_id")]

_RECENCY_TYPE = "struct<published_at: timestamp_ntz, id: bigint>"
# Collect the timestamp as a string, because Spark supports years outside Python's datetime range.
_COLLECTED_RECENCY_TYPE = "struct<published_at: string, id: bigint>"

# A task that writes to fewer partition directories than this can skip sorting by partition.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


@dataclass(frozen=True)
class _MergeResult:
    """A delivery's upserted changes, its late-arriving changes, and the table's high watermark."""

    accepted: DataFrame
    late: DataFrame
    newest: Column


def initialize_ratings(table: KeyedTable, ratings: DataFrame) -> None:
    """Write silver ratings as the initial snapshot that deliveries are merged into."""
    table.overwrite(_with_null_columns(ratings, _RATING_METADATA_FIELDS))


def start_titles(table: KeyedTable, titles: DataFrame) -> None:
    """Write silver titles as the initial snapshot that deliveries are merged into."""
    table.overwrite(_with_null_columns(titles, _TITLE_METADATA_FIELDS))


def merge_ratings(table: KeyedTable, rating_feed: DataFrame) -> None:
    """Upsert the latest valid record for each key, unless its stored rows are newer."""
    watermark = None
    for changes in _get_rating_changes(rating_feed).values():
        with Workspace() as workspace:
            watermark = _merge_changes(
                table, workspace, changes, "update_id", watermark
            ).newest


def merge_titles(table: KeyedTable, title_feed: DataFrame) -> None:
    """Upsert new, changed and withdrawn titles. A longer genre list adds columns to the table."""
    watermark = None
    for changes in _get_title_changes(title_feed).values():
        with Workspace() as workspace:
            watermark = _merge_changes(
                table, workspace, changes, "change_id", watermark
            ).newest


def current_ratings(
    table: KeyedTable, keys: DataFrame | None = None, key_range: KeyRange | None = None
) -> DataFrame:
    """Read the merged ratings; ``update_id`` is null for rows from the initial load."""
    return table.read(keys, key_range).drop("published_at")


def read_current_titles(
    table: KeyedTable, keys: DataFrame | None = None, key_range: KeyRange | None = None
) -> DataFrame:
    """Read the merged, non-withdrawn titles; ``change_id`` is null for initial-load rows."""
    return feeds.drop_withdrawn(table.read(keys, key_range)).drop(
        "published_at", "withdrawn"
    )


@dataclass(frozen=True)
class IncrementalGold:
    """Both silver tables and their join, maintained incrementally to match a full rebuild."""

    titles: KeyedTable
    ratings: KeyedTable
    gold: KeyedTable

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> IncrementalGold:
        """Create an instance with each table in a subdirectory of ``root`` named after it."""
        names = ("titles", "ratings", "gold")
        return cls(
            *[KeyedTable(spark, filesystem.join(root, name), KEY) for name in names]
        )

    def start(self, titles: DataFrame, ratings: DataFrame) -> None:
        """Run the initial full load of both silver tables and gold."""
        observation = Observation()
        initialize_ratings(
            self.ratings, ratings.observe(observation, F.count("*").alias("rows"))
        )
        # True for every non-null key. Spark needs such a predicate to Bloom-filter unrated titles.
        keyed_ratings = ratings.filter(F.col(KEY) >= "")
        write_steps = {
            "titles": partial(start_titles, self.titles, titles),
            "gold": partial(self.gold.overwrite, gold_rows(titles, keyed_ratings)),
        }
        with bloom_filter_joins(self.gold.spark, observation.get["rows"]):
            run_concurrently(self.gold.spark, write_steps)

    def apply(self, title_feed: DataFrame, rating_feed: DataFrame) -> list[date]:
        """Merge each delivery into silver and refresh its keys in gold. Return the delivery months.

        The affected keys come from the delivery rather than from the rows the merges changed, so
        a retry after a failure between the silver and gold writes still brings gold up to date.
        """
        spark = self.gold.spark
        read_steps = {
            "titles": partial(_get_title_changes, title_feed),
            "ratings": partial(_get_rating_changes, rating_feed),
        }
        backlog = run_concurrently(spark, read_steps)
        merge_functions = {
            "titles": partial(_merge_changes, self.titles, id_column="change_id"),
            "ratings": partial(_merge_changes, self.ratings, id_column="update_id"),
        }

        months = sorted({*backlog["titles"], *backlog["ratings"]})
        watermarks: dict[str, Column] = {}
        for month in months:
            month_changes = {
                name: changes[month]
                for name, changes in backlog.items()
                if month in changes
            }
            snapshots = {
                "titles": self.titles.snapshot(),
                "ratings": self.ratings.snapshot(),
            }
            # In a chain of joins on one key, Spark splits skewed partitions only when forced to.
            with Workspace() as workspace, with_defaults(spark, SKEW_DEFAULTS):
                merge_steps = {
                    name: partial(
                        merge_functions[name],
                        workspace,
                        df,
                        newest=watermarks.get(name),
                    )
                    for name, df in month_changes.items()
                }
                merge_results = run_concurrently(spark, merge_steps)
                self._join_again(workspace, merge_results, snapshots)
            watermarks |= {
                name: result.newest for name, result in merge_results.items()
            }
        return months

    def _join_again(
        self,
        workspace: Workspace,
        merge_results: Mapping[str, _MergeResult],
        snapshots: Mapping[str, KeyedTable],
    ) -> None:
        """Rebuild affected gold keys from accepted changes, falling back to pre-merge snapshots."""
        spark = self.gold.spark
        observation = Observation()
        observed_keys = _get_affected_keys(merge_results).observe(
            observation, F.count("*").alias("keys")
        )
        # Partition pruning limits each lookup to the keys with no accepted change on its side.
        partition_columns = ["lacks_titles", "lacks_ratings"]
        with with_defaults(spark, _CONCURRENT_WRITER_CONF):
            keys, key_range = store_with_key_range(
                workspace, observed_keys, KEY, partition_columns
            )
        lookups = {
            "titles": read_current_titles(
                snapshots["titles"], keys.filter("lacks_titles"), key_range
            ),
            "ratings": current_ratings(
                snapshots["ratings"], keys.filter("lacks_ratings"), key_range
            ),
        }
        # An input still partitioned by key would send a hot key to one task. Materializing both
        # gives this join its own shuffle, so Spark can split skewed partitions on either side.
        materialize_steps = {
            name: partial(workspace.store, df) for name, df in lookups.items()
        }
        with bloom_filter_joins(spark, observation.get["keys"]):
            join_inputs = run_concurrently(spark, materialize_steps)

        for name, result in merge_results.items():
            changes = result.accepted.drop("published_at")
            if name == "titles":
                changes = feeds.drop_withdrawn(changes).drop("withdrawn")
            join_inputs[name] = union_all([join_inputs[name], changes])
        titles = join_inputs["titles"].drop("change_id")
        ratings = join_inputs["ratings"].drop("update_id")
        self.gold.replace(keys, gold_rows(titles, ratings))


def _get_affected_keys(merge_results: Mapping[str, _MergeResult]) -> DataFrame:
    """Return a delivery's distinct keys; ``lacks_<side>`` flags a side with no accepted change."""
    tagged_keys = union_all(
        df.select(KEY, F.lit(side).alias("_side"))
        for name, result in merge_results.items()
        for df, side in ((result.accepted, name), (result.late, None))
    )
    missing_side_flags = [
        F.every(~F.col("_side").eqNullSafe(name)).alias(f"lacks_{name}")
        for name in ("titles", "ratings")
    ]
    return tagged_keys.groupBy(KEY).agg(*missing_side_flags)


def _with_null_columns(df: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    return df.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in fields}
    )


def _get_rating_changes(rating_feed: DataFrame) -> dict[date, DataFrame]:
    return feeds.get_net_changes(feeds.get_valid_ratings(rating_feed), "update_id")


def _get_title_changes(title_feed: DataFrame) -> dict[date, DataFrame]:
    return feeds.get_net_changes(
        split_genres(feeds.get_valid_titles(title_feed)), "change_id"
    )


def _merge_changes(
    table: KeyedTable,
    workspace: Workspace,
    changes: DataFrame,
    id_column: str,
    newest: Column | None,
) -> _MergeResult:
    """Upsert the changes that are newer than every record already merged for their key.

    Only late changes, those at or below the high watermark ``newest``, are compared per key. A
    table has a single writer, so the watermark is queried only if no previous merge supplied it.
    """
    recency = F.struct(*feeds.get_recency_columns(id_column))
    merged_versions = table.read_versions().filter(F.isnotnull(id_column))
    if newest is None:
        newest = _recency_literal(
            merged_versions.agg(F.max(recency).cast(_COLLECTED_RECENCY_TYPE)).first()[0]
        )
    is_on_time = F.coalesce(recency > newest, F.lit(True))
    accepted = changes.filter(is_on_time)

    late, late_count = workspace.store_counting(changes.filter(~is_on_time))
    if late_count:
        matching_versions = merged_versions.join(late.select(KEY), KEY, "left_semi")
        stored_recency = matching_versions.select(
            F.col(KEY).alias("_stored_key"), recency.alias("_stored")
        )
        is_stale = [F.col(KEY) == F.col("_stored_key"), recency <= F.col("_stored")]
        accepted = accepted.unionByName(
            late.join(stored_recency, is_stale, "left_anti")
        )

    observation = Observation()
    new_watermark = F.greatest(F.max(recency).cast(_RECENCY_TYPE), newest).cast(
        _COLLECTED_RECENCY_TYPE
    )
    table.upsert(accepted.observe(observation, new_watermark.alias("newest")))
    return _MergeResult(
        table.read_last_change(), late, _recency_literal(observation.get["newest"])
    )


def _recency_literal(row: Row | None) -> Column:
    return (F.lit(None) if row is None else F.struct(*map(F.lit, row))).cast(
        _RECENCY_TYPE
    )
