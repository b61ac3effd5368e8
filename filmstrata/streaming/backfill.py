"""Backfill a streaming job from historical feed data."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filmstrata.concurrency import run_concurrently
from filmstrata.functions.periods import epoch_seconds
from filmstrata.operators.reshape import union_all
from filmstrata.sources import filesystem
from filmstrata.sources.scratch import (
    make_scratch_folder,
    staging_folder,
    write_scratch,
)
from filmstrata.streaming.io import StreamRun, read_inbox


def backfill(
    spark: SparkSession,
    job: Callable[..., StreamingQuery],
    history: Mapping[str, DataFrame],
    output: str,
    num_batches: int = 3,
    partitions: int | None = None,
) -> None:
    """Replay stored feeds through a job from :mod:`filmstrata.streaming.jobs` in arrival order.

    A single pass splits the history into ``num_batches`` equal periods. Each period in turn is
    moved to a per-feed inbox; the job then resumes from its checkpoint, processes it and stops.
    ``partitions`` is the stream's number of state partitions, as in :class:`StreamRun`.
    """
    period = _arrival_period_index(history, num_batches)
    run_config = StreamRun(make_scratch_folder(spark), partitions=partitions)

    with staging_folder(spark) as folder:
        build_path = partial(filesystem.join, folder)

        def stage_feed(name: str) -> None:
            write_scratch(
                history[name].withColumn("period", period), build_path(name), "period"
            )

        def ingest_period(name: str, index: int) -> DataFrame:
            staged_path = build_path(name, f"period={index}")
            inbox_path = build_path("inbox", name, str(index))
            if filesystem.exists(spark, staged_path):
                filesystem.move(spark, staged_path, inbox_path)
            else:
                # An empty file still triggers a batch, so the job always creates its output.
                history[name].limit(0).write.parquet(inbox_path)
            return read_inbox(spark, build_path("inbox", name), history[name].schema)

        run_concurrently(spark, {name: partial(stage_feed, name) for name in history})
        for index in range(num_batches):
            job(
                run_config,
                output,
                **{name: ingest_period(name, index) for name in history},
            ).awaitTermination()


def _arrival_period_index(history: Mapping[str, DataFrame], num_periods: int) -> Column:
    """Return the zero-based index of the period in which a record arrived."""
    seconds = epoch_seconds(F.col("received_at"))
    start, end = (
        union_all(history.values())
        .agg(F.min(seconds), F.max(seconds))
        .fillna(0)
        .first()
    )
    return F.floor((seconds - start) * num_periods / (end - start + 1))
