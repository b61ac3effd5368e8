"""Data skew tests: no task reads all rows of a hot key covering a third of the synthetic data."""

from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.llm import warc
from filmstrata.llm.archive import WarcArchive
from filmstrata.llm.chat import format_conversations
from filmstrata.llm.main_text import extract_main_text
from filmstrata.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from filmstrata.llm.reputation import fit_reputation, classify_urls
from filmstrata.llm.substrings import find_repeated_passages
from filmstrata.session import configured
from tests.support import LARGE_SCALE_CONF, recorded_events

ROWS, HOT_ROWS = 30_000, 10_000


def inject_hot_key(hot_key: Column | str | int, default: Column) -> Column:
    return F.when(F.col("id") % 3 == 0, hot_key).otherwise(default)


def words(count: int, seed: Column) -> Column:
    indices = F.sequence(F.lit(1), F.lit(count))
    return F.array_join(
        F.transform(indices, lambda index: F.hex(F.hash(seed, index))), " "
    )


@pytest.fixture
def rows(spark) -> DataFrame:
    return spark.range(ROWS, numPartitions=16)


@pytest.fixture
def pages(rows) -> DataFrame:
    host = inject_hot_key(
        "hot.example.org", F.format_string("www.site%d.example", "id")
    )
    return rows.select(
        F.col("id").alias("page_id"),
        F.format_string("https://%s/%s", host, F.md5(F.col("id").cast("string"))).alias(
            "url"
        ),
        F.concat(F.lit("<article><p>"), words(8, F.col("id"))).alias("html"),
    )


@pytest.fixture
def spread_out(spark, tmp_path) -> Callable[[Callable[[], DataFrame]], list]:
    """Return a runner that collects a job with large-scale settings and checks for shuffle skew."""

    def run(job: Callable[[], DataFrame]) -> list:
        with configured(spark, LARGE_SCALE_CONF), recorded_events(
            spark, tmp_path
        ) as events:
            result = job().collect()
        assert (
            max(events.per_task("Shuffle Read Metrics", "Total Records Read"))
            < HOT_ROWS
        )
        return result

    return run


def test_text_extraction_handles_host_skew(pages, spread_out):
    result = spread_out(lambda: extract_main_text(pages))
    assert (len(result), sum(row.by_consensus for row in result)) == (ROWS, HOT_ROWS)


def test_url_classification_handles_host_skew(pages, spread_out):
    outcomes = pages.withColumn("bad", F.col("url").contains("hot."))
    result = spread_out(lambda: classify_urls(pages, fit_reputation(outcomes)))
    assert (len(result), sum(row.verdict == "block" for row in result)) == (
        ROWS,
        HOT_ROWS,
    )


def test_archive_handles_payload_skew(spark, pages, spread_out, tmp_path):
    skewed = pages.withColumn("id", F.col("page_id")).withColumn(
        "html", inject_hot_key("<p>", pages.html)
    )
    archive = WarcArchive(str(tmp_path / "archive"))

    def round_trip() -> DataFrame:
        archive.write(warc.pages_to_records(skewed, min_revisit_bytes=1))
        return warc.records_to_pages(archive.read(spark))

    result = spread_out(round_trip)
    assert (len(result), sum(row.record_type == "revisit" for row in result)) == (
        ROWS,
        HOT_ROWS - 1,
    )


def test_chat_formatting_handles_conversation_skew(rows, spread_out):
    events = rows.select(
        inject_hot_key(0, F.col("id")).alias("conv_id"),
        *[F.col("id").alias(name) for name in ("turn", "message_id", "seq")],
        F.lit("message").alias("kind"),
        F.lit("assistant").alias("role"),
        words(3, F.col("id")).alias("text"),
    )
    result = spread_out(lambda: format_conversations(events))
    assert sum(len(row.loss_spans) for row in result) == ROWS


@pytest.fixture(params=["copies with their own ids", "one row repeated"])
def docs(request, rows) -> DataFrame:
    """Return documents with three text values: one in a third of the rows, one unique, and null."""
    doc_id = (
        F.xxhash64("id")
        if request.param.startswith("copies")
        else inject_hot_key(0, F.col("id"))
    )
    text = inject_hot_key(
        words(35, F.lit(0)), F.when(F.col("id") == 1, words(35, F.lit(1)))
    )
    return rows.select(
        doc_id.alias("doc_id"), text.alias("text"), F.col("id").alias("arrival")
    )


def test_substring_dedup_handles_text_skew(docs, spread_out):
    result = spread_out(lambda: find_repeated_passages(docs))
    assert (len(result), sum(row.n_removed for row in result)) == (ROWS, 35 * HOT_ROWS)


def test_near_dedup_handles_text_skew(docs, spread_out):
    result = spread_out(lambda: cluster_near_duplicates(docs))
    assert sum(row.class_size == HOT_ROWS for row in result) == HOT_ROWS
    assert len(spread_out(lambda: drop_near_duplicates(docs))) == 3
