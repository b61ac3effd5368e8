"""Tests for the predefined corpus queries on sample, edge-case and empty tables."""

from __future__ import annotations

from functools import partial

import pytest

from filmstrata.concurrency import run_concurrently
from filmstrata.llm import queries, queries_sql
from filmstrata.llm.tables import read_corpus_table
from tests.support import assert_matches_sql, assert_rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP, id="benchmark"
        ),
        pytest.param(queries.archived_pages, queries_sql.ARCHIVED_PAGES, id="archive"),
        pytest.param(
            queries.repeated_passages, queries_sql.REPEATED_PASSAGES, id="passages"
        ),
        pytest.param(
            queries.compression_verdicts, queries_sql.TEXT_COUNTS, id="counts"
        ),
    ],
)
def test_query_matches_reference_sql(spark, corpus_dirs, query, sql):
    def check(data_dir: str) -> None:
        actual = query(spark, data_dir).drop("kept", "ratio", "compression_fault")
        assert_matches_sql(actual, sql, data_dir)

    run_concurrently(spark, {path: partial(check, path) for path in corpus_dirs})


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (queries.quality_scores, "documents"),
        (queries.mixing_plan, "documents"),
        (queries.duplicate_classes, "documents"),
        (queries.page_texts, "pages"),
    ],
)
def test_returns_one_row_per_input_row(
    spark, odd_corpus_dir, empty_corpus_dir, query, table
):
    def check(data_dir: str) -> None:
        actual = [row[:1] for row in query(spark, data_dir).collect()]
        assert_rows(
            actual,
            [row[:1] for row in read_corpus_table(spark, data_dir, table).collect()],
        )

    data_dirs = (odd_corpus_dir, empty_corpus_dir)
    run_concurrently(spark, {path: partial(check, path) for path in data_dirs})
