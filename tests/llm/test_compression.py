"""Tests for the compression-ratio quality filter, using synthetic prose, noise and spam."""

from __future__ import annotations

import base64
import random

from filmstrata.llm.compression import (
    CompressionBand,
    QualityRules,
    evaluate_compression_quality,
)
from filmstrata.llm.tables import read_corpus_table
from tests.llm.made_up_corpus import DOCS_SCHEMA, prose
from tests.support import assert_rows, physical_plan


def random_text(n_words: int) -> str:
    rng = random.Random(0)
    return " ".join(
        base64.b85encode(rng.randbytes(24)).decode() for _ in range(n_words)
    )


def compressible_text(n_words: int) -> str:
    """Return highly compressible text with no repeated words."""
    return " ".join(f"{'buy-cheap-tickets-now-' * 2}{n}" for n in range(n_words))


def test_reports_each_compression_fault(frame):
    cases = [
        (prose(1, 60), None),
        (prose(2, 200_000), None),
        (compressible_text(200), "repetitive"),
        (random_text(200), "incompressible"),
        (f"{prose(3, 1500)} {compressible_text(150)}", "repetitive chunks"),
        (f"{prose(4, 1500)} {random_text(200)}", "incompressible chunks"),
    ]
    result = evaluate_compression_quality(
        frame(DOCS_SCHEMA, enumerate(text for text, _ in cases))
    )
    expected = [(n, False, fault, fault is None) for n, (_, fault) in enumerate(cases)]
    assert_rows(
        result.select("doc_id", "base_failed", "compression_fault", "kept"), expected
    )
    assert "Exchange" not in physical_plan(result)


def test_thresholds_depend_on_text_length(frame):
    rules = QualityRules(
        bands=[CompressionBand(2000, 0.9, 1.0), CompressionBand(0, 0.1, 1.0)]
    )
    result = evaluate_compression_quality(
        frame(DOCS_SCHEMA, [(1, prose(1, 60)), (2, prose(1, 600))]), rules
    )
    assert_rows(result.select("doc_id", "kept"), [(1, True), (2, False)])


def test_text_counts_match_expected_values(frame):
    (row,) = evaluate_compression_quality(
        frame(DOCS_SCHEMA, [(1, "a b é#\n \n \na b é#\n<x>")])
    ).collect()
    assert row[2:7] == (7, 11, 4, 1, 6)


def test_clean_sample_documents_pass_compression_checks(spark, sample_dir):
    docs, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    clean = evaluate_compression_quality(docs).join(
        labels.filter("quality = 1"), "doc_id"
    )
    assert clean.filter("NOT base_failed AND NOT kept").isEmpty()


def test_handles_edge_case_rows_and_conflicting_columns(frame):
    rows = [
        (None, text, "mine") for text in (None, "", prose(1, 49), *[prose(1, 50)] * 2)
    ]
    result = evaluate_compression_quality(frame(f"{DOCS_SCHEMA}, kept string", rows))
    expected = [(0, "empty", False)] * 2 + [(49, None, False)] + [(50, None, True)] * 2
    assert_rows(result.select("n_words", "compression_fault", "kept"), expected)
