"""Tests for the CRF quality model: exact marginals and gradient, and held-out accuracy."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmstrata.llm import recipe
from filmstrata.llm.quality import (
    LineChainBatch,
    DocumentLoss,
    QualityModel,
    fit_quality_model,
)
from filmstrata.llm.tables import read_corpus_table
from tests.llm.made_up_corpus import DOCS_SCHEMA, junk, prose
from tests.support import assert_rows

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def model(frame) -> QualityModel:
    texts = [(junk if n % 4 == 0 else prose)(n, 10 + n) for n in range(200)]
    labels = [(n, int(n % 4 > 0)) for n in range(200)] + [
        (1, None),
        (None, 0),
        (999, 0),
        (2, 1),
    ]
    return fit_quality_model(
        frame(DOCS_SCHEMA, [*enumerate(texts), (None, None)]),
        frame(LABELS_SCHEMA, labels),
    )


def test_marginals_match_brute_force_enumeration():
    unary_scores = np.random.default_rng(0).normal(0, 2, 9)
    coupling = 1.3
    line_counts = [5, 1, 3]
    marginals, _ = LineChainBatch(np.array(line_counts)).marginals(
        unary_scores, coupling
    )
    expected = []
    for scores in np.split(unary_scores, np.cumsum(line_counts)[:-1]):
        labellings = np.array(list(product((0, 1), repeat=len(scores))))
        weights = np.exp(
            labellings @ scores + coupling * (np.diff(labellings) == 0).sum(axis=1)
        )
        expected += list(weights @ labellings / weights.sum())
    np.testing.assert_allclose(marginals, expected)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    chains = LineChainBatch(np.array([4, 1, 5]))
    labels = np.array([True, False, False])
    loss = DocumentLoss(
        chains, rng.normal(size=(10, 2)), rng.integers(1, 90, 10), labels
    )
    params = rng.uniform(0, 1, 8)
    numeric_grad = [
        (loss(params + step)[0] - loss(params - step)[0]) / 2e-5
        for step in np.eye(8) * 1e-5
    ]
    np.testing.assert_allclose(loss(params)[1], numeric_grad, atol=1e-4)


def test_predicts_held_out_documents_without_label_leakage(spark, sample_dir):
    docs, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    held_out = recipe.is_held_out(F.col("doc_id"))
    fitted = recipe.train_quality_model(docs, labels)
    scored = fitted.score(docs).join(labels, "doc_id").where(held_out).toPandas()
    assert (scored.predicted == scored.quality).groupby(
        scored.quality
    ).mean().min() >= 0.95

    corrupted = labels.withColumn(
        "quality", F.when(held_out, 0).otherwise(F.col("quality"))
    )
    np.testing.assert_array_equal(
        recipe.train_quality_model(docs, corrupted).weights, fitted.weights
    )


def test_mixed_document_score_approximates_good_text_fraction(frame, model):
    good, bad = prose(500, 900), junk(501, 600)
    (row,) = model.score(frame(DOCS_SCHEMA, [(1, f"{good}\n{bad}")])).collect()
    assert row.score == pytest.approx(len(good) / (len(good) + len(bad)), abs=0.1)
    assert row.line_scores[0] > 0.9 and row.line_scores[-1] < 0.1


def test_handles_edge_case_rows_and_conflicting_columns(frame, model):
    texts = [None, "", " \n\n", prose(502, 200_000), prose(503, 50), prose(503, 50)]
    docs = frame(
        f"{DOCS_SCHEMA}, SCORE string, `a.b` int",
        [(None, text, "x", 7) for text in texts],
    )
    scored = model.score(docs)
    assert scored.columns == [
        "doc_id",
        "text",
        "a.b",
        "line_scores",
        "score",
        "predicted",
    ]
    assert_rows(
        scored.select(F.round("score"), "predicted"), [(0.0, 0)] * 3 + [(1.0, 1)] * 3
    )


def test_score_is_neutral_without_labels(frame):
    docs = frame(DOCS_SCHEMA, [(1, "Some words.")])
    assert (
        fit_quality_model(docs, frame(LABELS_SCHEMA, [])).score(docs).first().score
        == 0.5
    )
