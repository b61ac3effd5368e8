"""Tests that fitted sampling rates meet the target weights, including for mixed-domain documents."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import DataFrame

from filmstrata.llm.domains import DomainClassifier, fit_domain_classifier
from filmstrata.llm.mixing import fit_mixture
from filmstrata.llm.tables import read_corpus_table
from tests.llm.made_up_corpus import DOCS_SCHEMA, prose
from tests.support import assert_rows

LABELS_SCHEMA = "doc_id long, domain string"


@pytest.fixture(scope="module")
def classifier(frame) -> DomainClassifier:
    domains = ["de", "en", "fr"] * 20
    examples = frame(
        DOCS_SCHEMA, [(n, prose(-n, 400, domain)) for n, domain in enumerate(domains)]
    )
    return fit_domain_classifier(
        examples, frame(LABELS_SCHEMA, [*enumerate(domains), (0, None)])
    )


@pytest.fixture(scope="module")
def docs(frame) -> DataFrame:
    languages = ["en", "en", "en", "de", "fr"] * 300
    monolingual = [prose(n, 30 + n % 50, lang) for n, lang in enumerate(languages)]
    bilingual = [f"{prose(n, 20, 'en')} {prose(n, 20, 'de')}" for n in range(500)]
    return frame(DOCS_SCHEMA, enumerate(monolingual + bilingual))


def weighted_token_totals(plan, column: str) -> np.ndarray:
    return (plan[column] * plan.n_tokens).to_numpy() @ np.stack(plan.posterior)


def test_predicts_language_of_held_out_sample_documents(spark, sample_dir):
    sample = read_corpus_table(spark, sample_dir, "documents")
    model = fit_domain_classifier(
        sample, sample.where("doc_id < 400"), domain_col="lang"
    )
    held_out = model.classify(sample.where("doc_id >= 400")).toPandas()
    predictions = np.array(model.domains)[np.stack(held_out.posterior).argmax(axis=1)]
    assert np.mean(predictions == held_out.lang) > 0.9


def test_expected_and_sampled_tokens_match_target_weights(docs, classifier):
    mixture = fit_mixture(
        docs, classifier, {"de": 2, "en": 1, "fr": 1, "unknown": 9}, epochs=0.8
    )
    plan = mixture.plan(docs).toPandas()
    target = np.array([0.5, 0.25, 0.25]) * 0.8 * plan.n_tokens.sum()
    assert np.mean(np.stack(plan.posterior).max(axis=1) < 0.9) > 0.1
    np.testing.assert_allclose(weighted_token_totals(plan, "rate"), target, rtol=1e-3)
    np.testing.assert_allclose(
        list(mixture.expected_tokens.values()), weighted_token_totals(plan, "rate")
    )
    np.testing.assert_allclose(weighted_token_totals(plan, "copies"), target, rtol=0.1)

    copies = [
        (row.doc_id, n + 1) for row in plan.itertuples() for n in range(row.copies)
    ]
    assert_rows(mixture.sample(docs.repartition(3)).select("doc_id", "copy"), copies)


def test_sampling_rates_are_clipped_to_bounds(docs, classifier):
    mixture = fit_mixture(
        docs, classifier, {"de": 0.6, "en": 0.03, "fr": 0.37}, max_rate=3
    )
    plan = mixture.plan(docs).toPandas()
    assert len(mixture.steps) > 1 and plan.rate.min() == 0 and plan.rate.max() <= 3
    shares = weighted_token_totals(plan, "rate") / plan.n_tokens.sum()
    np.testing.assert_allclose(shares, [0.6, 0.03, 0.37], atol=2e-4)


def test_warns_on_infeasible_weights(docs, classifier):
    with pytest.warns(UserWarning, match="not met"):
        mixture = fit_mixture(docs, classifier, {"fr": 1}, max_rate=2)
    assert mixture.plan(docs).where("domain = 'fr' AND rate < 2").isEmpty()


def test_handles_edge_case_rows_and_conflicting_columns(frame, classifier):
    texts = [None, "", prose(1, 200_000), *[prose(2, 100_000, "de")] * 2]
    df = frame(
        f"{DOCS_SCHEMA}, rate string, posterior int",
        [(None, text, "mine", 1) for text in texts],
    )
    plan = fit_mixture(df, classifier, {"de": 3, "en": 1}, epochs=2).plan(df)
    expected = [(0, 0), (0, 0), (200_000, 1), (100_000, 3), (100_000, 3)]
    assert_rows(plan.select("n_tokens", "copies"), expected)


def test_corpus_is_not_resampled_without_labels(frame):
    df = frame(DOCS_SCHEMA, [(1, "Some words")])
    mixture = fit_mixture(
        df, fit_domain_classifier(df, frame(LABELS_SCHEMA, [])), {"en": 1}
    )
    assert_rows(mixture.plan(df).select("domain", "rate", "copies"), [(None, 1.0, 1)])
