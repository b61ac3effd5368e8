"""Model training and settings shared by the built-in queries and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.llm.domains import fit_domain_classifier
from filmstrata.llm.mixing import Mixture, fit_mixture
from filmstrata.llm.quality import QualityModel, fit_quality_model

# Target fraction of tokens for each language in the mixed corpus.
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the deterministic 20% holdout set for the quality model."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality classifier, excluding labels in the holdout set."""
    return fit_quality_model(docs, labels.filter(~is_held_out(F.col("doc_id"))))


def fit_language_mixture(docs: DataFrame, labels: DataFrame) -> Mixture:
    """Fit sampling rates that match ``LANGUAGE_WEIGHTS`` and preserve the total token count.

    Language tags are trusted only for labelled documents. A classifier trained on those documents
    predicts every document's language memberships from its text alone.
    """
    labelled_docs = docs.select("doc_id", "lang").join(labels, "doc_id", "left_semi")
    classifier = fit_domain_classifier(docs, labelled_docs, domain_col="lang")
    return fit_mixture(docs, classifier, LANGUAGE_WEIGHTS)
