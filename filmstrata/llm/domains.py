"""A naive Bayes classifier that estimates a text's domain probabilities from hashed words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.names import named
from filmstrata.llm.arrays import to_list_array, to_struct_array
from filmstrata.llm.frames import (
    flat_map_chunks,
    sample_labelled_documents,
    with_computed_fields,
)
from filmstrata.llm.words import TokenizedTexts

_NUM_HASH_BUCKETS = 2**15
_SMOOTHING = 0.1


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted model with the log-likelihood of every hash bucket for each of the ``domains``."""

    domains: tuple[str, ...]
    log_likelihoods: np.ndarray

    def classify(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add each text's word count, ``n_tokens``, and its ``posterior`` over the ``domains``.

        The prior is uniform, so a null or empty text gets a uniform posterior.
        """
        schema = "n_tokens long, posterior array<double>"
        return with_computed_fields(
            docs, self._classify_texts, schema, [named(text_col)]
        )

    def _classify_texts(self, texts: pa.Array) -> pa.StructArray:
        words = TokenizedTexts(texts)
        doc_idx = words.owners()
        buckets = _hash_to_buckets(words)
        scores = np.zeros((len(texts), len(self.domains)))
        for domain_idx, log_probs in enumerate(self.log_likelihoods):
            scores[:, domain_idx] = np.bincount(doc_idx, log_probs[buckets], len(texts))
        # Words are not independent. Divide by sqrt(n) to avoid overconfidence on mixed-domain text.
        scores /= np.sqrt(np.maximum(words.counts, 1))[:, None]
        posterior = np.exp(scores - np.logaddexp.reduce(scores, axis=1, keepdims=True))
        posterior_lists = to_list_array(
            posterior.ravel(), np.full(len(texts), len(self.domains))
        )
        return to_struct_array(n_tokens=words.counts, posterior=posterior_lists)


def fit_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_training_docs: int = 5000,
    id_col: str = "doc_id",
    text_col: str = "text",
    domain_col: str = "domain",
) -> DomainClassifier:
    """Fit a classifier on the full text of at most ``max_training_docs`` labelled documents.

    Words are counted in Spark. Null labels are ignored, and an id with multiple labels uses the
    alphabetically first one. Domains whose examples have no words are omitted from the model.
    """
    sample = sample_labelled_documents(
        docs, labels, id_col, text_col, domain_col, max_training_docs
    )
    examples = sample.select("text", F.col("label").cast("string"))
    counts_df = flat_map_chunks(
        examples, _count_words, "domain string, bucket long, words long"
    )
    table = (
        counts_df.groupBy("domain", "bucket")
        .agg(F.sum("words").alias("words"))
        .toArrow()
    )

    domains, domain_idx = np.unique(table["domain"].to_numpy(), return_inverse=True)
    counts = np.zeros((len(domains), _NUM_HASH_BUCKETS))
    counts[domain_idx, table["bucket"].to_numpy()] = table["words"].to_numpy()
    # Smooth relative frequencies, not counts, so an unseen word is equally likely in every domain.
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    return DomainClassifier(
        tuple(domains), np.log(frequencies + _SMOOTHING / _NUM_HASH_BUCKETS)
    )


def _hash_to_buckets(words: TokenizedTexts) -> np.ndarray:
    return words.hashes().view(np.int64) & (_NUM_HASH_BUCKETS - 1)


def _count_words(texts: pa.Array, labels: pa.Array) -> pa.StructArray:
    words = TokenizedTexts(texts)
    encoded_labels = labels.dictionary_encode()
    flat_idx = encoded_labels.indices.to_numpy()[words.owners()] * np.int64(
        _NUM_HASH_BUCKETS
    ) + _hash_to_buckets(words)
    flat_idx, counts = np.unique(flat_idx, return_counts=True)
    domain_idx, buckets = np.divmod(flat_idx, _NUM_HASH_BUCKETS)
    return to_struct_array(
        domain=encoded_labels.dictionary.take(domain_idx), bucket=buckets, words=counts
    )
