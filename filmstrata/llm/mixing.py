"""Resample a corpus to target domain weights using soft domain assignments.

A document sampled at a given rate contributes ``rate * n_tokens * posterior[k]`` expected tokens to
domain k. Sampling rates are fitted to the targets by least squares with projected gradient
descent: each step moves every rate against the gradient and clips it to the allowed range.

A document's gradient is the dot product of its posterior and a small vector shared by all
documents, so the sequence of these vectors determines every rate. Each step is a single aggregation
over a narrow table, and no per-document state is ever written, joined or collected.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.constants import collection_literal
from filmstrata.functions.names import named
from filmstrata.llm.domains import DomainClassifier
from filmstrata.llm.frames import uniform
from filmstrata.sources.scratch import Workspace


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates and the resulting ``expected_tokens`` per domain on the fitted corpus."""

    classifier: DomainClassifier
    start_rate: float
    max_rate: float
    steps: tuple[Sequence[float], ...] = ()
    expected_tokens: Mapping[str, float] | None = None

    def rate(self) -> Column:
        """Compute a document's sampling rate by replaying the gradient steps on its ``posterior``."""

        def apply_step(rate: Column, step: Column) -> Column:
            domain_indices = range(len(self.classifier.domains))
            gradient = sum(
                (F.col("posterior")[k] * step[k] for k in domain_indices), F.lit(0.0)
            )
            return F.least(
                F.greatest(rate - gradient, F.lit(0.0)), F.lit(float(self.max_rate))
            )

        steps = collection_literal(self.steps, "array<array<double>>")
        return F.aggregate(steps, F.lit(float(self.start_rate)), apply_step)

    def plan(
        self,
        docs: DataFrame,
        seed: int = 0,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Add ``n_tokens``, ``posterior``, the most likely ``domain``, ``rate`` and ``copies``.

        ``copies`` is the rate after unbiased stochastic rounding, based on a hash of the id and text.
        Duplicate rows each get the same count. Null or empty text has no tokens and gets zero
        copies. Ties between domains are broken alphabetically.
        """
        domains = collection_literal(self.classifier.domains, "array<string>")
        top_domain_index = (
            F.array_position("posterior", F.array_max("posterior")).cast("int") - 1
        )
        rate = F.when(F.col("n_tokens") > 0, F.round(self.rate(), 9)).otherwise(0.0)
        rounding_offset = uniform(F.lit(seed), named(id_col), named(text_col))
        return (
            self.classifier.classify(docs, text_col)
            .withColumns({"domain": F.get(domains, top_domain_index), "rate": rate})
            .withColumn("copies", F.floor(F.col("rate") + rounding_offset).cast("int"))
        )

    def sample(
        self,
        docs: DataFrame,
        seed: int = 0,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Resample the corpus by exploding :meth:`plan` into one row per ``copy``, numbered from 1."""
        copy_numbers = F.when(F.col("copies") > 0, F.sequence(F.lit(1), "copies"))
        return self.plan(docs, seed, id_col, text_col).withColumn(
            "copy", F.explode(copy_numbers)
        )


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    epochs: float = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    max_steps: int = 100,
    text_col: str = "text",
) -> Mixture:
    """Fit per-document sampling rates between 0 and ``max_rate`` to match the domain ``weights``.

    The token budget is ``epochs`` times the corpus's token count. Weights are normalised over the
    classifier's domains, and missing weights default to 0. If all of those weights are 0, or the
    corpus has no tokens, every document keeps the initial rate: ``epochs``, capped at ``max_rate``.

    Fitting converges when every domain is within ``tolerance`` of its target, as a fraction of the
    budget. If the limits make the targets unreachable, warn and return the closest mixture found.
    """
    if min(weights.values(), default=0) < 0 or epochs < 0 or max_rate <= 0:
        raise ValueError(
            "weights and epochs must not be negative, and max_rate must be positive"
        )
    mixture = Mixture(classifier, min(epochs, max_rate), max_rate)
    target_weights = np.array(
        [weights.get(domain, 0.0) for domain in classifier.domains]
    )
    if not target_weights.sum():
        return mixture

    with Workspace() as workspace:
        posteriors = workspace.store(
            classifier.classify(docs, text_col).select("n_tokens", "posterior")
        )
        overlap = _compute_overlap_matrix(posteriors, len(target_weights))
        if not overlap.sum():
            return mixture
        target_totals = target_weights / target_weights.sum() * epochs * overlap.sum()
        # Preconditioning with the inverse overlap matrix makes a step size of 1 safe, and converges
        # in one step unless a rate is clipped. Indistinguishable domains are treated as one.
        preconditioner = np.linalg.pinv(overlap, rtol=1e-9, hermitian=True)
        totals, step_size = overlap.sum(axis=1) * mixture.start_rate, 1.0
        abs_tolerance = tolerance * target_totals.sum()

        def compute_loss(domain_totals: np.ndarray) -> float:
            return (
                (domain_totals - target_totals)
                @ preconditioner
                @ (domain_totals - target_totals)
            )

        for _ in range(max_steps):
            if np.abs(totals - target_totals).max() <= abs_tolerance:
                break
            step = step_size * preconditioner @ (totals - target_totals)
            candidate = replace(mixture, steps=(*mixture.steps, step.tolist()))
            candidate_totals = _compute_domain_totals(
                posteriors, candidate.rate(), len(target_weights)
            )
            # Clipped rates stop changing, so increase the step size while the loss keeps decreasing.
            if compute_loss(candidate_totals) < compute_loss(totals) * (1 - tolerance):
                mixture, totals, step_size = (
                    candidate,
                    candidate_totals,
                    step_size * 1.5,
                )
            elif step_size > 1:
                step_size = max(step_size / 4, 1.0)
            else:
                break

    expected = dict(zip(classifier.domains, totals.tolist()))
    if np.abs(totals - target_totals).max() > abs_tolerance:
        warnings.warn(
            f"the weights are not met; expected tokens are {expected}", stacklevel=2
        )
    return replace(mixture, expected_tokens=expected)


def _compute_overlap_matrix(posteriors: DataFrame, n_domains: int) -> np.ndarray:
    """Compute the pairwise token overlap of domains. Each row sums to its domain's token count."""
    shares = posteriors.select("*", F.posexplode("posterior").alias("domain", "share"))
    overlap = np.zeros((n_domains, n_domains))
    for domain, *row in (
        shares.groupBy("domain")
        .agg(*_build_token_aggregates(F.col("share"), n_domains))
        .collect()
    ):
        overlap[domain] = row
    return overlap


def _compute_domain_totals(
    posteriors: DataFrame, rate: Column, n_domains: int
) -> np.ndarray:
    with_rates = posteriors.withColumn("rate", rate)
    return np.array(
        with_rates.agg(*_build_token_aggregates(F.col("rate"), n_domains)).first()
    )


def _build_token_aggregates(factor: Column, n_domains: int) -> list[Column]:
    return [
        F.sum(factor * F.col("n_tokens") * F.col("posterior")[k])
        for k in range(n_domains)
    ]
