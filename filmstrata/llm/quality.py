"""Score document quality with a linear-chain conditional random field (CRF) over lines.

Each line has a binary label, good or bad. Its unary score depends on its own features and those of
the adjacent lines, and a learned coupling encourages neighbours to share a label. Forward-backward
gives each line's marginal probability of being good, and the document score is their
length-weighted mean.

Only documents are labelled, so the CRF is trained through its marginals: it minimises the
cross-entropy between document scores and labels, treating line labels as latent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.names import named
from filmstrata.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    expand_run_indices,
)
from filmstrata.llm.frames import sample_labelled_documents, with_computed_fields
from filmstrata.llm.line_features import extract_line_features

# Assumed fraction of incorrect labels, which bounds the influence of any single document.
_LABEL_NOISE = 0.005
_WEIGHT_PENALTY = 1.0
_MAX_COUPLING = 12.0
# Lower bound on the scale, so that standardisation does not amplify near-constant features.
_MIN_SCALE = 0.05
_TRAINING_STEPS = 120


@dataclass(frozen=True)
class QualityModel:
    """A trained CRF. ``weights`` has one row each for the previous, current and next line."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    coupling: float

    def score(
        self, docs: DataFrame, threshold: float = 0.3, text_col: str = "text"
    ) -> DataFrame:
        """Add ``line_scores``, a ``score`` in [0, 1] and ``predicted`` (1 if ``score >= threshold``).

        Scoring reads only the text, in one pass with no shuffle, so identical texts score the same.
        Blank lines have zero weight, so null, empty or blank text scores 0.
        """
        schema = "line_scores array<float>, score double"
        scored = with_computed_fields(
            docs, self._score_texts, schema, [named(text_col)]
        )
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def _score_texts(self, texts: pa.Array) -> pa.StructArray:
        features, lengths, line_counts = extract_line_features(texts)
        chains = LineChainBatch(line_counts)
        logits = (
            chains.evidence((features - self.centre) / self.scale, self.weights)
            + self.bias
        )
        line_probs, _ = chains.marginals(logits, self.coupling)
        # Round off floating-point noise, which depends on the other texts in the chunk.
        scores = np.round(chains.total(line_probs * chains.shares(lengths)), 9)
        return to_struct_array(
            line_scores=to_list_array(line_probs.astype(np.float32), line_counts),
            score=scores,
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_docs: int = 5000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Train on the full text of at most ``max_training_docs`` documents labelled 1 or 0.

    Features are computed on the executors, and this bounded sample is then fitted on the driver.
    Null labels and labels with no matching document are ignored. If an id has several labels, the
    lowest is used. With no labels at all, every text that contains words scores 0.5.
    """
    sample = sample_labelled_documents(
        docs, labels, id_col, text_col, label_col, max_training_docs
    )
    schema = "features array<float>, lengths array<long>"
    featurized = with_computed_fields(sample, _featurize_lines, schema, [F.col("text")])
    table = featurized.select(
        "id", F.col("label").cast("double"), "features", "lengths"
    ).toArrow()
    table = table.sort_by("id")

    n_features = extract_line_features(pa.array([""]))[0].shape[1]
    if not len(table):
        return QualityModel(
            np.zeros(n_features),
            np.ones(n_features),
            np.zeros((3, n_features)),
            0.0,
            0.0,
        )
    features = (
        pc.list_flatten(table["features"])
        .to_numpy()
        .astype(float)
        .reshape(-1, n_features)
    )
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), _MIN_SCALE)
    loss_fn = DocumentLoss(
        LineChainBatch(pc.list_value_length(table["lengths"]).to_numpy()),
        (features - mean) / scale,
        pc.list_flatten(table["lengths"]).to_numpy(),
        table["label"].to_numpy() > 0,
    )
    parameters = _minimise_rprop(loss_fn, 3 * n_features + 2)
    return QualityModel(
        mean, scale, parameters[:-2].reshape(3, n_features), *parameters[-2:]
    )


def _featurize_lines(texts: pa.Array) -> pa.StructArray:
    features, lengths, line_counts = extract_line_features(texts)
    return to_struct_array(
        features=to_list_array(
            features.astype(np.float32).ravel(), line_counts * features.shape[1]
        ),
        lengths=to_list_array(lengths, line_counts),
    )


class LineChainBatch:
    """The lines of many documents, flattened into one array to vectorise inference across chains."""

    def __init__(self, line_counts: np.ndarray):
        self.owner, positions = expand_run_indices(line_counts)
        self._starts = lengths_to_offsets(line_counts)[:-1]
        indices = np.arange(len(positions))
        self.has_previous = positions > 0
        has_next = positions + 1 < line_counts[self.owner]
        # At document boundaries, use the line itself in place of the missing neighbour.
        self.neighbourhood = (indices - self.has_previous, indices, indices + has_next)
        indices_by_position = np.split(
            np.argsort(positions, kind="stable"), np.bincount(positions).cumsum()[:-1]
        )
        self._steps = [(current - 1, current) for current in indices_by_position[1:]]

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-line values by document."""
        return np.add.reduceat(values, self._starts)

    def shares(self, lengths: np.ndarray) -> np.ndarray:
        """Return each line's length as a fraction of its document's length."""
        return lengths / np.maximum(self.total(lengths), 1)[self.owner]

    def evidence(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute each line's unary log-odds of being good from its own and adjacent features."""
        return sum(
            (features @ row)[indices]
            for row, indices in zip(weights, self.neighbourhood)
        )

    def marginals(
        self, logits: np.ndarray, coupling: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward to get each line's P(good) and P(same label as the previous line).

        Beliefs are represented as the difference between the two labels' probabilities, in [-1, 1].
        """
        unary = np.tanh(logits / 2)
        pairwise = np.tanh(coupling / 2)
        forward = np.zeros(len(unary))
        backward = np.zeros(len(unary))
        for previous, current in self._steps:
            forward[current] = pairwise * _combine_beliefs(
                unary[previous], forward[previous]
            )
        for previous, current in reversed(self._steps):
            backward[previous] = pairwise * _combine_beliefs(
                unary[current], backward[current]
            )
        suffix_belief = _combine_beliefs(unary, backward)
        prefix_belief = _combine_beliefs(unary, forward)[self.neighbourhood[0]]
        agreement = _combine_beliefs(pairwise, prefix_belief * suffix_belief)
        return (1 + _combine_beliefs(forward, suffix_belief)) / 2, self.has_previous * (
            1 + agreement
        ) / 2


def _combine_beliefs(belief: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (belief + other) / (1 + belief * other)


class DocumentLoss:
    """L2-regularised cross-entropy of document scores, as a function of weights, bias and coupling."""

    def __init__(
        self,
        chains: LineChainBatch,
        features: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
    ):
        self._chains = chains
        self._features = features
        self._good = labels
        self._shares = chains.shares(lengths)

    def __call__(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the loss and its gradient."""
        chains, (bias, coupling) = self._chains, parameters[-2:]
        logits = chains.evidence(self._features, parameters[:-2].reshape(3, -1)) + bias
        line_probs, agreement_probs = chains.marginals(logits, coupling)
        scores = chains.total(line_probs * self._shares)
        label_confidence = 1 - 2 * _LABEL_NOISE
        likelihood = _LABEL_NOISE + label_confidence * np.where(
            self._good, scores, 1 - scores
        )
        loss = _WEIGHT_PENALTY * parameters @ parameters / 2 - np.log(likelihood).sum()

        # Take finite differences of the expected features, perturbing the logits along the loss
        # gradient with respect to the marginals (Domke, 2010). This costs one more forward-backward.
        marginal_grad = (
            np.where(self._good, -label_confidence, label_confidence) / likelihood
        )[chains.owner] * self._shares
        epsilon = 1e-6
        perturbed_line_probs, perturbed_agreement_probs = chains.marginals(
            logits + epsilon * marginal_grad, coupling
        )
        logit_grad = (perturbed_line_probs - line_probs) / epsilon
        neighbour_grads = np.array(
            [
                np.bincount(indices, logit_grad, len(logit_grad))
                for indices in chains.neighbourhood
            ]
        )
        coupling_grad = (perturbed_agreement_probs - agreement_probs).sum() / epsilon
        gradient = np.append(
            neighbour_grads @ self._features, [logit_grad.sum(), coupling_grad]
        )
        return loss, gradient + _WEIGHT_PENALTY * parameters


def _minimise_rprop(loss_fn: DocumentLoss, n_parameters: int) -> np.ndarray:
    """Minimise the loss with Rprop: each step size grows while its gradient keeps the same sign."""
    parameters = np.zeros(n_parameters)
    step_sizes = np.full(n_parameters, 0.02)
    last_signs = np.zeros(n_parameters)
    best_loss, best_parameters = np.inf, parameters
    for _ in range(_TRAINING_STEPS):
        loss, gradient = loss_fn(parameters)
        if loss < best_loss:
            best_loss, best_parameters = loss, parameters
        sign_changed = gradient * last_signs < 0
        step_sizes = np.minimum(
            step_sizes
            * np.where(sign_changed, 0.5, np.where(last_signs == 0, 1.0, 1.2)),
            0.5,
        )
        last_signs = np.where(sign_changed, 0.0, np.sign(gradient))
        parameters = parameters - step_sizes * last_signs
        parameters[-1] = np.clip(parameters[-1], 0.0, _MAX_COUPLING)
    return best_parameters
