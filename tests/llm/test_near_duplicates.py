"""Tests that MinHash signatures are unbiased and clusters match an all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from filmstrata.llm.bag_minhash import ShingleBags
from filmstrata.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.llm.made_up_corpus import DOCS_SCHEMA, edited, prose
from tests.support import assert_rows, recorded_events


def bag(text: str) -> Counter:
    words = text.encode().lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def brute_force_clusters(texts: list[str]) -> list[int]:
    bags, labels = [bag(text) for text in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if labels[a] != labels[b] and not bags[a].keys().isdisjoint(bags[b]):
            if (bags[a] & bags[b]).total() / (bags[a] | bags[b]).total() >= 0.8:
                min_label, max_label = sorted((labels[a], labels[b]))
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return labels


@pytest.mark.parametrize("most", [2, 9, 400])
def test_signature_match_rate_estimates_weighted_jaccard(most):
    rng, z_scores = np.random.default_rng(most), []
    differing = np.eye(2, 8, dtype=int) * most
    shared = np.eye(8, dtype=int)[7]
    for trial in range(60):
        words = [f"w{trial}-{n}" for n in range(8)]
        a, b = rng.integers(0, most + 1, (2, 8)) + differing + shared
        texts = pa.array([" ".join(np.repeat(words, counts)) for counts in (a, b)])
        sig_a, sig_b = ShingleBags(texts, 1).signatures(512)
        jaccard = np.minimum(a, b).sum() / np.maximum(a, b).sum()
        z_scores.append(
            (np.mean(sig_a == sig_b) - jaccard) / np.sqrt(jaccard * (1 - jaccard) / 512)
        )
    assert abs(np.mean(z_scores)) < 0.4 and 0.7 < np.std(z_scores) < 1.3


def test_signatures_are_independent_of_batching():
    texts = [prose(1, 400), "one", "again " * 90, None]
    batched = ShingleBags(pa.array(texts), 5).signatures(64)
    unbatched = [
        ShingleBags(pa.array([text], pa.string()), 5).signatures(64)[0]
        for text in texts
    ]
    np.testing.assert_array_equal(batched, unbatched)


def test_clusters_match_brute_force(frame):
    rng = random.Random(0)
    base = prose(1, 200)
    passage = prose(2, 100)
    edit_chain = [
        edited(prose(3, 200), *range(5, 5 + 20 * step, 10)) for step in range(9)
    ]
    variants = [
        edited(base, *rng.sample(range(200), rng.randint(1, 6))) for _ in range(150)
    ]
    shared_prefix = [
        f"{passage} {prose(100 + n, rng.randint(8, 50))}" for n in range(150)
    ]
    near_duplicates = [f"{text} more" for text in shared_prefix[:30]]
    at_threshold = [
        " ".join(prose(4, 104).split()[:n_words]) for n_words in (104, 84, 67)
    ]
    same_shingles = ["a b c d e " * repeats for repeats in (10, 11, 30)]
    texts = [
        *edit_chain,
        *variants,
        *shared_prefix,
        *near_duplicates,
        *at_threshold,
        *same_shingles,
        base.upper(),
    ]

    expected = brute_force_clusters(texts)
    sizes = Counter(expected)
    assert_rows(
        cluster_near_duplicates(frame(DOCS_SCHEMA, enumerate(texts))),
        [(n, label, sizes[label], n == label) for n, label in enumerate(expected)],
    )


def test_clustering_weights_repeated_shingles_by_frequency(frame):
    repeated_text = "la li " * 100
    prefixes = ["", prose(1, 10), prose(2, 14)]
    texts = [
        f"{prefixes[n % 3]} {prose(10 + n, 10 + n % 50)} {repeated_text}"
        for n in range(200)
    ]
    result = cluster_near_duplicates(frame(DOCS_SCHEMA, enumerate(texts))).select(
        "doc_id", "class_id"
    )
    assert_rows(result, enumerate(brute_force_clusters(texts)))


def test_similar_documents_do_not_cause_join_explosion(spark, frame, tmp_path):
    passage, base = prose(1, 60), prose(2, 100)
    shared_prefix = [f"{passage} {prose(10 + n, 20)}" for n in range(3000)]
    variants = [f"{base} copy{n}" for n in range(3000)]
    with recorded_events(spark, tmp_path) as events:
        n_kept = (
            cluster_near_duplicates(
                frame(DOCS_SCHEMA, enumerate(shared_prefix + variants))
            )
            .filter("kept")
            .count()
        )
    assert n_kept == 3001
    assert events.most_rows_from("Join") < 3000**2 / 20


def test_keeps_one_row_per_cluster_for_edge_cases_and_duplicates(frame):
    long_text, text = prose(1, 200_000), prose(2, 50)
    rows = [
        (5, None),
        (6, ""),
        (None, text),
        (3, text),
        (3, text),
        (3, "short"),
        (4, "Short"),
    ]
    rows += [
        (8, long_text),
        (7, edited(long_text, 9, 150_000)),
        (None, "nameless"),
        (None, "nameless"),
    ]
    docs = frame(
        f"{DOCS_SCHEMA}, kept int, bag int, id int", [(*row, 0, 1, 2) for row in rows]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated.drop("text"), [(doc_id, 0, 1, 2) for doc_id in (5, 3, 3, 7, None)]
    )
