"""Tests that difference-cover anchors find the same repeated windows as a brute-force count."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from filmstrata.llm.substrings import DIFFERENCE_COVERS, find_repeated_passages
from tests.llm.made_up_corpus import DOCS_SCHEMA, prose
from tests.support import assert_rows


def remaining_words(texts: list[str], window: int) -> list[list[str]]:
    tokenized = [text.split() for text in texts]
    ngrams = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
        for w in tokenized
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    remaining = []
    for words, doc_ngrams in zip(tokenized, ngrams):
        starts = [i for i, ngram in enumerate(doc_ngrams) if counts[ngram] > 1]
        removed = {i for start in starts for i in range(start, start + window)}
        remaining.append([word for i, word in enumerate(words) if i not in removed])
    return remaining


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_cover_generates_all_residues(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_finds_minimum_length_match_at_all_offset_pairs(frame):
    texts = [
        " ".join(
            [f"{side}:{length}:{offset_a}:{offset_b}:{n}" for n in range(offset)]
            + [f"{length}:{offset_a}:{offset_b}:{n}" for n in range(length)]
        )
        for length in (34, 35)
        for offset_a in range(21)
        for offset_b in range(21)
        for side, offset in enumerate((offset_a, offset_b))
    ]
    result = find_repeated_passages(frame(DOCS_SCHEMA, enumerate(texts))).select(
        "doc_id", "n_removed"
    )
    assert_rows(result, enumerate([0] * 882 + [35] * 882))


@pytest.mark.parametrize("window", [1, 12, 50])
def test_matches_brute_force_on_spliced_texts(frame, window):
    rng = random.Random(window)
    texts = [prose(0, 300), "a b " * 60]
    for n in range(40):
        suffixes = [rng.choice(texts).split()[rng.randrange(100) :] for _ in range(2)]
        spliced = [
            word for suffix in suffixes for word in suffix[: rng.randint(0, 2 * window)]
        ]
        texts.append(" ".join([prose(n + 1, 70), *spliced, prose(-n, n)]))
    rows = sorted(
        find_repeated_passages(frame(DOCS_SCHEMA, enumerate(texts)), window).collect()
    )
    assert [row.clean_text.split() for row in rows] == remaining_words(texts, window)


def test_handles_edge_case_rows_and_conflicting_columns(frame):
    passage = prose(1, 40)
    duplicate = prose(2, 35)
    long_text = prose(3, 200_000)
    unique = prose(4, 80)
    texts = [
        (1, None),
        (1, ""),
        (1, unique),
        (None, f"{long_text}\n{passage}"),
        (None, f"{passage} end"),
    ]
    rows = [
        (*row, "kept", "replaced") for row in [*texts, (2, duplicate), (2, duplicate)]
    ]
    result = find_repeated_passages(
        frame(f"{DOCS_SCHEMA}, id_key string, spans string", rows)
    ).collect()
    assert {row.id_key for row in result} == {"kept"}
    assert Counter((row.clean_text, *row.spans) for row in result) == {
        (None,): 1,
        ("",): 1,
        (unique,): 1,
        (f"{long_text}\n", (200_000, 200_040)): 1,
        ("end", (0, 40)): 1,
        ("", (0, 35)): 2,
    }
