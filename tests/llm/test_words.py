"""Tokenization, hashing and span removal match a plain Python reference for arbitrary text."""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from filmstrata.llm.words import TokenizedTexts, alphanumeric

TEXTS = st.lists(
    st.none() | st.text("abA0 \n\t\0.é😀", max_size=40), min_size=1, max_size=5
)
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@hypothesis_settings
@given(TEXTS)
def test_hashes_are_equal_only_for_equal_tokens(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()))
    expected = [split(text) for text in texts]
    assert tokenized.counts.tolist() == list(map(len, expected))
    tokens = list(chain(*expected))
    hashes = tokenized.hashes().tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


@hypothesis_settings
@given(st.lists(st.text(max_size=30), min_size=1, max_size=3))
def test_alphanumeric_tokens_match_reference_regex(texts):
    lowercased = " ".join(texts).encode().lower().decode()
    actual = TokenizedTexts(pa.array(texts), alphanumeric).lower_case().to_pylist()
    assert actual == re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


@hypothesis_settings
@given(TEXTS, st.integers(0, 99))
def test_cut_removes_only_tokens_in_reported_spans(texts, seed):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()))
    mask = np.random.default_rng(seed).random(len(tokenized)) < 0.5
    all_spans, remaining_texts = (column.to_pylist() for column in tokenized.cut(mask))
    for text, spans, remaining, text_mask in zip(
        texts, all_spans, remaining_texts, np.split(mask, tokenized.bounds[1:-1])
    ):
        positions = [pos for span in spans for pos in range(span["start"], span["end"])]
        assert positions == np.flatnonzero(text_mask).tolist()
        assert split(remaining) == [
            token for token, masked in zip(split(text), text_mask) if not masked
        ]
        assert spans or remaining == text
