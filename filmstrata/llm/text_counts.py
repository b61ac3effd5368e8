"""Word, symbol and repetition counts used by the text quality rules."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from filmstrata.llm.arrays import (
    to_struct_array,
    count_per_segment,
    random_uint64,
    is_duplicated,
    range_hashes,
    dilate_mask,
)
from filmstrata.llm.words import TokenizedTexts

COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

# Characters that are frequent in markup and spam, and rare in prose.
SYMBOLS = b"#*$%&|<>"

_PHRASE_WORDS = 3


def compute_text_counts(texts: pa.Array) -> pa.StructArray:
    """Compute the ``COUNTS_SCHEMA`` fields for each text; all are 0 for null or empty text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words``
    counts words covered by any occurrence of a trigram that appears more than once in the text.
    """
    words = TokenizedTexts(texts)
    is_char_start = words.inside & (words.data & 0xC0 != 0x80)
    encoded_texts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    return to_struct_array(
        n_words=words.counts,
        word_chars=np.add.reduceat(
            is_char_start, words.text_bounds[:-1], dtype=np.int64
        ),
        n_symbols=np.array(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in encoded_texts]
        ),
        n_dup_lines=np.array([_count_duplicate_lines(text) for text in encoded_texts]),
        n_repeat_words=count_per_segment(
            in_repeated_phrase(words, words.hashes()), words.bounds
        ),
    )


def in_repeated_phrase(words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a trigram that repeats within the same text."""
    starts = np.flatnonzero(words.starts_window(_PHRASE_WORDS))
    ngram_hashes = random_uint64(
        range_hashes(hashes, starts, starts + _PHRASE_WORDS), words.owners()[starts]
    )
    duplicate_mask = np.zeros(len(words), bool)
    duplicate_mask[starts] = is_duplicated(ngram_hashes)
    return dilate_mask(duplicate_mask, _PHRASE_WORDS)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
