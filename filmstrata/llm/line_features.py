"""Extract language-independent features from each line of a text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from filmstrata.llm.arrays import (
    count_per_segment,
    random_uint64,
    is_duplicated,
    range_hashes,
)
from filmstrata.llm.text_counts import in_repeated_phrase
from filmstrata.llm.words import TokenizedTexts

# ASCII character classes. Other ASCII bytes count as symbols, and non-ASCII bytes as letters.
_CHAR_CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t\n\v\f\r",
    "stop": b".",
    "pause": b",;:'\"()-",
    "outcry": b"!?",
}
_CHAR_CLASS_NAMES = [*_CHAR_CLASSES, "symbol", "letter"]

_SHORT_WORD_BYTES = 3


def extract_line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the per-line feature matrix, the line lengths and the number of lines per text.

    Lengths are in bytes, or 0 for a line without words. A null or empty text is one such line.
    """
    words = TokenizedTexts(texts)
    line_bounds = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
    lengths = np.diff(line_bounds)
    line_counts = np.diff(np.searchsorted(line_bounds, words.text_bounds))

    char_classes = _build_char_class_table()[words.data]
    flat_idx = (
        np.repeat(np.arange(len(lengths)) * len(_CHAR_CLASS_NAMES), lengths)
        + char_classes
    )
    histogram = np.bincount(flat_idx, minlength=len(lengths) * len(_CHAR_CLASS_NAMES))
    byte_counts = dict(zip(_CHAR_CLASS_NAMES, histogram.reshape(len(lengths), -1).T))

    word_bounds = np.searchsorted(words.starts, line_bounds)
    word_counts = np.diff(word_bounds)
    hashes = words.hashes()
    line_hashes = range_hashes(hashes, word_bounds[:-1], word_bounds[1:])
    doc_idx = np.repeat(np.arange(len(texts)), line_counts)
    first_char_class = char_classes[words.starts]
    last_char_class = char_classes[words.ends - 1]
    repeats_previous = np.append(
        False, (hashes[1:] == hashes[:-1]) & words.starts_window(2)[:-1]
    )

    def compute_word_fraction(mask: np.ndarray) -> np.ndarray:
        return count_per_segment(mask, word_bounds) / np.maximum(word_counts, 1)

    def get_word_flag(mask: np.ndarray, word_idx: np.ndarray) -> np.ndarray:
        return np.append(mask, False)[word_idx] & (word_counts > 0)

    feature_classes = ("upper", "digit", "space", "stop", "pause", "outcry", "symbol")
    features = [
        np.log(lengths),
        word_counts == 0,
        np.log1p((lengths - byte_counts["space"]) / np.maximum(word_counts, 1)),
        *[np.sqrt(byte_counts[class_name] / lengths) for class_name in feature_classes],
        get_word_flag(
            first_char_class == _CHAR_CLASS_NAMES.index("lower"), word_bounds[:-1]
        ),
        get_word_flag(
            last_char_class == _CHAR_CLASS_NAMES.index("stop"), word_bounds[1:] - 1
        ),
        compute_word_fraction(first_char_class == _CHAR_CLASS_NAMES.index("symbol")),
        compute_word_fraction(words.ends - words.starts <= _SHORT_WORD_BYTES),
        compute_word_fraction(repeats_previous),
        compute_word_fraction(in_repeated_phrase(words, hashes)),
        is_duplicated(random_uint64(line_hashes, doc_idx)) & (word_counts > 0),
    ]
    return np.column_stack(features), lengths * (word_counts > 0), line_counts


def _build_char_class_table() -> np.ndarray:
    table = np.full(256, _CHAR_CLASS_NAMES.index("letter"), np.uint8)
    table[:128] = _CHAR_CLASS_NAMES.index("symbol")
    for class_idx, chars in enumerate(_CHAR_CLASSES.values()):
        table[list(chars)] = class_idx
    return table
