"""Tokenize and hash a few megabytes of text at a time without a Python object per word."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from filmstrata.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    random_uint64,
    mix64,
    expand_run_indices,
)

# Half-open word ranges ``[start, end)``, zero-indexed within each text.
SPANS_SCHEMA = "array<struct<start:int,end:int>>"

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes other than ASCII whitespace (space, tab through carriage return)."""
    return (data != ord(" ")) & (data - np.uint8(ord("\t")) > 4)


def alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII letters, ASCII digits and all non-ASCII bytes."""
    is_letter = (data | 32) - np.uint8(ord("a")) < 26
    return is_letter | (data - np.uint8(ord("0")) < 10) | (data >= 128)


class TokenizedTexts:
    """A batch of texts split into words (maximal runs of word bytes). Null texts have no words.

    ``data`` holds the UTF-8 bytes of all texts, each followed by a line feed, and ``text_bounds``
    holds each text's start offset. ``starts`` and ``ends`` are the words' byte offsets in ``data``,
    and ``bounds`` holds the index of each text's first word.
    """

    def __init__(
        self, texts: pa.Array, is_word: Callable[[np.ndarray], np.ndarray] = not_space
    ):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        self._is_null = texts.is_null()
        self.text_bounds = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
        self.data = np.frombuffer(
            terminated.buffers()[2], np.uint8, self.text_bounds[-1]
        )
        self.inside = is_word(self.data)
        boundaries = np.flatnonzero(np.diff(self.inside, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def starts_window(self, length: int) -> np.ndarray:
        """Return a mask of the words that start a full ``length``-word window within their text."""
        return np.arange(length, length + len(self)) <= np.repeat(
            self.bounds[1:], self.counts
        )

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start word index and exclusive end of each sliding window.

        A text with at least one word but fewer than ``length`` yields a single window.
        """
        text_idx, positions = expand_run_indices(
            np.maximum(self.counts - length + 1, self.counts > 0)
        )
        starts = self.bounds[text_idx] + positions
        return text_idx, starts, starts + np.minimum(self.counts, length)[text_idx]

    def lower_case(self) -> pa.Array:
        """Return the words as strings, with ASCII letters lowercased."""
        return pc.ascii_lower(
            _to_string_array(self.data[self.inside], self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word from all its bytes, in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

        long_word_idx = np.flatnonzero(lengths > 8)
        run_idx, block_idx = expand_run_indices((lengths[long_word_idx] - 1) // 8)
        word_idx = long_word_idx[run_idx]
        offset = 8 * (block_idx + 1)
        tail_blocks = blocks[self.starts[word_idx] + offset]
        tail_blocks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
        np.add.at(hashes, word_idx, random_uint64(mix64(tail_blocks), block_idx))
        return random_uint64(hashes, lengths)

    def cut(self, mask: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Remove the masked words and return the merged spans (``SPANS_SCHEMA``) and cleaned texts.

        Each removal extends to the next retained word or the end of the text. All other bytes are
        preserved, and null texts remain null.
        """
        continues_span = np.zeros(len(self) + 1, bool)
        continues_span[1:-1] = mask[1:] & mask[:-1]
        continues_span[self.bounds] = False
        span_starts = np.flatnonzero(mask & ~continues_span[:-1])
        span_ends = np.flatnonzero(mask & ~continues_span[1:]) + 1
        text_idx = np.searchsorted(self.bounds, span_starts, "right") - 1
        offsets = self.bounds[text_idx]
        spans = to_struct_array(
            start=(span_starts - offsets).astype(np.int32),
            end=(span_ends - offsets).astype(np.int32),
        )

        line_feeds = self.text_bounds[1:] - 1
        byte_starts = self.starts[span_starts]
        byte_ends = np.minimum(
            np.append(self.starts, len(self.data))[span_ends], line_feeds[text_idx]
        )
        boundaries = np.column_stack([byte_starts, byte_ends]).ravel()
        segment_lengths = np.diff(boundaries, prepend=0, append=len(self.data))
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        keep_mask[line_feeds] = False
        lengths = np.diff(self.text_bounds) - 1
        np.subtract.at(lengths, text_idx, byte_ends - byte_starts)
        clean_texts = pc.if_else(
            self._is_null, None, _to_string_array(self.data[keep_mask], lengths)
        )
        return (
            to_list_array(spans, np.bincount(text_idx, minlength=len(self.counts))),
            clean_texts,
        )


def _to_string_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = lengths_to_offsets(lengths).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(lengths), pa.py_buffer(offsets), pa.py_buffer(data)
    )
