"""Find duplicate substrings in a corpus using anchors sampled at difference-cover positions.

A difference cover is a set of residues whose pairwise differences cover every residue modulo a
period. Two copies of a passage therefore align on cover positions within one period, regardless
of where they start. Only the short n-grams (anchors) at those positions are hashed across the whole
corpus. Each duplicate anchor is then extended to the full windows around it, which are compared.

Both stages use an aggregation to find the unique hashes and their positions. Even a passage that
appears in a third of all documents thus causes no key skew and is never expanded into pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.llm.arrays import (
    MIX_MULTIPLIERS,
    to_struct_array,
    count_per_segment,
    range_hashes,
    expand_run_indices,
    dilate_mask,
)
from filmstrata.llm.frames import (
    DOC_KEY_COLUMNS,
    flat_map_chunks,
    pack_with_keys,
    unpack_documents,
    with_computed_fields,
)
from filmstrata.llm.words import SPANS_SCHEMA, TokenizedTexts
from filmstrata.sources.scratch import materialize

# Perfect difference sets, keyed by period. These are the smallest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

RESULT_COLUMNS = ("n_words", "n_removed", "spans", "clean_text")
_RESULT_SCHEMA = (
    f"n_words long, n_removed long, spans {SPANS_SCHEMA}, clean_text string"
)
_POSITION_SCHEMA = "id_key long, text_key long, position int"


def find_repeated_passages(
    docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add each document's duplicate spans and its text with those spans removed.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it
    is part of ``window`` consecutive words that also occur at another position, in any document.
    All occurrences are removed, including the first. Adds ``n_words``, ``n_removed``, the removed
    word ``spans`` and ``clean_text``. Windows are compared by 128-bit hashes.

    Texts that are null, empty or shorter than ``window`` words are unchanged. IDs may be null or
    non-unique. Duplicate rows count as copies of each other, and each produces an output row.
    """
    if window < 1:
        raise ValueError(f"a window needs at least one word, not {window}")
    cover = _DifferenceCover(window)
    texts = pack_with_keys(docs, id_col, text_col)

    anchors = flat_map_chunks(
        texts.select("text", *DOC_KEY_COLUMNS),
        cover.hash_anchors,
        f"{_POSITION_SCHEMA}, hash long",
    )
    texts = texts.join(
        _find_unique_hash_positions(anchors, ["hash"], "lone_anchors"),
        DOC_KEY_COLUMNS,
        "left",
    )

    windows = flat_map_chunks(
        texts.select("text", *DOC_KEY_COLUMNS, "lone_anchors"),
        cover.hash_extensions,
        f"{_POSITION_SCHEMA}, hash long, check long",
    )
    texts = texts.join(
        _find_unique_hash_positions(windows, ["hash", "check"], "lone_windows"),
        DOC_KEY_COLUMNS,
        "left",
    )

    input_cols = [F.col("text"), F.col("lone_anchors"), F.col("lone_windows")]
    return unpack_documents(
        with_computed_fields(texts, cover.cut, _RESULT_SCHEMA, input_cols),
        docs,
        text_col,
        RESULT_COLUMNS,
    )


def _find_unique_hash_positions(
    hashes: DataFrame, hash_cols: list[str], output_col: str
) -> DataFrame:
    """Return each document's positions of globally unique hashes, as a bitmap in 64-bit blocks."""
    location_aggs = [
        F.min(column).alias(column) for column in (*DOC_KEY_COLUMNS, "position")
    ]
    hash_counts = hashes.groupBy(*hash_cols).agg(
        F.count("*").alias("copies"), *location_aggs
    )
    unique_positions = hash_counts.filter(F.col("copies") == 1).select(
        *DOC_KEY_COLUMNS, "position"
    )
    # Grouping by hash spreads a document's positions across partitions, so partial aggregation
    # before the shuffle would not help.
    blocks = (
        unique_positions.repartition(*DOC_KEY_COLUMNS)
        .groupBy(*DOC_KEY_COLUMNS, F.shiftright("position", 6).alias("block"))
        .agg(F.bit_or(F.expr("shiftleft(1L, position & 63)")).alias("bits"))
    )
    bitmaps = blocks.groupBy(*DOC_KEY_COLUMNS).agg(
        F.collect_list(F.struct("block", "bits")).alias(output_col)
    )
    return materialize(bitmaps)


class _DifferenceCover:
    """Anchor sampling for a given window size, and the steps applied to each chunk of texts."""

    def __init__(self, window: int):
        # Keep anchors at least a third of the window long, so that chance matches are rare.
        self._period = max(
            size for size in DIFFERENCE_COVERS if size <= max(2 * window // 3, 1)
        )
        self._window = window
        self._anchor = window - self._period + 1

    def hash_anchors(self, texts: pa.Array, *doc_keys: pa.Array) -> pa.StructArray:
        """Return one hash row per anchor."""
        words = TokenizedTexts(texts)
        return _build_hash_rows(
            words, doc_keys, self._anchors(words), self._anchor, ["hash"]
        )

    def hash_extensions(
        self,
        texts: pa.Array,
        id_key: pa.Array,
        text_key: pa.Array,
        unique_anchors: pa.Array,
    ) -> pa.StructArray:
        """Return one hash row per window that extends a duplicate anchor."""
        words = TokenizedTexts(texts)
        start_mask = self._extensions(words, unique_anchors)
        return _build_hash_rows(
            words, (id_key, text_key), start_mask, self._window, ["hash", "check"]
        )

    def cut(
        self, texts: pa.Array, unique_anchors: pa.Array, unique_windows: pa.Array
    ) -> pa.StructArray:
        """Remove duplicate windows and return the ``RESULT_COLUMNS`` for each text."""
        words = TokenizedTexts(texts)
        duplicate_mask = self._extensions(words, unique_anchors) & ~_bitmaps_to_mask(
            words, unique_windows
        )
        removal_mask = dilate_mask(duplicate_mask, self._window)
        spans, clean_text = words.cut(removal_mask)
        return to_struct_array(
            n_words=words.counts,
            n_removed=count_per_segment(removal_mask, words.bounds),
            spans=spans,
            clean_text=clean_text,
        )

    def _anchors(self, words: TokenizedTexts) -> np.ndarray:
        in_cover = np.isin(np.arange(self._period), DIFFERENCE_COVERS[self._period])
        _, position = expand_run_indices(words.counts)
        return in_cover[position % self._period] & words.starts_window(self._anchor)

    def _extensions(
        self, words: TokenizedTexts, unique_anchors: pa.Array
    ) -> np.ndarray:
        """Return a mask of the starts of windows with a duplicate anchor in their first period."""
        duplicate_mask = self._anchors(words) & ~_bitmaps_to_mask(words, unique_anchors)
        return dilate_mask(duplicate_mask[::-1], self._period)[
            ::-1
        ] & words.starts_window(self._window)


def _build_hash_rows(
    words: TokenizedTexts,
    doc_keys: tuple[pa.Array, ...],
    start_mask: np.ndarray,
    length: int,
    hash_cols: list[str],
) -> pa.StructArray:
    starts = np.flatnonzero(start_mask)
    hashes = words.hashes()
    text_idx = words.owners()[starts]
    return to_struct_array(
        **{
            name: column.take(text_idx)
            for name, column in zip(DOC_KEY_COLUMNS, doc_keys)
        },
        position=(starts - words.bounds[text_idx]).astype(np.int32),
        **{
            name: range_hashes(hashes, starts, starts + length, base).view(np.int64)
            for name, base in zip(hash_cols, MIX_MULTIPLIERS)
        },
    )


def _bitmaps_to_mask(words: TokenizedTexts, bitmaps: pa.Array) -> np.ndarray:
    """Convert per-text position bitmaps to a boolean mask over all words."""
    block_idx, bits = (field.to_numpy() for field in bitmaps.flatten().flatten())
    block_offsets = words.bounds[
        pc.list_parent_indices(bitmaps).to_numpy()
    ] + 64 * block_idx.astype(np.int64)
    set_bits = np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little"))
    mask = np.zeros(len(words), bool)
    mask[block_offsets[set_bits >> 6] + (set_bits & 63)] = True
    return mask
