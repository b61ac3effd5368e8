"""Detect benchmark contamination in training documents, using one FM-index per corpus shard.

Each task indexes its documents one shard at a time and searches the shard for all benchmark
phrases. The phrases are broadcast, so the corpus is read once and not shuffled. Words are compared
by value rather than by hash, so there are no false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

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
    count_per_segment,
    expand_run_indices,
)
from filmstrata.llm.fm_index import END, FmIndex
from filmstrata.llm.frames import (
    DOC_KEY_COLUMNS,
    pack_with_keys,
    unpack_documents,
    with_computed_fields,
)
from filmstrata.llm.words import SPANS_SCHEMA, TokenizedTexts, alphanumeric
from filmstrata.sources.scratch import materialize

RESULT_COLUMNS = ("n_words", "n_hit", "items", "spans", "clean_text")
_RESULT_SCHEMA = f"n_words long, n_hit long, items array<string>, spans {SPANS_SCHEMA}, clean_text string"

# Used both as the document separator and for words outside the benchmark vocabulary.
_UNKNOWN_SYMBOL = END + 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = 2**21,
    block_bytes: int = 2**22,
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark items (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    A benchmark phrase is ``window`` consecutive words of an item, or all words of a shorter item.
    Adds ``n_words``; ``n_hit``, the number of words covered by a match; ``items``, the sorted ids
    of the matched items, as strings; ``spans``, the matches merged into word ranges; and
    ``clean_text``, the text with those spans removed.

    At most ``block_bytes`` of benchmark text, or one oversized item, is broadcast at a time. A
    larger benchmark takes one pass over the corpus per block and gives the same result.

    A null or empty text has no words and is left unchanged. Duplicate documents are preserved.
    Items without words match nothing, duplicate items count once, and matches of an item with a
    null id are removed from the text but not listed in ``items``.
    """
    packed_df = pack_with_keys(docs, id_col, text_col)
    null_columns = {
        "spans": F.lit(None).cast(SPANS_SCHEMA),
        "items": F.lit(None).cast("array<string>"),
    }
    input_df = packed_df.withColumns(null_columns)
    result_df = None
    for items in _iter_benchmark_blocks(benchmark, block_bytes):
        if result_df is not None:
            matched_df = result_df.filter(F.col("n_hit") > 0).select(
                *DOC_KEY_COLUMNS, "spans", "items"
            )
            input_df = packed_df.join(
                materialize(matched_df.dropDuplicates(DOC_KEY_COLUMNS)),
                DOC_KEY_COLUMNS,
                "left",
            )
        result_df = _search_benchmark_block(
            input_df, _BenchmarkPhrases(items, window), shard_bytes
        )
    return unpack_documents(result_df, docs, text_col, RESULT_COLUMNS)


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str | None, str]]]:
    """Yield benchmark items in blocks of bounded size. Always yields at least one block."""
    items = benchmark.select(
        named("item_id").cast("string"), "text", F.octet_length("text")
    )
    block, used_bytes = [], 0
    for item_id, text, item_bytes in items.dropna(subset="text").toLocalIterator():
        if block and used_bytes + item_bytes > block_bytes:
            yield block
            block, used_bytes = [], 0
        block.append((item_id, text))
        used_bytes += item_bytes
    yield block


class _BenchmarkPhrases:
    """Distinct benchmark phrases encoded as rows of symbols, with an inverted index to items."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self.item_ids = pa.array([item_id for item_id, _ in items], pa.string())
        words = TokenizedTexts(
            pa.array([text for _, text in items], pa.string()), alphanumeric
        )
        self.vocabulary = words.lower_case().unique()
        self.alphabet = len(self.vocabulary) + _UNKNOWN_SYMBOL + 1

        item_idx, starts, ends = words.windows(window)
        positions = starts[:, None] + np.arange(window)
        rows = np.where(
            positions < ends[:, None],
            self.encode(words).take(positions, mode="clip"),
            END,
        )
        self.rows, phrase_idx = np.unique(rows, axis=0, return_inverse=True)
        self.lengths = (self.rows != END).sum(axis=1)
        phrase_idx, self._items = _distinct_pairs(phrase_idx, item_idx)
        self._item_bounds = lengths_to_offsets(
            np.bincount(phrase_idx, minlength=len(self.rows))
        )

    def encode(self, words: TokenizedTexts) -> np.ndarray:
        """Map each word to its integer symbol."""
        vocab_idx = pc.index_in(words.lower_case(), self.vocabulary)
        return vocab_idx.fill_null(-1).to_numpy() + (_UNKNOWN_SYMBOL + 1)

    def items_of(
        self, doc_idx: np.ndarray, phrase_idx: np.ndarray, n_docs: int
    ) -> pa.Array:
        """Return, for each document, the ids of the items containing any of its matched phrases."""
        doc_idx, phrase_idx = _distinct_pairs(doc_idx, phrase_idx)
        starts = self._item_bounds[phrase_idx]
        pair_idx, offsets = expand_run_indices(
            self._item_bounds[phrase_idx + 1] - starts
        )
        doc_idx, item_idx = _distinct_pairs(
            doc_idx[pair_idx], self._items[starts[pair_idx] + offsets]
        )
        return to_list_array(
            self.item_ids.take(item_idx), np.bincount(doc_idx, minlength=n_docs)
        )


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(first * 2**32 + second), 2**32)


def _search_benchmark_block(
    docs: DataFrame, phrases: _BenchmarkPhrases, shard_bytes: int
) -> DataFrame:
    """Merge one benchmark block's matches into each document's existing ``spans`` and ``items``."""
    docs = docs.withColumnRenamed("items", "earlier_items")
    search = partial(_search_shard, phrases)
    result_df = with_computed_fields(
        docs, search, _RESULT_SCHEMA, [F.col("text"), F.col("spans")], shard_bytes
    )
    items = F.array_union("items", F.coalesce("earlier_items", F.array()))
    return result_df.withColumn("items", F.sort_array(F.array_compact(items)))


def _search_shard(
    phrases: _BenchmarkPhrases, texts: pa.Array, previous_spans: pa.Array
) -> pa.StructArray:
    words = TokenizedTexts(texts, alphanumeric)
    index = FmIndex(
        np.insert(phrases.encode(words), words.bounds[1:], _UNKNOWN_SYMBOL),
        phrases.alphabet,
    )
    phrase_idx, positions = index.find(phrases.rows)
    # Each position is offset by one separator per preceding document.
    doc_idx = (
        np.searchsorted(words.bounds + np.arange(len(texts) + 1), positions, "right")
        - 1
    )

    coverage_deltas = np.zeros(len(words) + 1, np.int32)
    np.add.at(coverage_deltas, positions - doc_idx, 1)
    np.add.at(coverage_deltas, positions - doc_idx + phrases.lengths[phrase_idx], -1)
    doc_offsets = words.bounds[pc.list_parent_indices(previous_spans).to_numpy()]
    for endpoints, delta in zip(previous_spans.flatten().flatten(), (1, -1)):
        np.add.at(coverage_deltas, doc_offsets + endpoints.to_numpy(), delta)
    is_match = coverage_deltas[:-1].cumsum() > 0

    spans, clean_text = words.cut(is_match)
    return to_struct_array(
        n_words=words.counts,
        n_hit=count_per_segment(is_match, words.bounds),
        items=phrases.items_of(doc_idx, phrase_idx, len(texts)),
        spans=spans,
        clean_text=clean_text,
    )
