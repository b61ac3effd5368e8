"""Tests for the FM-index (against a naive scan) and decontamination with synthetic benchmarks."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from filmstrata.llm.decontamination import find_contamination
from filmstrata.llm.fm_index import END, FmIndex, build_suffix_array
from filmstrata.llm.tables import read_corpus_table
from tests.llm.made_up_corpus import DOCS_SCHEMA, SCHEMAS, prose
from tests.support import assert_rows, physical_plan

SYMBOLS = st.lists(st.sampled_from([1, 2, 2, 2, 5]), max_size=120)
PHRASES = st.lists(st.lists(st.integers(1, 6), min_size=1, max_size=4), max_size=12)
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(SYMBOLS, st.integers(1, 4))
def test_suffix_array_matches_naive_sort(symbols, repeats):
    terminated = [*symbols * repeats, END]
    expected = sorted(range(len(terminated)), key=lambda start: terminated[start:])
    assert build_suffix_array(np.array(terminated, np.uint8)).tolist() == expected


@hypothesis_settings
@given(
    SYMBOLS, PHRASES, st.sampled_from([7, 8, 256, 70_000]), st.sampled_from([1, 5, 16])
)
def test_fm_index_finds_all_occurrences(
    symbols, phrases, alphabet_size, sample_interval
):
    padded = np.array(
        [[*phrase, END, END, END][:4] for phrase in phrases], int
    ).reshape(-1, 4)
    matches = FmIndex(np.array(symbols, int), alphabet_size, sample_interval).find(
        padded
    )
    assert sorted(zip(*matches)) == [
        (phrase_index, start)
        for phrase_index, phrase in enumerate(phrases)
        for start in range(len(symbols))
        if symbols[start : start + len(phrase)] == phrase
    ]


def test_merges_matches_into_spans_within_document_boundaries(frame):
    items = [(10, "a b c d"), (9, "c, D. e"), (None, "zz"), (1, "")]
    benchmark = frame(SCHEMAS["benchmark"], items)
    docs = frame(
        DOCS_SCHEMA, enumerate(["Keep A b-c d e! Keep\nzz.", "x a b", "c x", None])
    ).coalesce(1)
    result = find_contamination(docs, benchmark, window=3)
    assert [row[2:] for row in sorted(result.collect())] == [
        (8, 6, ["10", "9"], [(1, 6), (7, 8)], "Keep Keep\n"),
        (3, 0, [], [], "x a b"),
        (2, 0, [], [], "c x"),
        (0, 0, [], [], None),
    ]
    assert "Exchange" not in physical_plan(result)


def test_result_is_independent_of_shard_and_block_size(spark, odd_corpus_dir):
    docs, items = (
        read_corpus_table(spark, odd_corpus_dir, n) for n in ("documents", "benchmark")
    )
    sharded_result = find_contamination(docs, items, shard_bytes=2000, block_bytes=300)
    assert_rows(sharded_result, find_contamination(docs, items))


def test_handles_long_texts_duplicate_rows_and_conflicting_columns(frame):
    question = prose(1, 12)
    long_text = prose(2, 400_000)
    docs = frame(
        f"{DOCS_SCHEMA}, items int, others int",
        [(None, f"{long_text} {question}", 1, 2)] * 2,
    )
    rows = find_contamination(
        docs, frame(SCHEMAS["benchmark"], [(5, question)] * 2)
    ).collect()
    actual = [
        (row.others, row["items"], row.n_hit, row.clean_text == f"{long_text} ")
        for row in rows
    ]
    assert actual == [(2, ["5"], 12, True)] * 2
