"""Tests that each stage removes its target defects and preserves the other synthetic documents."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from filmstrata.llm.recipe import LANGUAGE_WEIGHTS
from filmstrata.llm.tables import read_corpus_table
from filmstrata.sources.scratch import materialize
from tests.llm.made_up_corpus import SCHEMAS, junk, prose, write_corpus

# Input column names that collide with those used by the operators.
CONFLICTING_COLUMNS = [
    "score",
    "kept",
    "others",
    "n_words",
    "spans",
    "posterior",
    "id_key",
    "a.b",
]


def test_pipeline_stages_end_to_end(spark, tmp_path):
    languages = ["en", "en", "en", "en", "de", "es", "fr"] * 60
    clean = {n: prose(n, 120, lang) for n, lang in enumerate(languages)}
    passage = prose(-1, 60)
    question = prose(-2, 20)
    unique = [prose(-n, 100) for n in (3, 4, 5)]
    rejected = {n: junk(n, 100) for n in range(500, 560)} | {560: None, 561: ""}
    duplicates = {600: clean[0], 601: clean[1].replace(". ", ". Also ", 1)}
    overlapping = {
        700: f"{unique[0]}\n{passage}",
        701: f"{passage}\n{unique[1]}",
        702: passage,
    }
    contaminated = {800: f"{question}\n{unique[2]}"}
    texts = clean | rejected | duplicates | overlapping | contaminated

    def make_row(n: int) -> tuple:
        return (
            n,
            texts[n],
            languages[n] if n in clean else None,
            None,
            len(texts[n] or ""),
        )

    tables = {
        "documents": [*map(make_row, texts), make_row(2)],
        "labels": [(n, int(n in clean), None) for n in [*clean, *rejected][::2]],
        "benchmark": [(1, question)],
    }
    data_dir = write_corpus(tmp_path, tables)
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = docs.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})
    trimmed = {700: f"{unique[0]}\n", 701: unique[1]}
    expected_by_stage = [
        [*(clean | duplicates | overlapping | contaminated).items(), (2, clean[2])],
        (clean | overlapping | contaminated).items(),
        (clean | trimmed | contaminated).items(),
        (clean | trimmed | {800: unique[2]}).items(),
    ]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, data_dir))
        rows = docs.collect()
        assert docs.dtypes == input_dtypes, name
        assert sorted(row[:2] for row in rows) == sorted(expected), name
        assert all(
            row.n_chars == len(row.text) and set(row[5:]) == {"mine"} for row in rows
        ), name

    token_counts = Counter()
    for sampled_row in corpus_pipeline.mix_to_target_weights(
        spark, docs, data_dir
    ).collect():
        token_counts[sampled_row.domain] += len(sampled_row.text.split())
    shares = {
        domain: count / token_counts.total() for domain, count in token_counts.items()
    }
    assert shares == pytest.approx(LANGUAGE_WEIGHTS, abs=0.04)


LONG = prose(-1, 150_000)
TWICE = prose(-2, 50)
TIED = prose(-3, 50)
QUESTION = prose(-4, 12)
EMPTY_TEXT_ROWS = [(1, None), (2, ""), (None, None)]
EDGE_CASE_ROWS = [
    *EMPTY_TEXT_ROWS,
    (None, f"{LONG}\n{QUESTION}"),
    (3, TWICE),
    (3, TWICE),
    (3, TIED),
]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality_classifier", EDGE_CASE_ROWS[3:]),
        ("near_dedup", [(1, None), EDGE_CASE_ROWS[3], (3, TWICE), (3, TIED)]),
        ("substring_dedup", [*EMPTY_TEXT_ROWS, EDGE_CASE_ROWS[3], (3, TIED)]),
        (
            "decontamination",
            [*EMPTY_TEXT_ROWS, (None, f"{LONG}\n"), *EDGE_CASE_ROWS[4:]],
        ),
        ("mixing", EDGE_CASE_ROWS[3:]),
    ],
)
def test_handles_nulls_long_texts_and_duplicates(
    spark, frame, tmp_path, name, expected
):
    data_dir = write_corpus(tmp_path, {"benchmark": [(1, QUESTION), (None, None)]})
    docs = frame(
        SCHEMAS["documents"], [(*row, None, None, None) for row in EDGE_CASE_ROWS]
    )
    docs = docs.withColumns({column: F.lit("mine") for column in CONFLICTING_COLUMNS})
    rows = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir).collect()
    assert Counter(row[:2] for row in rows) == Counter(expected)
    assert {row[column] for row in rows for column in CONFLICTING_COLUMNS} == {"mine"}


def test_empty_corpus_produces_empty_output(spark, empty_corpus_dir, tmp_path):
    corpus_pipeline.main([empty_corpus_dir, str(tmp_path / "mixed")])
    assert spark.read.parquet(str(tmp_path / "mixed")).isEmpty()


@pytest.mark.parametrize("name", ["substring_dedup", "decontamination"])
def test_span_removal_stages_preserve_texts_without_words(spark, odd_corpus_dir, name):
    docs = read_corpus_table(spark, odd_corpus_dir, "documents")
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, odd_corpus_dir)
    assert sorted(result.filter("doc_id < 3").collect()) == sorted(
        docs.filter("doc_id < 3").collect()
    )
