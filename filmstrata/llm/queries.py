"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and reports on a whole table.

They return counts and digests instead of full text, so that results are cheap to store and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstrata.llm import recipe, warc
from filmstrata.llm.archive import WarcArchive
from filmstrata.llm.compression import evaluate_compression_quality
from filmstrata.llm.decontamination import find_contamination
from filmstrata.llm.main_text import extract_main_text
from filmstrata.llm.near_duplicates import cluster_near_duplicates
from filmstrata.llm.substrings import find_repeated_passages
from filmstrata.llm.tables import read_corpus_table
from filmstrata.sources import filesystem
from filmstrata.sources.scratch import make_scratch_folder, staging_folder


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the labels for evaluation."""
    docs = _read_document_texts(spark, data_dir)
    model = recipe.train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return model.score(docs).select(
        "doc_id",
        recipe.is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        "predicted",
        F.size("line_scores").alias("n_lines"),
        F.size(F.filter("line_scores", lambda score: score < 0.5)).alias("n_bad_lines"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page using its host's consensus content path."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "content_path",
        "by_consensus",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from the benchmark."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_document_texts(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through WARC files and a content-addressed archive, returning their metadata."""
    records = warc.pages_to_records(read_corpus_table(spark, data_dir, "pages"))
    archive = WarcArchive(make_scratch_folder(spark))
    with staging_folder(spark) as staging_dir:
        crawl_dir = filesystem.join(staging_dir, "crawl")
        warc.write_warc_files(records, crawl_dir)
        archive.write(warc.read_warc_files(spark, crawl_dir))
    return warc.records_to_pages(archive.read(spark)).drop("url")


def mixing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's sampling rate and copy count to match the target language weights."""
    docs = read_corpus_table(spark, data_dir, "documents")
    mixture = recipe.fit_language_mixture(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return mixture.plan(docs).select(
        "doc_id",
        "source",
        "domain",
        F.array_max("posterior").alias("membership"),
        "n_tokens",
        "rate",
        "copies",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the words covered by any 35-word window that occurs more than once in the corpus."""
    clean_text = F.coalesce("clean_text", F.lit(""))
    normalised_text = F.trim(F.regexp_replace(clean_text, r"\s\s+|[\t-\r]", " "))
    return find_repeated_passages(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near-duplicates."""
    return cluster_near_duplicates(_read_document_texts(spark, data_dir))


def compression_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality from its word counts and compression ratio."""
    return evaluate_compression_quality(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "ratio",
        "compression_fault",
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
