"""Ingest, clean and reshape raw files and records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from filmstrata.concurrency import run_concurrently
from filmstrata.operators.cleaning import clean_columns
from filmstrata.operators.dedup import drop_duplicate_rows
from filmstrata.operators.reshape import explode_list, stack
from filmstrata.plans import feeds
from filmstrata.plans.quarantine import (
    REJECTED_TABLE,
    quarantine_invalid_lines,
    quarantine_invalid_titles,
)
from filmstrata.plans.repair import repair_shifted_fields
from filmstrata.schemas import DATASETS, GENRES, KEY, RATINGS, RAW_TITLES, TITLES
from filmstrata.sources.layers import Layer
from filmstrata.sources.scratch import make_scratch_folder
from filmstrata.sources.tables import read_table
from filmstrata.sources.tsv_files import (
    DumpFormat,
    read_tsv,
    read_tsv_typed,
    unpack_archive,
    unpack_with_headers,
)


def scan_titles_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the title TSVs into nine string columns without losing data to unbalanced quotes."""
    return read_tsv(spark, _unpack_dump_files(spark, data_dir, "titles"), RAW_TITLES)


def scan_ratings_tsv_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rating TSVs into typed columns, parsing null markers and malformed numbers as null."""
    return read_tsv_typed(
        spark, _unpack_dump_files(spark, data_dir, "ratings"), RATINGS
    )


def scan_dump_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each file in the later dump by its header, regardless of column order or line endings."""
    lines = read_table(spark, data_dir, "bronze_lines_later")
    folder = make_scratch_folder(spark)

    def read_dataset(dataset: str) -> DataFrame:
        path = unpack_with_headers(lines, dataset, folder)
        return DumpFormat(allow_missing=True).read(spark, path, DATASETS[dataset])

    return stack(
        run_concurrently(
            spark, {name: partial(read_dataset, name) for name in DATASETS}
        ),
        "dataset",
    )


def repair_shifted_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw titles, realigning fields shifted one column left where it is safe to do so."""
    return repair_shifted_fields(read_table(spark, data_dir, "bronze_titles"))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid lines by dataset and return the quarantined lines with rejection reasons."""
    accepted = Layer(make_scratch_folder(spark))
    quarantine = Layer(make_scratch_folder(spark))
    quarantine_invalid_lines(
        read_table(spark, data_dir, "bronze_lines"), accepted, quarantine
    )
    return quarantine.read(spark, REJECTED_TABLE)


def clean_title_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title feed with null markers set to null and numeric columns cast to integers."""
    cleaned_df = clean_columns(read_table(spark, data_dir, "title_feed"), TITLES)
    return cleaned_df.select("change_id", *TITLES.names)


def dedup_rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the rating feed, keeping each record's first arrival and counting its copies."""
    return feeds.deduplicate_feed(
        read_table(spark, data_dir, "rating_feed"), "update_id"
    )


def title_genre_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a title-to-genre bridge table whose schema is independent of genre list length."""
    titles = clean_columns(read_table(spark, data_dir, "bronze_titles"), TITLES)
    title_genres = titles.select(KEY, GENRES).dropna()
    return drop_duplicate_rows(explode_list(title_genres, GENRES, "genre_no", "genre"))


def validate_silver_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid silver titles and return the quarantined rows with their rule violations."""
    _, quarantined_df = quarantine_invalid_titles(
        read_table(spark, data_dir, "catalog_titles"), make_scratch_folder(spark)
    )
    return quarantined_df


def _unpack_dump_files(spark: SparkSession, data_dir: str, dataset: str) -> str:
    lines = read_table(spark, data_dir, "bronze_lines")
    return unpack_archive(lines, dataset, make_scratch_folder(spark))
