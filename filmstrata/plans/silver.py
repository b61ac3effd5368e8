"""Bronze to silver: profile, clean and deduplicate raw tables, split genres and write the result."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstrata.concurrency import run_concurrently
from filmstrata.functions.parsing import empty_to_null
from filmstrata.operators import profile
from filmstrata.operators.cleaning import clean_columns
from filmstrata.operators.dedup import drop_duplicate_rows
from filmstrata.operators.reshape import concat_list_columns, split_list_to_columns
from filmstrata.schemas import DATASETS, GENRE_PREFIX, GENRES, KEY
from filmstrata.sources.layers import Layer, Report
from filmstrata.sources.tsv_files import DumpFormat


def read_bronze(
    spark: SparkSession,
    titles_path: str,
    ratings_path: str,
    dump_format: DumpFormat = DumpFormat(),
) -> dict[str, DataFrame]:
    """Read titles and ratings from delimited files with headers, keeping all fields as strings."""
    paths = {"titles": titles_path, "ratings": ratings_path}
    return {
        table: dump_format.read(spark, path, DATASETS[table])
        for table, path in paths.items()
    }


def split_genres(titles: DataFrame, width: int | None = None) -> DataFrame:
    """Split the genre list into ``genre_1`` onward; ``width`` defaults to the maximum list length."""
    return split_list_to_columns(titles, GENRES, GENRE_PREFIX, width)


def concat_genres(titles: DataFrame) -> DataFrame:
    """Undo :func:`split_genres`, so tables with different genre column counts can be compared."""
    return concat_list_columns(titles, GENRE_PREFIX, GENRES)


def to_silver(
    raw_df: DataFrame, table: str, genre_width: int | None = None
) -> DataFrame:
    """Clean and deduplicate ``titles`` or ``ratings``, splitting title genres into columns."""
    deduplicated = drop_duplicate_rows(clean_columns(raw_df, DATASETS[table]))
    return (
        split_genres(deduplicated, genre_width)
        if GENRES in deduplicated.columns
        else deduplicated
    )


def store_silver_table(
    raw_df: DataFrame, table: str, silver: Layer, detailed: bool = False
) -> Report:
    """Overwrite one silver table and report its null counts, duplicates removed and schema.

    The raw data is read twice: once for all column statistics and the number of genre columns,
    and once to write. ``detailed`` adds summary statistics to the first pass, and a third pass
    that counts distinct keys.
    """
    spark = raw_df.sparkSession
    schema = DATASETS[table]
    raw_df = raw_df.select(*schema.names)
    metrics = [
        profile.declared_layout(schema),
        profile.null_counts_before_after_cleaning(schema),
        profile.longest_list(GENRES),
    ]
    tasks = {}
    if detailed:
        metrics.append(profile.text_summary)
        tasks["keys"] = (
            lambda: profile.key_uniqueness(raw_df, empty_to_null(F.col(KEY)))
            .first()
            .asDict()
        )
    tasks["columns"] = partial(profile.profile_report, raw_df, *metrics)
    report = run_concurrently(spark, tasks)

    column_stats = report["columns"]
    genre_width = (
        column_stats[GENRES]["longest_list"] if GENRES in column_stats else None
    )
    rows_before = column_stats[KEY]["total_rows"]
    rows_after = silver.write(to_silver(raw_df, table, genre_width), table)
    report.update(
        rows_before=rows_before,
        rows_after=rows_after,
        rows_removed=rows_before - rows_after,
        stored_schema=profile.describe_schema(silver.read(spark, table).schema),
    )
    return silver.publish_report(spark, table, report)


def build_silver(
    spark: SparkSession,
    bronze: Mapping[str, DataFrame],
    silver: Layer,
    detailed: bool = True,
) -> Report:
    """Build silver tables from the given bronze tables concurrently and return a report for each."""
    store_table = partial(store_silver_table, silver=silver, detailed=detailed)
    return run_concurrently(
        spark,
        {
            table: partial(store_table, raw_df, table)
            for table, raw_df in bronze.items()
        },
    )


def run_silver_job(
    spark: SparkSession,
    titles_path: str,
    ratings_path: str,
    silver: Layer,
    dump_format: DumpFormat = DumpFormat(),
) -> Report:
    """Entry point: build both silver tables from dump files and return a detailed profile."""
    return build_silver(
        spark, read_bronze(spark, titles_path, ratings_path, dump_format), silver
    )
