"""ETL jobs that move data through the bronze, silver and gold layers."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from filmstrata import schemas
from filmstrata.concurrency import run_concurrently
from filmstrata.operators.reshape import align_to_schema, stack
from filmstrata.plans.figures import FIGURE_TABLE, store_figures
from filmstrata.plans.full_run import Targets, reload_from_files, run_from_files
from filmstrata.plans.gold import GOLD_TABLE, run_gold_job
from filmstrata.plans.silver import run_silver_job, store_silver_table
from filmstrata.sources import filesystem
from filmstrata.sources.documents import DocumentStore
from filmstrata.sources.layers import Layer
from filmstrata.sources.scratch import make_scratch_folder, staging_folder
from filmstrata.sources.tables import read_catalog, read_table
from filmstrata.sources.tsv_files import (
    DumpFormat,
    unpack_archive,
    unpack_with_headers,
    write_quoted_tsv,
)


def bronze_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the archived dump files and return the gold table."""
    lines = read_table(spark, data_dir, "bronze_lines")
    targets = Targets.under(make_scratch_folder(spark))
    with staging_folder(spark) as staging_dir:
        unpack_tasks = {
            name: partial(unpack_archive, lines, name, staging_dir)
            for name in schemas.DATASETS
        }
        paths = run_concurrently(spark, unpack_tasks)
        dump_format = DumpFormat(layout="positional")
        run_from_files(
            spark, paths["titles"], paths["ratings"], targets, dump=dump_format
        )
    return align_to_schema(targets.gold.read(spark, GOLD_TABLE), schemas.GOLD)


def reload_full_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a dump, overwrite it with a later one, and return kept, added and removed gold rows."""
    targets = replace(Targets.under(make_scratch_folder(spark)), figures=None)
    dump_format = DumpFormat(allow_missing=True)
    for table in ("bronze_lines", "bronze_lines_later"):
        with staging_folder(spark) as staging_dir:
            unpack = partial(
                unpack_with_headers,
                read_table(spark, data_dir, table),
                folder=staging_dir,
            )
            paths = run_concurrently(
                spark, {name: partial(unpack, name) for name in schemas.DATASETS}
            )
            _, changes = reload_from_files(spark, *paths.values(), targets, dump_format)
    return changes.select(*schemas.TITLES.names, "averagerating", "numvotes", "change")


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile, clean and deduplicate both bronze tables, split genres, and return silver titles.

    The inputs are staged as TSV files, quoted to preserve arbitrary string values.
    """

    def export_table(name: str, folder: str) -> str:
        path = filesystem.join(folder, name)
        write_quoted_tsv(read_table(spark, data_dir, f"bronze_{name}"), path)
        return path

    silver = Layer(make_scratch_folder(spark), "csv")
    with staging_folder(spark) as staging_dir:
        export_tasks = {
            name: partial(export_table, name, staging_dir) for name in schemas.DATASETS
        }
        paths = run_concurrently(spark, export_tasks)
        dump_format = DumpFormat(layout="quoted")
        run_silver_job(spark, paths["titles"], paths["ratings"], silver, dump_format)
    return align_to_schema(silver.read(spark, "titles"), schemas.CATALOG_TITLES)


def bronze_to_silver_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and deduplicate the bronze ratings, write them to silver, and return the table."""
    silver = Layer(make_scratch_folder(spark))
    store_silver_table(read_table(spark, data_dir, "bronze_ratings"), "ratings", silver)
    return silver.read(spark, "ratings", schemas.RATINGS)


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the catalog as CSV, run the gold job on it, and return the gold table."""
    titles, ratings = read_catalog(spark, data_dir)
    gold = Layer(make_scratch_folder(spark), "csv")
    with staging_folder(spark) as staging_dir:
        silver = Layer(staging_dir, "csv")
        silver.write_all(spark, {"titles": titles, "ratings": ratings})
        run_gold_job(spark, silver, gold, figures=Layer(make_scratch_folder(spark)))
    return gold.read(spark, GOLD_TABLE, schemas.GOLD)


def gold_figure_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the data for all five exploratory figures."""
    figures = Layer(make_scratch_folder(spark))
    store_figures(*read_catalog(spark, data_dir), figures)
    return figures.read(spark, FIGURE_TABLE)


def silver_document_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog as two JSON document collections and read both back."""
    titles, ratings = read_catalog(spark, data_dir)
    tables = {"titles": titles, "ratings": ratings}
    store = DocumentStore.in_folder(make_scratch_folder(spark))
    store.write_all(spark, tables)
    collection_dfs = {
        name: store.read(spark, name, df.schema) for name, df in tables.items()
    }
    return stack(collection_dfs, "collection_name")


def silver_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver titles as CSV and read them back with all values preserved."""
    silver = Layer(make_scratch_folder(spark), "csv")
    silver.write(read_table(spark, data_dir, "catalog_titles"), "titles")
    return silver.read(spark, "titles", schemas.CATALOG_TITLES)
