"""Restartable end-to-end pipeline from raw files to silver, documents, figure data and gold."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstrata.concurrency import run_concurrently
from filmstrata.functions.parsing import known
from filmstrata.operators.profile import key_uniqueness
from filmstrata.operators.reshape import stack
from filmstrata.operators.validation import diff_rows
from filmstrata.plans.figures import store_figures
from filmstrata.plans.gold import GOLD_TABLE, read_silver_as_parquet, store_gold
from filmstrata.plans.silver import concat_genres, read_bronze, store_silver_table
from filmstrata.schemas import DATASETS, KEY
from filmstrata.sources import filesystem
from filmstrata.sources.documents import DocumentStore
from filmstrata.sources.layers import Layer, Report
from filmstrata.sources.scratch import Workspace, materialize
from filmstrata.sources.tsv_files import DumpFormat


@dataclass(frozen=True)
class Targets:
    """Output locations for a run. Figures and documents are skipped if they have no target."""

    silver: Layer
    gold: Layer
    figures: Layer | None = None
    documents: DocumentStore | None = None

    @classmethod
    def under(cls, root: str) -> Targets:
        """Create targets under ``root``: Parquet silver and figures, CSV gold, JSON documents."""
        return cls(
            silver=Layer(filesystem.join(root, "silver")),
            gold=Layer(filesystem.join(root, "gold"), "csv"),
            figures=Layer(filesystem.join(root, "figures")),
            documents=DocumentStore.in_folder(filesystem.join(root, "documents")),
        )


def run_from_files(
    spark: SparkSession,
    titles_path: str,
    ratings_path: str,
    targets: Targets,
    run_id: str | None = None,
    dump: DumpFormat = DumpFormat(),
) -> Report:
    """Entry point: call :func:`run` on the delimited files of a dump."""
    return run(
        spark, read_bronze(spark, titles_path, ratings_path, dump), targets, run_id
    )


def reload_from_files(
    spark: SparkSession,
    titles_path: str,
    ratings_path: str,
    targets: Targets,
    dump: DumpFormat = DumpFormat(),
) -> tuple[Report, DataFrame]:
    """Entry point: overwrite the targets from a full dump and diff the old and new gold.

    Returns the run report and each distinct row of either gold, with its genres concatenated
    and its ``change``: kept, added or removed. On an initial load every row is added.
    """

    def read_gold() -> DataFrame:
        return concat_genres(targets.gold.read(spark, GOLD_TABLE))

    had_gold = targets.gold.is_complete(spark, GOLD_TABLE)
    before = materialize(read_gold()) if had_gold else None
    report = run_from_files(spark, titles_path, ratings_path, targets, dump=dump)
    after = read_gold()
    return report, diff_rows(before if had_gold else after.limit(0), after)


def run(
    spark: SparkSession,
    bronze: Mapping[str, DataFrame],
    targets: Targets,
    run_id: str | None = None,
) -> Report:
    """Load the raw ``titles`` and ``ratings`` into silver, then build all downstream outputs.

    ``run_id`` identifies the input, for example by the date of the dump. A restart with the same
    id reuses the completed silver tables and the gold built from them. Tables that are incomplete
    or come from another run are rebuilt. Without an id, all tables are rebuilt.
    """
    store_or_reuse = partial(_store_or_reuse_table, spark, run_id)

    def run_silver_step(table: str) -> Report:
        store_table = partial(store_silver_table, bronze[table], table, targets.silver)
        return store_or_reuse(targets.silver, table, store_table)

    silver_reports = run_concurrently(
        spark, {table: partial(run_silver_step, table) for table in DATASETS}
    )

    all_silver_reused = all(report.get("reused") for report in silver_reports.values())
    with Workspace() as workspace:
        silver = read_silver_as_parquet(spark, targets.silver, workspace)
        gold_step = partial(store_gold, **silver, gold=targets.gold)
        steps = {
            "gold": partial(
                store_or_reuse,
                targets.gold,
                GOLD_TABLE,
                gold_step,
                may_reuse=all_silver_reused,
            )
        }
        if targets.figures:
            steps["figure_rows"] = partial(
                store_figures, **silver, figures=targets.figures
            )
        if targets.documents:
            steps["collections"] = partial(targets.documents.write_all, spark, silver)
        return {"silver": silver_reports, **run_concurrently(spark, steps)}


def audit_layers(
    spark: SparkSession, bronze: Mapping[str, DataFrame], targets: Targets
) -> DataFrame:
    """Count rows and distinct non-missing keys per table in bronze and stored silver and gold."""
    layers = {
        "bronze": bronze,
        "silver": {table: targets.silver.read(spark, table) for table in DATASETS},
        "gold": {GOLD_TABLE: targets.gold.read(spark, GOLD_TABLE)},
    }

    def count_rows_and_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
        return stack(
            {name: key_uniqueness(df, known(F.col(KEY))) for name, df in tables.items()}
        )

    counts = stack(
        {layer: count_rows_and_keys(tables) for layer, tables in layers.items()},
        "layer",
    )
    return counts.withColumnRenamed("total_rows", "row_count").drop("is_unique")


def _store_or_reuse_table(
    spark: SparkSession,
    run_id: str | None,
    layer: Layer,
    table: str,
    store_table: Callable[[], Report],
    may_reuse: bool = True,
) -> Report:
    if run_id is None:
        return store_table()
    if may_reuse and layer.finished_by(spark, table) == run_id:
        return {**layer.report(spark, table), "reused": True}
    report = store_table()
    layer.mark_finished(spark, table, run_id)
    return report
