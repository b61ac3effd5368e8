"""Silver to gold: join the stored titles and ratings, check row counts, and build figure data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from filmstrata.concurrency import run_concurrently
from filmstrata.plans.figures import store_figures
from filmstrata.plans.joined import gold_rows
from filmstrata.schemas import DATASETS
from filmstrata.sources.layers import Layer, Report
from filmstrata.sources.scratch import Workspace

GOLD_TABLE = "joined"


def store_gold(titles: DataFrame, ratings: DataFrame, gold: Layer) -> Report:
    """Overwrite the joined table and report the gold and title row counts."""
    spark = titles.sparkSession
    write_gold = partial(gold.write, gold_rows(titles, ratings), GOLD_TABLE)
    counts = run_concurrently(
        spark, {"gold_rows": write_gold, "title_rows": titles.count}
    )
    return gold.publish_report(spark, GOLD_TABLE, counts)


def read_silver_as_parquet(
    spark: SparkSession, silver: Layer, workspace: Workspace
) -> dict[str, DataFrame]:
    """Read both silver tables as Parquet, so downstream steps benefit from column pruning.

    CSV is parsed once and staged in the workspace.
    """

    def read_table(table: str) -> DataFrame:
        df = silver.read(spark, table)
        return workspace.store(df) if silver.format == "csv" else df

    return run_concurrently(
        spark, {table: partial(read_table, table) for table in DATASETS}
    )


def run_gold_job(
    spark: SparkSession, silver: Layer, gold: Layer, figures: Layer
) -> Report:
    """Entry point: build gold and the figure data from the two silver tables (Parquet or CSV)."""
    with Workspace() as workspace:
        tables = read_silver_as_parquet(spark, silver, workspace)
        steps = {
            "gold": partial(store_gold, **tables, gold=gold),
            "figure_rows": partial(store_figures, **tables, figures=figures),
        }
        return run_concurrently(spark, steps)
