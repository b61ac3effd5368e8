"""End-to-end tests for batch job outputs, reports and restart behavior."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from filmstrata.plans import full_run, quarantine
from filmstrata.plans.figures import FIGURE_TABLE
from filmstrata.plans.gold import GOLD_TABLE, run_gold_job
from filmstrata.plans.silver import read_bronze, run_silver_job
from filmstrata.schemas import DATASETS, RATINGS
from filmstrata.sources.layers import Layer
from filmstrata.sources.tables import read_table
from tests.made_up_dump import GOLD, SILVER_RATINGS, SILVER_TITLES, write_dump
from tests.support import assert_rows, get_file_mtimes, recorded_events


def test_full_run_writes_all_targets_and_is_idempotent(spark, tmp_path):
    dump_paths = write_dump(tmp_path)
    targets = full_run.Targets.under(str(tmp_path / "lake"))
    first_report = full_run.run_from_files(spark, *dump_paths, targets)
    assert full_run.run_from_files(spark, *dump_paths, targets) == first_report

    assert first_report["gold"] == {"gold_rows": 2, "title_rows": 3}
    assert_rows(targets.silver.read(spark, "titles"), SILVER_TITLES)
    assert_rows(targets.silver.read(spark, "ratings"), SILVER_RATINGS)
    assert_rows(targets.documents.read(spark, "ratings", RATINGS), SILVER_RATINGS)
    assert_rows(targets.gold.read(spark, GOLD_TABLE), GOLD)
    figure_counts_df = (
        targets.figures.read(spark, FIGURE_TABLE).groupBy("figure").count()
    )
    expected_counts = {
        "histogram": 20,
        "density": 200,
        "correlation": 36,
        "boxplot": 10,
    }
    assert dict(figure_counts_df.collect()) == {
        **expected_counts,
        "genres": 3,
        "types": 3,
    }


def test_silver_job_stores_profile_with_table(spark, tmp_path):
    silver = Layer(str(tmp_path / "silver"), "csv")
    report = run_silver_job(spark, *write_dump(tmp_path), silver)["titles"]

    assert silver.report(spark, "titles") == report
    assert report["keys"] == {"total_rows": 4, "distinct_keys": 3, "is_unique": False}
    assert (report["rows_before"], report["rows_after"], report["rows_removed"]) == (
        4,
        3,
        1,
    )
    end_year = report["columns"]["endyear"]
    assert (end_year["data_type"], end_year["mean"], end_year["max_text"]) == (
        "int",
        2004,
        "\\N",
    )
    assert (end_year["nulls_before"], end_year["nulls_after"]) == (1, 3)


def test_gold_job_scans_each_csv_table_once(spark, tmp_path):
    silver, gold, figures = (
        Layer(str(tmp_path / name), "csv") for name in ("s", "g", "f")
    )
    run_silver_job(spark, *write_dump(tmp_path), silver)
    with recorded_events(spark, tmp_path) as events:
        run_gold_job(spark, silver, gold, figures)
    assert events.stages_with("Scan csv") == 2
    assert_rows(gold.read(spark, GOLD_TABLE), GOLD)


def test_restart_reuses_completed_tables_only_for_same_run_id(spark, tmp_path):
    bronze = read_bronze(spark, *write_dump(tmp_path))
    targets = full_run.Targets(
        Layer(str(tmp_path / "silver")), Layer(str(tmp_path / "gold"))
    )
    failing_df = bronze["ratings"].withColumn(
        "tconst", F.raise_error("lost").cast("string")
    )
    with pytest.raises(Exception, match="lost"):
        full_run.run(spark, {**bronze, "ratings": failing_df}, targets, "monday")
    mtimes_before = get_file_mtimes(tmp_path / "silver" / "titles")

    report = full_run.run(spark, bronze, targets, "monday")
    assert report["silver"]["titles"]["reused"]
    assert get_file_mtimes(tmp_path / "silver" / "titles") == mtimes_before
    assert_rows(targets.gold.read(spark, GOLD_TABLE), GOLD)

    full_run.run(
        spark, {**bronze, "titles": bronze["titles"].limit(0)}, targets, "tuesday"
    )
    assert targets.gold.read(spark, GOLD_TABLE).isEmpty()


def test_gold_is_rebuilt_when_upstream_silver_is_rebuilt(spark, tmp_path):
    bronze = read_bronze(spark, *write_dump(tmp_path))
    targets = full_run.Targets(
        Layer(str(tmp_path / "silver")), Layer(str(tmp_path / "gold"))
    )
    full_run.run(
        spark, {**bronze, "ratings": bronze["ratings"].limit(0)}, targets, "monday"
    )
    (tmp_path / "silver" / "ratings" / "_SUCCESS").unlink()

    full_run.run(spark, bronze, targets, "monday")
    assert_rows(targets.gold.read(spark, GOLD_TABLE), GOLD)


def test_every_line_is_skipped_accepted_or_rejected(spark, odd_dir, tmp_path):
    lines_df = read_table(spark, odd_dir, "bronze_lines")
    accepted_layer = Layer(str(tmp_path / "accepted"))
    quarantine_layer = Layer(str(tmp_path / "quarantine"))
    report = quarantine.quarantine_invalid_lines(
        lines_df, accepted_layer, quarantine_layer
    )

    assert (
        sum(report.values())
        == lines_df.filter(F.col("dataset").isin(*DATASETS)).count()
    )
    assert (
        report["rejected_lines"]
        == quarantine_layer.read(spark, quarantine.REJECTED_TABLE).count()
    )
    accepted_tables = {name: accepted_layer.read(spark, name) for name in DATASETS}
    assert report["accepted_lines"] == sum(
        df.count() for df in accepted_tables.values()
    )
    assert {name: df.schema for name, df in accepted_tables.items()} == DATASETS


def test_valid_and_quarantined_titles_reconcile_with_input(spark, sample_dir, tmp_path):
    titles_df = read_table(spark, sample_dir, "catalog_titles")
    valid_df, quarantined_df = quarantine.quarantine_invalid_titles(
        titles_df, str(tmp_path)
    )
    assert_rows(valid_df.union(quarantined_df.drop("reasons")), titles_df)
    assert valid_df.count() == valid_df.select("tconst").dropna().distinct().count()
