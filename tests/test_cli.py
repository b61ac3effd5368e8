"""Test that each CLI command runs its job with the given paths."""

from __future__ import annotations

import json
from collections.abc import Callable

import pytest

from filmstrata import cli, queries
from filmstrata.operators.reshape import align_to_schema
from filmstrata.plans.gold import GOLD_TABLE
from filmstrata.plans.merges import IncrementalGold
from filmstrata.queries import charts_sql, incremental_sql, streams_sql
from filmstrata.schemas import GOLD
from filmstrata.sources.layers import Layer
from filmstrata.sources.tables import read_catalog, read_table
from tests import made_up_dump
from tests.support import assert_matches_sql, assert_rows


@pytest.fixture
def command(spark, capsys) -> Callable[..., dict | None]:
    """Provide a CLI runner that passes kwargs as flags and returns the printed JSON report."""

    def run(*args: str, **flags) -> dict | None:
        options = [
            f"--{name.replace('_', '-')}={value}" for name, value in flags.items()
        ]
        cli.main([*args, *options])
        return json.loads(capsys.readouterr().out or "null")

    return run


@pytest.fixture
def silver(spark, odd_dir, tmp_path) -> str:
    titles, ratings = read_catalog(spark, odd_dir)
    layer = Layer(str(tmp_path / "silver"))
    layer.write_all(spark, {"titles": titles, "ratings": ratings})
    return layer.root


def test_explore(command, tmp_path):
    titles, _ = made_up_dump.write_dump(tmp_path)
    end_year = command("explore", titles)["endYear"]
    column_metadata = {"column_no": 7, "data_type": "int", "nullable": True}
    assert end_year == {**column_metadata, "total_rows": 4, "null_count": 3}


def test_explore_handles_special_characters_in_header(command, tmp_path):
    (tmp_path / "odd.txt").write_bytes(b"title.id;a`b c\r\ntt1;2.5\r\n")
    report = command("explore", str(tmp_path / "odd.txt"), separator=";")
    types = {name: column["data_type"] for name, column in report.items()}
    assert types == {"title.id": "string", "a`b c": "double"}


@pytest.mark.parametrize("name", ["run", "silver"])
def test_silver_is_independent_of_line_endings_column_order_and_separator(
    spark, command, tmp_path, name
):
    titles, ratings = made_up_dump.write_dump(tmp_path, ";", "\r\n", reverse=True)
    options = {"output": tmp_path / "lake"} if name == "run" else {}
    command(
        name,
        titles=titles,
        ratings=ratings,
        separator=";",
        silver=tmp_path / "s",
        **options,
    )
    silver = Layer(str(tmp_path / "s"))
    assert_rows(silver.read(spark, "titles"), made_up_dump.SILVER_TITLES)
    assert_rows(silver.read(spark, "ratings"), made_up_dump.SILVER_RATINGS)


def test_reload(spark, command, tmp_path):
    titles, ratings = made_up_dump.write_dump(tmp_path)
    output_options = {
        "output": tmp_path / "lake",
        "gold": tmp_path / "g",
        "ratings_collection": "scores",
    }
    first_report = command("reload", titles=titles, ratings=ratings, **output_options)
    assert first_report["gold_changes"] == {"added": 2}

    (tmp_path / "later.tsv").write_text(
        "numvotes\ttconst\taveragerating\n\ttt2\t4.0\n8\ttt3\t9\n"
    )
    second_report = command(
        "reload", titles=titles, ratings=tmp_path / "later.tsv", **output_options
    )
    assert second_report["gold_changes"] == {"kept": 1, "added": 1, "removed": 1}
    assert second_report["collections"]["ratings"].endswith("documents/scores")
    last_column = {
        "column_no": 12,
        "column_name": "genre_4",
        "data_type": "string",
        "nullable": True,
    }
    assert second_report["silver"]["titles"]["stored_schema"][-1] == last_column
    gold_df = Layer(str(tmp_path / "g"), "csv").read(spark, "joined")
    assert_rows(gold_df.select("tconst", "numvotes"), [("tt2", None), ("tt3", 8)])


def test_run(spark, command, tmp_path):
    titles, ratings = made_up_dump.write_dump(tmp_path)
    report = command("run", titles=titles, ratings=ratings, output=tmp_path / "lake")
    assert set(report) == {"silver", "gold", "figure_rows", "collections"}
    gold = Layer(str(tmp_path / "lake" / "gold"), "csv")
    assert_rows(gold.read(spark, GOLD_TABLE), made_up_dump.GOLD)


def test_gold_reads_silver_written_as_csv(spark, command, tmp_path):
    titles, ratings = made_up_dump.write_dump(tmp_path)
    silver_options = {"silver": tmp_path / "silver", "silver_format": "csv"}
    command("silver", titles=titles, ratings=ratings, **silver_options)
    command(
        "gold", gold=tmp_path / "gold", figures=tmp_path / "figures", **silver_options
    )
    assert_rows(
        Layer(str(tmp_path / "gold"), "csv").read(spark, GOLD_TABLE), made_up_dump.GOLD
    )


def test_seed_then_merge_one_feed_at_a_time(spark, command, silver, odd_dir, tmp_path):
    tables_dir = str(tmp_path / "tables")
    command("seed", silver=silver, tables=tables_dir)
    for feed in ("rating_feed", "title_feed"):
        report = command(
            "merge", tables=tables_dir, **{feed: f"{odd_dir}/{feed}.parquet"}
        )
        assert "2025-02-01" in report["deliveries"]
    gold_df = align_to_schema(
        IncrementalGold.under(spark, tables_dir).gold.read(), GOLD
    )
    assert_matches_sql(gold_df, incremental_sql.REFRESH_GOLD_INCREMENTALLY, odd_dir)


def test_stream(spark, command, silver, odd_dir, tmp_path):
    source, output, checkpoint = (
        str(tmp_path / name) for name in ("in", "out", "checkpoint")
    )
    read_table(spark, odd_dir, "rating_feed").repartition(2).write.parquet(source)
    paths = {
        "rating_feed": source,
        "silver": silver,
        "output": output,
        "checkpoint": checkpoint,
    }
    command("stream", "gold_ratings", batch_bytes=1, **paths)
    assert (tmp_path / "checkpoint" / "commits" / "1").exists()
    assert_matches_sql(
        spark.read.parquet(output), streams_sql.STREAM_GOLD_JOIN, odd_dir
    )


def test_query(spark, command, odd_dir, tmp_path):
    command("query", "titles_by_type", data=odd_dir, output=tmp_path)
    result_df = Layer(str(tmp_path)).read(spark, "titles_by_type")
    assert_matches_sql(result_df, charts_sql.TITLES_BY_TYPE, odd_dir)


def test_list_describes_every_query(command):
    descriptions = command("list")
    assert descriptions.keys() == queries.get_queries_by_name().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_conf_option_requires_value(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--conf", "spark.sql.shuffle.partitions", "list"])
    assert "expected KEY=VALUE" in capsys.readouterr().err
