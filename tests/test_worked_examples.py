"""Test report queries on small synthetic datasets against hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import DataFrame

from filmstrata import queries
from filmstrata.operators.validation import find_changed_keys
from filmstrata.plans.repair import repair_shifted_fields
from filmstrata.schemas import RAW_TITLES
from filmstrata.sources.tables import TABLE_SCHEMAS
from tests.made_up_tables import write_tables
from tests.support import assert_rows

JANUARY = datetime(2025, 1, 6)
FEBRUARY = datetime(2025, 2, 3)


@pytest.fixture
def run(spark, tmp_path):
    """Return a query runner that takes tables as lists of row dicts; omitted fields are null."""

    def run_query(query_name: str, **tables: list[dict]) -> DataFrame:
        rows_by_table = {
            table: [tuple(map(row.get, TABLE_SCHEMAS[table].names)) for row in rows]
            for table, rows in tables.items()
        }
        return queries.get_queries_by_name()[query_name](
            spark, write_tables(tmp_path, rows_by_table)
        )

    return run_query


def title(key: str, **fields) -> dict:
    return {"tconst": key, "titletype": "movie", "primarytitle": key.upper(), **fields}


def rating(key: str, score: float | None, votes: int | None) -> dict:
    return {"tconst": key, "averagerating": score, "numvotes": votes}


def feed(*records: tuple[datetime | None, dict]) -> list[dict]:
    """Build feed rows with sequential IDs; received_at defaults to published_at or JANUARY."""
    return [
        {
            "change_id": n,
            "update_id": n,
            "published_at": ts,
            "received_at": ts or JANUARY,
            **fields,
        }
        for n, (ts, fields) in enumerate(records)
    ]


def make_raw_line_rows(**datasets: list[str]) -> list[dict]:
    dataset_lines = [(name, line) for name, lines in datasets.items() for line in lines]
    return [
        {
            "line_id": n,
            "line_no": n,
            "dataset": name,
            "file_name": name,
            "raw_line": line,
        }
        for n, (name, line) in enumerate(dataset_lines)
    ]


def test_feed_arrival_delays(run):
    delayed = [
        (JANUARY, {"received_at": JANUARY + timedelta(seconds=s)})
        for s in (10, 20, 120)
    ]
    result_df = run("feed_arrival_delays", rating_feed=feed(*delayed, (None, {})))
    assert_rows(
        result_df, [("rating_feed", date(2025, 1, 1), 20.0, 110.0, 118.0, 120.0)]
    )


def test_rating_drift_by_delivery(run):
    january = [(JANUARY, rating(key, score, None)) for key, score in zip("aab", "137")]
    february = [
        (FEBRUARY, rating(key, score, None)) for key, score in zip("abcd", "3779")
    ]
    result_df = run("rating_drift_by_delivery", rating_feed=feed(*january, *february))
    assert_rows(result_df, [(date(2025, 1, 1), 2, None), (date(2025, 2, 1), 4, 0.25)])


def test_weighted_rating_chart(run):
    ratings = [rating("a", 10.0, 250), rating("b", 9.0, 3000), rating("c", 2.0, 1000)]
    titles = list(map(title, "abc"))
    result_df = run(
        "weighted_rating_chart", catalog_titles=titles, catalog_ratings=ratings
    )
    expected = [(1, "b", 8.5), (2, "a", 7.6), (3, "c", 4.5)]
    assert_rows(result_df.select("place", "tconst", "weighted_rating"), expected)


def test_bronze_file_health(run):
    ratings = [
        "tconst\ta\tn",
        "a\t7\t1",
        "b\t\\N\t1",
        "c\t7\t1",
        "d\t7,5\t1",
        "e\t7",
        " ",
    ]
    result_df = run(
        "bronze_file_health",
        bronze_lines=make_raw_line_rows(ratings=ratings, titles=[""], crew=["x"]),
    )
    assert_rows(
        result_df,
        [("ratings", "ratings", 2, 3, 2, 0.4), ("titles", "titles", 1, 0, 0, None)],
    )


def test_silver_schema_report_reflects_stored_schema(spark, frame, tmp_path):
    titles_df = frame("tconst string, genre_4 string", [("a", None), ("b", "Noir")])
    titles_df.write.parquet(str(tmp_path / "catalog_titles.parquet"))
    frame("numvotes bigint", [1]).write.parquet(
        str(tmp_path / "catalog_ratings.parquet")
    )
    expected = [
        ("catalog_titles", "tconst", 1, "string", True, 2, 0),
        ("catalog_titles", "genre_4", 2, "string", True, 2, 1),
        ("catalog_ratings", "numvotes", 1, "bigint", True, 1, 0),
    ]
    assert_rows(
        queries.get_queries_by_name()["silver_schema_report"](spark, str(tmp_path)),
        expected,
    )


def test_genre_pairs(run):
    genres = {"a": ("X", "Y"), "b": ("Y", "X"), "c": ("X", "X"), "d": ("Z", None)}
    titles = [
        title(key, genre_1=first, genre_2=second)
        for key, (first, second) in genres.items()
    ]
    assert_rows(
        run("genre_pairs", catalog_titles=titles * 2), [("X", "Y", 2, 3, 2, 4 / 3)]
    )


def test_yearly_rating_trend(run):
    titles = [
        title(key, startyear=year)
        for key, year in zip("abcd", (2000, 2000, 2004, 2005))
    ]
    ratings = [
        rating(key, score, 10) for key, score in zip("abcd", (2.0, 4.0, 9.0, 5.0))
    ]
    result_df = run(
        "yearly_rating_trend", catalog_titles=titles, catalog_ratings=ratings
    )
    expected = [
        (2000, 2, 20, 3.0, 3.0),
        (2004, 1, 10, 9.0, 5.0),
        (2005, 1, 10, 5.0, 7.0),
    ]
    assert_rows(result_df.drop("titletype"), expected)


def test_top_titles_per_genre(run):
    titles = [title(key, genre_1=genre) for key, genre in zip("aabcd", "XXXXY")]
    scores = [
        ("a", 8.0, 100),
        ("a", 6.0, 900),
        ("b", 8.0, 200),
        ("c", 9.9, 99),
        ("d", 1.0, 100),
    ]
    ratings = [rating(*score) for score in scores]
    result_df = run(
        "top_titles_per_genre", catalog_titles=titles, catalog_ratings=ratings
    )
    expected = [
        ("X", 1, "b", 8.0, 200),
        ("X", 2, "a", 8.0, 100),
        ("Y", 1, "d", 1.0, 100),
    ]
    assert_rows(result_df.drop("primarytitle"), expected)


def test_gold_one_row_per_title(run):
    titles = [
        title("a"),
        title("a", startyear=2005),
        title("a", startyear=1999),
        title("b"),
    ]
    ratings = [rating("a", 9.0, 5), rating("a", 6.0, 50), rating("a", 7.0, 50)]
    result_df = run(
        "gold_one_row_per_title", catalog_titles=titles, catalog_ratings=ratings
    )
    assert_rows(
        result_df.select("tconst", "startyear", "averagerating"), [("a", 1999, 7.0)]
    )


def test_conflicting_keys(run):
    titles = [
        title("a"),
        title("a"),
        title("a", isadult=1, genre_2="X"),
        title("b"),
        title("b"),
    ]
    result_df = run("conflicting_keys", catalog_titles=titles)
    assert_rows(result_df, [("catalog_titles", "a", 3, 2, "isadult,genre_2")])


def test_silver_title_changes(run):
    titles = [title("a", genre_1="X", genre_2="Y", genre_3="Z"), *map(title, "ccde")]
    titles += [title("b", startyear=1999), title("b", startyear=2005)]
    changes = [
        title("a", genres="X,Y,Z,Noir"),
        title("b", startyear="1999"),
        *map(title, "cef"),
    ]
    records = feed(
        *[(JANUARY, change) for change in [*changes, title("d", withdrawn=True)]]
    )
    expected = [
        ("a", "changed", 1, 1, "genre_4"),
        ("b", "changed", 2, 1, "startyear"),
        ("c", "changed", 2, 1, ""),
        ("d", "removed", 1, 0, None),
        ("f", "added", 0, 1, None),
    ]
    assert_rows(
        run("silver_title_changes", catalog_titles=titles, title_feed=records), expected
    )


def test_find_changed_keys_detects_values_swapped_between_rows(frame):
    before_df = frame("key int, a int, b int, c int", [(1, 1, 1, 0), (1, 2, 2, 0)])
    after_df = frame("key int, a int, b int, c int", [(1, 1, 2, 0), (1, 2, 1, 0)])
    assert_rows(
        find_changed_keys(before_df, after_df, "key"), [(1, "changed", 2, 2, "a,b")]
    )


def test_trace_lines_to_gold(run):
    ratings = [
        "tconst",
        "a\t7.5\t10",
        "a\t7.50\t010\textra",
        "a\t8\t11",
        "\\N\t1\t1",
        "z\t1\t1",
    ]
    raw_lines = make_raw_line_rows(titles=["a\tmovie", " "], ratings=ratings)
    result_df = run("trace_lines_to_gold", bronze_lines=raw_lines)
    assert [row[4:] for row in sorted(result_df.collect())] == [
        ("in_gold", None, 2),
        ("blank", None, 0),
        ("header", None, 0),
        ("in_gold", None, 1),
        ("duplicate", 3, 0),
        ("in_gold", None, 1),
        ("no_key", None, 0),
        ("no_partner", None, 0),
    ]


def test_gold_as_of_month_end(run):
    end_of_january = datetime(2025, 1, 31, 23, 59, 59)
    late_arrival = datetime(2025, 6, 1)
    changes = [
        (FEBRUARY, title("b", withdrawn=True)),
        (None, title("c", genres="1,2,3,4,5,6")),
    ]
    updates = [
        (end_of_january, {**rating("a", "6", "1"), "received_at": late_arrival}),
        (FEBRUARY, rating("a", "7", "1")),
        (FEBRUARY, rating("a", "8", "many")),
        (FEBRUARY, rating("c", "9", "1")),
    ]
    result_df = run(
        "gold_as_of_month_end",
        catalog_titles=list(map(title, "abb")),
        catalog_ratings=[rating("a", 5.0, 1), rating("b", 4.0, 1)],
        title_feed=feed(*changes),
        rating_feed=feed(*updates),
    )
    january = date(2025, 1, 31)
    february = date(2025, 2, 28)
    expected = [(january, "a", None, 6.0), *[(january, "b", None, 4.0)] * 2]
    expected += [(february, "a", None, 7.0), (february, "c", "5", 9.0)]
    assert_rows(
        result_df.select("month_end", "tconst", "genre_5", "averagerating"), expected
    )


def test_weekly_vote_gains(run):
    totals = [(0, "10"), (6, "30"), (6, "40"), (7, "35"), (14, "-1"), (28, "95.9")]
    records = feed(
        *[(JANUARY + timedelta(day), rating("a", None, votes)) for day, votes in totals]
    )
    weeks = [date(2025, 1, 6), date(2025, 1, 13), date(2025, 2, 3)]
    expected = [
        ("a", weeks[0], 40, None, None, None),
        ("a", weeks[1], 35, weeks[0], -5, -5.0),
        ("a", weeks[2], 95, weeks[1], 60, 20.0),
    ]
    assert_rows(run("weekly_vote_gains", rating_feed=records), expected)


def test_repair_shifted_titles(frame):
    unchanged = {
        "c|movie|C|C|1999|\\N|90|Drama|\\N": ("suspect", "isadult"),
        "d|movie|D|D|0|\\N|90|Drama|": ("suspect", None),
        "e|movie|1|1|0|1999|\\N|90|Drama": ("intact", None),
    }
    shifted = ["a|movie|A| 0 |1999|\\N|90|Drama|", "b|movie|B|B|1999|\\N|90|Drama|"]
    repaired_df = repair_shifted_fields(
        frame(RAW_TITLES, [tuple(r.split("|")) for r in [*shifted, *unchanged]])
    )
    common_values = ("1999", "\\N", "90", "Drama", "repaired")
    expected = [
        ("a", "movie", "A", None, " 0 ", *common_values, "originaltitle"),
        ("b", "movie", "B", "B", None, *common_values, "isadult"),
        *[
            (*row.split("|"), *status_fields)
            for row, status_fields in unchanged.items()
        ],
    ]
    assert_rows(repaired_df, expected)
    assert_rows(
        repair_shifted_fields(repaired_df).select(RAW_TITLES.names),
        [row[:9] for row in expected],
    )
