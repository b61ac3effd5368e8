"""Small synthetic input tables that deliberately contain many malformed values."""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filmstrata.schemas import DATASETS
from filmstrata.sources.tables import TABLE_SCHEMAS

MISSING = [None, "", "\\N"]
KEYS = [*MISSING, "TT1", "tt1 ", "tconst", *[f"tt{number}" for number in range(1, 60)]]
TYPES = [
    *MISSING,
    "MOVIE",
    "movie ",
    "0417",
    "a/b=c",
    "é" * 300,
    *["movie", "episode"] * 8,
]
NAMES = [
    *MISSING,
    *[
        "Alpha",
        " alpha ",
        "ALPHA",
        "Émile",
        "émile",
        "NULL",
        "0417",
        "# note",
        " ",
        "a \\N b",
    ],
    *[
        '"Open',
        '"Full"',
        'a "mid" b',
        '""',
        '"',
        "back\\",
        'x\\"y',
        "a,b",
        "😀",
        "～",
        "日本",
    ],
    *[
        "tab\there",
        "line\nbreak",
        "return\rhere",
        "both\r\nends\r",
        "nul\0here",
        "long " * 5000,
    ],
]
EDGE_CASE_NUMBERS = [
    *MISSING,
    *[
        " 7 ",
        "+4",
        "45.",
        "-1.9",
        "7.50",
        "012",
        "-0",
        "-0.5",
        ".5",
        ".",
        "1e3",
        "1e999",
        "7,5",
    ],
    *[
        "NaN",
        "19??",
        "١٢",
        "\t8",
        "8\n",
        " ",
        "2147483647",
        "2147483648",
        "-2147483648.9",
    ],
    *["99999999999999999999", "0" * 30 + "5", "0x10", "5d", "1_000"],
]
GENRES = [None, "", "Drama", "drama", " Drama", "Comedy", "Crime", "😀", "～"]
GENRE_LISTS = [
    *MISSING,
    "Drama",
    "Drama,Comedy",
    "Drama,Drama",
    ",",
    "A,, B,",
    "a,b,c,d,e,f,g",
]
SCORES = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 10.0]
EXTREMES = [None, None, 0, -1, 2205, 2**31 - 1, -(2**31)]
DELAYS = [
    *[timedelta(seconds=30)] * 8,
    *[timedelta(hours=hours) for hours in (0, 24, 72, 500, -2, -900)],
    *[timedelta(hours=hours, microseconds=1) for hours in (24, 72)],
]


def to_arrow_table(schema: StructType, rows: Sequence[tuple]) -> pa.Table:
    """Convert rows to an Arrow table using the types of a Spark schema."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_tables(folder: Path, rows_by_table: Mapping[str, Sequence[tuple]]) -> str:
    """Write each input table as Parquet, empty if it has no rows given. Return the folder path."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(schema, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def generate_edge_case_rows(
    seed: int = 0, num_rows: int = 240
) -> dict[str, list[tuple]]:
    """Generate rows for all tables, with a hot key (about a third of rows) and all-null rows."""
    rng = random.Random(seed)

    def make_key() -> str | None:
        return "tt1" if rng.random() < 0.3 else rng.choice(KEYS)

    def maybe_inject_edge_case(value, edge_cases: Sequence):
        return value if rng.random() < 0.75 else rng.choice(edge_cases)

    def make_string_fields() -> tuple:
        return make_key(), rng.choice(TYPES), rng.choice(NAMES), rng.choice(NAMES)

    def make_numeric_fields() -> tuple:
        years = [rng.randint(1995, 2003) for _ in range(2)]
        return rng.randint(0, 1), *years, round(rng.lognormvariate(4, 0.8))

    def make_raw_title() -> tuple:
        fields = [
            maybe_inject_edge_case(str(number), EDGE_CASE_NUMBERS)
            for number in make_numeric_fields()
        ]
        return *make_string_fields(), *fields, rng.choice(GENRE_LISTS)

    def make_rating_fields() -> tuple:
        return rng.randint(10, 100) / 10, round(rng.lognormvariate(5, 2))

    def make_raw_rating() -> tuple:
        fields = rng.choice(["0", "7.5", "7.5", "8.0", "10.0", "11.5"]), str(
            make_rating_fields()[1]
        )
        return make_key(), *[
            maybe_inject_edge_case(field, EDGE_CASE_NUMBERS) for field in fields
        ]

    def make_title() -> tuple:
        return (
            *make_string_fields(),
            *[maybe_inject_edge_case(n, EXTREMES) for n in make_numeric_fields()],
            *rng.choices(GENRES, k=3),
        )

    def make_rating() -> tuple:
        average, votes = make_rating_fields()
        return (
            make_key(),
            maybe_inject_edge_case(average, SCORES),
            maybe_inject_edge_case(votes, EXTREMES),
        )

    def make_table(row_factory) -> list[tuple]:
        rows = [row_factory() for _ in range(num_rows)]
        return [
            *rows,
            *rng.choices(rows[:10], k=num_rows // 8),
            *[(None,) * len(rows[0])] * 2,
        ]

    def make_feed(row_factory) -> list[tuple]:
        # Use whole-day offsets to produce timestamp ties and pairs exactly one week apart.
        start = datetime(2025, 1, 20, 2, 30)
        publish_times = [
            start + timedelta(days=rng.randrange(60)) for _ in range(num_rows)
        ]
        records = [
            (
                ts + rng.choice(DELAYS),
                maybe_inject_edge_case(ts, [None]),
                *row_factory(),
            )
            for ts in publish_times
        ]
        records += [
            (received_at + rng.choice(DELAYS), *rest)
            for received_at, *rest in records[:20]
        ]
        return list(zip(rng.sample(range(10**6), len(records)), *zip(*records)))

    def make_lines(dataset: str, row_factory) -> list[tuple]:
        well_formed = [
            "\t".join(field or "" for field in row).replace("\n", " ")
            for row in make_table(row_factory)
        ]
        malformed = [line[:9] for line in well_formed[:9]] + [
            line + "\t" for line in well_formed[:9]
        ]
        edge_cases = [
            "",
            " \t ",
            "tconst",
            "tconst\tagain",
            "tconst \tnot a header",
            "\x0b",
            "\t\tx",
        ]
        return [
            (f"{dataset}.tsv", dataset, *line)
            for line in enumerate(well_formed + malformed + edge_cases, 1)
        ]

    def make_later_lines(dataset: str, earlier_lines: list[tuple]) -> list[tuple]:
        """Repeat most lines in files with varied column order, line endings and some bad headers."""
        columns, rows = DATASETS[dataset].names, []
        headers = [
            columns,
            [name.upper() for name in columns],
            ["id", *columns[1:]],
            [columns[0]] * 2,
        ]
        for file_no, header in enumerate(headers):
            column_order = rng.sample(range(len(columns) + 1), len(columns) + 1)
            line_ending = "\r" if file_no % 2 == 0 else ""
            file_records = [
                line[-1].split("\t") for line in earlier_lines if line[1] == dataset
            ][file_no::5]
            for line_no, fields in enumerate([header, *file_records, header]):
                reordered = (
                    [[*fields, *[""] * 10][index] for index in column_order]
                    if file_no
                    else fields
                )
                rows.append(
                    (
                        f"{file_no}.tsv",
                        dataset,
                        line_no * 10**5,
                        "\t".join(reordered) + line_ending,
                    )
                )
        return rows

    bronze_lines = (
        make_lines("titles", make_raw_title)
        + make_lines("ratings", make_raw_rating)
        + make_lines("crew", make_raw_rating)
    )
    tables = {
        "bronze_lines": [(line_id, *line) for line_id, line in enumerate(bronze_lines)],
        "bronze_titles": make_table(make_raw_title),
        "bronze_ratings": make_table(make_raw_rating),
        "catalog_titles": make_table(make_title),
        "catalog_ratings": make_table(make_rating),
        "title_feed": make_feed(
            lambda: (maybe_inject_edge_case(False, [True, None]), *make_raw_title())
        ),
        "rating_feed": make_feed(make_raw_rating),
    }
    later_lines = make_later_lines("titles", bronze_lines) + make_later_lines(
        "ratings", bronze_lines
    )
    return {
        **tables,
        "bronze_lines_later": [(-n, *line) for n, line in enumerate(later_lines)],
    }
