"""A small synthetic dump with its expected silver and gold rows."""

from __future__ import annotations

from pathlib import Path

TITLE_LINES = [
    "tconst|titleType|primaryTitle|originalTitle|isAdult|startYear|endYear|runtimeMinutes|genres",
    'tt1|movie|"Open|Open, too|0|1999|\\N|90|Drama,Crime,War,Noir',
    'tt1|movie|"Open|Open, too|0| 1999 ||90.5|Drama,Crime,War,Noir',
    "tt2|short|Two|\\N|0|19??|\\N|5|\\N",
    "tt3|series|Three|Three|1|2001|2004|\\N|Comedy",
]
RATING_LINES = [
    "tconst|averageRating|numVotes",
    "tt1|7.5|10",
    "tt1|7.50|010",
    "tt2|4|1K",
    "tt9|5|5",
]

SILVER_TITLES = [
    (
        "tt1",
        "movie",
        '"Open',
        "Open, too",
        0,
        1999,
        None,
        90,
        "Drama",
        "Crime",
        "War",
        "Noir",
    ),
    ("tt2", "short", "Two", None, 0, None, None, 5, None, None, None, None),
    (
        "tt3",
        "series",
        "Three",
        "Three",
        1,
        2001,
        2004,
        None,
        "Comedy",
        None,
        None,
        None,
    ),
]
SILVER_RATINGS = [("tt1", 7.5, 10), ("tt2", 4.0, None), ("tt9", 5.0, 5)]
GOLD = [(*SILVER_TITLES[0], 7.5, 10), (*SILVER_TITLES[1], 4.0, None)]


def write_dump(
    folder: Path, separator: str = "\t", line_ending: str = "\n", reverse: bool = False
) -> tuple[str, str]:
    """Write the titles and ratings files, optionally in reverse column order. Return the paths."""

    def write_file(filename: str, lines: list[str]) -> str:
        rows = [
            separator.join(line.split("|")[:: -1 if reverse else 1]) for line in lines
        ]
        (folder / filename).write_bytes(line_ending.join(rows).encode())
        return str(folder / filename)

    return write_file("titles.tsv", TITLE_LINES), write_file(
        "ratings.tsv", RATING_LINES
    )
