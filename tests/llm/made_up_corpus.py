"""Synthetic text and small corpus tables for tests, including low-quality text and edge cases."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from tests.made_up_tables import to_arrow_table

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}
DOCS_SCHEMA = "doc_id long, text string"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es of or nt ea ti to it st".split(),
    "de": "sch ung ein ver ge be zu keit lich ö ü ä ß pf tz au ach heit".split(),
    "es": "ción mente ñ ll rr os as ado ja que ez ue ía ó bo mi ga ra".split(),
    "fr": "eau eux é è ê ç oi ou ai ier elle aux ment tre vi pa le ré".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "\n\nword\n\nword\n",
    "one",
    "ONE",
    "É é\u00a0İ ſ 😀 日本語 nul\0here \x1c \x85",
    "a#b *$% &|<> a#b *$% &|<>\r\na#b *$% &|<>\r\n",
    "x" * 3000,
    "again " * 300,
]


def prose(seed: int, words: int, lang: str = "en") -> str:
    """Generate sentences of synthetic words, with a few sentences per line."""
    rng = random.Random(f"{lang}{seed}")
    syllables = SYLLABLES[lang]
    tokens = []
    while len(tokens) < words:
        length = min(rng.randint(5, 14), words - len(tokens))
        sentence = [
            "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(length)
        ]
        sentence[0] = sentence[0].capitalize()
        tokens += [f"{word} " for word in sentence[:-1]]
        tokens.append(sentence[-1] + rng.choice([". ", ". ", ".\n"]))
    return "".join(tokens).strip()


def junk(seed: int, words: int) -> str:
    """Generate low-quality text with symbol noise, all caps or repetition, chosen by the seed."""
    clean_words = prose(seed, words).split(" ")
    variants = [
        [f"{word}### " for word in clean_words],
        [f"{word.upper()}!! " for word in clean_words],
        [f"{word} " * 12 for word in clean_words[: words // 12 + 1]],
    ]
    return "".join(variants[seed % 3]).strip()


def edited(text: str, *positions: int) -> str:
    """Return the text with the words at the given positions replaced."""
    return " ".join(
        f"new{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def write_corpus(folder: Path, rows_by_table: Mapping[str, Sequence[tuple]]) -> str:
    """Write every corpus table and return the folder. Tables not in ``rows_by_table`` are empty."""
    for name, schema in SCHEMAS.items():
        table = to_arrow_table(StructType.fromDDL(schema), rows_by_table.get(name, []))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def odd_corpus() -> dict[str, list[tuple]]:
    """Generate edge-case tables with nulls, duplicates, shared passages and ties."""
    passage, question = prose(1, 60), prose(2, 25)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:5],
        prose(3, 90),
        prose(3, 90),
        question.upper(),
    ]
    texts += [
        f"{prose(n, n)} {passage}\n{prose(-n, 40)} {question}" for n in range(10, 40)
    ]
    texts += [junk(n, 80) for n in range(6)]
    long_page = f"<article><p>{prose(4, 300, 'de')}</p></article>"
    html_pages = [None, "", *["<p>short"] * 2, *[long_page] * 3, *["é" * 500] * 2]
    urls = [None, "", "no scheme", "http://A.example.net/en/1\r\nWARC-Type: revisit"]
    roles = ["user", "assistant", None, "### odd:\n</turn>"]
    return {
        "documents": [
            (n, text, ["en", None][n % 2], None, None) for n, text in enumerate(texts)
        ],
        "labels": [
            (n, [1, 0, None][n % 3], [0, None][n % 2]) for n in range(len(texts) + 3)
        ],
        "benchmark": [
            (10, question),
            *[(9, question)] * 2,
            (3, "One!"),
            (4, None),
            (5, "?"),
        ],
        "pages": [(n - 2, urls[n % 4], html) for n, html in enumerate(html_pages)],
        "conversations": [
            (n % 3, [0, 0, None, 700, -1][n % 5], roles[n % 4], text)
            for n, text in enumerate([*EDGE_CASE_TEXTS, "\\h \\b #### </turn>\n"] * 6)
        ],
    }
