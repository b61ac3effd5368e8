"""Tests for main text extraction and boilerplate removal, using synthetic HTML pages."""

from __future__ import annotations

import html
import re

from filmstrata.llm.main_text import extract_main_text, learn_host_paths
from filmstrata.llm.tables import read_corpus_table
from tests.llm.made_up_corpus import SCHEMAS, prose
from tests.support import assert_rows

PAGES_SCHEMA = SCHEMAS["pages"]
FILLER = " ".join(prose(0, 80).split())

CASES = [
    (
        "<title>t</title><script>var end='</p>';</script><style>p{}</style><nav>Menu</nav>"
        "<ARTICLE><h1>Fish &amp; chips</h1><p>One\n <b>bo</b>ld&#33;<p title='a>b'>1 &lt; 2 < 3"
        "<!-- <p>note</p> --></ARTICLE><footer>Imprint</footer>",
        "Fish & chips\nOne bold!\n1 < 2 < 3",
    ),
    (
        "<main><article><header><h1><a href=/>Head</a></h1><div>Share this</div></header>"
        "<section><p>Kept <span class='ad'>Buy</span><a href='/x'>link</a></section>"
        f"<aside>{FILLER}</aside><form><label>Mail</label></form><p hidden>Secret</p>"
        f"<ul><li>First<li>Second</ul><div id='comments'><article>{FILLER}</article></div>"
        "<table><tr><td>A<td>B</table></article></main>",
        "Head\nKept link\nFirst\nSecond\nA\nB",
    ),
    (
        "<div class='x1'><a href=a>Home</a> <a href=b>About us and all that we do</a></div>"
        f"<div class='has-sidebar'><div class='x2'><h2>Title</h2><p>{FILLER}</p></div>"
        "<div class='x3'>Small print</div></div>",
        f"Title\n{FILLER}",
    ),
    ("<form><div class='story'><p>All in a form</p></div></form>", "All in a form"),
    (f"<div class='cookieNotice'>{FILLER}</div><article><p>Hi</p></article>", "Hi"),
    ("<nav>Menu</nav><footer>Imprint</footer>", ""),
    (
        "</div>Bare text<br>in two lines<p class='never closed",
        "Bare text\nin two lines",
    ),
    ("<div>" * 20_000 + "Deep &#" + "9" * 5000 + ";", "Deep \N{REPLACEMENT CHARACTER}"),
    ("<article>" + "<p>Many lines</p>" * 80_000, "\n".join(["Many lines"] * 80_000)),
    ("", ""),
    (None, ""),
]


def test_page_without_host_is_extracted_without_consensus(frame):
    pages = frame(
        PAGES_SCHEMA, [(n, None, markup) for n, (markup, _) in enumerate(CASES)]
    )
    rows = sorted(
        extract_main_text(pages).select("page_id", "text", "by_consensus").collect()
    )
    assert [row[1:] for row in rows] == [(text, False) for _, text in CASES]


def test_host_consensus_overrides_per_page_heuristic(frame):
    def make_page(page_id: int, article: str, boilerplate: str) -> tuple:
        markup = f"<div class='c p-{page_id}'><p>{article}</div><div class='d'><p>{boilerplate}</div>"
        return page_id, f"https://News.example.org:443/{page_id}", markup

    articles = [" ".join(prose(n, 200).split()) for n in range(1, 5)]
    typical_pages = [
        make_page(n, article, "A box") for n, article in enumerate(articles)
    ]
    # The boilerplate is longer than the article on most pages, but duplicate text counts only once.
    short_pages = [make_page(n, f"Brief {n}", FILLER) for n in range(4, 12)]
    pages = frame(PAGES_SCHEMA, typical_pages + short_pages)

    assert_rows(learn_host_paths(pages), [("news.example.org", ["/div.c.p-*"])])
    expected = [*articles, *[f"Brief {n}" for n in range(4, 12)]]
    assert_rows(extract_main_text(pages).select("page_id", "text"), enumerate(expected))
    assert (
        extract_main_text(frame(PAGES_SCHEMA, short_pages[:1])).first().text == FILLER
    )


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    for row in extract_main_text(
        read_corpus_table(spark, sample_dir, "pages")
    ).collect():
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        assert row.text == "\n".join(filter(None, blocks))


def test_handles_duplicate_rows_and_conflicting_columns(frame):
    row = (None, "http://a.example/", "<p>Text", "mine", "also mine", "replaced")
    pages = frame(f"{PAGES_SCHEMA}, host string, paths string, text string", [row, row])
    assert_rows(extract_main_text(pages), [(*row[:5], "Text", "/", False)] * 2)
