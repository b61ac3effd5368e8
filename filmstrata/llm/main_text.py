"""Extract the main text of web pages using per-host consensus on the content path.

Scoring a page in isolation is unreliable: a long boilerplate notice can outscore a short article.
Instead, each page scores its containers and votes for the tag-and-class path of the best one. Votes
are aggregated by host, and every page is then extracted using its host's top-voted paths.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.names import named
from filmstrata.llm.frames import (
    salted_left_join,
    unique_column_name,
    with_computed_fields,
)
from filmstrata.llm.html_blocks import Element, ParsedPage
from filmstrata.llm.urls import host_name, url_host
from filmstrata.operators.joins import join_group_summary
from filmstrata.sources.scratch import Workspace, materialize

# Text elements propagate their full score to their parent and are never chosen as the container.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_TAGS = _HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure hgroup li ol p pre ul".split()
)

# Score multipliers applied per ancestor level and to containers nested in boilerplate.
_ANCESTOR_DECAY_FACTOR = 0.75
_BOILERPLATE_FACTOR = 0.2
# Score boost for a container whose markup identifies it as content.
_CONTENT_FACTOR = 2.0
# Blocks above this link density are treated as navigation, except for paragraphs and headings.
_MAX_LINK_DENSITY = 0.8

_VOTE_SCHEMA = pa.struct({"path": pa.string(), "digest": pa.binary()})
_EXTRACTION_SCHEMA = pa.struct(
    {"text": pa.string(), "content_path": pa.string(), "by_consensus": pa.bool_()}
)


def learn_host_paths(
    pages: DataFrame,
    min_votes: int = 2,
    min_share: float = 0.2,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return the consensus ``paths`` per ``host``, sorted by descending votes, then alphabetically.

    A path needs at least ``min_votes`` votes and ``min_share`` of its host's total, which allows
    several templates per site. Votes are deduplicated by extracted text, so neither duplicate pages
    nor a site-wide notice can dominate a host. Pages with no host or no text do not vote. Only paths
    and digests are shuffled, and votes are aggregated by path before being aggregated by host.
    """
    host_pages = pages.select(
        host_name(url_host(named(url_col))).alias("host"), named(html_col)
    )
    host_pages = host_pages.toDF("host", "html").filter(F.col("host") != "")
    votes = with_computed_fields(
        host_pages, _compute_path_votes, "path string, digest binary", [F.col("html")]
    )
    votes = votes.select("host", "path", "digest").dropna().distinct()
    with Workspace() as workspace:
        vote_counts = workspace.store(
            votes.groupBy("host", "path").agg(F.count("*").alias("votes"))
        )
        host_totals = vote_counts.groupBy("host").agg(F.sum("votes").alias("turnout"))
        required_votes = F.greatest(F.lit(min_votes), min_share * F.col("turnout"))
        consensus_paths = join_group_summary(vote_counts, host_totals, ["host"]).filter(
            F.col("votes") >= required_votes
        )
        ranked_paths = F.sort_array(F.collect_list(F.struct(-F.col("votes"), "path")))
        return materialize(
            consensus_paths.groupBy("host").agg(ranked_paths["path"].alias("paths"))
        )


def extract_main_text(
    pages: DataFrame,
    host_paths: DataFrame | None = None,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Add each page's main ``text``, its ``content_path`` and a ``by_consensus`` flag.

    ``host_paths`` is the output of :func:`learn_host_paths`, computed from ``pages`` by default.
    Each page uses the first consensus path it matches. A page with no match or no host falls back to
    its own highest-scoring container. Menus, adverts, forms, comments and other boilerplate inside
    the container are excluded. Character references are decoded, whitespace within a block is
    collapsed to a single space, and blocks are joined with newlines.

    Null or empty HTML yields empty text and a null path. Duplicate rows are preserved.
    """
    if host_paths is None:
        host_paths = learn_host_paths(pages, url_col=url_col, html_col=html_col)
    host_col = unique_column_name(pages, "host")
    paths_col = unique_column_name(pages, "paths")
    host_pages = pages.withColumn(host_col, host_name(url_host(named(url_col))))
    joined = salted_left_join(
        host_pages,
        host_paths.select("host", "paths").toDF(host_col, paths_col),
        host_col,
    )
    schema = "text string, content_path string, by_consensus boolean"
    return with_computed_fields(
        joined, _extract_content, schema, [named(html_col), F.col(paths_col)]
    ).drop(host_col, paths_col)


def _compute_path_votes(markup: pa.Array) -> pa.StructArray:
    def compute_vote(page: ParsedPage) -> tuple[str | None, bytes | None]:
        best = _find_best_container(page)
        if best is None:
            return None, None
        return _get_element_path(best), xxhash.xxh64_digest(
            _extract_container_text(page, [best])
        )

    return pa.array(map(compute_vote, _parse_pages(markup)), _VOTE_SCHEMA)


def _extract_content(markup: pa.Array, host_paths: pa.Array) -> pa.StructArray:
    def extract_page(
        page: ParsedPage, paths: Sequence[str] | None
    ) -> tuple[str, str | None, bool]:
        for path in paths or ():
            if containers := _find_containers_by_path(page, path):
                return _extract_container_text(page, containers), path, True
        best = _find_best_container(page)
        return (
            (_extract_container_text(page, [best]), _get_element_path(best), False)
            if best
            else ("", None, False)
        )

    return pa.array(
        map(extract_page, _parse_pages(markup), host_paths.to_pylist()),
        _EXTRACTION_SCHEMA,
    )


def _parse_pages(markup: pa.Array) -> list[ParsedPage]:
    traits_cache = {}
    contents = markup.cast(pa.binary()).fill_null(b"").to_pylist()
    return [
        ParsedPage(content.decode(errors="replace"), traits_cache)
        for content in contents
    ]


def _find_best_container(page: ParsedPage) -> Element | None:
    """Return the container with the most non-link text, discounting text by its nesting depth."""
    scores: dict[Element, float] = defaultdict(float)
    for container, text, link_chars in page.blocks:
        scores[container] += len(text) - link_chars
    for element in reversed(page.containers[1:]):
        if not element.look.is_furniture:
            factor = 1 if element.tag in _TEXT_TAGS else _ANCESTOR_DECAY_FACTOR
            scores[element.container] += factor * scores[element]

    boilerplate = set()
    for element in page.containers:
        if element.look.is_furniture or element.container in boilerplate:
            boilerplate.add(element)
    candidates = [
        element
        for element in page.containers
        if scores[element]
        and element.tag not in _TEXT_TAGS
        and not element.look.is_furniture
    ]
    eligible = [element for element in candidates if element not in boilerplate]
    if not any(element.look.is_content for element in eligible):
        # Some sites wrap the whole page in a form, so also consider marked content in boilerplate.
        eligible += [element for element in candidates if element.look.is_content]

    def get_adjusted_score(element: Element) -> float:
        multiplier = _BOILERPLATE_FACTOR if element in boilerplate else _CONTENT_FACTOR
        return scores[element] * (multiplier if element.look.is_content else 1)

    return (
        _find_enclosing_article(max(eligible, key=get_adjusted_score))
        if eligible
        else None
    )


def _find_enclosing_article(element: Element) -> Element:
    """Return the enclosing ``<article>`` to include its headline, or ``element`` if there is none."""
    ancestor = element
    while ancestor is not None and not ancestor.look.is_furniture:
        if ancestor.tag == "article":
            return ancestor
        ancestor = ancestor.container
    return element


def _get_element_path(element: Element) -> str:
    segments = []
    while element.container is not None:
        segments.append(element.look.step)
        element = element.container
    return "/" + "/".join(reversed(segments))


def _find_containers_by_path(page: ParsedPage, path: str) -> list[Element]:
    segments = [segment for segment in path.split("/") if segment]
    match_depths = {page.containers[0]: 0}
    for element in page.containers[1:]:
        depth = match_depths.get(element.container, len(segments))
        if depth < len(segments) and element.look.step == segments[depth]:
            # A comment section may have the same path as the article and differ only by its id.
            if depth + 1 < len(segments) or not element.look.is_furniture:
                match_depths[element] = depth + 1
    matches = [
        element for element, depth in match_depths.items() if depth == len(segments)
    ]
    return [element for element in matches if element.look.is_content] or matches


def _extract_container_text(page: ParsedPage, containers: Sequence[Element]) -> str:
    content_elements = set(containers)
    header_elements = set()
    for element in page.containers:
        parent, traits = element.container, element.look
        if (
            parent in content_elements
            and traits.is_header
            and parent.container is not None
        ):
            header_elements.add(element)
        elif parent in content_elements and not traits.is_furniture:
            content_elements.add(element)
        elif parent in header_elements and not traits.is_furniture:
            # Within an article's header, only headings count as content.
            (content_elements if element.tag in _HEADING_TAGS else header_elements).add(
                element
            )

    return "\n".join(
        text
        for container, text, link_chars in page.blocks
        if container in content_elements
        and (
            link_chars <= _MAX_LINK_DENSITY * len(text)
            or container.tag in _HEADING_TAGS | {"p"}
        )
    )
