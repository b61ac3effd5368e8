"""Parse a web page into text blocks within nested containers, tolerating malformed HTML."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Void elements have no content; inline elements do not break a line of text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label "
    "mark nobr picture q rp rt ruby s samp select small source span strike strong sub sup svg "
    "time tt u var wbr".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}

# Tags, and keywords in a class, id or role, that indicate boilerplate or main content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg "
    "video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog discussion disqus foot footer gdpr header login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply "
    "respond share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
_CONTENT_TAGS = frozenset(("article", "main"))
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# A class such as "has-sidebar" or "tag-cookies" describes the page, not the element.
_QUALIFIER_WORDS = frozenset("category has no tag with without".split())

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe|template)(?=[\s/>])
             (?:[^>]*+(?<=/)>|.*?(?:</\1\s*>|\Z))
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NUMBERED_TOKEN_PATTERN = re.compile(r"(?<![a-z0-9])[a-z]*+[0-9][a-z0-9]*+")
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,}+;?")


class TagInfo(NamedTuple):
    """A start tag's DOM path segment (``step``) and the classification of its element."""

    step: str
    is_furniture: bool = False
    is_content: bool = False
    is_header: bool = False


@dataclass(eq=False)
class Element:
    """An HTML element. ``container`` is its nearest non-inline ancestor."""

    tag: str
    look: TagInfo
    container: Element | None
    in_link: bool = False
    is_muted: bool = False


class TextBlock(NamedTuple):
    """A run of text between two line breaks, with the number of characters inside links."""

    container: Element
    text: str
    link_chars: int


class ParsedPage:
    """A page's ``blocks`` in document order and its ``containers``, parents before children."""

    def __init__(self, markup: str, tag_cache: dict[tuple[str, str], TagInfo]):
        """Parse ``markup``. ``tag_cache`` memoizes start tags, which mostly repeat within a site."""
        root = Element("", TagInfo(""), None)
        self.containers, self.blocks = [root], []
        self._open = [root]
        self._open_tags = Counter()
        self._current = root
        self._pieces = []
        self._link_chars = 0
        self._looks = tag_cache

        parts = _MARKUP_PATTERN.split(markup.removeprefix("\N{BYTE ORDER MARK}"))
        self._read(parts[0])
        for closing_slash, tag, attributes, text in zip(
            *(parts[i::5] for i in range(2, 6))
        ):
            if tag and (tag := tag.lower()) not in ("html", "head", "body"):
                if closing_slash:
                    self._end(tag)
                else:
                    self._start(tag, attributes)
            if text:
                self._read(text)
        self._finish_block()

    def _read(self, text: str) -> None:
        innermost = self._open[-1]
        if not innermost.is_muted:
            if "&" in text:
                text = html.unescape(
                    _OVERSIZED_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
                )
            self._pieces.append(text)
            if innermost.in_link:
                self._link_chars += len(text.strip())

    def _start(self, tag: str, attributes: str) -> None:
        is_inline = tag in _INLINE_TAGS
        if not is_inline:
            self._finish_block()
            if self._current.tag == "p" and tag != "br":
                self._end("p")
            while self._current.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(self._current.tag)
        if (
            tag in _VOID_TAGS
            or attributes.endswith(("'/", '"/', " /"))
            or attributes == "/"
        ):
            return

        tag_info = self._looks.get((tag, attributes))
        if tag_info is None:
            tag_info = self._looks[tag, attributes] = _classify_tag(tag, attributes)
        parent = self._open[-1]
        in_link = parent.in_link or tag == "a"
        skip_text = parent.is_muted or (is_inline and tag_info.is_furniture)
        element = Element(tag, tag_info, self._current, in_link, skip_text)
        self._open.append(element)
        self._open_tags[tag] += 1
        if not is_inline:
            self.containers.append(element)
            self._current = element

    def _end(self, tag: str) -> None:
        """Close the innermost matching element. An inline end tag never closes a container."""
        is_inline = tag in _INLINE_TAGS
        if not is_inline:
            self._finish_block()
        while self._open_tags[tag] and not (
            is_inline and self._open[-1] is self._current
        ):
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            self._current = element.container
            if element.tag == tag:
                break

    def _finish_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    TextBlock(self._current, text, min(self._link_chars, len(text)))
                )
            self._pieces, self._link_chars = [], 0


def _classify_tag(tag: str, attributes: str) -> TagInfo:
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    ).split()
    words = {word for name in names for word in _tokenize_name(name)}
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(values.get("style", "")) is not None
    )
    boilerplate_markers = words & _BOILERPLATE_WORDS | {tag} & _BOILERPLATE_TAGS
    # Replace class tokens containing digits with wildcards so a path matches all pages of a site.
    classes = {
        _NUMBERED_TOKEN_PATTERN.sub("*", name.lower()).replace("/", "-")
        for name in values.get("class", "").split()
        if _tokenize_name(name)
    }
    return TagInfo(
        step=".".join([tag, *sorted(classes)]),
        is_furniture=is_hidden or bool(boilerplate_markers),
        is_content=tag in _CONTENT_TAGS or not words.isdisjoint(_CONTENT_WORDS),
        is_header=boilerplate_markers == {"header"} and not is_hidden,
    )


def _tokenize_name(name: str) -> list[str]:
    words = [word.lower() for word in _NAME_TOKEN_PATTERN.findall(name)]
    return words if _QUALIFIER_WORDS.isdisjoint(words) else []
