"""Streaming HTML parser that emits one line per block of text."""

import math
import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate

# Standard HTML tags, grouped by their role in text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template title video".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select textarea".split()
)
_CONTAINER_TAGS = frozenset("article body center div form html main section td".split())
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    """address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer
    h1 h2 h3 h4 h5 h6 head header hr legend li menu nav ol p pre summary table tbody tfoot th thead
    tr ul""".split()
)
# Maps each element with an optional end tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "head": _BLOCK_TAGS,
}
# Keywords in `class`, `id` and `role` attributes that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies copyright dialog footer
    gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies reply respond share sidebar sidenav signup social sponsor sponsored subscribe toolbar
    topbar topnav widget""".split()
)
# Keywords that mark a header as part of the article, e.g. "entry-header".
_ARTICLE_KEYWORDS = frozenset("article content entry post section story".split())
# A name such as "has-sidebar" describes a layout and does not make its element a sidebar.
_LAYOUT_NAME_PATTERN = re.compile(r"\b(?:has|no|with|without|category|tag)[-_]\S*")
# Boilerplate is reclassified as a wrapper only if it contains the headline or `main` and most of
# the page text. User comments can also use `article`, so that tag alone requires all of the text.
_MOST_TEXT, _ALL_TEXT = 0.5, 1.0


@dataclass(eq=False, slots=True)
class Element:
    """An open HTML element and the state inherited from its ancestors."""

    tag: str
    block: "Element | None" = None
    container: "Element | None" = None
    article: "Element | None" = None
    unshown: bool = False
    furniture: "Furniture | None" = None
    linked: bool = False
    first_line: int = 0
    end_line: int = 0


@dataclass(frozen=True, eq=False, slots=True)
class Furniture:
    """A boilerplate element, its source position, and its nearest boilerplate ancestor."""

    element: Element
    place: tuple[int, int]
    outer: "Furniture | None"


@dataclass(frozen=True, slots=True)
class Line:
    """A text block, the tag count since the previous block, and the element it starts in."""

    text: str
    n_tags: int
    linked_share: float
    element: Element


def _tokenize_attributes(attributes: dict[str, str | None]) -> set[str]:
    names = " ".join(attributes.get(key) or "" for key in ("class", "id", "role"))
    return set(
        map(
            str.lower,
            re.findall(r"[A-Z]?[a-z]+|[A-Z]+", _LAYOUT_NAME_PATTERN.sub("", names)),
        )
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return "hidden" in attributes or "display:none" in style


def _is_boilerplate(
    tag: str, attributes: dict[str, str | None], parent: Element
) -> bool:
    if tag in ("html", "body", "main") or not (attributes or tag in _BOILERPLATE_TAGS):
        return False
    tokens = _tokenize_attributes(attributes)
    if not _BOILERPLATE_KEYWORDS.isdisjoint(tokens):
        return True
    if tag == "header" or (tag == "div" and "header" in tokens):
        return parent.article is None and _ARTICLE_KEYWORDS.isdisjoint(tokens)
    return tag in _BOILERPLATE_TAGS


class _LineReader(HTMLParser):
    """Tracks a stack of open elements, not a DOM, and tolerates missing or unmatched end tags."""

    def __init__(self, wrappers: Collection[tuple[int, int]] = ()):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self._wrappers = wrappers
        self._doubted: dict[Furniture, float] = {}
        root = Element("")
        root.block = root.container = root
        self._open, self._open_tags = [root], Counter()
        self._parts: list[str] = []
        self._starts_in: Element | None = None
        self._n_tags = self._n_characters = self._n_linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].block.tag, ()):
                self._close(self._open[-1].block.tag)
        self._n_tags += 1
        if tag not in _VOID_TAGS:
            self._open.append(self._element(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._n_tags += 1
        if tag in _BLOCK_TAGS:
            self._end_line()
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.unshown or (element.furniture and not element.block.furniture):
            return
        self._parts.append(data)
        if n_chars := len(data.strip()):
            self._starts_in = self._starts_in or element
            self._n_characters += n_chars
            self._n_linked += n_chars * element.linked

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Parse "<![...]>" as a comment, as browsers do. The base class raises on unknown keywords.
        return self.parse_bogus_comment(i, report)

    def read(self, html: str) -> "_LineReader":
        self.feed(html)
        self.close()
        self._end_line()
        for element in self._open:
            element.end_line = len(self.lines)
        return self

    def found_wrappers(self) -> set[tuple[int, int]]:
        """Return the source positions of article wrappers misclassified as boilerplate."""
        offsets = [0, *accumulate(len(line.text) for line in self.lines)]

        def is_wrapper(element: Element, threshold: float) -> bool:
            n_chars = offsets[element.end_line] - offsets[element.first_line]
            return element.tag in _CONTAINER_TAGS and n_chars >= threshold * offsets[-1]

        return {
            candidate.place
            for candidate, threshold in self._doubted.items()
            if is_wrapper(candidate.element, threshold)
        }

    def _element(self, tag: str, attributes: dict[str, str | None]) -> Element:
        parent = self._open[-1]
        element = Element(tag, first_line=len(self.lines))
        is_article = tag in ("article", "main") or attributes.get("role") == "main"
        element.block = element if tag in _BLOCK_TAGS else parent.block
        element.container = element if tag in _CONTAINER_TAGS else parent.container
        element.article = element if is_article else parent.article
        element.linked = parent.linked or (tag == "a" and "href" in attributes)
        element.unshown = (
            parent.unshown or tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        )
        element.furniture = parent.furniture
        if (
            _is_boilerplate(tag, attributes, parent)
            and self.getpos() not in self._wrappers
        ):
            element.furniture = Furniture(element, self.getpos(), parent.furniture)
        if is_article or tag == "h1":
            self._doubt(
                element.furniture, _ALL_TEXT if tag == "article" else _MOST_TEXT
            )
        return element

    def _doubt(self, boilerplate: Furniture | None, threshold: float) -> None:
        while boilerplate and threshold < self._doubted.get(boilerplate, math.inf):
            self._doubted[boilerplate] = threshold
            boilerplate = boilerplate.outer

    def _close(self, tag: str) -> None:
        while True:
            element = self._open.pop()
            element.end_line = len(self.lines) + (self._starts_in is not None)
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if self._starts_in:
            text = " ".join("".join(self._parts).split())
            link_density = self._n_linked / self._n_characters
            self.lines.append(Line(text, self._n_tags, link_density, self._starts_in))
            self._n_tags = self._n_characters = self._n_linked = 0
        self._parts, self._starts_in = [], None


def parse_lines(html: str) -> list[Line]:
    """Return a page's visible text blocks, with entities decoded and whitespace collapsed.

    Some sites wrap the article in a form or in an element named like a sidebar. These pages are
    re-parsed with the wrappers treated as regular elements; nested boilerplate stays flagged.
    """
    reader = _LineReader().read(html)
    wrappers = reader.found_wrappers()
    return _LineReader(wrappers).read(html).lines if wrappers else reader.lines
