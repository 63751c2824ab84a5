"""Parse HTML into lines of visible text, annotated with metadata from the markup."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Page zones inferred from markup: main content, boilerplate (FURNITURE), unmarked or hidden.
ARTICLE = "article"
FURNITURE = "furniture"
UNMARKED = "unmarked"
_INVISIBLE = "invisible"

# HTML tags grouped by their role in text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_CONTAINER_TAGS = frozenset(
    "address article body center details div dl fieldset figure header hgroup html legend main "
    "ol section summary table tbody tfoot thead tr ul".split()
)
_BLOCK_TAGS = _BOILERPLATE_TAGS | _PROSE_TAGS | _CONTAINER_TAGS
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th".split())

# ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related share sidebar social sponsor sponsored subscribe widget".split()
)
# A class containing one of these words (e.g. "has-sidebar") describes the page, not the element.
_QUALIFIERS = frozenset("category has no tag with without".split())

_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_UNCLOSED_MARKUP_PATTERN = re.compile(r"<!--|<[A-Za-z/!?][^>]*\Z")
_LONG_CHAR_REF_PATTERN = re.compile(r"&#([0-9]{9,})")


class Line(NamedTuple):
    """The text of a block element, or a segment of it between line breaks."""

    text: str
    zone: str
    is_prose: bool
    is_only_links: bool


def extract_visible_lines(html: str) -> list[Line]:
    """Return visible lines in document order, with entities decoded and whitespace collapsed."""
    parser = _LineParser()
    # Truncate numeric references to avoid Python's int conversion limit. Eight digits is already
    # outside the Unicode range.
    parser.feed(
        _LONG_CHAR_REF_PATTERN.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", html)
    )
    parser.close()
    return parser.lines


class _Element(NamedTuple):
    tag: str
    zone: str
    zone_tag: str
    block_tag: str


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self._open = [_Element("", UNMARKED, "", "")]
        self._open_counts: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._has_unlinked_text = False
        self._line_element = self._open[0]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        block_tag = self._open[-1].block_tag
        if tag in _BLOCK_TAGS and (
            block_tag == "p" or {tag, block_tag} <= _IMPLICITLY_CLOSED_TAGS
        ):
            self.handle_endtag(block_tag)
        parent = self._open[-1]
        if (tag in _BLOCK_TAGS or tag in ("br", "hr")) and parent.zone != _INVISIBLE:
            self._end_line()
        if tag not in _VOID_TAGS:
            zone = _classify_zone(tag, dict(attrs), parent)
            zone_tag = tag if zone else parent.zone_tag
            block_tag = tag if tag in _BLOCK_TAGS else parent.block_tag
            self._open.append(_Element(tag, zone or parent.zone, zone_tag, block_tag))
            self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_counts[tag]:
            element = self._open.pop()
            self._open_counts[element.tag] -= 1
            if element.tag in _BLOCK_TAGS and element.zone != _INVISIBLE:
                self._end_line()
            if element.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.zone == _INVISIBLE:
            return
        if element.zone != self._line_element.zone:
            self._end_line()
        self._line_element = element
        self._pieces.append(data)
        self._has_unlinked_text |= not (self._open_counts["a"] or data.isspace())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, as browsers do. Older ``HTMLParser`` versions raise."""
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        """Flush, dropping any unterminated comment or tag to avoid quadratic base-class parsing."""
        if _UNCLOSED_MARKUP_PATTERN.match(self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_line()

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._line_element
            is_prose = element.block_tag in _PROSE_TAGS
            self.lines.append(
                Line(text, element.zone, is_prose, not self._has_unlinked_text)
            )
        self._pieces.clear()
        self._has_unlinked_text = False


def _classify_zone(
    tag: str, attributes: dict[str, str | None], parent: _Element
) -> str | None:
    """Return the zone that an element starts, or None if it inherits its parent's zone."""
    if parent.zone == _INVISIBLE:
        return None
    style = (attributes.get("style") or "").replace(" ", "").lower()
    if tag in _INVISIBLE_TAGS or "hidden" in attributes or "display:none" in style:
        return _INVISIBLE
    role = attributes.get("role")
    if tag == "main" or role == "main" or attributes.get("itemprop") == "articleBody":
        return ARTICLE
    is_page_header = tag == "header" and parent.zone != ARTICLE
    if tag in _BOILERPLATE_TAGS or is_page_header or role in _BOILERPLATE_ROLES:
        return FURNITURE
    if (
        attributes
        and tag not in ("html", "body")
        and _has_boilerplate_name(attributes, parent)
    ):
        return FURNITURE
    # Comments and teasers also use <article>, so it does not override a boilerplate zone. The
    # exception is <form>, the only boilerplate tag known to wrap entire pages.
    if tag == "article" and (parent.zone != FURNITURE or parent.zone_tag == "form"):
        return ARTICLE
    return None


def _has_boilerplate_name(attributes: dict[str, str | None], parent: _Element) -> bool:
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
        words = {word.lower() for word in _IDENTIFIER_WORD_PATTERN.findall(name)}
        is_page_header = "header" in words and parent.zone != ARTICLE
        if (
            words & _BOILERPLATE_KEYWORDS or is_page_header
        ) and not words & _QUALIFIERS:
            return True
    return False
