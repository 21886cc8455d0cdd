"""Parse an HTML page into one line of text per block, each classified by its markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html import unescape


class Zone(IntEnum):
    """The page region a line belongs to: boilerplate such as menus, unmarked, main content, or article prose."""

    FURNITURE = 0
    UNMARKED = 1
    ARTICLE = 2
    PROSE = 3


# Tag sets, in order: prose elements; block elements, which start a new line; void elements; raw text elements,
# whose content is not markup; elements that are not rendered as text; and boilerplate around an article.
_PROSE_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre figcaption caption td th".split()
)
_BLOCK_TAGS = _PROSE_TAGS | set(
    "address article aside body center details dialog div dl fieldset figure footer form header hgroup hr html "
    "legend main menu nav ol section summary table tbody tfoot thead tr ul br".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = set("script style title textarea noscript iframe noframes".split())
_IGNORED_TAGS = set(
    "template svg canvas object audio video select button datalist".split()
)
_NON_WRAPPER_TAGS = set("nav aside footer dialog menu".split())
_BOILERPLATE_TAGS = _NON_WRAPPER_TAGS | {"form"}
# Maps an open element to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination masthead banner footer contentinfo sidebar "
    "complementary widget related share social search newsletter subscribe login cookie cookies consent notice "
    "alert popup modal dialog ad ads advert adverts advertisement sponsor sponsored promo comment comments".split()
)

_TAG = r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
_COMMENT = r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?"
_MARKUP = re.compile(f"{_TAG}|{_COMMENT}", re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Modifier classes such as "has-sidebar" describe an element's contents or topic rather than its role.
_MODIFIER_CLASS = re.compile(r"(?:^|[-_])(?:has|with|no|tag|category)[-_]")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")

_TEASER_SHARE = 0.25


@dataclass(slots=True)
class _Element:
    tag: str
    parent: _Element | None
    is_furniture: bool = False
    is_header: bool = False
    is_article: bool = False
    is_prose: bool = False
    is_unseen: bool = False
    is_link: bool = False
    holds_title: bool = False
    holds_story: bool = False
    characters: int = 0
    zone: Zone = Zone.UNMARKED


def page_lines(html: str) -> list[tuple[str, Zone]]:
    """Return the visible blocks in document order, with character references decoded and whitespace collapsed.

    Accepts malformed HTML and runs in linear time. In common cases, elements are closed as a browser would.
    """
    parser = _PageParser()
    position = 0
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position = match.end()
        closing_slash, tag, attributes = match.groups()
        if tag and closing_slash:
            parser.close(tag.lower())
        elif tag and tag.lower() in _RAW_TEXT_TAGS:
            position = (
                position
                if attributes.endswith("/")
                else _RAW_END[tag.lower()].search(html, position).end()
            )
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(html[position:])
    return parser.lines()


class _PageParser:
    """Accumulates elements and text fragments while a page is parsed."""

    def __init__(self):
        self._current = _Element("", None)
        self._elements = [self._current]
        self._open_tags = Counter()
        self._open_blocks = [""]
        self._blocks: list[list[tuple[str, _Element]]] = [[]]

    def add_text(self, text: str) -> None:
        if not self._current.is_unseen:
            self._current.characters += len(text.strip())
            decoded = (
                unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
                if "&" in text
                else text
            )
            self._blocks[-1].append((decoded, self._current))

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open_blocks[-1], ()):
                self.close(self._open_blocks[-1])
            self._end_line()
        if tag in _VOID_TAGS or (attributes.endswith("/") and tag not in _BLOCK_TAGS):
            return
        self._current = _Element(
            tag,
            self._current,
            is_furniture=tag in _BOILERPLATE_TAGS,
            is_article=tag in ("article", "main"),
            is_prose=tag in _PROSE_TAGS and self._open_tags["article"] > 0,
            is_unseen=tag in _IGNORED_TAGS or self._current.is_unseen,
            is_link=(tag == "a" or self._current.is_link)
            and tag not in _BLOCK_TAGS
            and not self._open_tags["h1"],
            holds_title=tag == "h1",
        )
        if attributes and tag not in ("html", "body"):
            _read_attributes(self._current, attributes)
        self._elements.append(self._current)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(tag)

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        if tag in _BLOCK_TAGS:
            self._end_line()
        target_depth = self._open_tags[tag] - 1
        while 0 <= target_depth < self._open_tags[tag]:
            self._open_tags[self._current.tag] -= 1
            if self._current.tag in _BLOCK_TAGS:
                self._open_blocks.pop()
            self._current = self._current.parent

    def lines(self) -> list[tuple[str, Zone]]:
        """Return each line with its zone.

        Text outside the article is boilerplate, unless the article has no title and is short enough
        relative to the unmarked text to be a teaser.
        """
        self._assign_zones()
        lines = [line for fragments in self._blocks if (line := _build_line(fragments))]
        article_chars = sum(len(text) for text, zone in lines if zone >= Zone.ARTICLE)
        unmarked_chars = sum(len(text) for text, zone in lines if zone == Zone.UNMARKED)
        if (
            self._elements[0].holds_story
            or article_chars >= _TEASER_SHARE * unmarked_chars
        ):
            return [
                (text, Zone.FURNITURE if zone == Zone.UNMARKED else zone)
                for text, zone in lines
            ]
        return [(text, min(zone, Zone.UNMARKED)) for text, zone in lines]

    def _end_line(self) -> None:
        if self._blocks[-1]:
            self._blocks.append([])

    def _assign_zones(self) -> None:
        """Assign a zone to every element.

        An element that contains a titled article, or the title and most of the text, is treated as a
        wrapper even if its tag or attributes indicate boilerplate.
        """
        root, *elements = self._elements
        for element in reversed(elements):
            element.holds_title &= element.tag not in _NON_WRAPPER_TAGS
            element.holds_story = element.holds_title and (
                element.holds_story or element.is_article
            )
            element.parent.characters += element.characters
            element.parent.holds_title |= element.holds_title
            element.parent.holds_story |= element.holds_story
        has_titled_article = any(
            element.tag == "article" and element.holds_title for element in elements
        )
        for element in elements:
            zone = element.parent.zone
            is_header = element.tag == "header" or (
                element.is_header and not element.holds_title
            )
            is_boilerplate = element.is_furniture or (
                is_header and zone == Zone.UNMARKED
            )
            element.holds_story &= element.parent.holds_story and zone == Zone.UNMARKED
            is_wrapper = element.holds_story or (
                element.holds_title and 2 * element.characters > root.characters
            )
            if is_boilerplate and not is_wrapper:
                zone = Zone.FURNITURE
            elif element.is_article and zone == Zone.UNMARKED:
                is_main_article = not has_titled_article or (
                    element.tag == "article" and element.holds_title
                )
                zone = Zone.ARTICLE if is_main_article else zone
            element.zone = (
                Zone.PROSE if zone == Zone.ARTICLE and element.is_prose else zone
            )


def _build_line(fragments: list[tuple[str, _Element]]) -> tuple[str, Zone] | None:
    """Return a block's text and zone, dropping inline boilerplate. Unmarked link-only blocks count as navigation."""
    zone = max(
        (element.zone for text, element in fragments if text.strip()), default=None
    )
    if zone is None:
        return None
    line = " ".join(
        "".join(text for text, element in fragments if element.zone or not zone).split()
    )
    if zone == Zone.UNMARKED and {
        element.is_link for text, element in fragments if any(map(str.isalnum, text))
    } == {True}:
        zone = Zone.FURNITURE
    return line, zone


def _read_attributes(element: _Element, attributes: str) -> None:
    for name, *value_groups in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(value_groups)
        if name in ("class", "role") or (
            name == "id" and element.tag not in _PROSE_TAGS
        ):
            filtered_value = " ".join(
                part for part in value.split() if not _MODIFIER_CLASS.search(part)
            )
            words = {word.lower() for word in _WORD.findall(filtered_value)}
            element.is_furniture |= not words.isdisjoint(_BOILERPLATE_KEYWORDS)
            element.is_header |= "header" in words and element.tag not in _PROSE_TAGS
        if (name, value) in (("role", "main"), ("itemprop", "articleBody")):
            element.is_article = True
        if name == "hidden" or (name == "style" and _INVISIBLE.search(value)):
            element.is_unseen = True
