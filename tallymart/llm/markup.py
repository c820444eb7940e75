"""Strip markup and boilerplate from an HTML page to extract its lines of text, in linear time."""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Collection
from html import unescape
from typing import NamedTuple

# Elements whose content is neither parsed as markup nor rendered as page text.
_RAW_TAGS = "script|style|title|textarea|iframe|noembed|noframes"
# Elements that never have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Block elements used for page layout and for text structure, respectively.
_CONTAINER_TAGS = frozenset("article body center div main td".split())
_TEXT_TAGS = frozenset(
    "address blockquote caption dd details dl dt fieldset figcaption figure form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr li ol p pre section summary table th tr ul".split()
)
# Boilerplate is detected by tag, by ARIA role, or by a keyword in the class or id.
_BOILERPLATE_BLOCKS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_TAGS = _BOILERPLATE_BLOCKS | frozenset(
    "audio button canvas label noscript object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising aside banner breadcrumb breadcrumbs comment "
    "commentlist comments consent cookie cookies copyright discussion foot footer gdpr masthead "
    "menu modal nav navbar navigation newsletter notice pagination popup promo related replies "
    "reply responses share side sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
# Class or id keywords that mark an article or a part of one.
_ARTICLE_WORDS = frozenset("article entry post story".split())
_BLOCK_TAGS = _CONTAINER_TAGS | _TEXT_TAGS | _BOILERPLATE_BLOCKS
# Elements that are implicitly closed by a following sibling with the same tag.
_SIBLING_TAGS = frozenset("a dd dt li td th tr".split())

# Weight per character in each type of area. Some sites wrap the whole page in one form, so form
# text is down-weighted rather than removed.
_WEIGHTS = {"form": 1 / 16, "page": 1, "main": 16, "article": 256}

_TOKEN_PATTERN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <(?P<raw>{_RAW_TAGS})(?=[\s/>])(?:\s*+/>|.*?(?:</(?P=raw)\s*+>|\Z))
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?/][^>]*+>?
    | (?P<text>[^<]++|<)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z])")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Modifier classes such as "has-sidebar" and "tag-social" do not identify the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_PADDED_OR_HUGE_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Line(NamedTuple):
    """A block's text and the weighted length it contributes to the window sums."""

    text: str
    length: float


class _Element(NamedTuple):
    """An open element and the context that applies to the text inside it."""

    tag: str = ""
    is_furniture: bool = False
    area: str = "page"
    article_number: int = 0
    boxes: int = 0
    boxes_around_line: int = 0

    @property
    def is_content(self) -> bool:
        return self.area in ("main", "article")


def _extract_name_words(tag: str, attributes: dict[str, str]) -> set[str]:
    if tag in ("html", "body", "main"):
        return set()
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}"
    return set(re.findall("[a-z]+", _MODIFIER_CLASS_PATTERN.sub("", names)))


def _is_boilerplate(tag: str, attributes: dict[str, str], words: set[str]) -> bool:
    return (
        tag in _BOILERPLATE_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or attributes.get("role") in _BOILERPLATE_ROLES
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
        or not _BOILERPLATE_WORDS.isdisjoint(words)
    )


def _child(
    parent: _Element,
    tag: str,
    raw_attributes: str,
    element_number: int,
    is_exempt: bool,
) -> _Element:
    normalized = _CAMEL_CASE_BOUNDARY.sub("-", raw_attributes).lower()
    attributes = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(normalized)
    }
    words = _extract_name_words(tag, attributes)
    area = parent.area
    if tag == "article" or (
        tag in _BLOCK_TAGS and not _ARTICLE_WORDS.isdisjoint(words)
    ):
        area = "article"
    elif "main" in (tag, attributes.get("role")) and not parent.is_content:
        area = "main"
    elif tag == "form":
        area = "form"
    is_boilerplate = (
        # <main> does not inherit boilerplate status from an unclosed element or a layout wrapper.
        (parent.is_furniture and tag != "main")
        or (tag == "form" and parent.is_content)
        or ((tag == "header" or "header" in words) and area != "article")
        or _is_boilerplate(tag, attributes, words)
    )
    return _Element(
        tag,
        is_boilerplate and not is_exempt,
        area,
        element_number if tag == "article" else parent.article_number,
        parent.boxes + (tag in _CONTAINER_TAGS),
        parent.boxes if tag in _BLOCK_TAGS else parent.boxes_around_line,
    )


class _MarkupStripper:
    """A parser that consumes a page's tags and text in order and collects its lines.

    Elements are numbered as they open. `buried` collects the numbers of articles with an <h1> that
    were classified as boilerplate. Elements whose numbers are in `spared` are exempt from that
    classification.
    """

    def __init__(self, gap: int, spared: Collection[int] = ()):
        self.lines: list[Line] = []
        self.buried: set[int] = set()
        self.has_article = False
        self._gap = gap
        self._spared = spared
        self._open = [_Element()]
        self._numbers = itertools.count(1)
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._has_plain_text = False
        self._holder = self._last_holder = self._open[0]
        self._fewest_boxes = 0

    def read(self, html: str) -> _MarkupStripper:
        for token in _TOKEN_PATTERN.finditer(html.removeprefix("\ufeff")):
            if token["text"]:
                self.text(token["text"])
            elif token["end"]:
                self.end(token["tag"].lower())
            elif token["tag"]:
                self.start(token["tag"].lower(), token["attributes"])
        self.end_line()
        return self

    def characters(self) -> int:
        return sum(len(line.text) for line in self.lines)

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self._pieces[-1:] == ["\n"]):
            self.end_line()
        elif tag == "br" and self._pieces:
            self._pieces.append("\n")
        if tag in _BLOCK_TAGS:
            self.end("p")
        if tag in _SIBLING_TAGS and self._open[-1].tag == tag:
            self.end(tag)
        if tag not in _VOID_TAGS and not (
            tag == "svg" and raw_attributes.endswith("/")
        ):
            parent = self._open[-1]
            element_number = next(self._numbers)
            self._open.append(
                _child(
                    parent,
                    tag,
                    raw_attributes,
                    element_number,
                    element_number in self._spared,
                )
            )
            self._open_tags[tag] += 1
            if tag == "h1" and parent.is_furniture and parent.article_number:
                self.buried.add(parent.article_number)

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        open_count = self._open_tags[tag]
        while open_count and self._open_tags[tag] == open_count:
            self._open_tags[self._open.pop().tag] -= 1
        self._fewest_boxes = min(self._fewest_boxes, self._open[-1].boxes)

    def text(self, raw_text: str) -> None:
        if self._open[-1].is_furniture:
            return
        text = unescape(_PADDED_OR_HUGE_REFERENCE.sub(r"&#\1", raw_text))
        if text.strip():
            self._pieces.append(text)
            self._holder = self._open[-1]
            self._linked += len(text) if self._open_tags["a"] else 0
            self._has_plain_text |= not self._open_tags["a"] and any(
                map(str.isalnum, text)
            )
        elif text and self._pieces and self._pieces[-1] != "\n":
            self._pieces.append(" ")

    def end_line(self) -> None:
        if not self._pieces:
            return
        is_prose = self._holder.is_content and any(
            self._open_tags[tag] for tag in ("p", "h1", "h2", "h3", "h4", "h5", "h6")
        )
        # Outside prose, link-only lines are treated as menu entries and dropped.
        if self._has_plain_text or is_prose or not self._linked:
            text = " ".join("".join(self._pieces).split())
            self.lines += [Line("", 0)] * self._blank_lines() + [
                Line(text, self._length(text))
            ]
            self._last_holder, self._fewest_boxes = (
                self._holder,
                self._holder.boxes_around_line,
            )
            self.has_article |= self._holder.area == "article"
        self._pieces, self._linked, self._has_plain_text = [], 0, False

    def _length(self, text: str) -> float:
        return max(len(text) - self._linked, 1) * _WEIGHTS[self._holder.area]

    def _blank_lines(self) -> int:
        """Return the blank line count: `gap - 1` across one container boundary, `gap` across more."""
        previous = self._last_holder
        current = self._holder
        if (previous.area, previous.article_number) != (
            current.area,
            current.article_number,
        ):
            return self._gap
        common_depth = min(self._fewest_boxes, current.boxes_around_line)
        if (
            current.is_content
            or previous.boxes_around_line == current.boxes_around_line == common_depth
        ):
            return 0
        return min(
            (previous.boxes + current.boxes - 2 * common_depth) * (self._gap - 1),
            self._gap,
        )


def strip_markup(html: str, gap: int) -> list[Line]:
    """Return one line per block of visible text, with up to `gap` blank lines between containers.

    Scripts, styles, comments, menus and elements marked as boilerplate are removed. An article can
    be misclassified as boilerplate, for example inside an unclosed menu or a wrapper named after
    its sidebar. If no article is found, the page is parsed again, exempting the dropped articles
    that have an <h1>. The second pass is used if it more than doubles the text.
    """
    first_pass = _MarkupStripper(gap).read(html)
    if first_pass.has_article or not first_pass.buried:
        return first_pass.lines
    second_pass = _MarkupStripper(gap, spared=first_pass.buried).read(html)
    return (
        second_pass.lines
        if second_pass.characters() > 2 * first_pass.characters()
        else first_pass.lines
    )
