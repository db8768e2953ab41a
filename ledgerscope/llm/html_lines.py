"""Strip HTML markup from a web page, producing one line per text block."""

import html
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

# HTML tags grouped by their role in a page.
_NON_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_CONTAINER_TAGS = set(
    "article aside body center dialog div footer form header main nav section".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | set(
    """address blockquote br caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6
    hr li menu ol p pre summary table td th tr ul""".split()
)
_SIBLING_CLOSED_TAGS = set("a dd dt li option p td th tr".split())

# Keywords in a class, id or role that indicate boilerplate, and names that indicate the article.
_BOILERPLATE_KEYWORDS = set(
    """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs
    comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog
    disclaimer footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies reply share sharing sidebar signup social sponsor sponsored
    subscribe toolbar widget""".split()
)
_ARTICLE_NAMES = {"article", "articlebody", "main"}
# Names like "has-sidebar" or "comments-open" are modifiers and do not identify the element itself.
_QUALIFIERS = {
    "category",
    "closed",
    "enabled",
    "has",
    "no",
    "open",
    "tag",
    "with",
    "without",
}

# Every alternative can also terminate at end of input, so malformed markup is never rescanned.
_MARKUP_PATTERN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <({"|".join(_NON_TEXT_TAGS)})(?=[\s>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*)(?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Line(NamedTuple):
    """A text block and the number of container boundaries immediately before it."""

    text: str
    link_chars: int
    in_article: bool
    is_title: bool
    breaks_before: int


class _Element(NamedTuple):
    name: str
    is_furniture: bool = False
    in_article: bool = False
    in_link: bool = False


def strip_markup(page: str) -> list[Line]:
    """Return the page's text blocks in order, excluding those marked up as boilerplate.

    Character references are decoded and whitespace is collapsed. Unclosed and unmatched tags are
    tolerated.
    """
    parser = _TextBlockParser()
    position = 0
    for markup in _MARKUP_PATTERN.finditer(page):
        if markup.start() > position:
            parser.add_text(page[position : markup.start()])
        position = markup.end()
        _, closing, name, attributes = markup.groups()
        if closing:
            parser.close(name.lower())
        elif name:
            parser.open(name.lower(), attributes)
    parser.add_text(page[position:])
    parser.end_line()
    return parser.lines


class _TextBlockParser:
    """Tracks open elements and accumulates the text between block boundaries."""

    def __init__(self):
        self.lines: list[Line] = []
        self._stack = [_Element("")]
        self._open = Counter()
        self._parts: list[str] = []
        self._link_chars = self._breaks = 0
        self._in_article = self._is_title = False

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        if element.is_furniture:
            return
        if "&" in text:
            text = html.unescape(_OVERLONG_CHARREF_PATTERN.sub("�", text))
        self._parts.append(text)
        self._in_article |= element.in_article
        self._is_title |= self._open["h1"] > 0
        # Within an article, only a list of links can be a menu.
        may_be_menu = not self._is_title and (
            self._open["li"] or not element.in_article
        )
        if element.in_link and may_be_menu:
            self._link_chars += len(text.strip())

    def open(self, name: str, attributes: str) -> None:
        top = self._stack[-1].name
        if (top == name and name in _SIBLING_CLOSED_TAGS) or (
            top == "p" and name in _CONTAINER_TAGS
        ):
            self.close(top)
        self._mark_boundary(name)
        if name in _VOID_TAGS or (attributes.endswith("/") and name != "a"):
            return
        parent = self._stack[-1]
        is_boilerplate, is_article = _classify_element(name, attributes)
        # Keep headers inside an article because they contain its title.
        is_boilerplate |= name == "header" and not parent.in_article
        is_boilerplate |= parent.is_furniture and name != "main"
        in_article = is_article or parent.in_article
        in_link = name == "a" or parent.in_link
        self._stack.append(_Element(name, is_boilerplate, in_article, in_link))
        self._open[name] += 1

    def close(self, name: str) -> None:
        while self._open[name]:
            closed = self._stack.pop().name
            self._open[closed] -= 1
            if closed == name:
                break
        self._mark_boundary(name)

    def end_line(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            metadata = self._link_chars, self._in_article, self._is_title, self._breaks
            self.lines.append(Line(text, *metadata))
            self._breaks = 0
        self._parts, self._link_chars = [], 0
        self._in_article = self._is_title = False

    def _mark_boundary(self, name: str) -> None:
        if name in _BLOCK_TAGS and not self._stack[-1].is_furniture:
            self.end_line()
            self._breaks += name in _CONTAINER_TAGS


@lru_cache(4096)
def _classify_element(name: str, attributes: str) -> tuple[bool, bool]:
    """Return ``(is_boilerplate, is_article)`` based on an element's tag name and attributes."""
    if name in ("html", "body", "main"):
        return False, name == "main"
    attrs = {
        key.lower(): "".join(value)
        for key, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    tokens = " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split()
    name_parts = [
        [part.lower() for part in _NAME_PART_PATTERN.findall(token)] for token in tokens
    ]
    is_boilerplate = (
        name in _BOILERPLATE_TAGS
        or "hidden" in attrs
        or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
        or any(_is_boilerplate_name(parts) for parts in name_parts)
    )
    roles = {name, attrs.get("role", "").lower(), attrs.get("itemprop", "").lower()}
    return is_boilerplate, not roles.isdisjoint(_ARTICLE_NAMES)


def _is_boilerplate_name(parts: list[str]) -> bool:
    is_page_header = parts in (["header"], ["site", "header"], ["page", "header"])
    return is_page_header or (
        _QUALIFIERS.isdisjoint(parts) and not _BOILERPLATE_KEYWORDS.isdisjoint(parts)
    )
