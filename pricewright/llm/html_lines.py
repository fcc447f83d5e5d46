"""Strip HTML markup and extract one line of text per block."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# HTML tags grouped by role.
CONTAINERS = frozenset("article center div main section td th".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BLOCK_TAGS = (
    CONTAINERS
    | HEADINGS
    | _BOILERPLATE_TAGS
    | frozenset(
        "address blockquote caption dd details dl dt fieldset figcaption figure hgroup li ol p pre"
        " summary table tr ul".split()
    )
)
_LINE_BREAK_TAGS = frozenset("br hr".split())
_NO_CONTENT_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_NON_PROSE_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "iframe noembed noscript script style textarea title".split()
}
# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "a": {"a"}}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_ADVERT_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement promo sponsor sponsored".split()
)
_BOILERPLATE_NAMES = _ADVERT_NAMES | frozenset(
    "alert aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo"
    " cookie cookies copyright dialog discussion foot footer gdpr header login masthead menu modal"
    " nav navbar navigation newsletter notice pager pagination popup related replies reply search"
    " share sharing side sidebar signup social subscribe toolbar topbar widget".split()
)
_ARTICLE_NAMES = frozenset("article entry post story".split())
# Modifier classes such as "has-sidebar" and "tag-cookies" describe content, not boilerplate.
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """An HTML element with line and character counts aggregated over its subtree."""

    tag: str
    parent: "Element | None" = None
    classes: str = ""
    is_furniture: bool = False
    is_header: bool = False
    names_article: bool = False
    is_hidden: bool = False
    lines: int = 0
    characters: int = 0
    holds_title: bool = False


class Line(NamedTuple):
    text: str
    link_characters: int
    element: Element


def strip_markup(page: str) -> tuple[list[Line], list[Element]]:
    """Return a page's visible lines and its elements in document order, tolerating invalid HTML."""
    collector = _LineCollector()
    for text, is_end_tag, tag, attributes in _tokenize_html(page):
        collector.add_text(text)
        if tag in _LINE_BREAK_TAGS:
            collector.end_line()
        elif is_end_tag:
            collector.close(tag)
        elif tag and tag not in _NO_CONTENT_TAGS:
            collector.open(tag, attributes)
    collector.end_line()
    for element in collector.elements[:0:-1]:
        element.parent.lines += element.lines
        element.parent.characters += element.characters
        element.parent.holds_title |= element.holds_title
    return collector.lines, collector.elements


def _tokenize_html(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each text segment with the next tag, skipping scripts and other raw text elements."""
    position = 0
    while match := _MARKUP.search(page, position):
        slash, tag, attributes = match.groups("")
        text = page[position : match.start()]
        tag = tag.lower()
        position = match.end()
        is_empty = attributes.endswith("/") and tag not in {
            *_BLOCK_TAGS,
            *_LINE_BREAK_TAGS,
            "a",
        }
        if tag in _RAW_TEXT_END and not slash and not is_empty:
            position = _RAW_TEXT_END[tag].search(page, position).start()
        yield text, bool(slash), (
            "" if is_empty or tag in _RAW_TEXT_END else tag
        ), attributes
    yield page[position:], False, "", ""


def _build_element(tag: str, attributes: str, parent: Element) -> Element:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    attr_text = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    tokens = {
        word.lower() for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", attr_text))
    }
    boilerplate_markers = tokens & _BOILERPLATE_NAMES | {tag} & _BOILERPLATE_TAGS
    is_hidden = (
        parent.is_hidden
        or tag in _NON_PROSE_TAGS
        or "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
        or (tag not in _BLOCK_TAGS and bool(tokens & _ADVERT_NAMES))
    )
    return Element(
        tag,
        parent,
        classes=attrs.get("class", ""),
        is_furniture=bool(boilerplate_markers) and tag in _BLOCK_TAGS and tag != "main",
        is_header=boilerplate_markers == {"header"},
        names_article=bool(tokens & _ARTICLE_NAMES),
        is_hidden=is_hidden,
        holds_title=tag in ("h1", "main"),
    )


class _LineCollector:
    """Collects text lines and tracks open elements during parsing."""

    def __init__(self) -> None:
        self.elements, self.lines = [Element("body")], []
        self._current, self._blocks = self.elements[0], self.elements[:]
        self._open = Counter()
        self._pieces = []
        self._link_characters = 0

    def add_text(self, text: str) -> None:
        if text and not self._current.is_hidden:
            if "&" in text:
                text = html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
            self._pieces.append(text)
            self._link_characters += len(text.strip()) if self._open["a"] else 0

    def end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            block = self._blocks[-1]
            block.lines += 1
            block.characters += len(text)
            self.lines.append(Line(text, self._link_characters, block))
        self._pieces, self._link_characters = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.close("p")
            self.end_line()
        while self._current.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._pop()
        if tag in _BLOCK_TAGS or tag in _NON_PROSE_TAGS or attributes:
            element = _build_element(tag, attributes, self._current)
            if (
                tag in _BLOCK_TAGS
                or element.is_hidden
                or (tag == "a" and "href" in attributes.lower())
            ):
                self.elements.append(element)
                self._current = element
                self._open[tag] += 1
                if tag in _BLOCK_TAGS:
                    self._blocks.append(element)

    def close(self, tag: str) -> None:
        if self._open[tag]:
            while self._pop() != tag:
                pass

    def _pop(self) -> str:
        tag = self._current.tag
        if tag in _BLOCK_TAGS:
            self.end_line()
            self._blocks.pop()
        self._open[tag] -= 1
        self._current = self._current.parent
        return tag
