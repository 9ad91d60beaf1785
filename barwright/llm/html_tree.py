"""Parse the visible content of an HTML page into a tree, inferring omitted tags."""

import re
from collections.abc import Collection
from dataclasses import dataclass, field
from html import unescape
from html.parser import HTMLParser

from barwright.llm.html_styles import (
    HIDDEN_STYLE_VALUES,
    StyleSheets,
    parse_declarations,
)


def _tag_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Element categories, from the HTML standard's parsing rules and default style sheet.
HEADINGS = _tag_set("h1 h2 h3 h4 h5 h6")
LISTS = _tag_set("ul ol menu dir")
CELLS = _tag_set("td th")
ROW_GROUPS = _tag_set("thead tbody tfoot")
PREFORMATTED = _tag_set("pre listing xmp plaintext")
PARAGRAPHS = (
    HEADINGS | LISTS | PREFORMATTED | _tag_set("p blockquote dl figure table hr")
)
BLOCKS = PARAGRAPHS | _tag_set(
    "address article aside center dd details dialog div dt fieldset figcaption footer form header"
    " hgroup legend li main nav search section summary"
)
_TABLE_PARTS = CELLS | ROW_GROUPS | _tag_set("tr caption colgroup")
_VOID = _tag_set("area base br col embed hr img input link meta param source track wbr")
_FORMATTING = _tag_set("a b big code em font i nobr s small strike strong tt u")
_FOREIGN = _tag_set("svg math")
_INVISIBLE_TEXT = _tag_set("script style title iframe noembed noframes noscript")
_RAW_TEXT = _INVISIBLE_TEXT | _tag_set("textarea xmp plaintext")
_INVISIBLE = _INVISIBLE_TEXT | _tag_set("template datalist rp audio video canvas svg")
_SCOPE = CELLS | _tag_set("table caption template object")
_PARAGRAPH_SCOPE = _SCOPE | {"button"}
_CONTAINERS = BLOCKS | _tag_set("button object select")

# Start tags that implicitly close an open element, mapped to (tags to close, scope boundaries).
_IMPLIED_END_TAG_RULES = {
    "li": (_tag_set("li"), _SCOPE | LISTS),
    **dict.fromkeys(("dt", "dd"), (_tag_set("dt dd"), _SCOPE | {"dl"})),
    **dict.fromkeys(("rt", "rp"), (_tag_set("rt rp"), _SCOPE | {"ruby"})),
    **dict.fromkeys(("option", "optgroup"), (_tag_set("option"), _SCOPE | {"select"})),
    **dict.fromkeys(HEADINGS, (HEADINGS, _SCOPE | BLOCKS)),
    "a": (_tag_set("a"), _SCOPE | BLOCKS),
    "button": (_tag_set("button"), _SCOPE),
}

# End tags that also close all open descendants, mapped to (tags to match, scope boundaries).
_END_TAG_RULES = {
    **{tag: ({tag}, _SCOPE) for tag in _CONTAINERS},
    **{tag: ({tag}, {"table"}) for tag in _TABLE_PARTS},
    **{tag: ({tag}, ()) for tag in _INVISIBLE | {"table"}},
    **dict.fromkeys(HEADINGS, (HEADINGS, _SCOPE)),
    "li": _IMPLIED_END_TAG_RULES["li"],
    "p": ({"p"}, _PARAGRAPH_SCOPE),
}


@dataclass(slots=True)
class Element:
    """An HTML element and its `style`. All content of a `removed` element is discarded."""

    tag: str
    attributes: dict[str, str | None] = field(default_factory=dict)
    style: dict[str, str] = field(default_factory=dict)
    removed: bool = False
    invisible: bool = False
    sets_visibility: bool = False
    children: list["Element | str"] = field(default_factory=list)

    @property
    def is_folded(self) -> bool:
        """Whether this is a collapsed `details` element, which shows only its first summary."""
        return self.tag == "details" and "open" not in self.attributes


def parse_visible_tree(html: str) -> Element:
    """Parse any string as HTML, at any depth. Tags, attributes and styles determine visibility."""
    html = html.removeprefix("\ufeff").replace("\r\n", "\n").replace("\r", "\n")
    # Numeric character references with thousands of digits are invalid and crash the parser.
    html = re.sub(r"&#[0-9]{100,};?", "\ufffd", html)
    builder = _TreeBuilder(html, StyleSheets())
    if builder.has_late_rules:
        builder = _TreeBuilder(html, builder.sheets)
    return Element("body") if builder.root.removed else builder.root


class _OpenElements:
    """The stack of open elements, indexed by tag to avoid linear scans."""

    def __init__(self, root: Element):
        self._stack: list[Element | None] = [root]
        self._depths: dict[str, list[int]] = {}
        self.top = root

    def push(self, element: Element) -> None:
        self._depths.setdefault(element.tag, []).append(len(self._stack))
        self._stack.append(element)
        self.top = element

    def find(self, tags: Collection[str], boundaries: Collection[str] = ()) -> int:
        """Return the depth of the innermost of `tags`, or 0 if none is open within `boundaries`."""
        if self.top.tag in tags:
            return len(self._stack) - 1
        open_tags = self._depths.keys() & tags
        depth = max([self._depths[tag][-1] for tag in open_tags]) if open_tags else 0
        return 0 if depth and boundaries and self.find(boundaries) > depth else depth

    def at(self, depth: int) -> Element:
        return self._stack[depth]

    def end_from(self, depth: int) -> list[Element]:
        """Close the element at `depth` and its descendants, and return them innermost first."""
        closed = []
        while len(self._stack) > depth or self._stack[-1] is None:
            if element := self._stack.pop():
                self._unlist(element.tag)
                closed.append(element)
        self.top = self._stack[-1]
        return closed

    def end_alone(self, depth: int) -> None:
        """Close the element at `depth`, the innermost with its tag, leaving descendants open."""
        self._unlist(self._stack[depth].tag)
        self._stack[depth] = None

    def _unlist(self, tag: str) -> None:
        self._depths[tag].pop()
        if not self._depths[tag]:
            del self._depths[tag]


class _TreeBuilder(HTMLParser):
    """Build a page's element tree. `has_late_rules` flags CSS that may match earlier elements."""

    CDATA_CONTENT_ELEMENTS = tuple(_RAW_TEXT)

    def __init__(self, html: str, sheets: StyleSheets):
        super().__init__()
        self.root, self.sheets = Element("body"), sheets
        self.has_late_rules = self._has_names = False
        self._open = _OpenElements(self.root)
        self.feed(html)
        # On a truncated page, keep unterminated raw text but drop an incomplete tag or comment.
        if self.cdata_elem:
            self.handle_data(self.rawdata)
        elif not re.match(r"<[A-Za-z!/?]", self.rawdata):
            self.close()

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        return self.parse_bogus_comment(i)

    def handle_data(self, data: str) -> None:
        parent = self._open.top
        if not (parent.removed or parent.invisible or parent.is_folded):
            is_escaped = parent.tag == "textarea"
            parent.children.append(
                unescape(data.removeprefix("\n")) if is_escaped else data
            )
        elif parent.tag == "style" and not self._open.find({"template"}):
            n_rules = self.sheets.n_rules
            self.sheets.add(data, parent.attributes.get("media"))
            self.has_late_rules |= self._has_names and self.sheets.n_rules > n_rules

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(reversed(attrs))
        if tag in ("html", "body"):
            page = self._element(tag, attributes, self.root)
            self.root.removed, self.root.invisible = page.removed, page.invisible
        # Valid children of `head` are all invisible or empty, so it needs no node.
        elif tag != "head":
            if tag in _IMPLIED_END_TAG_RULES:
                self._end(*_IMPLIED_END_TAG_RULES[tag])
            if tag in BLOCKS:
                self._end(_FOREIGN, {"foreignobject"})
                self._end(*_END_TAG_RULES["p"])
            if tag in _TABLE_PARTS and not self._make_room_in_table(tag):
                tag = "div"
            self._start(tag, attributes)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """Treat a self-closing tag as a plain start tag, except in SVG and MathML."""
        self.handle_starttag(tag, attrs)
        if self._open.find(_FOREIGN):
            self._end({tag}, _FOREIGN)
        elif tag in _RAW_TEXT:
            self.set_cdata_mode(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self._start("br", {})
        elif tag not in _END_TAG_RULES:
            self._end_inline(tag)
        elif not self._end(*_END_TAG_RULES[tag]) and tag == "p":
            self._start("p", {})
            self.handle_endtag("p")

    def _element(
        self, tag: str, attributes: dict[str, str | None], parent: Element
    ) -> Element:
        style = (
            parse_declarations(attributes["style"]) if attributes.get("style") else {}
        )
        if "class" in attributes or "id" in attributes:
            self._has_names = True
            style = self.sheets.style_of(attributes) | style
        element = Element(tag, attributes, style, invisible=parent.invisible)
        if style.get("visibility", "inherit") != "inherit":
            element.invisible = style["visibility"] in HIDDEN_STYLE_VALUES["visibility"]
        element.removed = (
            parent.removed
            or tag in _INVISIBLE
            or "hidden" in attributes
            or style.get("display") in HIDDEN_STYLE_VALUES["display"]
            or (tag == "dialog" and "open" not in attributes)
            or (parent.is_folded and (tag != "summary" or bool(parent.children)))
        )
        inherited = parent.removed, parent.invisible
        element.sets_visibility = (element.removed, element.invisible) != inherited
        return element

    def _start(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._open.top
        element = self._element(tag, attributes, parent)
        if not element.removed:
            parent.children.append(element)
        if tag not in _VOID:
            self._open.push(element)

    def _end(self, tags: Collection[str], boundaries: Collection[str]) -> bool:
        if depth := self._open.find(tags, boundaries):
            self._open.end_from(depth)
        return bool(depth)

    def _end_inline(self, tag: str) -> None:
        """Close an inline element. Nested blocks stay open; only formatting closes around them."""
        if not (depth := self._open.find({tag}, _SCOPE)):
            return
        element = self._open.at(depth)
        if element is self._open.top or self._open.find(_CONTAINERS) < depth:
            self._open.end_from(depth)
        elif tag in _FORMATTING and element.sets_visibility:
            # Reopen the descendants so that later content does not inherit this element's visibility.
            for descendant in reversed(self._open.end_from(depth)[:-1]):
                self._start(descendant.tag, descendant.attributes)
        elif tag in _FORMATTING:
            self._open.end_alone(depth)

    def _make_room_in_table(self, tag: str) -> bool:
        """Pop to the tag's parent and open a cell's implied row. Return False outside a table."""
        parent_tags = {"table"}
        if tag == "tr" or tag in CELLS:
            parent_tags |= ROW_GROUPS | ({"tr"} if tag in CELLS else set())
        if depth := self._open.find(parent_tags, {"template"}):
            self._open.end_from(depth + 1)
            if tag in CELLS and self._open.top.tag != "tr":
                self._start("tr", {})
        return bool(depth)
