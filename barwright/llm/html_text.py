"""Extract all visible text from web pages, with a layout similar to a text browser's."""

import itertools
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, when

from barwright.llm.html_tree import (
    BLOCKS,
    CELLS,
    LISTS,
    PARAGRAPHS,
    PREFORMATTED,
    ROW_GROUPS,
    Element,
    parse_visible_tree,
)
from barwright.llm.tasks import iter_texts
from barwright.llm.text_grid import Cell, render_grid, wrap

BULLET = "* "
INDENT = "  "
CELL_WIDTH = 120

_SPACES = re.compile(r"[\t\n\f ]{2,}|[\t\n\f]")
_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")
_BLOCK_DISPLAYS = ("block", "flex", "grid", "list-item", "table", "table-row")

# A generator that renders nodes. It yields the generator for a child element instead of recursing.
_RenderStep = Iterator["_Step"]


def extract_text(
    pages: DataFrame, html_col: str = "html", cell_width: int = CELL_WIDTH
) -> DataFrame:
    """Add a `text` column by applying `render` to `html_col`, without a shuffle.

    Null pages produce null, and pages without visible text produce an empty string. Very long or
    deeply nested pages are rendered in full. Malformed markup is repaired and never raises. Each
    row is rendered independently. Other columns are preserved, but an existing `text` is replaced.
    """

    @arrow_udf("string")
    def render_batch(sources: pa.Array) -> pa.Array:
        texts = (render(source, cell_width) for source in iter_texts(sources))
        return pa.array(texts, pa.string(), size=len(sources))

    source = col(html_col).cast("string")
    return pages.withColumn("text", when(source.isNotNull(), render_batch(source)))


def render(html: str, cell_width: int = CELL_WIDTH) -> str:
    """Return the visible text of a page, including menus and footers.

    Blocks start on a new line, and blank lines separate paragraphs, headings, lists and tables.
    List items get bullets or numbers and are indented by depth, and preformatted text keeps its
    whitespace. Table cells are aligned in columns; all but the last cell of a row wrap at
    `cell_width`. Linked style sheets and scripts are not evaluated.
    """
    page = _Box([])
    stack = [
        _render_nodes(
            parse_visible_tree(html).children, page, _RenderContext(cell_width)
        )
    ]
    while stack:
        if child_step := next(stack[-1], None):
            stack.append(child_step)
        else:
            stack.pop()
    return "\n".join(page.finish())


class _RenderContext(NamedTuple):
    """Rendering state inherited by an element's descendants."""

    cell_width: int
    preformatted: bool = False
    in_item: bool = False
    numbers: Iterator[str] | None = None


class _Box:
    """A layout box that appends to `lines`. Adjacent breaks collapse like CSS margins."""

    def __init__(self, lines: list[str], indent: int = 0, width: int | None = None):
        self.width = width
        self._lines = lines
        self._first = len(lines)
        self._indent = indent
        self._parts: list[str] = []
        self._space_due = False
        self._blank_due = False

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, remainder = text.split("\n")
            for line in complete_lines:
                self._append(line)
                self.break_line()
            self._append(remainder)
        elif text := _SPACES.sub(" ", text):
            self._space_due |= text[0] == " "
            self._append(text.strip(" "))
            self._space_due |= text[-1] == " "

    def break_line(self) -> None:
        line = "".join(self._parts).replace("\xa0", " ").rstrip(" \t")
        self._parts.clear()
        self.add_lines(wrap(line, self.width) if self.width else [line])

    def end_block(self, blank_line: bool) -> None:
        if self._parts:
            self.break_line()
        self._blank_due |= blank_line

    def add_lines(self, lines: list[str]) -> None:
        line_index = len(self._lines)
        if lines and (line_index > self._first or lines[0]):
            margin = " " * self._indent
            self._lines += (
                [line and margin + line for line in lines] if margin else lines
            )
            self._part_before(line_index)

    def indented(self, marker: str) -> "_Box":
        """Return a child box with a hanging indent. Do not write to the parent until `hang`."""
        return _Box(self._lines, self._indent + len(marker), self.width)

    def hang(self, child_box: "_Box", marker: str) -> None:
        """Finish an `indented` box and prefix its first line, if any, with `marker`."""
        if len(child_box.finish()) > child_box._first:
            line = self._lines[child_box._first]
            self._lines[child_box._first] = (
                line[: self._indent] + marker + line[child_box._indent :]
            )
            self._part_before(child_box._first)

    def finish(self) -> list[str]:
        self.end_block(blank_line=False)
        while len(self._lines) > self._first and not self._lines[-1]:
            self._lines.pop()
        return self._lines

    def _part_before(self, line_index: int) -> None:
        if (
            self._blank_due
            and line_index > self._first
            and all(self._lines[line_index - 1 : line_index + 1])
        ):
            self._lines.insert(line_index, "")
        self._blank_due = False

    def _append(self, text: str) -> None:
        if text:
            self._parts.append(" " + text if self._space_due and self._parts else text)
            self._space_due = False


def _render_nodes(
    nodes: list[Element | str], box: _Box, parent_ctx: _RenderContext
) -> _RenderStep:
    for node in nodes:
        if isinstance(node, str):
            box.write(node, parent_ctx.preformatted)
            continue
        tag = node.tag
        display = node.style.get("display")
        ctx = parent_ctx
        is_block = (
            display in _BLOCK_DISPLAYS if display else tag in BLOCKS or tag == "option"
        )
        needs_blank_line = tag in PARAGRAPHS and not (
            parent_ctx.in_item and tag in LISTS
        )
        if "white-space" in node.style:
            ctx = parent_ctx._replace(
                preformatted=node.style["white-space"].startswith("pre")
            )
        elif tag in PREFORMATTED or tag == "textarea":
            ctx = parent_ctx._replace(preformatted=True)

        if is_block or tag == "table":
            box.end_block(needs_blank_line)
        if tag == "br":
            box.break_line()
        elif tag == "table":
            yield _render_table(
                node, box, _RenderContext(ctx.cell_width, ctx.preformatted)
            )
        elif is_block and tag in ("li", "dd", "blockquote"):
            marker = (
                INDENT
                if tag != "li"
                else next(parent_ctx.numbers) if parent_ctx.numbers else BULLET
            )
            child_box = box.indented(marker)
            ctx = ctx._replace(in_item=tag == "li", numbers=None)
            yield _render_nodes(node.children, child_box, ctx)
            box.hang(child_box, marker)
        elif tag in LISTS:
            numbers = _ordered_list_markers(node) if tag == "ol" else None
            yield _render_nodes(node.children, box, ctx._replace(numbers=numbers))
        else:
            yield _render_nodes(node.children, box, ctx)
        if is_block:
            box.end_block(needs_blank_line)
        elif display == "table-cell":
            box.write(" ", preformatted=False)


def _ordered_list_markers(element: Element) -> Iterator[str]:
    """Yield the number marker for each item of an ordered list."""
    items = [child for child in element.children if _has_tag(child, ("li",))]
    step = -1 if "reversed" in element.attributes else 1
    number = _get_int_attribute(element, "start", 1 if step > 0 else len(items))
    for item in itertools.chain(items, itertools.repeat(Element("li"))):
        number = _get_int_attribute(item, "value", number)
        yield f"{number}. "
        number += step


def _render_table(table: Element, box: _Box, ctx: _RenderContext) -> _RenderStep:
    """Render a table in aligned columns, below its caption and any content outside cells."""
    parts = [
        part
        for child in table.children
        for part in (child.children if _has_tag(child, ROW_GROUPS) else [child])
    ]
    non_cell_nodes = [
        Element("div", children=[node]) if _has_tag(node, ("caption",)) else node
        for part in parts
        for node in (part.children if _has_tag(part, ("tr",)) else [part])
        if node is part or not _has_tag(node, CELLS)
    ]
    caption_box, rows = _Box([], width=box.width), []
    yield _render_nodes(non_cell_nodes, caption_box, ctx)
    for row in (part for part in parts if _has_tag(part, ("tr",))):
        cells = [child for child in row.children if _has_tag(child, CELLS)]
        rows.append([])
        for cell in cells:
            cell_box = _Box(
                [], width=box.width if cell is cells[-1] else ctx.cell_width
            )
            yield _render_nodes(cell.children, cell_box, ctx)
            spans = _get_int_attribute(cell, "colspan", 1), _get_int_attribute(
                cell, "rowspan", 1
            )
            rows[-1].append(Cell(cell_box.finish(), *spans))
    box.add_lines(caption_box.finish() + render_grid(rows, ctx.cell_width))


def _has_tag(node: Element | str, tags) -> bool:
    return isinstance(node, Element) and node.tag in tags


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute) or "")
    return int(match[1]) if match else default
