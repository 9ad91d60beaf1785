"""Test HTML layout against a naive reference renderer that takes a tree instead of parsing HTML."""

import random
import re
from typing import NamedTuple

import pytest

from barwright.llm.html_text import render

NEW_LINE, BLANK_LINE = 1, 2

HIDDEN_ATTRIBUTES = [" hidden", " style='display:none'", " class=gone"]
STYLESHEET = "<style>.gone { display: none } .ghost { visibility: hidden }</style>"

# Allowed child tags for each generated element.
FLOW_TAGS = ["text", "text", "b", "div", "h2", "ul", "ol", "table", "blockquote"]
ALLOWED_CHILDREN = {
    **dict.fromkeys(("b", "h2"), ["text", "text", "b"]),
    **dict.fromkeys(("ul", "ol"), ["li"]),
    **dict.fromkeys(("div", "blockquote", "li", "td"), FLOW_TAGS),
    "table": ["tr"],
    "tr": ["td"],
}


class Node(NamedTuple):
    tag: str
    attribute: str
    children: list


def random_node(rng: random.Random, tag: str, depth: int) -> Node | str:
    if tag == "text":
        return "w" * rng.randint(1, 6) + " "
    child_tags = [
        t for t in ALLOWED_CHILDREN[tag] if depth > 0 or t in ("text", "li", "tr", "td")
    ]
    children = [
        random_node(rng, rng.choice(child_tags), depth - 1)
        for _ in range(rng.randint(0, 3))
    ]
    return Node(
        tag, rng.choice([*HIDDEN_ATTRIBUTES, " class=ghost"] + [""] * 30), children
    )


def render_html(rng: random.Random, node: Node | str) -> str:
    if isinstance(node, str):
        return node
    omit_end_tag = node.tag in ("li", "tr", "td") and rng.random() < 0.5
    inner_html = "".join(render_html(rng, child) for child in node.children)
    return f"<{node.tag}{node.attribute}>{inner_html}" + (
        "" if omit_end_tag else f"</{node.tag}>"
    )


def remove_hidden_nodes(node: Node, is_invisible: bool = False) -> Node:
    is_invisible |= "ghost" in node.attribute
    visible_children = [
        child if isinstance(child, str) else remove_hidden_nodes(child, is_invisible)
        for child in node.children
        if not (
            is_invisible
            if isinstance(child, str)
            else child.attribute in HIDDEN_ATTRIBUTES
        )
    ]
    return node._replace(children=visible_children)


def render_flow(node: Node | str, in_list_item: bool, marker: str = "  ") -> list:
    """Flatten a node into words, line breaks and lists of rendered lines."""
    if isinstance(node, str):
        return [node]
    if node.tag == "table":
        content = [
            render_table_lines(
                [list(map(plain_lines, row.children)) for row in node.children]
            )
        ]
    elif node.tag in ("li", "blockquote"):
        lines = [line and " " * len(marker) + line for line in plain_lines(node)]
        content = [[marker + line[len(marker) :] for line in lines[:1]] + lines[1:]]
    else:
        marker_format = {"ul": "* ", "ol": "{}. "}.get(node.tag, "  ")
        numbered = enumerate(node.children, 1)
        content = [
            item
            for n, child in numbered
            for item in render_flow(child, in_list_item, marker_format.format(n))
        ]
    is_tight = node.tag in ("div", "li") or (in_list_item and node.tag in ("ul", "ol"))
    breaks = [] if node.tag == "b" else [NEW_LINE if is_tight else BLANK_LINE]
    return [*breaks, *content, *breaks]


def plain_lines(node: Node) -> list[str]:
    text, pending_newlines = "", 0
    for item in (
        item for child in node.children for item in render_flow(child, node.tag == "li")
    ):
        if isinstance(item, int):
            pending_newlines = max(pending_newlines, item)
        elif item:
            text += "\n" * pending_newlines * bool(text) + (
                item if isinstance(item, str) else "\n".join(item)
            )
            pending_newlines = 0
    return [line.rstrip() for line in text.splitlines()]


def render_table_lines(rows: list[list[list[str]]]) -> list[str]:
    def get_column_width(column: int) -> int:
        cells = (row[column] for row in rows if column < len(row))
        return max((len(line) + 2 for cell in cells for line in cell), default=0)

    return [
        "".join(
            "".join(cell[n : n + 1]).ljust(get_column_width(c))
            for c, cell in enumerate(row)
        ).rstrip()
        for row in rows
        for n in range(max(map(len, row), default=0))
    ]


def test_generated_pages_match_reference_renderer():
    rng, n_long_pages = random.Random(11), 0
    for _ in range(1_500):
        page = Node(
            "div", "", [random_node(rng, rng.choice(FLOW_TAGS), 5) for _ in range(3)]
        )
        html = render_html(rng, page)
        expected = plain_lines(remove_hidden_nodes(page))
        assert (
            render(rng.choice([STYLESHEET + html, html + STYLESHEET])).splitlines()
            == expected
        ), html
        n_long_pages += len(expected) > 10
    assert n_long_pages > 100


@pytest.mark.parametrize("opening", ["<font>", "<div>", "<table><td>", "<b><div></b>"])
def test_rendering_is_independent_of_nesting_depth(opening):
    fragment = (
        "<ul><li>a<ol><li>b</ol></ul><table><tr><td>c<td>d<tr><td>long<td>e</table><pre> f  g</pre>"
        "<div hidden><div>x</div>secret</div><span style=visibility:hidden>secret</span>"
    )
    expected = "* a\n  1. b\n\nc     d\nlong  e\n\n f  g"
    assert (
        render(opening * 5 + fragment) == render(opening * 5_000 + fragment) == expected
    )


def test_many_columns_stay_aligned_with_wide_cells():
    rng = random.Random(2)
    rows = [
        [f"@{n} " + "word " * rng.choice([0, 3, 60]) for n in range(100)]
        for _ in range(4)
    ]
    text = render("<table>" + "".join("<tr><td>" + "<td>".join(row) for row in rows))
    column_offsets = [
        [m.start() for m in re.finditer("@", line)] for line in re.findall("@.*", text)
    ]
    assert column_offsets == [column_offsets[0]] * 4 and len(column_offsets[0]) == 100
    assert text.count("word") == str(rows).count("word")


def test_wraps_all_cells_except_last_in_row():
    html = "<table><tr><td>aa bb ccccccc<td>dd ee ff<tr><td>漢字漢<td>g</table>"
    assert render(html, cell_width=5) == "aa bb  dd ee ff\nccccc\ncc\n漢字   g\n漢"
