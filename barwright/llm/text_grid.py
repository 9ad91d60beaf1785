"""Render table cells as column-aligned monospace text."""

import bisect
import itertools
import unicodedata
from collections import defaultdict, deque
from collections.abc import Iterator
from typing import NamedTuple

COLUMN_GAP = 2


class Cell(NamedTuple):
    """A table cell with its text lines, column span and row span."""

    lines: list[str]
    n_columns: int = 1
    n_rows: int = 1


class _PlacedCell(NamedTuple):
    first_column: int
    end_column: int
    lines: list[str]


def render_grid(rows: list[list[Cell]], max_width: int) -> list[str]:
    """Render rows as lines of text, left-aligning the cells of each column.

    A row's last cell can overflow safely, so it widens its column to at most `max_width`.
    """
    grid = list(_place_cells(rows))
    column_offsets = _column_starts(grid, max_width)
    lines = []
    for cells in grid:
        if len(cells) == 1 and not column_offsets[cells[0].first_column]:
            lines += cells[0].lines
            continue
        line_segments: list[list[str]] = [
            [] for _ in range(max((len(c.lines) for c in cells), default=0))
        ]
        line_widths = [0] * len(line_segments)
        for cell in cells:
            start = column_offsets[cell.first_column]
            for n, text in enumerate(cell.lines):
                line_segments[n].append(" " * (start - line_widths[n]) + text)
                line_widths[n] = start + width_of(text)
        lines += ["".join(segments).rstrip(" ") for segments in line_segments]
    return lines


def wrap(line: str, width: int) -> list[str]:
    """Wrap a line at spaces to fit `width`, splitting only words that exceed that width."""
    if width_of(line) <= width:
        return [line]
    offsets = list(itertools.accumulate(map(width_of, line), initial=0))
    lines, start = [], 0
    while (
        end := max(bisect.bisect(offsets, offsets[start] + width) - 1, start + 1)
    ) < len(line):
        space_index = line.rfind(" ", start + 1, end + 1)
        lines.append(line[start : end if space_index < 0 else space_index].rstrip(" "))
        start = end if space_index < 0 else space_index + 1
    return [*filter(None, lines), line[start:]]


def width_of(text: str) -> int:
    """Return the monospace display width. Wide characters count as 2, combining ones as 0."""
    if text.isascii():
        return len(text)
    base_chars = (
        character for character in text if not unicodedata.combining(character)
    )
    return sum(1 + (unicodedata.east_asian_width(c) in ("W", "F")) for c in base_chars)


def _place_cells(rows: list[list[Cell]]) -> Iterator[list[_PlacedCell]]:
    """Assign columns to each row's non-empty cells, skipping columns occupied by row spans."""
    row_spans: list[tuple[int, int, int]] = []
    for row_number, cells in enumerate(rows):
        row_spans = sorted(span for span in row_spans if span[2] > row_number)
        occupied, placed, column = deque(row_spans), [], 0
        for cell in cells:
            while occupied and occupied[0][0] <= column:
                column = max(column, occupied.popleft()[1])
            end = column + max(cell.n_columns, 1)
            if cell.n_rows > 1:
                row_spans.append((column, end, row_number + cell.n_rows))
            if cell.lines:
                placed.append(_PlacedCell(column, end, cell.lines))
            column = end
        yield placed


def _column_starts(grid: list[list[_PlacedCell]], max_width: int) -> dict[int, int]:
    """Compute the offset of each column where a cell starts or ends, so that every cell fits."""
    start_columns = {cell.first_column for cells in grid for cell in cells}
    max_start_column = max(start_columns, default=0)
    spans_by_end: dict[int, set[tuple[int, int]]] = defaultdict(set)
    for cells in grid:
        for cell in cells:
            if cell.end_column <= max_start_column:
                width = max(map(width_of, cell.lines))
                width = min(width, max_width) if cell is cells[-1] else width
                spans_by_end[cell.end_column].add((cell.first_column, width))
    offsets, offset = {}, 0
    for column in sorted(start_columns | spans_by_end.keys()):
        end_offsets = (
            offsets[start] + width + COLUMN_GAP for start, width in spans_by_end[column]
        )
        offset = offsets[column] = max([offset, *end_offsets])
    return offsets
