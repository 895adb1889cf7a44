"""Lay out lines of text in nested boxes, which are rendered to a single string only at the end.

Nesting a box never copies its lines, so layout time is independent of a page's nesting depth.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from typing import NamedTuple

# Cells wider than this overflow instead of widening their column, and the rest of the row wraps below them.
MAX_COLUMN_WIDTH = 80
_COLUMN_GAP = 2

_EXTRA_SPACE = re.compile(r"[ \t\n\f]+")


class Box(NamedTuple):
    """A single line of text, or a list of ``(row, column, box)`` children positioned relative to this box."""

    content: str | list[tuple[int, int, Box]]
    width: int
    height: int


class Cell(NamedTuple):
    box: Box
    columns: int = 1
    rows: int = 1


class Flow:
    """A top-to-bottom box builder. Widths are only ``measured`` when content may be placed to the right."""

    def __init__(self, measured: bool):
        self._measured = measured
        self._placed: list[tuple[int, int, Box]] = []
        self._line: list[str] = []
        self._height = self._blank_lines = 0
        self._wants_gap = False

    def write(self, text: str, preserve_spaces: bool, preserve_newlines: bool) -> None:
        for index, part in enumerate(text.split("\n") if preserve_newlines else [text]):
            if index:
                self.break_line()
            if not preserve_spaces:
                if "  " in part or not part.isprintable():
                    part = _EXTRA_SPACE.sub(" ", part)
                if not self._line or self._line[-1].endswith(" "):
                    part = part.lstrip(" ")
            if part:
                self._line.append(part)

    def break_line(self) -> None:
        line, self._line = "".join(self._line).rstrip(" "), []
        if line:
            self.add(Box(line, _display_width(line) if self._measured else 0, 1))
        else:
            self._blank_lines += 1

    def add(self, box: Box) -> None:
        if box.height:
            row = self._height and self._height + max(
                self._blank_lines, self._wants_gap
            )
            self._placed.append((row, 0, box))
            self._height, self._blank_lines, self._wants_gap = (
                row + box.height,
                0,
                False,
            )

    def end_block(self, add_margin: bool = False) -> None:
        if self._line:
            self.break_line()
        self._wants_gap |= add_margin

    def finish(self) -> Box:
        """Return the completed box, without leading or trailing blank lines."""
        self.end_block()
        return _bounding_box(self._placed)


def _bounding_box(children: list[tuple[int, int, Box]]) -> Box:
    width = max((column + box.width for _, column, box in children), default=0)
    return Box(
        children, width, max((row + box.height for row, _, box in children), default=0)
    )


def _display_width(line: str) -> int:
    """Return the number of columns a line occupies in a monospace font."""
    if line.isascii():
        return len(line)
    visible_chars = (
        c for c in line if not unicodedata.combining(c) and c != "\N{SOFT HYPHEN}"
    )
    return sum(1 + (unicodedata.east_asian_width(c) in "WF") for c in visible_chars)


def hanging_indent(box: Box, marker: str) -> Box:
    """Indent a box by the width of ``marker`` and place the marker before its first line."""
    return (
        _bounding_box([(0, 0, Box(marker, len(marker), 1)), (0, len(marker), box)])
        if box.height
        else box
    )


def align_table(rows: list[list[Cell]]) -> Box:
    """Lay out a table so that all cells in a column start at the same offset."""
    indexed_rows: list[list[tuple[int, Cell]]] = []
    cells_by_column, span_ends = defaultdict(list), {}
    for row_index, row in enumerate(rows):
        indexed_rows.append([])
        column = 0
        for cell in row:
            while column in span_ends and span_ends[column][0] > row_index:
                column = span_ends[column][1]
            indexed_rows[-1].append((column, cell))
            cells_by_column[column].append(cell)
            span_ends[column] = (row_index + cell.rows, column + cell.columns)
            column += cell.columns

    offsets, offset = defaultdict(int), 0
    for column in sorted(
        {0} | {column + cell.columns for row in indexed_rows for column, cell in row}
    ):
        offset = offsets[column] = max(offset, offsets[column])
        for box, colspan, _ in cells_by_column[column]:
            width = min(box.width, MAX_COLUMN_WIDTH) + _COLUMN_GAP if box.height else 0
            offsets[column + colspan] = max(offsets[column + colspan], offset + width)

    children, bottom = [], 0
    for row in indexed_rows:
        top, next_free_offset = bottom, 0
        for column, (box, *_) in row:
            if box.height:
                top = bottom if offsets[column] < next_free_offset else top
                children.append((top, offsets[column], box))
                bottom = max(bottom, top + box.height)
                next_free_offset = offsets[column] + box.width + _COLUMN_GAP
    return _bounding_box(children)


def render_box(page: Box, max_padding: int) -> str:
    """Render a box as text. If total padding would exceed ``max_padding``, cap each gap at two spaces."""
    lines = [[] for _ in range(page.height)]
    line_widths = [0] * page.height
    stack = [(0, 0, page)]
    while stack:
        row, column, (content, width, _) = stack.pop()
        if isinstance(content, str):
            lines[row].append((column - line_widths[row], content))
            line_widths[row] = column + width
        else:
            stack += [
                (row + row_offset, column + col_offset, box)
                for row_offset, col_offset, box in reversed(content)
            ]
    max_gap = (
        max_padding
        if sum(gap for line in lines for gap, _ in line) <= max_padding
        else _COLUMN_GAP
    )
    return "\n".join(
        "".join(" " * min(gap, max_gap) + text for gap, text in line) for line in lines
    )
