"""Render an HTML element tree as plain text."""

import re
import textwrap
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field

from weekglass.llm.html import elements
from weekglass.llm.html.elements import Element
from weekglass.llm.html.markers import Markers

# Limits on padding, which could otherwise be far larger than the page itself. Text is never truncated.
MAX_INDENT = 40
MAX_CELL_WIDTH = 80
MAX_COLUMNS = 64

CELL_SEPARATOR = " | "
_WHITE_SPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_WRAPPER = textwrap.TextWrapper(
    MAX_CELL_WIDTH, break_long_words=False, break_on_hyphens=False
)

# Block-level `display` values, and whether each `white-space` value preserves line breaks.
_BLOCK_DISPLAYS = {
    "block",
    "flex",
    "flow-root",
    "grid",
    "list-item",
    "table",
    "table-row",
}
_PRESERVES_NEWLINES = {
    "normal": False,
    "nowrap": False,
    "pre": True,
    "pre-line": True,
    "pre-wrap": True,
    "break-spaces": True,
}


def render(root: Element) -> str:
    """Render a tree as text, using an explicit stack of generators to support any nesting depth."""
    layout = _Layout()
    stack = [layout.visit(root)]
    while stack:
        child = next(stack[-1], None)
        if child is None:
            stack.pop()
        elif isinstance(child, str):
            layout.write(child)
        else:
            stack.append(layout.visit(child))
    return "\n".join(_join_line_parts(layout.lines))


@dataclass(slots=True)
class _Cell:
    first_line: int
    end_line: int
    columns: int
    rows: int
    indent: int


@dataclass(slots=True)
class _Table:
    rows: list[list[_Cell]] = field(default_factory=list)
    holds_table: bool = False
    has_headings: bool = False


class _Layout:
    """Buffer of output lines, each stored as [indent, *parts]. Breaks and spaces are deferred until text follows."""

    def __init__(self) -> None:
        self.lines: list[list[str]] = []
        self._breaks = 0
        self._space = False
        self._preformatted = False
        self._indent, self._marked_indent = "", None
        self._lists: list[Markers] = []
        self._tables: list[_Table] = []

    def visit(self, element: Element) -> Iterator:
        """Return an iterator over the children that runs the element's enter and exit logic as it is consumed."""
        if element.tag == "br":
            self._breaks += 1
        is_block = (
            element.tag in elements.BLOCKS
            or element.style.get("display") in _BLOCK_DISPLAYS
        )
        children = self._block(element) if is_block else iter(element.children)
        default_preformatted = (
            self._preformatted or element.tag in elements.PREFORMATTED
        )
        preformatted = _PRESERVES_NEWLINES.get(
            element.style.get("white-space"), default_preformatted
        )
        return (
            children
            if preformatted == self._preformatted
            else self._with_other_spacing(children)
        )

    def write(self, text: str) -> None:
        if self._preformatted:
            for i, line in enumerate(text.split("\n")):
                self._breaks += i > 0
                self._put(line)
        else:
            text = _WHITE_SPACE.sub(" ", text)
            self._space |= text.startswith(" ")
            self._put(text.strip(" "))
            self._space |= text.endswith(" ")

    def _put(self, text: str) -> None:
        if not text:
            return
        if self._breaks or not self.lines:
            self.lines += [[""] for _ in range(self._breaks - 1 if self.lines else 0)]
            self.lines.append([self._marked_indent or self._indent])
        elif self._space:
            self.lines[-1].append(" ")
        self.lines[-1].append(text.replace("\xa0", " "))
        self._breaks, self._space, self._marked_indent = 0, False, None

    def _with_other_spacing(self, children: Iterator) -> Iterator:
        self._preformatted = not self._preformatted
        yield from children
        self._preformatted = not self._preformatted

    def _block(self, element: Element) -> Iterator:
        tag = element.tag
        breaks = (
            2
            if tag in elements.SPACED_BLOCKS
            and not (tag in elements.LISTS and self._lists)
            else 1
        )
        self._breaks = max(self._breaks, breaks)
        if tag in elements.LISTS:
            self._lists.append(Markers.of(element))
            yield from element.children
            self._lists.pop()
        elif tag in elements.PREFORMATTED:
            first, *rest = element.children or [""]
            yield from (
                first.removeprefix("\n") if isinstance(first, str) else first,
                *rest,
            )
        elif tag == "li":
            yield from self._indented(
                element, (self._lists[-1] if self._lists else Markers()).take(element)
            )
        elif tag in ("dd", "blockquote"):
            yield from self._indented(element, "  ")
        elif tag == "table":
            yield from self._table(element)
        elif tag in elements.TABLE_PARTS:
            yield from self._table_part(element)
        else:
            yield from element.children
        self._breaks = max(self._breaks, breaks)

    def _indented(self, element: Element, marker: str) -> Iterator:
        indent = self._indent
        pending_prefix = self._marked_indent
        self._marked_indent = (pending_prefix or indent) + (
            marker if len(indent) < MAX_INDENT else ""
        )
        self._indent = " " * len(self._marked_indent)
        yield from element.children
        self._indent, self._marked_indent = (
            indent,
            self._marked_indent and pending_prefix,
        )

    def _table(self, element: Element) -> Iterator:
        """Write the cells stacked vertically, then reformat them as a grid unless this is a layout table."""
        if self._tables:
            self._tables[-1].holds_table = True
        self._tables.append(table := _Table())
        first_line = len(self.lines)
        yield from element.children
        self._tables.pop()
        if not table.holds_table and (grid := _format_table(table, self.lines)):
            cell_line_indices = {
                i
                for row in table.rows
                for cell in row
                for i in range(cell.first_line, cell.end_line)
            }
            captions = [
                self.lines[i]
                for i in range(first_line, len(self.lines))
                if i not in cell_line_indices
            ]
            table_lines = [*_get_cell_lines(captions, len(self._indent)), *grid]
            start = next(
                i for i in range(first_line, len(self.lines)) if len(self.lines[i]) > 1
            )
            first_prefix = self.lines[start][0][: len(self._indent)]
            self.lines[start:] = [
                [self._indent if i else first_prefix, text]
                for i, text in enumerate(table_lines)
            ]

    def _table_part(self, element: Element) -> Iterator:
        rows = self._tables[-1].rows
        first_line = len(self.lines)
        self._tables[-1].has_headings |= element.tag in ("caption", "th")
        if element.tag == "tr":
            rows.append([])
        yield from element.children
        if element.tag in elements.CELLS:
            spans = (
                max(element.integer(name, 1), 1) for name in ("colspan", "rowspan")
            )
            rows[-1].append(
                _Cell(first_line, len(self.lines), *spans, len(self._indent))
            )


def _format_table(table: _Table, lines: list[list[str]]) -> list[str] | None:
    """Return the rows with aligned columns, or None if the cells are too wide or too many for a data table.

    A table with headings is assumed to be a data table, so its long cells are word-wrapped to fit their columns.
    """
    placed_rows = []
    occupied_until = [0] * MAX_COLUMNS
    for row_index, row in enumerate(table.rows):
        column, cells = 0, {}
        for cell in row:
            while column < MAX_COLUMNS and occupied_until[column] > row_index:
                column += 1
            cell_lines, end = (
                _get_cell_lines(lines[cell.first_line : cell.end_line], cell.indent),
                column + cell.columns,
            )
            if table.has_headings:
                cell_lines = [part for line in cell_lines for part in _wrap_line(line)]
            if end > MAX_COLUMNS or any(
                len(line) > MAX_CELL_WIDTH for line in cell_lines
            ):
                return None
            cells[column, end], occupied_until[column:end] = (
                cell_lines,
                [row_index + cell.rows] * cell.columns,
            )
            column = end
        placed_rows.append(cells)

    # Offset each column far enough to fit every cell that ends before it.
    offsets = [0] * (MAX_COLUMNS + 1)
    min_widths = {
        (end, column, _display_width(line))
        for cells in placed_rows
        for (column, end), cell_lines in cells.items()
        for line in cell_lines
    }
    for end, column, width in sorted(
        min_widths | {(column + 1, column, 0) for column in range(MAX_COLUMNS)}
    ):
        offsets[end] = max(offsets[end], offsets[column] + width + len(CELL_SEPARATOR))

    grid = []
    for cells in placed_rows:
        for line_index in range(max(map(len, cells.values()), default=0)):
            line = ""
            for (column, _), cell_lines in cells.items():
                separator = (
                    CELL_SEPARATOR.rjust(offsets[column] - _display_width(line))
                    if column
                    else ""
                )
                line += separator + "".join(cell_lines[line_index : line_index + 1])
            grid.append(line)
    return grid


def _get_cell_lines(lines: list[list[str]], indent: int) -> list[str]:
    return [line[indent:] for line in _join_line_parts(lines) if line]


def _wrap_line(line: str) -> list[str]:
    return _WRAPPER.wrap(line) if len(line) > MAX_CELL_WIDTH else [line]


def _join_line_parts(lines: list[list[str]]) -> list[str]:
    return ["".join(parts).rstrip(" ") for parts in lines]


def _display_width(text: str) -> int:
    """Return the number of columns `text` occupies in a monospace font."""
    if text.isascii():
        return len(text)
    return sum(
        (not unicodedata.combining(char)) + (unicodedata.east_asian_width(char) in "WF")
        for char in text
    )
