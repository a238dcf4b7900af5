"""Extract the visible text of web pages with a text-browser layout: block spacing, list markers and aligned tables."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.llm.html_tree import (
    BLOCK_TAGS,
    CELLS,
    HEADING_TAGS,
    LISTS,
    ROW_GROUPS,
    Element,
    tag_set,
    parse_visible_tree,
)
from shelfcast.llm.texts import map_texts

# Blocks that browsers render with a margin, and elements whose whitespace they preserve.
MARGIN_TAGS = (
    HEADING_TAGS | LISTS | tag_set("blockquote dl figure hr listing p pre table xmp")
)
PREFORMATTED_TAGS = tag_set("listing pre textarea xmp")
BLOCK_DISPLAYS = tag_set("block flex flow-root grid list-item table table-row")
INDENT = "  "
COLUMN_GAP = 2
# A wider cell overflows its column, so that one long cell does not pad every other row.
MAX_COLUMN_WIDTH = 80
MAX_CELL_SPAN = 100
SPACES = re.compile(r"  +")
LEADING_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")
# Roman numeral symbols in descending order of value.
ROMAN_NUMERALS = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)


class _LineBuffer:
    """Accumulates text into lines. Blank lines and spaces are deferred until the next write, so margins collapse."""

    def __init__(self):
        self.lines: list[str] = []
        self.parts: list[str] = []
        self.owes_blank = self.owes_space = False

    def write(self, text: str) -> None:
        if self.owes_blank and self.lines and self.lines[-1]:
            self.lines.append("")
        self.parts.append(f" {text}" if self.owes_space and self.parts else text)
        self.owes_blank = self.owes_space = False

    def flow(self, text: str) -> None:
        text = text.replace("\n", " ").replace("\t", " ").replace("\f", " ")
        self.owes_space |= text.startswith(" ")
        if stripped := text.strip(" "):
            self.write(SPACES.sub(" ", stripped) if "  " in stripped else stripped)
            self.owes_space = text.endswith(" ")

    def verbatim(self, text: str) -> None:
        *complete_lines, remainder = text.split("\n")
        for line in complete_lines:
            self.write(line)
            self.new_line()
        if remainder:
            self.write(remainder)

    def new_line(self) -> None:
        self.lines.append("".join(self.parts).replace("\xa0", " ").rstrip())
        self.parts = []

    def end_block(self, has_margin: bool = False) -> None:
        if self.parts:
            self.new_line()
        self.owes_blank |= has_margin

    def text(self) -> str:
        self.end_block()
        return "\n".join(self.lines).strip("\n")


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = LEADING_NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _format_ordinal(number: int, style: str) -> str:
    """Format a list item number as letters or Roman numerals per its ``type`` attribute, falling back to digits."""
    formatted = ""
    if style in ("a", "A"):
        while number > 0:
            number, letter = divmod(number - 1, 26)
            formatted = chr(ord("a") + letter) + formatted
    elif style in ("i", "I") and 0 < number < 4000:
        for numeral, value in ROMAN_NUMERALS.items():
            count, number = divmod(number, value)
            formatted += numeral * count
    return (formatted.upper() if style.isupper() else formatted) or str(number)


def _display_width(line: str) -> int:
    """Return the width of a line in monospace columns."""
    if line.isascii():
        return len(line)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in line
        if not unicodedata.combining(char)
    )


def _filter_by_tag(nodes: list, tags: frozenset[str] | set[str]) -> list[Element]:
    return [node for node in nodes if getattr(node, "tag", None) in tags]


def _render_nodes(nodes: list, preformatted: bool, in_list_item: bool = False) -> str:
    buffer = _LineBuffer()
    _render_children(
        Element("body", children=nodes), buffer, preformatted, in_list_item
    )
    return buffer.text()


def _layout_cells(
    row_group: Element, preformatted: bool
) -> Iterator[list[tuple[int, int, list[str]]]]:
    """Yield each row of a row group as a list of (start column, exclusive end column, lines) tuples, one per cell."""
    # Maps a cell's start column to its exclusive end row and end column, to track cells that span later rows.
    spans = {}
    for row_index, row in enumerate(row_group.children):
        cells, column = [], 0
        for cell in row.children if getattr(row, "tag", None) == "tr" else [row]:
            cell = (
                cell
                if getattr(cell, "tag", None) in CELLS
                else Element("td", children=[cell])
            )
            while column in spans and spans[column][0] > row_index:
                column = spans[column][1]
            end = column + min(
                max(_get_int_attribute(cell, "colspan", 1), 1), MAX_CELL_SPAN
            )
            spans[column] = (
                row_index
                + min(
                    _get_int_attribute(cell, "rowspan", 1) or MAX_CELL_SPAN,
                    MAX_CELL_SPAN,
                ),
                end,
            )
            cells.append(
                (column, end, _render_nodes(cell.children, preformatted).split("\n"))
            )
            column = end
        yield cells


def _render_table_lines(table: Element, preformatted: bool) -> Iterator[str]:
    """Yield any content outside the table's rows, followed by the rows with their columns aligned."""
    non_row_nodes = [
        node for node in table.children if getattr(node, "tag", None) not in ROW_GROUPS
    ]
    yield _render_nodes(
        sorted(non_row_nodes, key=lambda node: getattr(node, "tag", None) == "caption"),
        False,
    )
    row_groups = sorted(
        _filter_by_tag(table.children, ROW_GROUPS),
        key=lambda group: ("thead", "tbody", "tfoot").index(group.tag),
    )
    rows = [row for group in row_groups for row in _layout_cells(group, preformatted)]
    offsets, max_offset = defaultdict(int), 0
    for column, end, lines in sorted(
        (cell for row in rows for cell in row), key=lambda cell: cell[1]
    ):
        max_offset = max(
            max_offset,
            offsets[column]
            + min(max(map(_display_width, lines)), MAX_COLUMN_WIDTH)
            + COLUMN_GAP,
        )
        offsets[end] = max_offset
    for row in rows:
        for cell_lines in zip_longest(*(lines for _, _, lines in row)):
            parts, line_width = [], 0
            for (column, _, _), cell_line in zip(row, cell_lines, strict=True):
                if cell_line:
                    parts.append(
                        " "
                        * max(
                            offsets[column] - line_width,
                            COLUMN_GAP if line_width else 0,
                        )
                        + cell_line
                    )
                    line_width += _display_width(parts[-1])
            yield "".join(parts)


def _render_children(
    parent: Element, buffer: _LineBuffer, preformatted: bool, in_list_item: bool
) -> None:
    step, number = (
        (-1, len(_filter_by_tag(parent.children, {"li"})))
        if "reversed" in parent.attributes
        else (1, 1)
    )
    number = _get_int_attribute(parent, "start", number)
    for index, node in enumerate(parent.children):
        if isinstance(node, Element):
            marker = "* "
            if (parent.tag, node.tag) == ("ol", "li"):
                number = _get_int_attribute(node, "value", number)
                style = node.attributes.get("type", parent.attributes.get("type", "1"))
                marker = f"{_format_ordinal(number, style)}. "
                number = number + step
            _render_element(node, buffer, preformatted, in_list_item, marker)
        elif preformatted:
            buffer.verbatim(
                node.removeprefix("\n")
                if index == 0 and parent.tag in PREFORMATTED_TAGS
                else node
            )
        else:
            buffer.flow(node)


def _render_element(
    element: Element,
    buffer: _LineBuffer,
    preformatted: bool,
    in_list_item: bool,
    marker: str,
) -> None:
    tag = element.tag
    display = element.style.get("display")
    white_space = element.style.get("white-space")
    is_block = (
        display in BLOCK_DISPLAYS
        if display
        else tag in BLOCK_TAGS or tag in ("caption", "option", "textarea")
    )
    has_margin = tag in MARGIN_TAGS and not (in_list_item and tag in LISTS)
    preformatted = (
        white_space.startswith("pre")
        if white_space
        else preformatted or tag in PREFORMATTED_TAGS
    )
    if is_block:
        buffer.end_block(has_margin)
    if tag == "br":
        buffer.new_line()
    elif tag == "table":
        buffer.verbatim(
            "\n".join(filter(None, _render_table_lines(element, preformatted)))
        )
    elif is_block and tag in ("li", "dd", "blockquote"):
        prefix = marker if tag == "li" else INDENT
        if text := _render_nodes(element.children, preformatted, tag == "li"):
            buffer.verbatim(prefix + text.replace("\n", "\n" + " " * len(prefix)))
    else:
        _render_children(element, buffer, preformatted, in_list_item)
    if is_block:
        buffer.end_block(has_margin)
    buffer.owes_space |= display == "table-cell"


def render_text(html: str) -> str:
    """Return all visible text of a page, including navigation and footers."""
    return _render_nodes(parse_visible_tree(html).children, False)


def _render_pages(pages: pa.Array) -> pa.Array:
    return pa.array(map(render_text, pages.to_pylist()), pa.string())


def extract_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add or replace a ``text`` column with the visible text of each full page.

    Paragraphs and headings are separated by a blank line and other blocks by a line break. List items get a
    bullet or number and a hanging indent, and table cells are padded into columns. Scripts, styles, templates,
    comments and content hidden by an attribute, an inline style or a simple CSS rule are dropped.

    Malformed HTML never raises. A null or empty page gives an empty string. Rows are rendered independently.
    """
    return pages.withColumn("text", map_texts(html_column, _render_pages, "string"))
