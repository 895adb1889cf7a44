"""Render HTML pages as visible plain text, preserving their layout.

Block elements start new lines and paragraphs are separated by a blank line. List items get markers and a hanging
indent, table cells are aligned in columns, and preformatted text keeps its whitespace. Visibility is
determined by element defaults, the ``hidden`` attribute, inline styles and the page's embedded stylesheets.
The body is always treated as visible, since pages only hide it until their scripts have run.
"""

from __future__ import annotations

import re
from collections.abc import Generator, Iterable, Iterator
from functools import partial
from itertools import groupby
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from epiweave.llm.html_boxes import Cell, Flow, align_table, hanging_indent, render_box
from epiweave.llm.html_styles import apply_styles
from epiweave.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    TABLE_STRUCTURE,
    Element,
    parse,
    tag_set,
)
from epiweave.llm.texts import map_text_batches

MAX_PADDING = 16 << 20

# Default browser rendering of each element.
_HIDDEN_TAGS = tag_set(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title video"
)
_MARGIN_TAGS = (
    HEADINGS | LISTS | tag_set("blockquote dl figure hr listing p pre table xmp")
)
_PREFORMATTED = tag_set("listing pre textarea xmp")
_ROLE_OF_TAG = {
    **dict.fromkeys(BLOCKS | tag_set("caption optgroup option"), "block"),
    **dict.fromkeys(ROW_GROUPS | tag_set("tr"), "rows"),
    **dict.fromkeys(CELLS, "cell"),
    "table": "table",
}
# Any other CSS display value is treated as inline if it starts with "inline", and as a block otherwise.
_ROLE_OF_DISPLAY = {
    **dict.fromkeys(
        tag_set("table-row table-row-group table-header-group table-footer-group"),
        "rows",
    ),
    **dict.fromkeys(tag_set("table inline-table"), "table"),
    "table-cell": "cell",
    "contents": "inline",
    "none": "none",
}

_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")
# The digits 0 to 9 in Roman numerals, and the letters for one, five and ten at each decimal place.
_ROMAN_DIGITS = ("", "i", "ii", "iii", "iv", "v", "vi", "vii", "viii", "ix")
_ROMAN_PLACES = ("m??", "cdm", "xlc", "ivx")

# A layout step is a generator that yields its sub-steps and receives their results (see _run).
_Step = Generator["_Step", Any, Any]


def extract_text(pages: DataFrame, max_padding: int = MAX_PADDING) -> DataFrame:
    """Add a ``text`` column with the visible text of each row's full ``html``.

    Every row, including duplicates, is rendered independently, even if its markup is very long, deeply nested,
    malformed or truncated. Null pages and pages with no visible content produce an empty string. Other columns
    are preserved regardless of their names, and an empty input returns an empty DataFrame.

    Args:
        max_padding: Maximum number of padding spaces per page, since indentation can grow quadratically on
            adversarial input. A page over the limit keeps all its text, lines and cells, but uses two spaces per gap.
    """
    return pages.withColumn(
        "text", map_text_batches(partial(_render_all, max_padding), "string", "html")
    )


def _render_all(max_padding: int, pages: pa.StringArray) -> pa.StringArray:
    return pa.array(
        (render(page, max_padding) for page in pages.to_pylist()), pa.string()
    )


def render(page: str, max_padding: int = MAX_PADDING) -> str:
    page = (
        page.removeprefix("\N{BYTE ORDER MARK}")
        .replace("\0", "")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
    )
    parsed = parse(page)
    apply_styles(parsed)
    text = render_box(
        _run(
            _build_box(
                _visible_children(parsed.body, _InheritedStyle()), measured=False
            )
        ),
        max_padding,
    )
    return text.replace("\N{NO-BREAK SPACE}", " ").replace("\N{SOFT HYPHEN}", "")


def _run(root_step: _Step) -> Any:
    """Run nested steps on an explicit stack to avoid Python's recursion limit."""
    stack, result = [root_step], None
    while stack:
        try:
            stack.append(stack[-1].send(result))
            result = None
        except StopIteration as stop:
            stack.pop()
            result = stop.value
    return result


class _InheritedStyle(NamedTuple):
    """Style state that descendants inherit from an element."""

    is_visible: bool = True
    keeps_spaces: bool = False
    keeps_breaks: bool = False
    in_list: bool = False
    in_table: bool = False


class _RenderNode(NamedTuple):
    node: Element | str
    role: str
    style: _InheritedStyle
    marker: str = "- "


def _to_render_node(node: Element | str, style: _InheritedStyle) -> _RenderNode:
    if isinstance(node, str):
        return _RenderNode(node, "text" if node.strip(" \t\n\f") else "space", style)
    tag, attributes = node.tag, node.attributes
    is_hidden = "hidden" in attributes or (tag == "dialog" and "open" not in attributes)
    role = "none" if is_hidden else _ROLE_OF_TAG.get(tag, "inline")
    if tag in _PREFORMATTED:
        style = style._replace(keeps_spaces=True, keeps_breaks=True)
    for name, value in node.style.items():
        if name == "display":
            role = _ROLE_OF_DISPLAY.get(
                value, "inline" if value.startswith("inline") else "block"
            )
        elif name == "white-space":
            keeps_breaks = value.startswith(("pre", "break"))
            style = style._replace(
                keeps_spaces=keeps_breaks and value != "pre-line",
                keeps_breaks=keeps_breaks,
            )
        elif value in ("collapse", "hidden", "visible"):
            style = style._replace(is_visible=value == "visible")
    return _RenderNode(node, "none" if tag in _HIDDEN_TAGS else role, style)


def _visible_children(parent: Element, style: _InheritedStyle) -> list[_RenderNode]:
    """Return render nodes for the displayed children, assigning markers to ordered list items."""
    children = parent.children
    if parent.tag == "details" and "open" not in parent.attributes:
        children = [
            child
            for child in children
            if isinstance(child, Element) and child.tag == "summary"
        ][:1]
    nodes = [
        item
        for child in children
        if (item := _to_render_node(child, style)).role != "none"
    ]
    if parent.tag == "ol":
        indices = [
            index
            for index, item in enumerate(nodes)
            if item.role == "block" and item.node.tag == "li"
        ]
        for index, marker in zip(
            indices, _list_markers(parent, [nodes[index].node for index in indices])
        ):
            nodes[index] = nodes[index]._replace(marker=marker)
    return nodes


def _split_tabular_runs(
    nodes: Iterable[_RenderNode],
) -> Iterator[tuple[bool, list[_RenderNode]]]:
    """Group consecutive nodes into tabular runs (rows, cells and their trailing whitespace) and non-tabular runs."""
    is_tabular = False

    def classify(item: _RenderNode) -> bool:
        nonlocal is_tabular
        is_tabular = item.role in ("cell", "rows") or (
            item.role == "space" and is_tabular
        )
        return is_tabular

    return ((key, list(run)) for key, run in groupby(nodes, classify))


def _build_box(nodes: list[_RenderNode], measured: bool) -> _Step:
    flow = Flow(measured)
    yield _lay_out(nodes, flow)
    return flow.finish()


def _lay_out(nodes: list[_RenderNode], flow: Flow) -> _Step:
    for is_tabular, run in _split_tabular_runs(nodes):
        if is_tabular:
            yield _lay_out_table(run, flow, is_framed=False)
            continue
        for node, role, style, marker in run:
            if isinstance(node, str):
                flow.write(
                    node if style.is_visible else " ",
                    style.keeps_spaces,
                    style.keeps_breaks,
                )
            elif node.tag == "br":
                flow.break_line()
            elif role == "inline" and node.tag != "table":
                yield _lay_out(_visible_children(node, style), flow)
            else:
                yield _lay_out_block(node, role, style, marker, flow)


def _lay_out_block(
    node: Element, role: str, style: _InheritedStyle, marker: str, flow: Flow
) -> _Step:
    has_margin = node.tag in _MARGIN_TAGS and not (style.in_list and node.tag in LISTS)
    flow.end_block(has_margin)
    if "table" in (role, node.tag):
        yield _lay_out_table(
            _visible_children(node, style), flow, is_framed=node.tag == "table"
        )
    elif node.tag == "li":
        flow.add(
            hanging_indent(
                (
                    yield _build_box(
                        _visible_children(node, style._replace(in_list=True)),
                        style.in_table,
                    )
                ),
                marker,
            )
        )
    elif node.tag in ("blockquote", "dd"):
        flow.add(
            hanging_indent(
                (yield _build_box(_visible_children(node, style), style.in_table)), "  "
            )
        )
    else:
        yield _lay_out(_visible_children(node, style), flow)
    flow.end_block(has_margin)


def _lay_out_table(nodes: list[_RenderNode], flow: Flow, is_framed: bool) -> _Step:
    rows: list[list[Cell]] = []
    flow.end_block()
    yield _gather_rows(nodes, is_framed, rows, flow)
    flow.add(align_table([row for row in rows if row]))


def _gather_rows(
    nodes: list[_RenderNode], is_framed: bool, rows: list[list[Cell]], flow: Flow
) -> _Step:
    """Build table rows from ``nodes`` and append them to ``rows``.

    If ``is_framed`` is set (the parent is an HTML table, row group or row), captions and misplaced content are
    written to ``flow``, above the table. Any other content that is not a row or cell is wrapped in an anonymous cell.
    """
    nodes = [item._replace(style=item.style._replace(in_table=True)) for item in nodes]
    if is_framed:
        yield _lay_out([item for item in nodes if not _has_table_tag(item.node)], flow)
        flow.end_block()
        nodes = [item for item in nodes if _has_table_tag(item.node)]
    rows.append([])
    for is_tabular, run in _split_tabular_runs(nodes):
        if not is_tabular:
            if (box := (yield _build_box(run, measured=True))).height:
                rows[-1].append(Cell(box))
            continue
        for node, role, style, _ in run:
            if role == "cell":
                spans = [
                    max(_parse_int_attribute(node, name, 1), 1)
                    for name in ("colspan", "rowspan")
                ]
                rows[-1].append(
                    Cell(
                        (
                            yield _build_box(
                                _visible_children(node, style), measured=True
                            )
                        ),
                        *spans,
                    )
                )
            elif role == "rows":
                yield _gather_rows(
                    _visible_children(node, style),
                    node.tag in TABLE_STRUCTURE,
                    rows,
                    flow,
                )
                rows.append([])


def _has_table_tag(node: Element | str) -> bool:
    return isinstance(node, Element) and _ROLE_OF_TAG.get(node.tag) in ("cell", "rows")


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _list_markers(parent: Element, items: list[Element]) -> Iterator[str]:
    step = -1 if "reversed" in parent.attributes else 1
    number = _parse_int_attribute(parent, "start", 1 if step > 0 else len(items)) - step
    for item in items:
        number = _parse_int_attribute(item, "value", number + step)
        list_type = (parent.attributes | item.attributes).get("type", "1")
        numeral = _format_numeral(number, list_type.lower())
        yield f"{numeral.upper() if list_type.isupper() else numeral}. "


def _format_numeral(number: int, list_type: str) -> str:
    """Format a number as letters (list type ``a``) or Roman numerals (``i``), falling back to decimal digits."""
    if list_type == "a" and number > 0:
        quotient, remainder = divmod(number - 1, 26)
        return (_format_numeral(quotient, list_type) if quotient else "") + chr(
            ord("a") + remainder
        )
    if list_type == "i" and 0 < number < 4000:
        digits = (_ROMAN_DIGITS[int(digit)] for digit in f"{number:04d}")
        return "".join(
            digit.translate(str.maketrans("ivx", letters))
            for digit, letters in zip(digits, _ROMAN_PLACES)
        )
    return str(number)
