"""Parse HTML into an element tree, following the browser tree construction rules that affect text extraction."""

from __future__ import annotations

import html
import re
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from dataclasses import dataclass, field
from typing import NamedTuple


def tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories, as defined by the HTML standard.
HEADINGS = tag_set("h1 h2 h3 h4 h5 h6")
LISTS = tag_set("dir menu ol ul")
CELLS = tag_set("td th")
ROW_GROUPS = tag_set("tbody tfoot thead")
BLOCKS = (HEADINGS | LISTS) | tag_set(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
    "header hgroup hr legend li listing main nav p pre search section summary table xmp"
)
TABLE_STRUCTURE = ROW_GROUPS | tag_set("table tr")
_FORMATTING = tag_set("a b big code em font i nobr s small strike strong tt u")
_VOID = tag_set(
    "area base basefont bgsound br col embed frame hr img input keygen link meta param source track wbr"
)
_RAW_TEXT = tag_set("iframe noembed noframes noscript script style textarea title xmp")
_TABLE_PARTS = CELLS | ROW_GROUPS | tag_set("caption colgroup tr")
_TABLE_SCOPE = tag_set("table template")
_SCOPE = _TABLE_SCOPE | CELLS | tag_set("applet caption marquee object")
_FOREIGN = tag_set("math svg")
_SPECIAL = BLOCKS | _SCOPE | _TABLE_PARTS | tag_set("button select")
_LIST_SCOPE = _SCOPE | LISTS

# For each start tag: the open elements it implicitly closes, and the scope boundaries that stop the search.
_ITEM_SCOPE = _SCOPE | BLOCKS - tag_set("address div p")
_IMPLIED_ENDS = {
    "button": (tag_set("button"), _SCOPE),
    "li": (tag_set("li"), _ITEM_SCOPE),
    "optgroup": (tag_set("optgroup option"), tag_set("select")),
    "option": (tag_set("option"), tag_set("optgroup select")),
    "tr": (_TABLE_PARTS - ROW_GROUPS, _TABLE_SCOPE),
    **dict.fromkeys(tag_set("dd dt"), (tag_set("dd dt"), _ITEM_SCOPE)),
    **dict.fromkeys(tag_set("rp rt"), (tag_set("rp rt"), tag_set("ruby"))),
    **dict.fromkeys(CELLS, (CELLS | tag_set("caption colgroup"), _TABLE_SCOPE)),
    **dict.fromkeys(
        ROW_GROUPS | tag_set("caption colgroup"), (_TABLE_PARTS, _TABLE_SCOPE)
    ),
}

# Map each tag to its lookup keys: the tag itself and the searchable categories that contain it.
_TAG_CATEGORIES = {
    HEADINGS,
    BLOCKS,
    TABLE_STRUCTURE,
    _FOREIGN,
    _SPECIAL,
    _LIST_SCOPE,
}.union(*_IMPLIED_ENDS.values())
_CATEGORIES_BY_TAG = {
    tag: (tag, *(category for category in _TAG_CATEGORIES if tag in category))
    for tag in frozenset().union(*_TAG_CATEGORIES)
}

# Attributes of a formatting element that can affect how its text is rendered.
_STYLE_ATTRIBUTES = ("class", "hidden", "id", "style")
# HTML standard limits on formatting elements carried over, and on adoption agency iterations (one per block).
_CARRIED, _ADOPTIONS = 3, 8

# Matches a comment, tag or declaration. Each may extend to the end of a truncated page, which avoids rescanning.
_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
           | [!?/][^>]*>? )""",
    re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_ENDS = {
    tag: re.compile(rf"</{tag}(?:[\s/][^>]*>?|>)|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT
}
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)
    style: dict[str, str] = field(default_factory=dict)


class Page(NamedTuple):
    """A parsed page: the root ``html`` element, its ``body``, and the active ``style`` elements."""

    root: Element
    body: Element
    sheets: list[Element]


def parse(page: str) -> Page:
    """Parse any string as HTML, inferring missing tags and ignoring unexpected ones."""
    builder, pos, stylesheets = _TreeBuilder(), 0, []
    body = builder.open.innermost()
    implied_elements = {
        "html": Element("html", children=[body]),
        "head": Element("head"),
        "body": body,
    }
    while match := _MARKUP.search(page, pos):
        builder.add_text(page[pos : match.start()])
        pos, (slash, name, raw_attributes) = match.end(), match.groups()
        if not name:
            continue
        tag = name.lower()
        if slash:
            builder.end(tag)
            continue
        attributes = {
            key.lower(): "".join(values)
            for key, *values in reversed(_ATTRIBUTE.findall(raw_attributes))
        }
        if tag in implied_elements:
            for key, value in attributes.items():
                implied_elements[tag].attributes.setdefault(key, value)
            continue
        element = Element(tag, attributes)
        is_open = builder.start(element, closes_itself=raw_attributes.endswith("/"))
        if is_open and tag in _RAW_TEXT:
            end_match = _RAW_ENDS[tag].search(page, pos)
            content = page[pos : end_match.start()]
            pos = end_match.end()
            element.children.append(
                _unescape(content) if tag == "textarea" else content
            )
            builder.end(tag)
            if tag == "style" and not builder.open.depth_of("template"):
                stylesheets.append(element)
    builder.add_text(page[pos:])
    return Page(implied_elements["html"], body, stylesheets)


def _unescape(text: str) -> str:
    """Decode character references, first truncating numeric ones that could exceed Python's integer parsing limit."""
    return html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text) if "&#" in text else text)


class _OpenElements:
    """The stack of open elements, with depths indexed by tag and category to avoid linear scans.

    An element removed from the middle of the stack leaves a None placeholder at its depth.
    """

    def __init__(self, body: Element):
        self.elements: list[Element | None] = [body]
        self.depths: dict[Element, int] = {}
        self._by_kind: dict[str | frozenset[str], list[int]] = defaultdict(lambda: [0])

    def innermost(self) -> Element:
        return self.elements[-1]

    def depth_of(
        self, target: str | frozenset[str], scope: frozenset[str] = frozenset()
    ) -> int:
        """Return the depth of the innermost open element matching ``target``, or 0 if there is none in ``scope``."""
        depth = self._by_kind[target][-1]
        return depth if depth >= self._by_kind[scope][-1] else 0

    def first_below(self, depth: int, target: frozenset[str]) -> int:
        depths = self._by_kind[target]
        return depths[bisect_right(depths, depth)] if depths[-1] > depth else 0

    def push(self, element: Element) -> None:
        self.elements.append(None)
        self._enter(len(self.elements) - 1, element)

    def close_from(self, depth: int) -> None:
        while len(self.elements) > depth or self.elements[-1] is None:
            self._vacate(len(self.elements) - 1)
            self.elements.pop()

    def replace(self, first: int, last: int, elements: list[Element]) -> None:
        """Replace the entries at depths ``first`` through ``last`` with ``elements``, which must fit in that range."""
        for depth in range(first, last + 1):
            self._vacate(depth)
        for depth, element in enumerate(elements, first):
            self._enter(depth, element)
        self.close_from(len(self.elements))

    def _enter(self, depth: int, element: Element) -> None:
        self.elements[depth], self.depths[element] = element, depth
        for category in _CATEGORIES_BY_TAG.get(element.tag) or [element.tag]:
            insort(self._by_kind[category], depth)

    def _vacate(self, depth: int) -> None:
        if element := self.elements[depth]:
            self.elements[depth] = None
            del self.depths[element]
            for category in _CATEGORIES_BY_TAG.get(element.tag) or [element.tag]:
                del self._by_kind[category][bisect_left(self._by_kind[category], depth)]


class _TreeBuilder:
    def __init__(self):
        self.open = _OpenElements(Element("body"))
        self._unended: dict[Element, list[Element]] = defaultdict(list)

    def _formatting(self) -> list[Element]:
        """Return the active formatting elements (no end tag seen yet) of the innermost scope, such as a table cell."""
        return self._unended[self.open.elements[self.open.depth_of(_SCOPE)]]

    def _attach(self, element: Element, opens: bool = True) -> Element:
        self.open.innermost().children.append(element)
        if opens:
            self.open.push(element)
        return element

    def _reopen_formatting(self) -> None:
        """Reconstruct the active formatting elements that were implicitly closed by the end of a block."""
        formatting = self._formatting()
        start = len(formatting)
        while start and formatting[start - 1] not in self.open.depths:
            start -= 1
        formatting[start:] = [
            self._attach(Element(closed.tag, closed.attributes))
            for closed in formatting[start:]
        ]

    def add_text(self, text: str) -> None:
        if text:
            self._reopen_formatting()
            self.open.innermost().children.append(_unescape(text))

    def start(self, element: Element, closes_itself: bool = False) -> bool:
        """Handle a start tag and return whether the element is left open for child content."""
        tag = element.tag
        depth_of = self.open.depth_of
        close_from = self.open.close_from
        if tag in _TABLE_PARTS and not depth_of("table", _TABLE_SCOPE):
            return False
        while tag in _IMPLIED_ENDS and (depth := depth_of(*_IMPLIED_ENDS[tag])):
            close_from(depth)
        if tag in BLOCKS:
            if depth := depth_of("p", _SCOPE):
                close_from(depth)
            if tag in HEADINGS and self.open.innermost().tag in HEADINGS:
                close_from(depth_of(HEADINGS))
        elif tag in _TABLE_PARTS:
            close_from(depth_of(TABLE_STRUCTURE, _TABLE_SCOPE) + 1)
            if tag in CELLS and self.open.innermost().tag != "tr":
                self._attach(Element("tr"))
        else:
            if tag == "a":
                self._end_formatting(tag)
            self._reopen_formatting()
        opens = not (
            tag in _VOID
            or (closes_itself and (tag in _FOREIGN or depth_of(_FOREIGN, BLOCKS)))
        )
        self._attach(element, opens)
        if opens and tag in _FORMATTING:
            self._remember(element)
        return opens

    def _remember(self, element: Element) -> None:
        formatting = self._formatting()
        style_values = [*map(element.attributes.get, _STYLE_ATTRIBUTES)]
        duplicates = [
            e
            for e in formatting
            if e.tag == element.tag
            and [*map(e.attributes.get, _STYLE_ATTRIBUTES)] == style_values
        ]
        if len(duplicates) == _CARRIED:
            formatting.remove(duplicates[0])
        formatting.append(element)

    def end(self, tag: str) -> None:
        if tag in _FORMATTING and self._end_formatting(tag):
            return
        if tag == "table" or tag in _TABLE_PARTS:
            scope = _TABLE_SCOPE
        else:
            # An inline element's end tag does not close a block that was opened inside it.
            scope = {"li": _LIST_SCOPE, "template": frozenset()}.get(
                tag, _SCOPE if tag in _SPECIAL else _SPECIAL
            )
        if depth := self.open.depth_of(HEADINGS if tag in HEADINGS else tag, scope):
            self.open.close_from(depth)
        elif tag in ("br", "p"):
            self._attach(Element(tag), opens=False)

    def _end_formatting(self, tag: str) -> bool:
        """Close the most recent formatting element with this tag and return whether one was found.

        Blocks opened inside it stay open, as in the HTML adoption agency algorithm.
        """
        formatting = self._formatting()
        element = next(
            (element for element in reversed(formatting) if element.tag == tag), None
        )
        if not element:
            return False
        formatting.remove(element)
        for _ in range(_ADOPTIONS if element in self.open.depths else 0):
            depth = self.open.depths[element]
            if not (block_depth := self.open.first_below(depth, _SPECIAL)):
                self.open.close_from(depth)
                break
            element = self._turn_inside_out(depth, block_depth)
        return True

    def _turn_inside_out(self, element_depth: int, block_depth: int) -> Element:
        """Move a block out of a formatting element and return the element's clone that wraps the block's children."""
        (element, *intermediates, block), formatting = (
            filter(None, self.open.elements[element_depth : block_depth + 1]),
            self._formatting(),
        )
        [element, *intermediates][-1].children.pop()
        clones = []
        for ancestor in intermediates[-_CARRIED:]:
            if ancestor in formatting:
                clones.append(Element(ancestor.tag, ancestor.attributes))
                formatting[formatting.index(ancestor)] = clones[-1]
        common_ancestor = next(
            filter(
                None,
                (
                    self.open.elements[depth]
                    for depth in range(element_depth - 1, -1, -1)
                ),
            )
        )
        for parent, child in zip([common_ancestor, *clones], [*clones, block]):
            parent.children.append(child)
        block.children = [Element(element.tag, element.attributes, block.children)]
        self.open.replace(element_depth, block_depth, [*clones, block, *block.children])
        return block.children[0]
