"""Resolve the CSS cascade for each element from a page's embedded stylesheets and inline styles.

Only ``display``, ``visibility`` and ``white-space`` are evaluated, assuming a desktop viewport. Tag, class and ID
selectors are supported, along with descendant and child combinators. Other selectors, such as ``a:hover``, are
ignored, and external stylesheets are not fetched.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain
from typing import Any, NamedTuple

from epiweave.llm.html_tree import Element, Page

_SCREEN_PIXELS, _PIXELS_PER_EM = 1280, 16

_PROPERTY = re.compile("display|visibility|white-space", re.IGNORECASE)
_DECLARATION = re.compile(
    rf"(?:^|;)\s*({_PROPERTY.pattern})\s*:\s*([a-z-]+)(?:\s[a-z\s-]*)?(!\s*important\s*)?(?=;|$)"
)
# Declarations with these values are treated as no-ops.
_CSS_WIDE_KEYWORDS = ("inherit", "revert", "unset")

# Matches a comment, string, delimiter or the text between them. Tokens may be unterminated in a truncated stylesheet.
_STYLESHEET_TOKEN = re.compile(
    r"""/\*.*?(?:\*/|\Z)|"[^"\n]*"?|'[^'\n]*'?|[{};]|[^{};/"']+|/""", re.DOTALL
)
_NAME = re.compile(r"[.#]?[\w-]+|\*")
_WIDTH = re.compile(
    r"\(\s*(min|max)-width\s*:\s*([0-9]{1,9}(?:\.[0-9]+)?)(px|r?em)\s*\)"
)


class _Step(NamedTuple):
    """A compound selector (tag, classes and ID), and whether it follows a child combinator."""

    names: frozenset[str]
    is_child: bool


class _Rule(NamedTuple):
    steps: list[_Step]
    specificity: tuple[int, int, int]
    declarations: list[tuple[str, str, bool]]


@dataclass(eq=False)
class _Selector:
    """A selector prefix, with each property's winning value and its precedence among the rules that end here."""

    names: frozenset[str] = frozenset()
    declared: dict[str, tuple[tuple, str]] = field(default_factory=dict)


class _SelectorIndex:
    """An index of selectors, keyed by the least frequent name in their last step and by the prefix they extend.

    An element is only tested against selectors indexed under one of its names whose prefix its ancestors matched.
    """

    def __init__(self, rules: list[_Rule]):
        self.empty, trie = _Selector(), {}
        self._filed: dict[tuple[str, bool], dict[_Selector, list[_Selector]]] = (
            defaultdict(dict)
        )
        name_counts = Counter(
            name for rule in rules for step in rule.steps for name in step.names
        )
        for index, rule in enumerate(rules):
            selector = self.empty
            for step in rule.steps:
                if (selector, step) not in trie:
                    trie[selector, step] = _Selector(step.names)
                    by_prefix = self._filed[
                        min(step.names, key=name_counts.get), step.is_child
                    ]
                    by_prefix.setdefault(selector, []).append(trie[selector, step])
                selector = trie[selector, step]
            _merge_declarations(
                selector.declared,
                _rank_declarations(rule.declarations, False, rule.specificity, index),
            )

    def matching(
        self,
        element: Element,
        ancestor_matches: Counter[_Selector],
        parent_matches: set[_Selector],
    ) -> set[_Selector]:
        names = _simple_selectors(element) if self._filed else ()
        matched = set()
        for name in names:
            for is_child, matched_prefixes in (
                (False, ancestor_matches),
                (True, parent_matches),
            ):
                if by_prefix := self._filed.get((name, is_child)):
                    smaller, larger = sorted([by_prefix, matched_prefixes], key=len)
                    candidates = chain.from_iterable(
                        by_prefix[prefix] for prefix in smaller if prefix in larger
                    )
                    matched.update(
                        selector for selector in candidates if selector.names <= names
                    )
        return matched


def apply_styles(page: Page) -> None:
    """Set each element's ``style``. Precedence is ``!important``, then inline, then specificity, then source order."""
    sheets = (
        sheet
        for sheet in page.sheets
        if _matches_media_query(sheet.attributes.get("media", ""))
    )
    selectors = _SelectorIndex(
        [rule for sheet in sheets for rule in _rules(sheet.children[0])]
    )
    ancestor_matches = Counter([selectors.empty])
    stack = [(iter([page.root]), set())]
    while stack:
        children, parent_matches = stack[-1]
        node = next(children, None)
        if node is None:
            for selector in stack.pop()[1]:
                ancestor_matches[selector] -= 1
                if not ancestor_matches[selector]:
                    del ancestor_matches[selector]
        elif isinstance(node, Element):
            matched = selectors.matching(node, ancestor_matches, parent_matches)
            if matched or "style" in node.attributes:
                node.style = _cascade(matched, node.attributes.get("style", ""))
                ancestor_matches.update(matched)
            stack.append((iter(node.children), matched))


def _simple_selectors(element: Element) -> frozenset[str]:
    classes = (f".{name}" for name in element.attributes.get("class", "").split())
    return frozenset(
        ["*", element.tag, f"#{element.attributes.get('id', '')}", *classes]
    )


def _rank_declarations(
    declarations: list[tuple[str, str, bool]], *rank: Any
) -> list[tuple[str, tuple[tuple, str]]]:
    return [
        (name, ((important, *rank, index), value))
        for index, (name, value, important) in enumerate(declarations)
    ]


def _merge_declarations(
    cascaded: dict[str, tuple[tuple, str]],
    ranked: Iterable[tuple[str, tuple[tuple, str]]],
) -> None:
    for name, value in ranked:
        cascaded[name] = max(cascaded.get(name, value), value)


def _cascade(matched: set[_Selector], inline_style: str) -> dict[str, str]:
    cascaded = {}
    declarations = (selector.declared.items() for selector in matched)
    _merge_declarations(
        cascaded,
        chain(
            *declarations, _rank_declarations(_parse_declarations(inline_style), True)
        ),
    )
    return {name: value for name, (_, value) in cascaded.items()}


def _parse_declarations(text: str) -> list[tuple[str, str, bool]]:
    """Parse CSS declarations into ``(property, value, is_important)`` tuples."""
    matches = _DECLARATION.findall(text.lower())
    return [
        (name, value, bool(important))
        for name, value, important in matches
        if value not in _CSS_WIDE_KEYWORDS
    ]


def _rules(sheet: str) -> Iterator[_Rule]:
    """Yield a stylesheet's top-level rules and the rules inside matching ``@media`` blocks."""
    block_stack, tokens = [], []
    for token in _STYLESHEET_TOKEN.findall(sheet) if _PROPERTY.search(sheet) else ():
        prelude, allows_rules = block_stack[-1] if block_stack else ("", True)
        if token == "{":
            prelude = "".join(tokens).strip() if allows_rules else ""
            tokens = []
            block_stack.append(
                (
                    prelude,
                    prelude.lower().startswith("@media")
                    and _matches_media_query(prelude[len("@media") :]),
                )
            )
        elif token == "}":
            if declarations := _parse_declarations("".join(tokens)):
                yield from _parse_selector_rules(prelude, declarations)
            del block_stack[-1:], tokens[:]
        elif token == ";" and allows_rules:
            tokens.clear()
        elif not token.startswith(("/*", '"', "'")):
            tokens.append(token)


def _parse_selector_rules(
    selectors: str, declarations: list[tuple[str, str, bool]]
) -> Iterator[_Rule]:
    """Yield a rule for each supported selector. Commas inside parentheses do not separate selectors."""
    for selector in re.sub(r"\([^)]*\)?", "()", selectors).split(","):
        tokens = selector.replace(">", " > ").split()
        if (
            not tokens
            or ">" in (tokens[0], tokens[-1])
            or _NAME.sub("", "".join(tokens)).strip(">")
        ):
            continue
        steps = [
            _Step(
                frozenset(
                    name if name[0] in ".#" else name.lower()
                    for name in _NAME.findall(token)
                ),
                prev == ">",
            )
            for prev, token in zip(["", *tokens], tokens)
            if token != ">"
        ]
        first_chars = [name[0] for step in steps for name in step.names if name != "*"]
        yield _Rule(
            steps,
            (first_chars.count("#"), first_chars.count("."), len(first_chars)),
            declarations,
        )


def _matches_media_query(media: str) -> bool:
    return any(
        all(map(_matches_media_condition, re.split(r"\band\b", query)))
        for query in media.lower().split(",")
    )


def _matches_media_condition(condition: str) -> bool:
    if width := _WIDTH.fullmatch(condition.strip()):
        pixels = float(width[2]) * (1 if width[3] == "px" else _PIXELS_PER_EM)
        return (
            pixels <= _SCREEN_PIXELS if width[1] == "min" else pixels >= _SCREEN_PIXELS
        )
    return condition.split() in ([], ["all"], ["screen"], ["only", "screen"])
