"""Test rendering of random pages, with optional end tags omitted, against a simple tree-based reference renderer."""

from __future__ import annotations

import random
from itertools import zip_longest
from typing import NamedTuple

import pytest

from epiweave.llm.html_text import render

CLASSES = ["", "", "", "x", "y", "z"]
CHILD_TAGS = {
    "ul": ["li"],
    "ol": ["li"],
    "table": ["tr"],
    "tr": ["td"],
    "p": ["", "", "b"],
    "b": ["", "", "b"],
}
DEFAULT_CHILD_TAGS = ["", "", "b", "p", "div", "ul", "ol", "table"]
GAP = None


class Node(NamedTuple):
    tag: str
    name: str
    children: list


def generate_tree(rng: random.Random, tag: str, depth: int) -> Node | str:
    if not tag or (depth <= 0 and tag not in ("li", "tr", "td")):
        return rng.choice(["a", "bb ", " c  d", "\n"])
    child_tags = rng.choices(
        CHILD_TAGS.get(tag, DEFAULT_CHILD_TAGS), k=rng.randint(1, 3)
    )
    return Node(
        tag,
        rng.choice(CLASSES),
        [generate_tree(rng, child_tag, depth - 1) for child_tag in child_tags],
    )


def serialize_html(rng: random.Random, node: Node | str) -> str:
    if isinstance(node, str):
        return node
    end_tag = (
        ""
        if node.tag in ("li", "tr", "td") and rng.random() < 0.7
        else f"</{node.tag}>"
    )
    return f"<{node.tag} class='{node.name}'>{''.join(serialize_html(rng, child) for child in node.children)}{end_tag}"


def matches_selector(selector: list[str], path: list[Node]) -> bool:
    *prefix, last = selector
    if not path or last not in (path[-1].tag, f".{path[-1].name}"):
        return False
    if prefix[-1:] == [">"]:
        return matches_selector(prefix[:-1], path[:-1])
    return not prefix or any(
        matches_selector(prefix, path[:end]) for end in range(len(path))
    )


def prune_hidden_nodes(path: list[Node], selectors: list[list[str]]) -> Node:
    visible = (
        c
        for c in path[-1].children
        if isinstance(c, str)
        or not any(matches_selector(s, [*path, c]) for s in selectors)
    )
    return path[-1]._replace(
        children=[
            c if isinstance(c, str) else prune_hidden_nodes([*path, c], selectors)
            for c in visible
        ]
    )


def render_fragments(node: Node | str, in_list: bool) -> list:
    """Render a node as a list of fragments: inline strings, lists of rendered lines, and GAP markers."""
    if isinstance(node, str):
        return [node]
    if node.tag == "table":
        rows = [
            [render_lines(cell, in_list) for cell in row.children]
            for row in node.children
        ]
        columns = zip_longest(*rows, fillvalue=[])
        widths = [
            max((len(line) + 2 for cell in column for line in cell), default=0)
            for column in columns
        ]
        lines = [parts for row in rows for parts in zip_longest(*row, fillvalue="")]
        return [
            GAP,
            ["".join(map(str.ljust, parts, widths)).rstrip() for parts in lines],
            GAP,
        ]
    if node.tag in ("ul", "ol"):
        lines = []
        for number, item in enumerate(node.children, start=1):
            marker, item_lines = (
                f"{number}. " if node.tag == "ol" else "- "
            ), render_lines(item, True)
            lines += [
                line and (" " * len(marker) if n else marker) + line
                for n, line in enumerate(item_lines)
            ]
        return [lines] if in_list else [GAP, lines, GAP]
    boundary = {"b": "", "p": GAP}.get(node.tag, [])
    return [
        boundary,
        *(
            fragment
            for child in node.children
            for fragment in render_fragments(child, in_list)
        ),
        boundary,
    ]


def render_lines(node: Node, in_list: bool) -> list[str]:
    lines, text, pending_gap = [], "", False
    for fragment in render_fragments(node, in_list):
        if isinstance(fragment, str):
            text += fragment
            continue
        for block in filter(
            None, [[" ".join(text.split())] * bool(text.split()), fragment]
        ):
            lines = lines + [""] * (pending_gap and bool(lines)) + block
            pending_gap = False
        text = ""
        pending_gap = pending_gap or fragment is GAP
    return lines


@pytest.mark.parametrize("seed", range(4))
def test_random_pages_match_reference_renderer(seed):
    rng = random.Random(seed)
    simple_selectors = [".x", ".y", ".z", "b", "li", "p", "td"]
    for _ in range(250):
        tree = generate_tree(rng, "div", 5)._replace(name="")
        templates = rng.choices(["{} {}", "{} > {}", "{} > {} {}"], k=3)
        selectors = [
            template.format(*rng.choices(simple_selectors, k=3))
            for template in templates
        ]
        page = f"<style>{','.join(selectors)}{{display:none}}</style>{serialize_html(rng, tree)}"
        assert render(page) == "\n".join(
            render_lines(
                prune_hidden_nodes([tree], [*map(str.split, selectors)]), False
            )
        ), page
