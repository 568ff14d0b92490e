"""Similarity join of token sets with signature trees.

A tree's nodes hold the OR of their sets' token bitmaps and the range of their
sizes. Two trees are walked together, and a pair of nodes is left out when no
two sets under them can overlap enough.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

FANOUT = 8
WORDS = 32  # of 64 bits in a bitmap, at least; larger sets have two to four bits for each token


def overlaps_enough(common: int, a: int, b: int, percent: int) -> bool:
    """Whether sets of sizes a and b with ``common`` shared tokens reach the Jaccard similarity."""
    return 100 * common >= percent * (a + b - common)


@dataclass
class Node:
    """``excess``: the most tokens that any one set has beyond its own distinct bits.

    ``group`` is what all sets under the node are known to belong to, if anything.
    """

    bits: np.ndarray
    smallest: int
    largest: int
    excess: int
    children: list[Node]
    item: int = -1
    group: int | None = None


def bitmap(tokens: np.ndarray) -> np.ndarray:
    """Which of the bitmap's bits the tokens fall on. Its length is a power of two."""
    size = max(WORDS * 64, 1 << (2 * len(tokens) - 1).bit_length() if len(tokens) else 0)
    flags = np.zeros(size, dtype=np.uint8)
    flags[(tokens % np.uint64(size)).astype(np.int64)] = 1
    return np.packbits(flags).view(np.uint64)


def stretched(bits: np.ndarray, length: int) -> np.ndarray:
    """The bitmap repeated up to ``length``: it still has every bit that its tokens fall on there."""
    return bits if len(bits) == length else np.tile(bits, length // len(bits))


def leaf(bits: np.ndarray, size: int, item: int, group: int | None = None) -> Node:
    return Node(bits, size, size, size - int(np.bitwise_count(bits).sum()), [], item, group)


def parent(nodes: list[Node]) -> Node:
    length = max(len(n.bits) for n in nodes)
    bits = np.bitwise_or.reduce([stretched(n.bits, length) for n in nodes])
    group = nodes[0].group if len({n.group for n in nodes}) == 1 else None
    return Node(bits, min(n.smallest for n in nodes), max(n.largest for n in nodes), max(n.excess for n in nodes), nodes, -1, group)


def tree(nodes: list[Node]) -> Node | None:
    """A tree over the leaves, neighbours under one parent."""
    while len(nodes) > 1:
        nodes = [parent(nodes[k : k + FANOUT]) for k in range(0, len(nodes), FANOUT)]
    return nodes[0] if nodes else None


def build(sets: list[np.ndarray], items: list[int]) -> Node | None:
    """A tree over the chosen sets; neighbours in it have like sizes and least tokens."""
    order = sorted(items, key=lambda k: (len(sets[k]), int(sets[k][0])))
    return tree([leaf(bitmap(sets[k]), len(sets[k]), k) for k in order])


def may_link(a: Node, b: Node, percent: int) -> bool:
    """False only if no set under ``a`` can reach the similarity with one under ``b``.

    The tokens that two sets share fall on bits that both have, at most
    ``excess`` of them on a bit that is already counted.
    """
    if 100 * a.largest < percent * b.smallest or 100 * b.largest < percent * a.smallest:
        return False
    length = max(len(a.bits), len(b.bits))
    shared = int(np.bitwise_count(stretched(a.bits, length) & stretched(b.bits, length)).sum())
    most = min(shared + min(a.excess, b.excess), a.largest, b.largest)
    return (100 + percent) * most >= percent * (a.smallest + b.smallest)


def with_possible_partner(left: list[Node], right: list[Node], percent: int) -> set[int]:
    """Items that some item of the other side and of another group may be linked with, as far as bitmaps and sizes tell."""
    roots = [tree(sorted(side, key=lambda n: (n.group, n.smallest))) for side in (left, right)]
    found: set[int] = set()
    stack = [tuple(roots)] if all(roots) else []
    while stack:
        a, b = stack.pop()
        if a.group is not None and a.group == b.group or a.item in found and b.item in found or not may_link(a, b, percent):
            continue
        if a.children and len(a.children) >= len(b.children):
            stack.extend((x, b) for x in a.children)
        elif b.children:
            stack.extend((a, x) for x in b.children)
        else:
            found |= {a.item, b.item}
    return found


class Links:
    """Groups of linked sets; ``found`` has the links that joined two groups."""

    def __init__(self, n: int):
        self.parent = list(range(n))
        self.found: list[tuple[int, int]] = []

    def root(self, k: int) -> int:
        while self.parent[k] != k:
            self.parent[k] = self.parent[self.parent[k]]
            k = self.parent[k]
        return k

    def add(self, a: int, b: int) -> None:
        self.parent[self.root(a)] = self.root(b)
        self.found.append((a, b))


def join(sets: list[np.ndarray], left: list[int], right: list[int], percent: int, links: Links) -> None:
    """Add the links between the ``left`` and the ``right`` sets; pairs already in one group are skipped.

    Every set is sorted and distinct. Empty sets must not be passed.
    """
    stack = [(build(sets, left), build(sets, right))]
    while stack:
        a, b = stack.pop()
        if a is None or b is None or not may_link(a, b, percent):
            continue
        if a.children and (len(a.children) >= len(b.children)):
            stack.extend((x, b) for x in a.children)
        elif b.children:
            stack.extend((a, x) for x in b.children)
        elif links.root(a.item) != links.root(b.item):
            x, y = sets[a.item], sets[b.item]
            common = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
            if overlaps_enough(common, len(x), len(y), percent):
                links.add(a.item, b.item)
