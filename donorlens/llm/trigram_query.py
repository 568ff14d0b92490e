"""Trigram queries of regular expressions.

Every match of an expression contains one of a few sequences of fixed pieces,
with unknown text between them. A text can only match if it has all trigrams
of one such sequence.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import product
from re import _constants as kinds
from re import _parser as parser

GAP = "\0"  # stands for unknown text, also for none
MOST_SEQUENCES = 64
MOST_LETTERS = 8  # of a character class that is spelled out


def _tidy(sequence: str) -> str:
    """The sequence without inner pieces too short for a trigram, which say nothing."""
    first, *rest = sequence.split(GAP)
    if not rest:
        return sequence
    return GAP.join([first, *(p for p in rest[:-1] if len(p) > 2), rest[-1]])


def _joined(parts: Iterable[set[str]]) -> set[str]:
    """Every way to put one sequence of each part after another; a part that makes too many is unknown text."""
    out = {""}
    for part in parts:
        if len(out) * len(part) > MOST_SEQUENCES:
            part = {GAP}
        out = {_tidy(a + b) for a, b in product(out, part)}
    return out


def _letters(members: list) -> set[str]:
    """The characters of a class, or unknown text if it has many."""
    found: set[str] = set()
    for kind, value in members:
        if kind is kinds.LITERAL:
            found.add(chr(value).lower())
        elif kind is kinds.RANGE and value[1] - value[0] < MOST_LETTERS:
            found |= {chr(c).lower() for c in range(value[0], value[1] + 1)}
        else:
            return {GAP}
    return found if len(found) <= MOST_LETTERS else {GAP}


def _sequences(nodes: Iterable) -> set[str]:
    """The sequences of fixed pieces, in lower case, of which each match has one."""
    return _joined(_node(kind, value) for kind, value in nodes)


def _node(kind: object, value: object) -> set[str]:
    if kind is kinds.LITERAL:
        return {chr(value).lower()}
    if kind is kinds.IN:
        return _letters(value)
    if kind is kinds.SUBPATTERN:
        return _sequences(value[3])
    if kind is kinds.ATOMIC_GROUP:
        return _sequences(value)
    if kind is kinds.BRANCH:
        found = set().union(*map(_sequences, value[1]))
        return found if len(found) <= MOST_SEQUENCES else {GAP}
    if kind in (kinds.AT, kinds.ASSERT, kinds.ASSERT_NOT):
        return {""}
    if kind in (kinds.MAX_REPEAT, kinds.MIN_REPEAT, kinds.POSSESSIVE_REPEAT):
        least, most, body = value
        once = _sequences(body)
        if (least, most) == (0, 1):
            return once | {""}
        return _joined([*[once] * min(least, 3), *([{GAP}] if most > min(least, 3) else [])])
    return {GAP}


def trigram_query(pattern: str) -> list[set[str]]:
    """Trigrams in lower case: a text that matches has all of at least one set. Empty: any text may match.

    The expression may use what Python's and Java's have in common.
    """
    needed = {frozenset(p[k : k + 3] for p in s.split(GAP) for k in range(len(p) - 2)) for s in _sequences(parser.parse(pattern))}
    if frozenset() in needed:
        return []
    # a set that includes another one adds nothing
    return sorted((set(a) for a in needed if not any(b < a for b in needed)), key=sorted)
