"""Anchor words for 64-bit fingerprints, from perfect error-correcting codes.

The words of a perfect code lie so that every word is within the code's radius
of exactly one of them, its home. Two words that differ in few bits have homes
that are near both of them. So if every word visits the anchors within the
radius plus that number of bits, the two words meet at the home of either.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class Part:
    """A perfect code on the bits ``first`` to ``first`` + length - 1; ``checks`` has each bit's parity word."""

    first: int
    radius: int
    checks: tuple[int, ...]


def _golay_checks() -> tuple[int, ...]:
    """Remainders of the powers of x by the generator polynomial of the binary Golay code."""
    out, rest = [], 1
    for _ in range(23):
        out.append(rest)
        rest <<= 1
        if rest >> 11:
            rest ^= 0b110001110101
    return tuple(out)


# 2**24 anchors on 46 of the bits: a word visits about 60 of them
SPARSE = (Part(0, 3, _golay_checks()), Part(23, 3, _golay_checks()))
# one anchor for 64 words, so no anchor has more than 64 homes for each value of the last bit
DENSE = (Part(0, 1, tuple(range(1, 64))),)


@lru_cache(maxsize=None)
def _errors(part: Part, excess: int) -> np.ndarray:
    """For each parity word, the bits that lead to an anchor: the home for no ``excess``, else anchors that much beyond the radius.

    Rows are filled up with zeros; a real entry beyond the radius is never zero.
    """
    parities = 1 << max(part.checks).bit_length()
    found: list[list[int]] = [[] for _ in range(parities)]
    for weight in range(part.radius + 1) if not excess else [part.radius + excess]:
        for bits in combinations(range(len(part.checks)), weight):
            parity = mask = 0
            for b in bits:
                parity ^= part.checks[b]
                mask |= 1 << (part.first + b)
            found[parity].append(mask)
    out = np.zeros((parities, max(map(len, found))), dtype=np.uint64)
    for row, masks in zip(out, found):
        row[: len(masks)] = masks
    return out


def _parities(words: np.ndarray, part: Part) -> np.ndarray:
    out = np.zeros(len(words), dtype=np.int64)
    for k, check in enumerate(part.checks):
        out ^= (words >> np.uint64(part.first + k) & np.uint64(1)).astype(np.int64) * check
    return out


def homes(words: np.ndarray, code: tuple[Part, ...]) -> np.ndarray:
    """The anchor nearest to each word; bits outside the code are zero in it."""
    out = np.zeros(len(words), dtype=np.uint64)
    for part in code:
        covered = np.uint64(((1 << len(part.checks)) - 1) << part.first)
        out |= words & covered ^ _errors(part, 0)[_parities(words, part), 0]
    return out


def visits(words: np.ndarray, code: tuple[Part, ...], distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of a word and an anchor, for every anchor that is the home of some word within ``distance`` bits.

    Only anchors above the word's own home are listed, and the home itself: of
    two words with different homes, one visits the home of the other.
    """
    home = homes(words, code)
    at, used = np.arange(len(words)), np.zeros(len(words), dtype=np.int64)
    anchor = np.zeros(len(words), dtype=np.uint64)
    for part in code:
        parity = _parities(words, part)
        covered = np.uint64(((1 << len(part.checks)) - 1) << part.first)
        found = [(at, anchor | home[at] & covered, used)]
        for excess in range(1, distance + 1):
            room = np.flatnonzero(used + excess <= distance)
            errors = _errors(part, excess)[parity[at[room]]]
            row, column = np.nonzero(errors)
            origin = room[row]
            found.append((at[origin], anchor[origin] | words[at[origin]] & covered ^ errors[row, column], used[origin] + excess))
        at, anchor, used = (np.concatenate(x) for x in zip(*found))
    kept = anchor >= home[at]
    return at[kept], anchor[kept]
