"""Byte views of Arrow text columns, so NumPy can work on whole batches at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# NumPy work on a batch needs several arrays as long as its text, so batches
# are taken in slices of about this many bytes. A longer text is one slice.
SLICE_BYTES = 2 << 20

BLANKS = np.zeros(256, dtype=bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True

# Letters and digits of ASCII, and every byte of other characters.
WORD_BYTES = np.zeros(256, dtype=bool)
WORD_BYTES[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

# Odd multiplier of the rolling hash and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def text_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts (or binaries), one after another, and their n + 1 offsets; null is empty."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if offsets else np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches' rows in slices whose ``column`` holds about ``limit`` bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_view(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def word_bounds(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = ~BLANKS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of bytes that are ``inside`` words, and how many words each text has."""
    solid = inside[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = solid.copy()
    starts[1:] &= ~solid[:-1] | edge[1:-1]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:] | edge[1:-1]
    first = np.flatnonzero(starts)
    counts = np.diff(np.searchsorted(first, offsets))
    return first, np.flatnonzero(ends) + 1, counts


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case; bytes of other letters stay."""
    return data + (((data >= 65) & (data <= 90)).astype(np.uint8) << 5)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers whose every output bit depends on all input bits."""
    with np.errstate(over="ignore"):
        x = values.astype(np.uint64, copy=True)
        x ^= x >> np.uint64(30)
        x *= np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(27)
        x *= np.uint64(0x94D049BB133111EB)
        x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS: list[np.ndarray] = []


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span, from one running sum over all bytes."""
    n = len(data) + 1
    if not _POWERS or len(_POWERS[0]) < n:
        _POWERS[:] = [_powers(BASE, max(n, SLICE_BYTES + 1)), _powers(BASE_INVERSE, max(n, SLICE_BYTES + 1))]
    sums = np.zeros(n, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _POWERS[0][: n - 1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _POWERS[1][starts])


def gram_hashes(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a text.

    A text with fewer words (but at least one) has its whole sequence as its
    only run. Returns the hashes, the word index where each begins, and the
    number of runs of each text.
    """
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.cumsum(counts) - counts
    at = np.repeat(first - (np.cumsum(runs) - runs), runs) + np.arange(runs.sum())
    length = np.repeat(np.minimum(counts, size), runs)
    out = length.astype(np.uint64)
    for k in range(size):
        have = length > k
        out[have] = mix(out[have] * np.uint64(BASE) + words[at[have] + k])
    return out, at, runs
