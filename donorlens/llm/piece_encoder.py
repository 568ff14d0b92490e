"""Fast, exact encoding of many texts with a tokenizer file of the ``tokenizers`` library.

Byte-pair encoders with a split pattern never join text across certain places,
such as a space before a word. Texts are cut there, and the library encodes
each distinct piece once. Words repeat a lot, so this takes a fraction of the
time of encoding every text in full and gives the same ids.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from donorlens.llm.text_bytes import text_view

# Distinct pieces that a Python worker remembers, about 30 bytes each.
REMEMBERED_PIECES = 1_500_000
TOKENIZED_BYTES = 6 << 20  # of text at a time: more of it repeats its words more

_SOLID = np.zeros(256, dtype=bool)  # cannot begin a white-space character
_SOLID[33:127] = True
_SOLID[0xC3:] = True
_SOLID[0xE1:0xE4] = False
_ASCII_LETTER = np.zeros(256, dtype=bool)
_ASCII_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[33:127] = True
_MARK[48:58] = False
_MARK &= ~_ASCII_LETTER

# Byte-level vocabularies write the bytes that have no visible Latin-1
# character as the characters from U+0100 on, in byte order.
_UNSEEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255)]
_BYTE_CHARACTERS = np.arange(256, dtype=np.uint32)
_BYTE_CHARACTERS[_UNSEEN] = 256 + np.arange(len(_UNSEEN))


def _letters(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to ASCII or Latin-1 letters (the latter are 0xC3 and one more byte)."""
    out = _ASCII_LETTER[data] | (data == 0xC3)
    out[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    return out


def cut_places(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where a text may be cut without changing its ids: sorted starts of the pieces.

    These are the start of a text, a space before a visible character, an
    ASCII mark after a Latin letter, and both sides of a single line break
    between visible characters.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    solid = _SOLID[data]
    after = np.append(solid[1:], False)
    before = np.append(False, solid[:-1])
    cut = (data == 32) & after
    cut[1:] |= _MARK[data[1:]] & _letters(data)[:-1]
    breaks = (data == 10) & before & after
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    breaks &= ~edge[:-1] & ~edge[1:]
    cut |= breaks
    cut[1:] |= breaks[:-1]
    return np.flatnonzero(cut | edge[:-1])


class PieceEncoder:
    """Encodes whole columns of texts; supports GPT-style and word-end split patterns."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.word_ends = bool(self.tokenizer.model.end_of_word_suffix)
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _word_ids(self, words: pa.Array) -> list[list[int]]:
        """Ids of pieces that are one word of Latin letters each: the model alone decides them."""
        data, offsets = text_view(words)
        starts = offsets[:-1]
        if self.word_ends:  # such vocabularies are in lower case and drop spaces
            upper = (data >= 65) & (data <= 90)
            upper[1:] |= (data[:-1] == 0xC3) & (data[1:] <= 0x9E)
            starts = starts + (data[starts] == 32)
            data = data + (upper.astype(np.uint8) << 5)
        text = _BYTE_CHARACTERS[data].tobytes().decode("utf-32-le")
        tokenize = self.tokenizer.model.tokenize
        return [[t.id for t in tokenize(text[a:b])] for a, b in zip(starts.tolist(), offsets[1:].tolist())]

    def _learn(self, pieces: pa.Array) -> None:
        """Encode new distinct pieces: words by the model, anything else by the whole tokenizer."""
        data, offsets = text_view(pieces)
        other = ~_letters(data)
        other[offsets[:-1]] &= (data[offsets[:-1]] != 32) | (np.diff(offsets) == 1)
        word = pa.array(np.diff(np.append(0, np.cumsum(other))[offsets]) == 0)
        words, others = pieces.filter(word), pieces.filter(pc.invert(word))
        found = self._word_ids(words)
        found += [x.ids for x in self.tokenizer.encode_batch_fast(others.to_pylist(), add_special_tokens=False)]
        self.known = pa.concat_arrays([self.known, words, others])
        self.lengths = np.append(self.lengths, np.fromiter(map(len, found), np.int64, len(found)))
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.uint32))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts in order, and the number of ids of each text.

        The library gives strings such as end marks an id of their own. The few
        texts that hold one are encoded in full.
        """
        text = column.fill_null("")
        marked = np.zeros(len(text), dtype=bool)
        for mark in self.special:
            marked |= pc.match_substring(text, mark).to_numpy(zero_copy_only=False)
        if not marked.any():
            return self._encode_pieces(text)
        ids, lengths = self._encode_pieces(pc.if_else(pa.array(marked), "", text))
        whole = [x.ids for x in self.tokenizer.encode_batch_fast(text.filter(pa.array(marked)).to_pylist(), add_special_tokens=False)]
        sizes = np.fromiter(map(len, whole), np.int64, len(whole))
        places = np.repeat((np.cumsum(lengths) - lengths)[marked], sizes)
        lengths[marked] = sizes
        return np.insert(ids, places, np.fromiter(chain.from_iterable(whole), np.uint32)), lengths

    def _encode_pieces(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = text_view(column)
        starts = cut_places(data, offsets)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(column), np.int64)
        bounds = np.append(starts, len(data)).astype(np.int64)
        pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data))
        coded = pieces.dictionary_encode()
        if len(self.known) > REMEMBERED_PIECES:
            self._forget()
        place = pc.index_in(coded.dictionary, value_set=self.known)
        if place.null_count:
            self._learn(coded.dictionary.filter(place.is_null()))
            place = pc.index_in(coded.dictionary, value_set=self.known)
        firsts = np.cumsum(self.lengths) - self.lengths
        piece = place.to_numpy()[coded.indices.to_numpy()]
        lengths = self.lengths[piece]
        ends = np.cumsum(lengths)
        ids = self.ids[np.repeat(firsts[piece] - (ends - lengths), lengths) + np.arange(ends[-1])]
        return ids, np.diff(np.append(0, ends)[np.searchsorted(starts, offsets)])


@lru_cache(maxsize=2)
def piece_encoder(definition: str) -> PieceEncoder:
    """The worker's encoder for a tokenizer (the text of its file), kept between tasks."""
    return PieceEncoder(definition)


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """Text of a tokenizer file; the driver reads it, so executors need no copy of the folder.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


def with_end(ids: np.ndarray, lengths: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with ``end_id`` after each text, and the offsets of the texts in them."""
    offsets = np.append(0, np.cumsum(lengths + 1))
    out = np.empty(offsets[-1], dtype=np.uint32)
    end = np.zeros(offsets[-1], dtype=bool)
    end[offsets[1:] - 1] = True
    out[end] = end_id
    out[~end] = ids
    return out, offsets
