"""Packing tokenized documents into as few fixed-length training sequences as possible.

Piece lengths are whole numbers up to the sequence length, so a table of how
many pieces have each length describes the whole packing problem. The plan is
made from that table, whose size does not depend on the number of documents,
and documents then take the planned places in parallel:

1. each document is tokenized and cut where it exceeds one sequence;
2. pieces are counted by length;
3. dominance reduction fixes sets of pieces that no better packing can beat,
   and best-fit packs the rest, many equal pieces at a time;
4. every piece looks up its sequence and offset by its rank among pieces of
   the same length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorlens.llm.piece_encoder import TOKENIZED_BYTES, piece_encoder, with_end
from donorlens.llm.text_bytes import slices
from donorlens.session import scratch_path

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long"


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """One row per piece of every document, with its rank among the task's pieces of that length.

    A document's ids end with ``end_id``. Only documents longer than
    ``capacity`` are cut; all their pieces but the first are full.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer)
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in slices(batches, "text", TOKENIZED_BYTES):
            ids, offsets = with_end(*encoder.encode(batch.column("text")), end_id)
            total = np.diff(offsets)
            pieces = -(-total // capacity)
            first = total - (pieces - 1) * capacity
            doc = np.repeat(np.arange(len(total)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            length = np.where(piece == 0, first[doc], capacity)
            start = np.where(piece == 0, 0, first[doc] + (piece - 1) * capacity)
            raw, at = memoryview(ids).cast("B"), offsets[:-1][doc] + start
            crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(at.tolist(), (at + length).tolist())]
            order = np.argsort(length, kind="stable")
            ranked = length[order]
            place = np.empty(len(order), dtype=np.int64)
            place[order] = np.arange(len(order)) - np.searchsorted(ranked, ranked) + seen[ranked]
            seen += np.bincount(length, minlength=capacity + 1)
            doc_id = batch.column("doc_id").take(pa.array(doc))
            columns = [doc_id, pa.array(piece, pa.int32()), start, length, pa.array(crc, pa.int64()), pa.array(np.full(len(doc), task), pa.int32()), place]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=[c.split()[0] for c in PIECES.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


class Packer:
    """Plans sequences for counted piece lengths; a placement covers many equal pieces.

    A placement (length, rank, count, sequence, offset) puts ``count`` pieces
    of one length, from ``rank`` on, at ``offset`` of consecutive sequences.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = np.zeros(capacity + 1, dtype=np.int64)
        for length, count in counts.items():
            self.left[length] = count
        self.used = np.zeros(capacity + 1, dtype=np.int64)
        self.sequences = 0
        self.placements: list[tuple[int, int, int, int, int]] = []
        # free space -> runs of sequences (first, count) that have it
        self.open: dict[int, list[tuple[int, int]]] = {}
        self.has_room = np.zeros(capacity + 1, dtype=bool)

    def _put(self, length: int, count: int, sequence: int, offset: int) -> None:
        self.placements.append((length, int(self.used[length]), count, sequence, offset))
        self.used[length] += count
        self.left[length] -= count

    def _fix(self, lengths: tuple[int, ...], count: int) -> None:
        """Fill ``count`` new sequences with one piece of each length and close them."""
        offset = 0
        for length in lengths:
            self._put(length, count, self.sequences, offset)
            offset += length
        self.sequences += count

    def reduce(self) -> None:
        """Martello-Toth dominance: fix sets that some best packing contains.

        Two pieces that fill a sequence exactly dominate every other set with
        either of them. For the longest piece, a set of at most two dominates
        when no two of the others fit beside it: then the longest one that fits.
        """
        for length in range(self.capacity, (self.capacity - 1) // 2, -1):
            other = self.capacity - length
            if not other:
                count = self.left[length]
            elif other == length:
                count = self.left[length] // 2
            else:
                count = min(self.left[length], self.left[other])
            if count:
                self._fix((length, other) if other else (length,), int(count))
        while len(lengths := np.flatnonzero(self.left)):
            longest, room = int(lengths[-1]), self.capacity - int(lengths[-1])
            others = self.left.copy()
            others[longest] -= 1
            rest = np.flatnonzero(others)
            if not len(rest) or rest[0] > room:
                self._fix((longest,), int(self.left[longest]) if longest > room else 1)
                continue
            second = rest[0] if others[rest[0]] > 1 else rest[1] if len(rest) > 1 else self.capacity
            if rest[0] + second <= room:
                return
            partner = int(rest[rest <= room][-1])
            count = int(self.left[longest]) // 2 if partner == longest else int(min(self.left[longest], self.left[partner]))
            # the condition must hold for each set, so the shortest pieces are used up one by one
            self._fix((longest, partner), count if partner > rest[0] else 1)

    def _reopen(self, room: int, sequence: int, count: int) -> None:
        if room and count:
            self.open.setdefault(room, []).append((sequence, count))
            self.has_room[room] = True

    def best_fit(self) -> None:
        """Put the rest, longest first, each where it leaves the least space."""
        for length in range(self.capacity, 0, -1):
            while left := int(self.left[length]):
                rooms = np.flatnonzero(self.has_room[length:])
                if len(rooms):
                    room = length + int(rooms[0])
                    sequence, count = self.open[room].pop()
                    if not self.open[room]:
                        self.has_room[room] = False
                else:
                    room, each = self.capacity, self.capacity // length
                    sequence, count = self.sequences, -(-left // each)
                    self.sequences += count
                each = room // length  # after one piece, the same sequence is the best fit again
                full = min(count, left // each)
                if full:
                    for k in range(each):
                        self._put(length, full, sequence, self.capacity - room + k * length)
                    self._reopen(room - each * length, sequence, full)
                elif count:
                    for k in range(left):
                        self._put(length, 1, sequence, self.capacity - room + k * length)
                    self._reopen(room - left * length, sequence, 1)
                    full = 1
                self._reopen(room, sequence + full, count - full)


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Placements for pieces of the given lengths, sorted by length and rank."""
    packer = Packer(counts, capacity)
    packer.reduce()
    packer.best_fit()
    return np.array(sorted(packer.placements), dtype=np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Sequence and offset of every piece of every document.

    ``docs`` has doc_id and text; other columns are ignored. A null or empty
    text is the end id alone, and repeated rows are packed each on their own.
    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset,
    and no rows for an empty table.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "pieces")
    token_pieces(docs, tokenizer, end_id, capacity).write.parquet(path)
    pieces = spark.read.schema(PIECES).parquet(path)
    by_task = pieces.groupBy("task", "length").count()
    # at most ``capacity`` rows reach the driver
    counts = {r.length: r.total for r in by_task.groupBy("length").agg(F.sum("count").alias("total")).collect()}
    plan = plan_sequences(counts, capacity)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_task.select("task", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = plan[:, 0] << 48 | plan[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            row = plan[np.searchsorted(keys, length << 48 | rank, side="right") - 1]
            columns = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(row[:, 3] + rank - row[:, 1]), pa.array(row[:, 4])],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    ranked = pieces.join(ranks, ["task", "length"]).withColumn("rank", F.col("before") + F.col("place"))
    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
