"""Token ids in compressed files: one canonical Huffman code for the whole corpus.

Format: ``code`` has one Parquet row with the code's lengths, a byte for each
id, from which the codes follow. ``ids`` has a folder ``bucket=N`` for each range
of doc_id, in ascending order, with Parquet rows in ascending doc_id order:

- ``doc_id``, ``n_tokens``;
- ``bucket_start``: ids of the bucket's documents before this one;
- ``bits``: the document's codes, first bit highest, padded to a whole byte;
- ``checkpoints``: little-endian 32-bit bit offsets of every ``BLOCK``-th id,
  so that blocks can be decoded apart from one another.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from donorlens.llm.piece_encoder import TOKENIZED_BYTES, piece_encoder, with_end
from donorlens.llm.text_bytes import slices, text_view
from donorlens.session import scratch_path

BLOCK = 256


def longest_code(symbols: int) -> int:
    """Bits that a code may have: few enough for a small decoding table, at most 24."""
    return max(16, symbols.bit_length() + 2)


def code_lengths(counts: np.ndarray, max_bits: int | None = None) -> np.ndarray:
    """Code length of each symbol (0: unused) by package-merge: the shortest total within ``max_bits``."""
    used = np.flatnonzero(counts)
    max_bits = max_bits or longest_code(len(used))
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} symbols need more than {max_bits} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    levels, packages = [], np.zeros(0)
    for _ in range(max_bits):
        merged = np.concatenate([weights, packages])
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(weights))
        merged = merged[order]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(used) - 2
    for single in reversed(levels):
        singles = int(single[:take].sum())
        lengths[used[:singles]] += 1
        take = 2 * (take - singles)
    return lengths


@dataclass(frozen=True)
class Code:
    """A canonical code: shorter codes first, equal lengths in symbol order."""

    lengths: np.ndarray

    @property
    def bits(self) -> int:
        return longest_code(int(np.count_nonzero(self.lengths)))

    def codes(self) -> np.ndarray:
        order = np.lexsort((np.arange(len(self.lengths)), self.lengths))
        order = order[self.lengths[order] > 0]
        size = np.int64(1) << (self.bits - self.lengths[order].astype(np.int64))
        out = np.zeros(len(self.lengths), dtype=np.uint64)
        out[order] = (np.cumsum(size) - size) >> (self.bits - self.lengths[order].astype(np.int64))
        return out

    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """Symbol and code length for every value of the next ``bits`` bits."""
        order = np.lexsort((np.arange(len(self.lengths)), self.lengths))
        order = order[self.lengths[order] > 0]
        size = np.int64(1) << (self.bits - self.lengths[order].astype(np.int64))
        symbols = np.zeros(1 << self.bits, dtype=np.uint32)
        symbols[: size.sum()] = np.repeat(order, size)
        return symbols, self.lengths[symbols]

    def encode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bytes of all documents, each document's first byte, and each id's bit offset in its document."""
        length = self.lengths[ids].astype(np.int64)
        ends = np.append(0, np.cumsum(length))
        size = -(-(ends[offsets[1:]] - ends[offsets[:-1]]) // 8)
        first = np.append(0, np.cumsum(size))
        within = ends[:-1] - np.repeat(ends[offsets[:-1]], np.diff(offsets))
        at = within + np.repeat(first[:-1] * 8, np.diff(offsets))
        words = np.zeros(first[-1] // 8 + 2, dtype=np.uint64)
        if len(ids):
            code = self.codes()[ids]
            shift = 64 - (at & 63) - length
            head = np.where(shift >= 0, code << np.maximum(shift, 0).astype(np.uint64), code >> np.maximum(-shift, 0).astype(np.uint64))
            word = at >> 6
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            words[word[starts]] = np.bitwise_or.reduceat(head, starts)
            spill = np.flatnonzero(shift < 0)  # only the last id of a word reaches into the next
            words[word[spill] + 1] |= code[spill] << (64 + shift[spill]).astype(np.uint64)
        return words.byteswap().view(np.uint8)[: first[-1]], first, within


def decode(table: tuple[np.ndarray, np.ndarray], data: np.ndarray, at: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Ids of blocks that begin at bit offsets ``at``, all blocks in step."""
    symbols, lengths = table
    unused = np.uint32(32 - (len(symbols) - 1).bit_length())
    padded = np.append(data, np.zeros(8, np.uint8)).astype(np.uint32)
    window = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]
    order = np.argsort(-counts, kind="stable")
    position, left, target = at[order], counts[order], (np.cumsum(counts) - counts)[order]
    out = np.empty(counts.sum(), dtype=np.uint32)
    for k in range(int(left[0]) if len(left) else 0):
        live = np.searchsorted(-left, -k, side="left")  # blocks with more than k ids
        position = position[:live]
        value = (window[position >> 3] << (position & 7).astype(np.uint32)) >> unused
        out[target[:live] + k] = symbols[value]
        position = position + lengths[value]
    return out


def _binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.binary())


def token_ids(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Each document's ids as little-endian integers of 16 bits, or 32 where the vocabulary needs them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer)
        kind = id_type(encoder.tokenizer.get_vocab_size())
        for batch in slices(batches, "text", TOKENIZED_BYTES):
            ids, offsets = with_end(*encoder.encode(batch.column("text")), end_id)
            raw = _binary(ids.astype(kind).view(np.uint8), offsets * np.dtype(kind).itemsize)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), raw], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary")


def id_type(symbols: int) -> type:
    return np.uint16 if symbols <= 1 << 16 else np.uint32


def _ids(batch: pa.RecordBatch, kind: type) -> tuple[np.ndarray, np.ndarray]:
    raw, offsets = text_view(batch.column("ids"))
    return raw.view(kind), offsets // np.dtype(kind).itemsize


def id_counts(ids: DataFrame, symbols: int) -> np.ndarray:
    """How often each id occurs in all documents; one row per id reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(symbols, dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                total += np.bincount(_ids(batch, id_type(symbols))[0], minlength=symbols)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    out = np.zeros(symbols, dtype=np.int64)
    for row in ids.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        out[row.id] = row.n
    return out


def write_id_files(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Tokenize ``docs`` (doc_id, text) and write them to ``path`` in this format.

    A null text is empty, so its only id is ``end_id``. Documents without a
    doc_id come first; repeated ids keep all their rows. Other columns are ignored.
    """
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    symbols = max(Tokenizer.from_str(tokenizer).get_vocab_size(), end_id + 1)
    raw = scratch_path(spark, "token-ids")
    token_ids(docs, tokenizer, end_id).write.option("compression", "zstd").parquet(raw)
    ids = spark.read.schema("doc_id long, ids binary").parquet(raw)
    lengths = code_lengths(id_counts(ids, symbols))
    code = Code(lengths)

    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = ids.approxQuantile("doc_id", [k / buckets for k in range(1, buckets)], 0.1 / buckets) if buckets > 1 else []
    edges = np.unique(np.array(cuts, dtype=np.int64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids", 4 << 20):
            values, offsets = _ids(batch, id_type(symbols))
            data, first, within = code.encode(values, offsets)
            n = np.diff(offsets)
            blocks = -(-n // BLOCK)
            block = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            marks = within[np.repeat(offsets[:-1], blocks) + block * BLOCK].astype("<u4")
            doc_id = batch.column("doc_id")
            bucket = np.where(doc_id.is_null(), 0, np.searchsorted(edges, doc_id.fill_null(0).to_numpy()))
            columns = [pa.array(bucket, pa.int32()), doc_id, pa.array(n), _binary(data, first), _binary(marks.view(np.uint8), np.append(0, np.cumsum(blocks)) * 4)]
            yield pa.RecordBatch.from_arrays(columns, names=["bucket", "doc_id", "n_tokens", "bits", "checkpoints"])

    packed = ids.mapInArrow(run, "bucket int, doc_id long, n_tokens long, bits binary, checkpoints binary")
    before = Window.partitionBy("bucket").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    files = packed.withColumn("bucket_start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    files.write.option("compression", "none").partitionBy("bucket").parquet(f"{path}/ids")
    spark.createDataFrame([(bytearray(lengths.tobytes()),)], "lengths binary").write.parquet(f"{path}/code")


def read_id_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32, decoded from the files.

    ``ids_crc32`` is the unsigned CRC-32 of the ids as little-endian 32-bit integers.
    """
    code = Code(np.frombuffer(spark.read.parquet(f"{path}/code").first().lengths, np.uint8))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = code.table()
        for batch in slices(batches, "bits", 4 << 20):
            data, first = text_view(batch.column("bits"))
            marks, mark_ends = text_view(batch.column("checkpoints"))
            n = batch.column("n_tokens").to_numpy()
            blocks = np.diff(mark_ends) // 4
            at = marks.view("<u4").astype(np.int64) + np.repeat(first[:-1] * 8, blocks)
            counts = np.full(len(at), BLOCK)
            counts[np.cumsum(blocks) - 1] = n - (blocks - 1) * BLOCK
            raw = memoryview(decode(table, data, at, counts)).cast("B")
            stops = np.cumsum(n) * 4
            crc = [zlib.crc32(raw[a:b]) for a, b in zip((stops - n * 4).tolist(), stops.tolist())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("bucket", "doc_id", "bucket_start", "n_tokens")), pa.array(crc, pa.int64())], names=["bucket", "doc_id", "bucket_start", "n_tokens", "ids_crc32"])

    stored = spark.read.schema("doc_id long, n_tokens long, bits binary, checkpoints binary, bucket_start long, bucket int").parquet(f"{path}/ids")
    decoded = stored.mapInArrow(run, "bucket int, doc_id long, bucket_start long, n_tokens long, ids_crc32 long")
    # one row per bucket, so one task can add them up
    totals = stored.groupBy("bucket").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = totals.select("bucket", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("first"))
    return decoded.join(F.broadcast(firsts), "bucket").select("doc_id", (F.col("first") + F.col("bucket_start")).alias("start"), "n_tokens", "ids_crc32")
