"""Finds benchmark items that documents quote, also when edited or paraphrased.

1. Runs of three words of every item are its seeds; a shorter item is one seed.
   A bitmap of fixed size tells, while a document is read, which of its runs may
   be seeds.
2. Around such runs a passage is cut out, long enough for the longest item.
3. Passages meet every item with which they share a seed, however common it is:
   an edited copy may have kept only seeds that many documents have.
4. Smith-Waterman alignment of the words scores each passage against the item,
   unless they have too few words in common for the score that is asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.llm.text_bytes import WORD_BYTES, gram_hashes, lower_ascii, mix, slices, span_hashes, text_view, word_bounds
from donorlens.session import scratch_path

SEED_WORDS = 3
BITMAP_BITS = 24  # the bitmap has 2 ** 24 bits, 2 MB
MATCH, MISMATCH, GAP = 2.0, -1.0, -1.0
LEAK_SCORE = 0.5


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = text_view(column)
    starts, ends, counts = word_bounds(data, offsets, WORD_BYTES)
    return span_hashes(lower_ascii(data), starts, ends), starts, ends, counts


def alignment_score(item: np.ndarray, passage: np.ndarray) -> float:
    """Best local alignment of two word sequences, as a share of the item's own best score."""
    if not len(item) or not len(passage):
        return 0.0
    step = -GAP * np.arange(1, len(passage) + 1)
    row, best = np.zeros(len(passage) + 1), 0.0
    for word in item:
        now = np.maximum(row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP)
        np.maximum(now, 0, out=now)
        row[1:] = np.maximum.accumulate(now + step) - step  # gaps in the item, all at once
        best = max(best, float(row.max()))
    return best / (MATCH * len(item))


def item_seeds(items: DataFrame) -> DataFrame:
    """item_id, seed and n_words of every item with at least one word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, _, _, counts = _words(batch.column("text"))
            seeds, _, runs = gram_hashes(words, counts, SEED_WORDS)
            item = np.repeat(np.arange(len(counts)), runs)
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(item)), pa.array(seeds.view(np.int64)), pa.array(counts[item])], names=["item_id", "seed", "n_words"])

    return items.select(F.col("item_id").cast("long"), "text").mapInArrow(run, "item_id long, seed long, n_words long").distinct()


def _probes(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return seeds >> np.uint64(64 - BITMAP_BITS), mix(seeds) >> np.uint64(64 - BITMAP_BITS)


def seed_bitmap(seeds: DataFrame) -> np.ndarray:
    """Two bits set for each seed; at most 2 ** (BITMAP_BITS - 6) rows reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.concatenate(_probes(batch.column("seed").to_numpy().view(np.uint64))).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(bits >> 6), pa.array(1 << (bits & 63))], names=["word", "bits"])

    out = np.zeros(1 << (BITMAP_BITS - 6), dtype=np.int64)
    rows = seeds.select("seed").mapInArrow(run, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()
    out[rows.word.to_numpy(dtype=np.int64)] = rows.bits.to_numpy(dtype=np.int64)
    return np.unpackbits(out.view(np.uint8), bitorder="little")


def passages(docs: DataFrame, bitmap: np.ndarray, longest: int, sizes: list[int]) -> DataFrame:
    """doc_id, first_word, text and seeds of the places where a text may have seeds of ``sizes`` words.

    A passage reaches ``longest`` words to either side of its seeds; places
    closer than that are one passage.
    """
    packed = np.packbits(bitmap)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(packed)
        for batch in slices(batches, "text"):
            data, _ = text_view(batch.column("text"))
            words, starts, ends, counts = _words(batch.column("text"))
            parts = []
            for size in sizes:
                seeds, at, runs = gram_hashes(words, counts, size)
                one, two = _probes(seeds)
                doc = np.repeat(np.arange(len(counts)), runs)
                hits = np.flatnonzero(bits[one] & bits[two] & (counts[doc] >= size))
                parts.append((seeds[hits], at[hits], doc[hits]))
            seeds, word, doc = map(np.concatenate, zip(*parts))
            if not len(seeds):
                continue
            order = np.argsort(word, kind="stable")
            seeds, word, doc = seeds[order], word[order], doc[order]
            last = np.cumsum(counts)
            new = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (word[1:] - word[:-1] > longest)))
            stop = np.append(new[1:], len(seeds)) - 1
            owner = doc[new]
            first = np.maximum(word[new] - longest, last[owner] - counts[owner])
            final = np.minimum(word[stop] + longest + SEED_WORDS, last[owner]) - 1
            texts = [data[a:b].tobytes().decode() for a, b in zip(starts[first], ends[final])]
            lists = pa.ListArray.from_arrays(pa.array(np.append(new, len(seeds)), pa.int32()), pa.array(seeds.view(np.int64)))
            columns = [batch.column("doc_id").take(pa.array(owner)), pa.array(first - (last - counts)[owner]), pa.array(texts, pa.string()), lists]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "first_word", "text", "seeds"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, first_word long, text string, seeds array<long>")


def benchmark_leaks(docs: DataFrame, items: DataFrame, least: float = LEAK_SCORE) -> DataFrame:
    """doc_id, item_id and score (``least`` to 1) of every item found in a document.

    Words are runs of letters and digits, A-Z in lower case. Three words in a
    row must be unchanged, or all words of a shorter item. Null and empty texts
    and items match nothing; repeated rows give one result. Columns other than
    doc_id or item_id and text are ignored.
    """
    spark = docs.sparkSession
    seed_path, path = scratch_path(spark, "item-seeds"), scratch_path(spark, "seed-passages")
    item_seeds(items).write.parquet(seed_path)
    seeds = spark.read.schema("item_id long, seed long, n_words long").parquet(seed_path)
    longest, sizes = seeds.agg(F.max("n_words"), F.collect_set(F.least("n_words", F.lit(SEED_WORDS)))).first()
    passages(docs, seed_bitmap(seeds), longest or 0, sizes or [SEED_WORDS]).write.parquet(path)
    found = spark.read.schema("doc_id long, first_word long, text string, seeds array<long>").parquet(path)
    hits = found.select("doc_id", "first_word", F.explode(F.array_distinct("seeds")).alias("seed"))
    pairs = hits.join(seeds.select("seed", "item_id"), "seed").select("doc_id", "first_word", "item_id").distinct()
    texts = items.select(F.col("item_id").cast("long"), F.col("text").alias("item")).distinct()
    both = pairs.join(found.select("doc_id", "first_word", "text").dropDuplicates(["doc_id", "first_word", "text"]), ["doc_id", "first_word"]).join(texts, "item_id")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sides = []
            for column in ("item", "text"):
                words, _, _, counts = _words(batch.column(column))
                sides.append(np.split(words, np.cumsum(counts)[:-1]))
            # no alignment matches more of an item's words than the passage has
            score = [alignment_score(a, b) if np.isin(a, b).sum() >= least * len(a) else 0.0 for a, b in zip(*sides)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("item_id"), pa.array(score, pa.float64())], names=["doc_id", "item_id", "score"])

    scored = both.select("doc_id", "item_id", "text", "item").mapInArrow(align, "doc_id long, item_id long, score double")
    return scored.groupBy("doc_id", "item_id").agg(F.max("score").alias("score")).where(F.col("score") >= least)
