"""Near-duplicate documents by 64-bit fingerprints, joined at anchor words.

Documents with like word runs get fingerprints that differ in few bits. Every
distinct fingerprint is placed at its home, the nearest word of a covering
code, and visits the other anchors that a fingerprint few bits away could have
as its home. Two close fingerprints so meet at an anchor, where they are
compared. No link is lost, and no fingerprint is compared with all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.llm import covering_code
from donorlens.llm.components import connected_components
from donorlens.operators.skew import join_splitting_hot_keys
from donorlens.session import scratch_path

RUN_WORDS = 3
HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16  # a very long text is counted in pieces
CROWDED = 1024  # homes at one anchor, beyond which its fingerprints go to the dense code


def fingerprint(text: str | None, size: int = RUN_WORDS) -> int:
    """The bits that are set in more than half of the hashes of the text's word runs, repeats included.

    A-Z count as lower case, and ASCII white space parts words. A text with
    fewer than ``size`` words is one run; without words the result is zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.append(0, ends)[: max(1, len(words) - size + 1)].tolist()
    ends = (ends[min(size, len(words)) - 1 :] - 1).tolist()
    counts = np.zeros(64, dtype=np.int64)
    for k in range(0, len(starts), HASHES_AT_ONCE):
        piece = zip(starts[k : k + HASHES_AT_ONCE], ends[k : k + HASHES_AT_ONCE])
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], HASH_SEED) for a, b in piece], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << b for b in np.flatnonzero(2 * counts > len(starts)).tolist())


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint (long, the bits of the unsigned value) of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py()) for t in batch.column("text")), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _placed(words: DataFrame, code: tuple[covering_code.Part, ...], distance: int | None) -> DataFrame:
    """anchor, word: every word at its home or, given a ``distance``, at all anchors that it visits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word = batch.column("word").to_numpy().view(np.uint64)
            if distance is None:
                at, anchor = np.arange(len(word)), covering_code.homes(word, code)
            else:
                at, anchor = covering_code.visits(word, code, distance)
            yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(word[at].view(np.int64))], names=["anchor", "word"])

    return words.mapInArrow(run, "anchor long, word long")


def close_pairs(words: DataFrame, distance: int) -> DataFrame:
    """Pairs a, b of the distinct 64-bit ``words`` (word long) that differ in at most ``distance`` bits.

    An anchor that is home to very many words is left to a denser code, in
    which only few words can have the same home.
    """

    def meet(homes: DataFrame, guests: DataFrame) -> DataFrame:
        # words at one home see each other twice, others once
        near = (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance) & (F.col("a") != F.col("b"))
        both = homes.withColumnRenamed("word", "a").join(guests.withColumnRenamed("word", "b"), "anchor")
        return both.where(near).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))

    homes, guests = _placed(words, covering_code.SPARSE, None), _placed(words, covering_code.SPARSE, distance)
    crowded = homes.groupBy("anchor").count().where(F.col("count") > CROWDED).select("anchor")
    crowded_path = scratch_path(words.sparkSession, "crowded-anchors")
    crowded.write.parquet(crowded_path)
    crowded = words.sparkSession.read.schema("anchor long").parquet(crowded_path)
    if crowded.isEmpty():
        return meet(homes, guests).distinct()
    dense = guests.join(crowded, "anchor", "left_semi").select("word").distinct()
    found = meet(homes.join(crowded, "anchor", "left_anti"), guests)
    return found.unionAll(meet(_placed(dense, covering_code.DENSE, None), _placed(dense, covering_code.DENSE, distance))).distinct()


def fingerprint_groups(docs: DataFrame, distance: int = 2) -> DataFrame:
    """Groups of documents joined by links between fingerprints that differ in at most ``distance`` bits.

    Returns one row per row of ``docs`` (doc_id, text; other columns are
    ignored): doc_id, fingerprint and component_id, the smallest doc_id that
    links reach. Null, empty and blank texts have fingerprint zero and are
    linked like others. Rows with one doc_id are one document, linked by the
    texts of all of them. A null doc_id can't name a group.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "fingerprints")
    fingerprints(docs).write.parquet(path)
    prints = spark.read.schema("doc_id long, fingerprint long").parquet(path)

    # one document stands for all with its fingerprint
    class_path = scratch_path(spark, "fingerprint-classes")
    prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"), F.count("*").alias("documents")).write.parquet(class_path)
    classes = spark.read.schema("fingerprint long, least long, documents long").parquet(class_path)
    pairs = close_pairs(classes.select(F.col("fingerprint").alias("word")), distance)
    ends = [classes.select(F.col("fingerprint").alias(side), F.col("least").alias(f"{side}_doc")) for side in "ab"]
    edges = pairs.join(ends[0], "a").join(ends[1], "b").select(F.col("a_doc").alias("a"), F.col("b_doc").alias("b"))
    groups = connected_components(edges)
    named = classes.join(groups, classes.least == groups.id, "left").select("fingerprint", "documents", F.coalesce("component", "least").alias("component_id"))
    return join_splitting_hot_keys(prints, named, "fingerprint", "documents").select("doc_id", "fingerprint", "component_id")
