"""Lexical search: items ranked against all documents by shared terms.

The index is parted by term. Each owner has the postings of the terms in one
range of document frequency, rarest first, and items travel from owner to owner
in bundles. A bundle carries a sparse list of documents and scores for each of
its items, and every owner adds what its terms contribute. So frequent terms,
which touch most documents, come last, after which nothing has to travel any more.

Documents are cut into shards, and a bundle visits each shard by itself. This
splits the postings of a term that most documents hold, and only a shard's best
documents reach the final selection.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorlens.llm.text_bytes import WORD_BYTES, lower_ascii, slices, span_hashes, text_view, word_bounds
from donorlens.operators.skew import salted_join
from donorlens.session import scratch_path

SLOTS = 1 << 17  # terms share slots, so lists by slot have a bound however many terms there are
OWNER_SHARES = (1 / 256, 1 / 16)  # of the documents; a slot with more of them belongs to the next owner
SHARD_DOCUMENTS = 1 << 14
SHARD_POSTINGS = 1 << 22
BUNDLE_ITEMS = 256
MOST_GAIN = 1_000_000  # no term adds more than this times its weight

POSTINGS = "shard long, slot int, term long, places array<int>, counts array<int>, doc_ids array<long>"
BUNDLE = "terms array<long>, weights array<long>, owners array<int>, places array<int>, scores array<long>"


def _text_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every term occurrence, the text it is in, and each text's number of occurrences."""
    data, offsets = text_view(column)
    data = lower_ascii(data)
    starts, ends, counts = word_bounds(data, offsets, WORD_BYTES)
    return span_hashes(data, starts, ends).view(np.int64), np.repeat(np.arange(len(column)), counts), counts


def item_terms(items: DataFrame) -> DataFrame:
    """item_id, term, slot: the distinct terms of every item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            terms, text, _ = _text_terms(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(text)), pa.array(terms)], names=["item_id", "term"])

    found = items.select(F.col("item_id").cast("long").alias("item_id"), "text").mapInArrow(run, "item_id long, term long")
    return found.distinct().withColumn("slot", F.pmod("term", F.lit(SLOTS)).cast("int"))


def build_postings(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """``POSTINGS`` of all terms in ``wanted`` slots (a flag for each), one row per shard and term.

    places are the documents' positions in their shard. Every shard also has a
    row without a term, with its doc_ids and their numbers of terms as counts.
    """

    def rows(shard: int, doc_ids: list, lengths: list, held: list) -> Iterator[pa.RecordBatch]:
        term, place, count = (np.concatenate(x) for x in zip(*held))
        order = np.argsort(term, kind="stable")
        term, place, count = term[order], place[order], count[order]
        first = np.flatnonzero(np.append(True, term[1:] != term[:-1])[: len(term)])
        offsets = pa.array(np.append(first, len(term)), pa.int32())
        n = len(first)
        columns = [
            pa.array(np.full(n, shard)),
            pa.array((term[first] % SLOTS).astype(np.int32)),
            pa.array(term[first]),
            pa.ListArray.from_arrays(offsets, pa.array(place, pa.int32())),
            pa.ListArray.from_arrays(offsets, pa.array(count, pa.int32())),
            pa.nulls(n, pa.list_(pa.int64())),
        ]
        head = [[shard], [None], [None], [None], [np.concatenate(lengths)], [pa.concat_arrays(doc_ids)]]
        names = ["shard", "slot", "term", "places", "counts", "doc_ids"]
        yield pa.RecordBatch.from_arrays([pa.array(v, c.type) for v, c in zip(head, columns)], names=names)
        yield pa.RecordBatch.from_arrays(columns, names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 24
        doc_ids, lengths, held, size, postings = [], [], [], 0, 0
        for batch in slices(batches, "text"):
            if size and (size + batch.num_rows > SHARD_DOCUMENTS or postings > SHARD_POSTINGS):
                yield from rows(shard, doc_ids, lengths, held)
                shard += 1
                doc_ids, lengths, held, size, postings = [], [], [], 0, 0
            terms, text, counts = _text_terms(batch.column("text"))
            kept = wanted[terms % SLOTS]
            terms, text = terms[kept], text[kept]
            order = np.lexsort((text, terms))
            terms, text = terms[order], text[order]
            first = np.flatnonzero(np.append(True, (terms[1:] != terms[:-1]) | (text[1:] != text[:-1]))[: len(terms)])
            held.append((terms[first], text[first] + size, np.diff(np.append(first, len(terms)))))
            doc_ids.append(batch.column("doc_id"))
            lengths.append(counts)
            size += batch.num_rows
            postings += len(first)
        if size:
            yield from rows(shard, doc_ids, lengths, held)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, POSTINGS)


def _visit(owner: int, last: int, k: int, documents: int, terms: int):
    """What ``owner`` does with a bundle at one shard: adds its terms' gains to the bundle's scores.

    A document is left out of the travelling list once k others of its shard
    are ahead by more than the owners to come can add.
    """

    def run(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        rows = {t: (p, c) for t, p, c in zip(postings.column("term").to_pylist(), postings.column("places"), postings.column("counts")) if t is not None}
        head = postings.filter(pc.is_null(postings.column("term")))
        lengths = head.column("counts")[0].values.to_numpy().astype(np.int64) if bundle.num_rows else np.zeros(0, np.int64)
        ratio = 50 + 50 * lengths * documents // max(terms, 1)
        gains: dict[int, tuple[np.ndarray, np.ndarray]] = {}

        def gain(term: int) -> tuple[np.ndarray, np.ndarray]:
            if term not in gains:
                places, counts = (x.values.to_numpy() for x in rows[term])
                counts = counts.astype(np.int64)
                gains[term] = places, 1_000_000_000 * counts // (1000 * counts + 20 * ratio[places])
            return gains[term]

        all_places, all_scores = [], []
        plans = bundle.select(["terms", "weights", "owners"]).to_pylist()
        for plan, places, scores in zip(plans, bundle.column("places"), bundle.column("scores")):
            total = np.zeros(len(lengths), dtype=np.int64)
            total[places.values.to_numpy()] = scores.values.to_numpy()
            to_come = 0
            for term, weight, at in zip(plan["terms"], plan["weights"], plan["owners"]):
                if at == owner and term in rows:
                    places, gained = gain(term)
                    total[places] += weight * gained
                to_come += weight * MOST_GAIN * (at > owner)
            found = np.flatnonzero(total)
            if len(found) > k:
                found = found[total[found] + to_come >= np.partition(total[found], -k)[-k]]
            all_places.append(found.astype(np.int32))
            all_scores.append(total[found])
        sizes = [len(p) for p in all_places]
        places = np.concatenate([np.zeros(0, np.int32), *all_places])
        scores = np.concatenate([np.zeros(0, np.int64), *all_scores])
        if owner < last:
            ends = pa.array(np.cumsum([0, *sizes]), pa.int32())
            out = bundle.drop_columns(["places", "scores"])
            return out.append_column("places", pa.ListArray.from_arrays(ends, places)).append_column("scores", pa.ListArray.from_arrays(ends, scores))
        item_ids = bundle.column("item_id").take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
        doc_ids = head.column("doc_ids").combine_chunks().flatten()
        return pa.table({"item_id": item_ids, "doc_id": doc_ids.take(pa.array(places)), "score": scores})

    return run


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the ``k`` best documents for each item, equal scores by doc_id.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are
    ignored. Terms are runs of ASCII letters and digits and of all other
    characters beyond ASCII, A-Z in lower case. A document scores for each
    term that it shares with the item: more for rare terms, for many
    occurrences and for short documents. Documents without a shared term, and
    items without terms, are not in the result. Texts of one item_id are one
    item. Rows of ``docs`` with one doc_id are ranked apart, a null doc_id first.
    """
    spark = docs.sparkSession
    term_path, path = scratch_path(spark, "item-terms"), scratch_path(spark, "postings")
    item_terms(items).write.parquet(term_path)
    asked = spark.read.schema("item_id long, term long, slot int").parquet(term_path)
    wanted = np.zeros(SLOTS, dtype=bool)
    wanted[[r.slot for r in asked.select("slot").distinct().collect()]] = True  # at most SLOTS of them
    build_postings(docs, wanted).write.parquet(path)
    postings = spark.read.schema(POSTINGS).parquet(path)

    heads = postings.where("term is null")
    length = F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)
    totals = heads.select(F.sum(F.size(F.filter("counts", lambda x: x > 0))).alias("documents"), F.sum(length).alias("terms")).first()
    documents, terms = totals.documents or 0, totals.terms or 0

    frequency = postings.where("term is not null").groupBy("slot", "term").agg(F.sum(F.size("places")).alias("documents"))
    owner = sum((F.col("documents") > share * documents).cast("int") for share in OWNER_SHARES)
    owners = frequency.groupBy("slot").agg(F.sum("documents").alias("documents")).select("slot", owner.alias("owner")).checkpoint()
    weight = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.col("documents") + 1))).cast("long")
    weighted = asked.join(frequency, ["slot", "term"]).join(owners, "slot").select("item_id", F.struct("term", weight.alias("weight"), "owner").alias("t"))
    grouped = weighted.groupBy("item_id").agg(F.collect_list("t").alias("t"))
    bundles = -(-asked.select("item_id").distinct().count() // BUNDLE_ITEMS)
    if not bundles or not documents:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    nothing = [F.array().cast(f"array<{kind}>").alias(name) for name, kind in (("places", "int"), ("scores", "long"))]
    number = F.pmod(F.xxhash64("item_id"), F.lit(bundles)).cast("int").alias("bundle")
    loaded = grouped.select(number, "item_id", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights"), F.col("t.owner").alias("owners"), *nothing)

    each = F.explode(F.sequence(F.lit(0), F.lit(bundles - 1))).alias("bundle")
    travelling = salted_join(heads.select("shard", each), loaded, ["bundle"], "shard").select("bundle", "shard", *loaded.columns[1:])
    last = len(OWNER_SHARES)
    for k_owner in range(last + 1):
        # at most SLOTS rows are broadcast
        own = postings.join(F.broadcast(owners.where(F.col("owner") == k_owner)), "slot").select(heads.columns)
        # the new name sets the column apart from the bundles' one
        visited = heads.unionAll(own).select(each, F.col("shard").alias("at"), "term", "places", "counts", "doc_ids")
        schema = f"bundle int, shard long, item_id long, {BUNDLE}" if k_owner < last else "item_id long, doc_id long, score long"
        pair = travelling.groupBy("bundle", "shard").cogroup(visited.groupBy("bundle", "at"))
        travelling = pair.applyInArrow(_visit(k_owner, last, k, documents, terms), schema)
    best = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return travelling.withColumn("rank", best).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
