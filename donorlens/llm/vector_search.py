"""Nearest neighbours by inner product, from a navigable graph for each shard of vectors.

Distinct vectors are dealt into shards of bounded size. Within a shard, points
join a directed graph in growing batches: a greedy search proposes neighbours,
and robust pruning drops those that a kept neighbour is much closer to, so that
the rest lead in different directions. Every query runs a beam search in every
shard, and the shards' best are merged.

One more coordinate makes all vectors equally long, so that the nearest point
is the one with the largest inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorlens.session import scratch_path

SHARD_VECTORS = 8192
QUERY_BLOCK = 512
DEGREE, BEAM, SEARCH_BEAM = 32, 60, 100
ALPHA = 1.15  # on distances; more keeps more long edges
EXPAND = 4  # points expanded in one step


class Graph:
    """Points, their neighbours (-1: none) and the point where searches begin."""

    def __init__(self, vectors: np.ndarray):
        longest = (vectors**2).sum(axis=1).max()
        extra = np.sqrt(np.maximum(longest - (vectors**2).sum(axis=1), 0))
        self.points = np.column_stack([vectors, extra]).astype(np.float32)
        self.neighbours = np.full((len(vectors), DEGREE), -1, dtype=np.int32)
        self.entry = int(((self.points - self.points.mean(axis=0)) ** 2).sum(axis=1).argmin())

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` best points found for each query (-1: none) and their inner products, in no order."""
        n = len(queries)
        rows = np.arange(n)
        ids = np.full((n, beam), -1, dtype=np.int32)
        score = np.full((n, beam), -np.inf, dtype=np.float32)
        done = np.ones((n, beam), dtype=bool)
        seen = np.zeros((n, len(self.points)), dtype=bool)
        ids[:, 0], score[:, 0], done[:, 0] = self.entry, queries @ self.points[self.entry], False
        seen[:, self.entry] = True
        while len(rows):
            open_score = np.where(done[rows], -np.inf, score[rows])
            best = np.argpartition(-open_score, EXPAND, axis=1)[:, :EXPAND]
            usable = np.isfinite(np.take_along_axis(open_score, best, axis=1))
            live = usable.any(axis=1)
            rows, best, usable = rows[live], best[live], usable[live]
            if not len(rows):
                break
            done[rows[:, None], best] = True
            found = np.where(usable[:, :, None], self.neighbours[ids[rows[:, None], best]], -1).reshape(len(rows), -1)
            found = np.where(seen[rows[:, None], found], -1, found)
            found.sort(axis=1)
            found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
            here, place = np.nonzero(found >= 0)
            seen[rows[here], found[here, place]] = True
            near = np.full(found.shape, -np.inf, dtype=np.float32)
            near[here, place] = np.einsum("ij,ij->i", self.points[found[here, place]], queries[rows[here]])
            ids_all = np.hstack([ids[rows], found])
            score_all = np.hstack([score[rows], near])
            done_all = np.hstack([done[rows], found < 0])
            keep = np.argpartition(-score_all, beam - 1, axis=1)[:, :beam]
            ids[rows], score[rows], done[rows] = (np.take_along_axis(x, keep, axis=1) for x in (ids_all, score_all, done_all))
        return np.where(np.isfinite(score), ids, -1), score

    def prune(self, points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Robust pruning: of each point's candidates (-1: none), at most ``DEGREE`` that lead different ways."""
        sides = self.points[candidates]
        own = ((sides - self.points[points][:, None]) ** 2).sum(axis=2)
        own[(candidates < 0) | (candidates == points[:, None])] = np.inf
        norms = (sides**2).sum(axis=2)
        between = norms[:, :, None] + norms[:, None] - 2 * sides @ sides.transpose(0, 2, 1)
        kept = np.full((len(points), DEGREE), -1, dtype=np.int32)
        rows = np.arange(len(points))
        for k in range(DEGREE):
            nearest = own.argmin(axis=1)
            there = np.isfinite(own[rows, nearest])
            if not there.any():
                break
            kept[there, k] = candidates[rows, nearest][there]
            own[ALPHA**2 * between[rows, nearest] <= own] = np.inf
            own[rows, nearest] = np.inf
        return kept

    def _link_back(self, sources: np.ndarray) -> None:
        """Add the reverse of the new edges; points with too many are pruned."""
        target = self.neighbours[sources].ravel()
        source = np.repeat(sources, DEGREE)[target >= 0]
        target = target[target >= 0]
        order = np.argsort(target, kind="stable")
        target, source = target[order], source[order]
        points, first, count = np.unique(target, return_index=True, return_counts=True)
        widest = int(count.max(initial=0))
        lists = np.full((len(points), DEGREE + widest), -1, dtype=np.int32)
        lists[:, :DEGREE] = self.neighbours[points]
        lists[np.repeat(np.arange(len(points)), count), DEGREE + np.arange(len(target)) - np.repeat(first, count)] = source
        lists.sort(axis=1)
        lists[:, 1:][lists[:, 1:] == lists[:, :-1]] = -1
        lists = -np.sort(-lists, axis=1)
        full = (lists >= 0).sum(axis=1) > DEGREE
        self.neighbours[points[~full]] = lists[~full, :DEGREE]
        for at in np.array_split(np.flatnonzero(full), full.sum() // 64 + 1):
            if len(at):
                width = int((lists[at] >= 0).sum(axis=1).max())
                self.neighbours[points[at]] = self.prune(points[at], lists[at, :width])

    def build(self) -> Graph:
        order = np.random.default_rng(3).permutation(len(self.points)).astype(np.int32)
        order = np.append(self.entry, order[order != self.entry]).astype(np.int32)
        start = 1
        while start < len(order):
            batch = order[start : start + min(start, 256)]
            found, _ = self.search(self.points[batch], BEAM)
            self.neighbours[batch] = self.prune(batch, found)
            self._link_back(batch)
            start += len(batch)
        return self


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, embedding (doubles) and size of the vectors that have a direction: no null, infinite or only zero parts."""
    value = F.col("embedding").cast("array<double>")
    whole = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    return vectors.where(F.col("vec_id").isNotNull() & whole).select(F.col("vec_id").cast("long").alias("vec_id"), value.alias("embedding"), F.size(value).alias("size"))


def build_index(vectors: DataFrame, k: int, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """One row per shard: size, shard, and its distinct vectors, their ids and the graph as binary columns.

    Of equal vectors, the k + 1 smallest ids are kept: no answer of k ids can
    have more of them. Vectors of different sizes lie in different shards.
    """
    spark = vectors.sparkSession
    path = scratch_path(spark, "distinct-vectors")
    same = Window.partitionBy("embedding").orderBy("vec_id")
    few = vectors.dropDuplicates(["vec_id", "embedding"]).withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
    few.groupBy("embedding", "size").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).write.parquet(path)
    distinct = spark.read.parquet(path)
    counts = distinct.groupBy("size").agg(F.ceil(F.count("*") / shard_vectors).alias("shards"))
    placed = distinct.join(F.broadcast(counts), "size").withColumn("shard", F.pmod(F.xxhash64("embedding"), "shards").cast("int"))

    def run(table: pa.Table) -> pa.Table:
        size = table.column("size")[0].as_py()
        vectors = _matrix(table.column("embedding").combine_chunks(), size)
        graph = Graph(vectors).build()
        ids = table.column("ids").combine_chunks()
        row = {
            "size": [size],
            "shard": [table.column("shard")[0].as_py()],
            "vectors": [vectors.tobytes()],
            "ids": [ids.flatten().to_numpy().astype(np.int64).tobytes()],
            "copies": [np.diff(ids.offsets.to_numpy()).astype(np.int64).tobytes()],
            "neighbours": [graph.neighbours.tobytes()],
        }
        return pa.table(row, schema=pa.schema([("size", pa.int32()), ("shard", pa.int32()), *((c, pa.binary()) for c in ("vectors", "ids", "copies", "neighbours"))]))

    schema = "size int, shard int, vectors binary, ids binary, copies binary, neighbours binary"
    return placed.select("size", "shard", "embedding", "ids").groupBy("size", "shard").applyInArrow(run, schema)


def nearest(vectors: DataFrame, queries: DataFrame, k: int, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` vectors with the largest inner product found for each query.

    Both tables have vec_id and embedding. A query's own id is no answer; equal
    scores go to the smaller id. Vectors that are null, zero or have a null or
    non-finite part take no part. A repeated id counts with each of its vectors.
    """
    spark = vectors.sparkSession
    path = scratch_path(spark, "vector-index")
    build_index(usable_vectors(vectors), k, shard_vectors).write.parquet(path)
    index = spark.read.parquet(path)

    asked = usable_vectors(queries)
    blocks = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, -(-asked.count() // QUERY_BLOCK)))).cast("int")

    def pack(table: pa.Table) -> pa.Table:
        data = _matrix(table.column("embedding").combine_chunks(), table.column("size")[0].as_py())
        ids = table.column("vec_id").to_numpy().astype(np.int64)
        return pa.table({"size": table.column("size")[:1], "query_ids": pa.array([ids.tobytes()], pa.binary()), "queries": pa.array([data.tobytes()], pa.binary())})

    packed = asked.withColumn("block", blocks).groupBy("size", "block").applyInArrow(pack, "size int, query_ids binary, queries binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                at = {c: batch.column(c)[row].as_py() for c in batch.schema.names}
                data = np.frombuffer(at["vectors"]).reshape(-1, at["size"])
                graph = Graph(data)
                graph.neighbours = np.frombuffer(at["neighbours"], np.int32).reshape(-1, DEGREE)
                asked_ids, asked = np.frombuffer(at["query_ids"], np.int64), np.frombuffer(at["queries"]).reshape(-1, at["size"])
                ids, copies = np.frombuffer(at["ids"], np.int64), np.frombuffer(at["copies"], np.int64)
                first = np.cumsum(copies) - copies
                found, score = graph.search(np.column_stack([asked, np.zeros(len(asked))]).astype(np.float32), max(SEARCH_BEAM, 2 * k))
                top = np.take_along_axis(found, np.argsort(-score, axis=1, kind="stable")[:, : k + 1], axis=1)
                query, place = np.nonzero(top >= 0)
                point = top[query, place]
                exact = np.einsum("ij,ij->i", data[point], asked[query])
                repeat = copies[point]
                each = np.repeat(first[point] - (np.cumsum(repeat) - repeat), repeat) + np.arange(repeat.sum())
                yield pa.RecordBatch.from_arrays([pa.array(asked_ids[np.repeat(query, repeat)]), pa.array(ids[each]), pa.array(np.repeat(exact, repeat))], names=["query_id", "vec_id", "score"])

    pairs = index.join(packed, "size").repartition(F.xxhash64("shard", "query_ids"))
    found = pairs.mapInArrow(run, "query_id long, vec_id long, score double").where("query_id != vec_id").dropDuplicates(["query_id", "vec_id"])
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
