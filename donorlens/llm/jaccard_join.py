"""Exact similarity join of documents on their word n-grams, at any corpus size.

Two sets with a Jaccard similarity of at least t differ in few tokens. When
the token space is divided into one part more than that number, the two sets
are equal in at least one part. So each set is dealt out by a hash of each of
its parts, and sets that share a hash form a cell, named by the smallest set
in it. Every linked pair is in some cell; within cells, signature trees find
the links. Copies of a text have one set and are handled as one.

Links are sought in two rounds. The first compares every set with the first
set of the cell that it shares most parts with, which already joins most groups.
The second compares what is left: sets of a cell that are still in different
groups. Both rounds rule pairs out by their bitmaps before any text is fetched.

Parts that got no token say nothing, yet many sets have some of them. A few
spare parts make up for them: if either of two linked sets has no more empty
parts than there are spare ones, they are also equal in a part with tokens. So
only sets with more empty parts are dealt out by these as well.

A line that stands in very many texts would bring unrelated sets together,
wherever a part got nothing but its tokens. So common tokens are left out of the
parts: without them, linked sets differ in no more tokens than before. Only sets
that then have too many empty parts are dealt out by all of their tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorlens.llm import signature_tree
from donorlens.llm.components import connected_components
from donorlens.llm.text_bytes import gram_hashes, lower_ascii, mix, slices, span_hashes, text_view, word_bounds
from donorlens.operators.skew import join_splitting_hot_keys
from donorlens.session import scratch_path

TOKEN_BITS = 50  # of a token's hash; the rest of 64 bits number the texts of a slice
CELL_ROWS = 256  # sets that one task compares at a time
CLASS_GROWTH = 1.25
SHINGLED_BYTES = 1 << 20  # of text at a time: its part hashes need many times as much memory
COMMON_SETS = 64  # a token is common if at least so many sets have it,
COMMON_SHARE = 1 / 2048  # and this share of all sets: so there are at most 2,048 times as many common tokens as a set has on average
COUNTED_TOKENS = 1 << 22  # tokens that a task counts at a time

SHINGLED = "doc_id long, text_key long, n_shingles long, set_id long, bits binary"


def token_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of each text, one text after another, and the texts' offsets."""
    data, offsets = text_view(column)
    data = lower_ascii(data)
    starts, ends, counts = word_bounds(data, offsets)
    grams, _, runs = gram_hashes(span_hashes(data, starts, ends), counts, size)
    text = np.repeat(np.arange(len(column), dtype=np.uint64), runs)
    keyed = np.sort(text << np.uint64(TOKEN_BITS) | grams >> np.uint64(64 - TOKEN_BITS))
    if len(keyed):
        keyed = keyed[np.append(True, keyed[1:] != keyed[:-1])]
    bounds = np.searchsorted(keyed, np.arange(len(column) + 1, dtype=np.uint64) << np.uint64(TOKEN_BITS))
    return keyed & np.uint64((1 << TOKEN_BITS) - 1), bounds


def size_classes(percent: int, largest: int) -> np.ndarray:
    """First set size of each class. Linked sets are in one class or in neighbouring ones.

    Below the first class, a set can only be linked with an equal one.
    """
    firsts = [-(-percent // (100 - percent))] if percent < 100 else [largest + 1]
    while firsts[-1] <= largest:
        firsts.append(int(firsts[-1] * max(CLASS_GROWTH, 100 / percent)) + 1)
    return np.array(firsts)


def part_hashes(tokens: np.ndarray, bounds: np.ndarray, percent: int, common: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the parts of each set, and their number by set.

    ``common`` has the sorted common tokens. Every choice of them leads to the same links.
    """
    sizes = np.diff(bounds)
    firsts = size_classes(percent, int(sizes.max(initial=0)) * 100 // max(percent, 1) + 1)
    own = np.searchsorted(firsts, sizes, side="right") - 1
    reach = np.searchsorted(firsts, sizes * 100 // percent, side="right") - 1
    which, kinds = [], []
    for kind in (own, np.where(reach > own, reach, -1)):
        used = np.flatnonzero((kind >= 0) & (sizes > 0))
        which.append(used)
        kinds.append(kind[used])
    which, kinds = np.concatenate(which), np.concatenate(kinds)
    # sets of at most ``top`` tokens that are linked differ in at most this many tokens
    top = firsts[np.minimum(kinds + 1, len(firsts) - 1)] - 1
    parts = 2 * top * (100 - percent) // (100 + percent) + 1
    spare = 2 + parts // 4

    hashes, owners = [], []
    if common is not None and len(common):
        rare = common[np.minimum(np.searchsorted(common, tokens), len(common) - 1)] != tokens
        found, owner, filled, sparse = _dealt(tokens[rare], np.append(0, np.cumsum(rare))[bounds], which, kinds, parts, spare)
        hashes.append(found[filled])
        owners.append(which[owner[filled]])
        which, kinds, parts, spare = which[sparse], kinds[sparse], parts[sparse], spare[sparse]
    found, owner, filled, sparse = _dealt(tokens, bounds, which, kinds, parts, spare)
    used = filled | sparse[owner]
    hashes, owner = np.concatenate([*hashes, found[used]]), np.concatenate([*owners, which[owner[used]]])
    return hashes[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(sizes))


def _dealt(tokens: np.ndarray, bounds: np.ndarray, which: np.ndarray, kinds: np.ndarray, parts: np.ndarray, spare: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The sets ``which`` cut into ``parts`` and ``spare`` ones: each part's hash, its place in ``which`` and
    whether it has tokens; and for each of ``which``, whether it has more empty parts than spare ones."""
    parts = parts + spare
    count = np.diff(bounds)[which]
    at = np.repeat(bounds[which] - (np.cumsum(count) - count), count) + np.arange(count.sum())
    token = tokens[at]
    first = np.cumsum(parts) - parts
    part = ((token >> np.uint64(TOKEN_BITS - 32)) * np.repeat(parts, count).astype(np.uint64) >> np.uint64(32)).astype(np.int64) + np.repeat(first, count)
    sums = np.append(np.zeros(1, np.uint64), np.cumsum(mix(token)))
    held = np.bincount(part, minlength=int(parts.sum()))
    ends = np.cumsum(held)
    content = sums[ends] - sums[np.append(0, ends[:-1])]
    label = np.repeat(kinds, parts) << 40 | np.arange(parts.sum()) - np.repeat(first, parts)
    owner = np.repeat(np.arange(len(which)), parts)
    sparse = np.bincount(owner[held == 0], minlength=len(which)) > spare
    return mix(content + mix(label.astype(np.uint64))), owner, held > 0, sparse


def _set_ids(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.append(np.zeros(1, np.uint64), np.cumsum(mix(tokens + np.uint64(1))))
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _new_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of a task's rows with their tokens, offsets, set ids and which sets the task had not seen before."""
    seen = np.zeros(0, dtype=np.int64)
    for batch in slices(batches, "text", SHINGLED_BYTES):
        tokens, bounds = token_sets(batch.column("text"), size)
        ids = _set_ids(tokens, bounds)
        new = np.zeros(len(ids), dtype=bool)
        new[np.unique(ids, return_index=True)[1]] = True
        new &= ~np.isin(ids, seen) & (np.diff(bounds) > 0)
        seen = np.append(seen, ids[new])
        yield batch, tokens, bounds, ids, new


def _shingled(docs: DataFrame, size: int) -> DataFrame:
    """The documents' ``SHINGLED`` columns; set_id is equal for equal sets, and a task gives a set's bitmap once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tokens, bounds, ids, new in _new_sets(batches, size):
            bits = [signature_tree.bitmap(tokens[a:b]).tobytes() if keep else None for a, b, keep in zip(bounds[:-1], bounds[1:], new)]
            columns = [batch.column("doc_id"), batch.column("text_key"), pa.array(np.diff(bounds)), pa.array(ids), pa.array(bits, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_key", "n_shingles", "set_id", "bits"])

    return _keyed(docs).mapInArrow(run, SHINGLED)


def _common_tokens(docs: DataFrame, size: int) -> np.ndarray:
    """The sorted tokens that very many sets have.

    Tasks count all their tokens, some millions at a time, and report those that
    they meet more than a few times; the counts of all tasks are then added up.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, sets = [], 0

        def counted() -> pa.RecordBatch:
            token, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
            often = n >= 4
            # the number of sets comes under a token that none has
            return pa.RecordBatch.from_arrays([pa.array(np.append(token[often].view(np.int64), -1)), pa.array(np.append(n[often], sets))], names=["token", "n"])

        for _, tokens, bounds, _, new in _new_sets(batches, size):
            held.append(tokens[np.repeat(new, np.diff(bounds))])
            sets += int(new.sum())
            if sum(map(len, held)) >= COUNTED_TOKENS:
                yield counted()
                held, sets = [], 0
        yield counted()

    path = scratch_path(docs.sparkSession, "shingle-common")
    docs.select("text").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).write.parquet(path)
    counts = docs.sparkSession.read.schema("token long, n long").parquet(path)
    sets = counts.where("token = -1").agg(F.sum("n")).first()[0] or 0
    common = counts.where((F.col("token") >= 0) & (F.col("n") >= max(COMMON_SETS, sets * COMMON_SHARE))).select("token").toArrow()
    return np.sort(common.column("token").to_numpy()).astype(np.uint64)


def _parts(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """part, member: the part hashes of every set.

    They take more room than the texts, so they go straight into a shuffle
    and are never written as a table.
    """
    common = _common_tokens(docs, size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens, bounds, ids, new in _new_sets(batches, size):
            tokens = tokens[np.repeat(new, np.diff(bounds))]
            hashes, counts = part_hashes(tokens, np.append(0, np.cumsum(np.diff(bounds)[new])), percent, common)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(np.repeat(ids[new], counts))], names=["part", "member"])

    return docs.select("text").mapInArrow(run, "part long, member long")


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")


def _cells(parts: DataFrame) -> DataFrame:
    """cell, member, shared: sets that share parts, and how many, under the smallest of the sets with such a part."""
    first = F.first("member").over(Window.partitionBy("part").orderBy("member"))
    return parts.select(first.alias("cell"), "member").where("cell < member").groupBy("cell", "member").agg(F.count("*").alias("shared"))


def _blocked(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every left row (cell, member, component) beside every right one of its cell, in blocks of bounded size.

    Returns cell, block, is_left, member, component. A block holds about
    ``CELL_ROWS`` rows of either side; cells without left rows have none.
    """
    share = F.ceil(F.count("*") / CELL_ROWS)
    plan = left.groupBy("cell").agg(share.alias("lefts")).join(right.groupBy("cell").agg(share.alias("rights")), "cell")

    def dealt(rows: DataFrame, is_left: bool) -> DataFrame:
        own, other = ("lefts", "rights") if is_left else ("rights", "lefts")
        placed = rows.join(plan, "cell").withColumn("own", F.pmod(F.xxhash64("member"), own)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
        block = F.col("own") * F.col("rights") + F.col("other") if is_left else F.col("other") * F.col("rights") + F.col("own")
        return placed.select("cell", block.alias("block"), F.lit(is_left).alias("is_left"), "member", "component")

    return dealt(left, True).unionAll(dealt(right, False))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, pa.Table]]:
    """The rows of each (cell, block) of a sorted partition."""
    held, key = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        cell, block = (batch.column(c).to_numpy() for c in ("cell", "block"))
        starts = np.flatnonzero(np.append(True, (cell[1:] != cell[:-1]) | (block[1:] != block[:-1])))
        for a, b in zip(starts, np.append(starts[1:], len(cell))):
            now = (int(cell[a]), int(block[a]))
            if held and now != key:
                yield *key, pa.Table.from_batches(held)
                held = []
            key = now
            held.append(batch.slice(a, b - a))
    if held:
        yield *key, pa.Table.from_batches(held)


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """The rows of a sorted partition in tables that cut no (cell, block), and where each of these begins."""

    def table(parts: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
        rows = pa.Table.from_batches(parts)
        cell, block = (rows.column(c).to_numpy() for c in ("cell", "block"))
        return rows, np.flatnonzero(np.append(True, (cell[1:] != cell[:-1]) | (block[1:] != block[:-1])))

    held: list[pa.RecordBatch] = []
    key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        cell, block = (batch.column(c).to_numpy() for c in ("cell", "block"))
        last = batch.num_rows - int(((cell == cell[-1]) & (block == block[-1])).sum())
        now = (int(cell[-1]), int(block[-1]))
        if last:
            yield table([*held, batch.slice(0, last)])
            held = []
        elif held and now != key:
            yield table(held)
            held = []
        held.append(batch.slice(last))
        key = now
    if held:
        yield table(held)


def _possible(rows: DataFrame, percent: int) -> DataFrame:
    """The rows (cell, block, is_left, member, component, n_shingles, bits) that may link with another component's on the other side of their block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in _whole_groups(batches):
            columns = [table.column(c).to_pylist() for c in ("is_left", "bits", "n_shingles", "component")]
            leaves = [signature_tree.leaf(np.frombuffer(bits, np.uint64), size, k, component) for k, (_, bits, size, component) in enumerate(zip(*columns))]
            found: set[int] = set()
            for start, stop in zip(starts.tolist(), [*starts[1:].tolist(), len(leaves)]):
                sides: tuple[list, list] = ([], [])
                for k in range(start, stop):
                    sides[columns[0][k]].append(leaves[k])
                found |= signature_tree.with_possible_partner(*sides, percent)
            if found:
                yield from table.take(pa.array(sorted(found))).select(["cell", "block", "is_left", "member"]).to_batches()

    grouped = rows.select("cell", "block", "is_left", "member", "component", "n_shingles", "bits").repartition("cell", "block").sortWithinPartitions("cell", "block")
    return grouped.mapInArrow(run, "cell long, block long, is_left boolean, member long")


def _compare(rows: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between the two sides of each block of ``rows`` (cell, block, is_left, member, text).

    Pairs that a block's other links already join are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, table in _groups(batches):
            sets = []
            for part in slices(table.to_batches(), "text", SHINGLED_BYTES):
                tokens, bounds = token_sets(part.column("text"), size)
                sets.extend(tokens[a:b] for a, b in zip(bounds[:-1], bounds[1:]))
            is_left = table.column("is_left").to_numpy()
            links = signature_tree.Links(len(sets))
            signature_tree.join(sets, np.flatnonzero(is_left).tolist(), np.flatnonzero(~is_left).tolist(), percent, links)
            ends = np.array(links.found, dtype=np.int64).reshape(-1, 2)
            member = table.column("member").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(member[ends[:, 0]]), pa.array(member[ends[:, 1]])], names=["a", "b"])

    grouped = rows.select("cell", "block", "is_left", "member", "text").repartition("cell", "block").sortWithinPartitions("cell", "block")
    return grouped.mapInArrow(run, "a long, b long")


def _links(docs: DataFrame, shingled: DataFrame, rows: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) within the blocks of ``rows``, as a written table."""
    spark = docs.sparkSession
    signed = shingled.where("bits is not null").select(F.col("set_id").alias("member"), "n_shingles", "bits").dropDuplicates(["member"])
    row_path, key_path, link_path = (scratch_path(spark, f"shingle-{name}") for name in ("rows", "keys", "links"))
    _possible(rows.join(signed, "member"), percent).write.parquet(row_path)
    rows = spark.read.schema("cell long, block long, is_left boolean, member long").parquet(row_path)

    # One document stands for each set. Their keys are written first: Spark then
    # knows their size, and broadcasts them only while they are few.
    needed = rows.select(F.col("member").alias("set_id")).distinct()
    firsts = shingled.groupBy("set_id").agg(F.min(F.struct("doc_id", "text_key")).alias("doc"))  # before the join: a set may have many rows
    chosen = firsts.join(needed, "set_id", "left_semi")
    chosen.select(F.col("set_id").alias("member"), "doc.*").write.parquet(key_path)
    chosen = spark.read.schema("member long, doc_id long, text_key long").parquet(key_path)
    keyed = _keyed(docs)
    same = keyed.doc_id.eqNullSafe(chosen.doc_id) & (keyed.text_key == chosen.text_key)
    texts = keyed.join(chosen, same).select("member", "text").dropDuplicates(["member"])
    _compare(rows.join(texts, "member"), size, percent).write.parquet(link_path)
    return spark.read.schema("a long, b long").parquet(link_path)


def similar_groups(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """Groups of documents joined by links of at least ``percent`` % Jaccard similarity.

    A document's set holds its distinct runs of ``size`` words (A-Z in lower
    case, words parted by ASCII white space); with fewer words the whole
    sequence is its only run. Null, empty and blank texts have an empty set,
    link with nothing and are their own group.

    Returns one row per row of ``docs`` (doc_id, text; others are ignored):
    doc_id, n_shingles, and component_id, the smallest doc_id that links reach.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "shingle-sets")
    _shingled(docs, size).write.parquet(path)
    shingled = spark.read.schema(SHINGLED).parquet(path)

    cell_path = scratch_path(spark, "shingle-cells")
    _cells(_parts(docs, size, percent)).write.parquet(cell_path)
    cells = spark.read.schema("cell long, member long, shared long").parquet(cell_path)

    nearest = cells.groupBy("member").agg(F.max_by("cell", F.struct("shared", "cell")).alias("cell")).select("cell", "member", F.col("member").alias("component"))
    firsts = nearest.select("cell", F.col("cell").alias("member"), F.col("cell").alias("component")).distinct()
    groups = connected_components(_links(docs, shingled, _blocked(firsts, nearest), size, percent))

    own = groups.select(F.col("id").alias("member"), "component")
    homes = groups.select(F.col("id").alias("cell"), F.col("component").alias("home"))
    placed = cells.select("cell", "member").unionAll(cells.select("cell", F.col("cell").alias("member")).distinct()).join(own, "member", "left").join(homes, "cell", "left")
    placed = placed.select("cell", "member", F.coalesce("component", "member").alias("component"), F.coalesce("home", "cell").alias("home"))
    apart = placed.where("component != home").drop("home")
    more = _links(docs, shingled, _blocked(apart, placed.drop("home")), size, percent)
    groups = connected_components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).unionAll(more))

    # a much-copied text is one set with many rows, and a large group one component with many sets
    ids = shingled.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("least"), F.count("*").alias("rows"))
    members = ids.join(groups.withColumnRenamed("id", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    leasts = members.groupBy("component").agg(F.min("least").alias("component_id"), F.count("*").alias("sets"))
    named = join_splitting_hot_keys(members.select("set_id", "rows", "component"), leasts, "component", "sets").select("set_id", "rows", "component_id")
    rows = shingled.select("doc_id", "n_shingles", "set_id")
    out = join_splitting_hot_keys(rows.where("n_shingles > 0"), named, "set_id", "rows").select("doc_id", "n_shingles", "component_id")
    return out.unionAll(rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
