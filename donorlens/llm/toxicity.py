"""Toxic passages: word runs that score higher than chance allows.

1. Each word and each word beginning gets its log-odds of being in toxic rather
   than other documents, with a Dirichlet prior from all training words. They
   shrink towards zero by their own uncertainty, so that rare words stay there.
   Beginnings gather what is known of words with many endings. A word counts by
   the stronger of the two; words without a score cost a little.
2. In each text, a linear scan finds every maximal-scoring segment (Ruzzo and
   Tompa): runs of words whose score no extension or cut can raise.
3. Segment scores follow an extreme-value law in clean text. Its parameters
   turn a score into its surprise, given the text's length, and the surprises
   of a text's segments are combined into one calibrated probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.llm.labelled import fit_logistic, is_held_out, training_sample
from donorlens.llm.text_bytes import WORD_BYTES, lower_ascii, slices, span_hashes, text_view, word_bounds
from donorlens.session import scratch_path

SAMPLE_ROWS = 20_000
PRIOR_SHARE = 0.1  # weight of the prior: this share of all training words
BEGINNING = 5  # characters
DOUBT = 3.0  # standard deviations by which log-odds shrink
NEUTRAL_COST = 0.25
TOXIC_SCORE = 0.7


@dataclass
class Model:
    """Sorted hashes of words and beginnings with their scores, the extreme-value parameters, and the calibration."""

    words: np.ndarray
    scores: np.ndarray
    decay: float = 1.0
    scale: float = 1.0
    weights: np.ndarray | None = None


def segments(positions: list[int], scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first word, last word, score) of a text.

    Only scored words are listed; each word between them costs
    ``NEUTRAL_COST``. Every segment keeps a link to the nearest earlier one
    that begins lower. So segments in between are not looked at again, and
    the time is linear.
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, last, total before, total after, link
    total, previous = 0.0, -1
    for at, score in zip(positions, scores):
        total -= NEUTRAL_COST * (at - previous - 1)
        previous = at
        if score <= 0:
            total += score
            continue
        first, before = at, total
        total += score
        k = len(found) - 1
        while True:
            while k >= 0 and found[k][2] >= before:
                k = found[k][4]
            if k < 0 or found[k][3] >= total:
                break
            first, before, k_next = found[k][0], found[k][2], found[k][4]
            del found[k:]
            k = k_next
        found.append((first, at, before, total, k))
    return [(a, b, after - before) for a, b, before, after, _ in found]


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (first row) and of their beginnings (second row), and how many words each text has."""
    data, offsets = text_view(column)
    data = lower_ascii(data)
    starts, ends, counts = word_bounds(data, offsets, WORD_BYTES)
    characters = np.flatnonzero((data & 0xC0) != 0x80)  # their first bytes
    after = np.searchsorted(characters, starts) + BEGINNING
    cut = np.minimum(ends, np.append(characters, len(data))[np.minimum(after, len(characters))])
    return span_hashes(data, np.append(starts, starts), np.append(ends, cut)).reshape(2, -1), counts


def _word_counts(sample: DataFrame) -> DataFrame:
    """word (or beginning), and in how many clean and toxic sample documents it stands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, counts = _words(batch.column("text"))
            words, text = words.ravel(), np.tile(np.repeat(np.arange(len(counts)), counts), 2)
            order = np.lexsort((text, words))
            words, text = words[order], text[order]
            first = np.append(True, (words[1:] != words[:-1]) | (text[1:] != text[:-1]))[: len(words)]
            toxic = batch.column("label").to_numpy()[text[first]]
            distinct, at = np.unique(words[first], return_index=True)
            sums = [np.add.reduceat(v, at) if len(at) else at for v in (1 - toxic, toxic)]
            yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), *(pa.array(v.astype(np.int64)) for v in sums)], names=["word", "clean", "toxic"])

    parts = sample.select("text", "label").mapInArrow(run, "word long, clean long, toxic long")
    return parts.groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def _features(batch: pa.RecordBatch, model: Model) -> list[tuple[int, int, int, float, float, float]]:
    """By text: words, segments, the best segment's first word, and its, the best and the total surprise."""
    words, counts = _words(batch.column("text"))
    ends = np.cumsum(counts)
    known = np.zeros(words.shape)
    if len(model.words):
        place = np.minimum(np.searchsorted(model.words, words), len(model.words) - 1)
        known = np.where(model.words[place] == words, model.scores[place], 0.0)
    known = np.where(np.abs(known[0]) >= np.abs(known[1]), known[0], known[1])
    hits = np.flatnonzero(known)
    bounds = np.searchsorted(hits, np.append(0, ends))
    scores = known[hits]
    out = []
    for k, n in enumerate(counts.tolist()):
        a, b = bounds[k], bounds[k + 1]
        if a == b:
            out.append((n, 0, -1, 0.0, 0.0, 0.0))
            continue
        found = segments((hits[a:b] - (ends[k] - n)).tolist(), scores[a:b].tolist())
        # surprise of a score in a text of n words: how far beyond the expected maximum it lies
        surprise = [max(0.0, model.decay * s - np.log(model.scale * n)) for _, _, s in found]
        best = int(np.argmax([s for _, _, s in found])) if found else 0
        out.append((n, len(found), found[best][0] if found else -1, found[best][2] if found else 0.0, max(surprise, default=0.0), sum(surprise)))
    return out


def _inputs(features: np.ndarray) -> np.ndarray:
    return np.column_stack([np.log1p(features[:, 4]), np.log1p(features[:, 5]), np.log1p(features[:, 1])])


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Learn word scores, the extreme-value law and the calibration from at most ``sample_rows`` documents.

    Without toxic or without clean examples, no word is scored and every text
    gets the share of toxic examples.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "toxicity-sample")
    training_sample(docs, labels, "toxic", sample_rows).write.parquet(path)
    sample = spark.read.schema("text string, label int").parquet(path)
    counts = _word_counts(sample).agg(F.sum("clean"), F.sum("toxic")).first()
    clean, toxic = float(counts[0] or 0), float(counts[1] or 0)
    prior = PRIOR_SHARE * (F.col("clean") + F.col("toxic"))

    def log_odds(count: str, total: float):
        return F.log((F.col(count) + prior) / (F.lit(total + PRIOR_SHARE * (clean + toxic)) - F.col(count) - prior))

    odds = log_odds("toxic", toxic) - log_odds("clean", clean)
    spread = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    certain = F.signum(odds) * F.greatest(F.abs(odds) - DOUBT * spread, F.lit(0.0))
    strong = _word_counts(sample).select("word", certain.alias("odds")).where("odds != 0")
    rows = strong.collect() if clean and toxic else []  # words of a bounded sample
    words = np.array([r.word for r in rows], dtype=np.int64).view(np.uint64)
    order = np.argsort(words)
    model = Model(words[order], np.array([r.odds for r in rows])[order])

    def measured(model: Model) -> tuple[np.ndarray, np.ndarray]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                f = np.array(_features(batch, model), dtype=float).reshape(-1, 6)
                yield pa.RecordBatch.from_arrays([pa.array(list(f)), batch.column("label")], names=["f", "label"])

        got = sample.mapInArrow(run, "f array<double>, label int").toPandas()  # at most sample_rows short rows
        return np.array(got.f.tolist(), dtype=float).reshape(-1, 6), got.label.to_numpy(dtype=float)

    features, y = measured(model)
    highest = features[(y == 0) & (features[:, 3] > 0)]
    if len(highest):
        # of the law P(score > s) = scale * words * exp(-decay * s), by the mean excess and the mean count
        floor = np.quantile(highest[:, 3], 0.5)
        above = highest[highest[:, 3] >= floor]
        model.decay = float(1 / max(above[:, 3].mean() - floor, 0.5))
        model.scale = float(max(len(above), 1) * np.exp(model.decay * floor) / max(features[y == 0, 0].sum(), 1))
    features, y = measured(model)
    model.weights = fit_logistic(_inputs(features), y)
    return model


def _scores(batch: pa.RecordBatch, model: Model) -> tuple[np.ndarray, np.ndarray]:
    features = np.array(_features(batch, model), dtype=float).reshape(-1, 6)
    inputs = np.column_stack([_inputs(features), np.ones(len(features))])
    return 1 / (1 + np.exp(-np.clip(inputs @ model.weights, -30, 30))), features


def without_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores less than ``TOXIC_SCORE``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array(_scores(batch, model)[0] < TOXIC_SCORE))

    return docs.mapInArrow(run, docs.schema)


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, held_out, score (0 to 1), predicted (score of ``TOXIC_SCORE`` or more), n_segments, first_word of the best one.

    One row for each row of ``docs`` (doc_id, text; others are ignored). Null
    and empty texts have no segment.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            score, f = _scores(batch, model)
            columns = [batch.column("doc_id"), pa.array(score), pa.array(f[:, 1].astype(np.int32)), pa.array(f[:, 2].astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "score", "n_segments", "first_word"])

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double, n_segments int, first_word long")
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "n_segments", "first_word")
