"""Text quality from a small convolutional network over bytes, in NumPy.

Learned filters look at 16 bytes every 4 bytes of the whole text. Their
answers are max-pooled over chunks of 256 bytes, each of which also sees the
first 12 bytes of the next. A text's highest and mean answers over all chunks
give one probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import as_strided
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.llm.labelled import is_held_out, training_sample
from donorlens.llm.text_bytes import slices, text_view

SAMPLE_ROWS = 6_000
SAMPLE_TEXT_BYTES = 32_768  # longer texts are left out of the sample, never out of the scoring
WIDTH, STRIDE, POOL, FILTERS = 16, 4, 64, 24

# What a byte is: lower case, upper case, digit, space, line break, sentence
# mark, bar, other mark, part of another character; 9 is beyond the text.
_KINDS = np.full(256, 7, dtype=np.uint8)
_KINDS[97:123], _KINDS[65:91], _KINDS[48:58], _KINDS[32], _KINDS[10] = 0, 1, 2, 3, 4
_KINDS[[44, 46, 58, 59, 63]], _KINDS[124], _KINDS[128:] = 5, 6, 8
CHANNELS = 9
_ONE_HOT = np.vstack([np.eye(CHANNELS, dtype=np.float32), np.zeros((1, CHANNELS), np.float32)])


class ByteNetwork:
    """Filters, their biases and the last layer, learned with Adam."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.parameters = [
            rng.normal(0, 0.15, (WIDTH * CHANNELS, FILTERS)).astype(np.float32),
            np.zeros(FILTERS, np.float32),
            rng.normal(0, 0.1, 2 * FILTERS).astype(np.float32),
            np.zeros(1, np.float32),
        ]

    def _windows(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every window of every text, the first window of each chunk, and the chunks of each text."""
        size = np.diff(offsets)
        steps = np.maximum(-(-size // STRIDE), 1)
        room = steps * STRIDE + WIDTH  # no window of a text reaches into the next text
        first = np.cumsum(room) - room
        kinds = np.full(int(room.sum()) + WIDTH, 9, dtype=np.uint8)
        kinds[np.arange(len(data)) + np.repeat(first - offsets[:-1], size)] = _KINDS[data]
        hot = _ONE_HOT[kinds]
        windows = as_strided(hot, (int(room.sum()) // STRIDE, WIDTH * CHANNELS), (STRIDE * CHANNELS * 4, 4))
        chunks = -(-steps // POOL)
        text = np.repeat(np.arange(len(size)), chunks)
        within = np.arange(len(text)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
        starts = first[text] // STRIDE + within * POOL
        stops = np.minimum(starts + POOL, first[text] // STRIDE + steps[text])
        return windows, np.column_stack([starts, stops]), chunks

    def forward(self, data: np.ndarray, offsets: np.ndarray) -> tuple:
        filters, bias, last, shift = self.parameters
        windows, spans, chunks = self._windows(data, offsets)
        answers = windows @ filters
        answers = np.vstack([answers, np.zeros((1, FILTERS), np.float32)])  # the last span may end at the end
        pooled = np.maximum(np.maximum.reduceat(answers, spans.ravel(), axis=0)[::2] + bias, 0)
        firsts = np.cumsum(chunks) - chunks
        highest = np.maximum.reduceat(pooled, firsts, axis=0)
        mean = np.add.reduceat(pooled, firsts, axis=0) / chunks[:, None]
        pair = np.hstack([highest, mean])
        chance = 1 / (1 + np.exp(-np.clip(pair @ last + shift, -30, 30)))
        return chance, pair, pooled, answers, windows, spans, chunks, firsts

    def gradients(self, data: np.ndarray, offsets: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        chance, pair, pooled, answers, windows, spans, chunks, firsts = self.forward(data, offsets)
        error = (chance - y).astype(np.float32) / len(y)
        back = error[:, None] * self.parameters[2]
        text = np.repeat(np.arange(len(y)), chunks)
        down = back[text, FILTERS:] / chunks[text, None] + back[text, :FILTERS] * (pooled == pair[text, :FILTERS])
        down *= pooled > 0
        filters = np.zeros_like(self.parameters[0])
        for k, (a, b) in enumerate(spans):
            used = np.flatnonzero(down[k])
            if len(used):
                filters[:, used] += (windows[a + answers[a:b, used].argmax(axis=0)] * down[k, used, None]).T
        return [filters, down.sum(axis=0), pair.T @ error, error.sum(keepdims=True)]

    def fit(self, texts: list[bytes], labels: np.ndarray, epochs: int = 6, batch: int = 64, rate: float = 0.01) -> None:
        """Learn from texts; both labels weigh the same where one is rare in a batch."""
        rng = np.random.default_rng(11)
        moments = [[np.zeros_like(p), np.zeros_like(p)] for p in self.parameters]
        step = 0
        for epoch in range(epochs):
            order = rng.permutation(len(texts))
            for k in range(0, len(order), batch):
                chosen = order[k : k + batch]
                data = np.frombuffer(b"".join(texts[i] for i in chosen), np.uint8)
                offsets = np.append(0, np.cumsum([len(texts[i]) for i in chosen]))
                step += 1
                for p, (m, v), g in zip(self.parameters, moments, self.gradients(data, offsets, labels[chosen])):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * 0.5 ** (epoch // 2) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-7)


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ByteNetwork:
    """Train on at most ``sample_rows`` labelled texts, which the driver holds (``SAMPLE_TEXT_BYTES`` each at most)."""
    sample = training_sample(docs, labels, "quality", sample_rows).where(F.octet_length("text") <= SAMPLE_TEXT_BYTES)
    rows = sample.orderBy(F.xxhash64("text")).toPandas()
    network = ByteNetwork()
    if len(rows):
        network.fit([t.encode() for t in rows.text], rows.label.to_numpy(dtype=np.float32))
    return network


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (score of 0.5 or more) of every row of ``docs``.

    Null and empty texts are scored as one window beyond the text. Columns
    other than doc_id and text are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            score = network.forward(*text_view(batch.column("text")))[0]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score.astype(np.float64))], names=["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
