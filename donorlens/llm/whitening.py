"""Whitening of embeddings by their main components.

The components come from Golub-Kahan-Lanczos bidiagonalisation. Each step
multiplies the centred rows by one direction and the outcome by the rows again,
in one distributed pass. Both sequences of directions are kept orthogonal to
all earlier ones. A small bidiagonal matrix then holds the rows' largest
singular values. The left directions are as long as the table; so they
are never stored, but kept as combinations of its columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.session import scratch_path

SCALE = 256  # vectors are rounded down to multiples of 1 / SCALE
VALUES_AT_ONCE = 1 << 21
TOLERANCE = 1e-14


@dataclass(frozen=True)
class Whitening:
    """``rows`` distinct vectors with ``sums`` by dimension; each column of ``axes`` is a component, ``variances`` are theirs."""

    rows: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def grid_vectors(vectors: DataFrame) -> DataFrame:
    """The rows of ``vectors`` with x, their embedding in whole multiples of 1 / 256.

    Embeddings that are null or empty, hold a null or non-finite part, or are
    not of the commonest length (of equally common ones, the smallest) are left out.
    """
    value = F.col("embedding").cast("array<double>")
    whole = F.forall(value, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = vectors.where((F.size("embedding") > 0) & whole)
    common = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").select("size").first()
    return usable.where(F.size("embedding") == (common.size if common else 0)).withColumn("x", F.transform(value, lambda c: F.floor(c * SCALE).cast("long")))


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The batches in pieces of a bounded number of values, and their x as a matrix."""
    for batch in batches:
        step = max(1, VALUES_AT_ONCE // size)
        for start in range(0, batch.num_rows, step):
            piece = batch.slice(start, step)
            yield piece, piece.column("x").flatten().to_numpy().reshape(-1, size)


def _column_sums(fit: DataFrame, size: int, width: int, values: Callable[[np.ndarray], np.ndarray], dtype: str) -> np.ndarray:
    """Sum over the rows of ``fit`` of the ``width`` numbers that ``values`` makes of a matrix of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((values(x) for _, x in _blocks(batches, size)), np.zeros(width, dtype))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width, dtype=np.int32)), pa.array(total)], names=["place", "value"])

    kind = "long" if dtype == "int64" else "double"
    rows = fit.mapInArrow(run, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).collect()
    out = np.zeros(width, dtype)
    for r in rows:
        out[r.place] = r.value
    return out


def _orthogonal(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    for _ in range(2):  # the second time removes what rounding left
        vector = vector - basis @ (basis.T @ vector)
    return vector


def leading_directions(product: Callable[[np.ndarray, np.ndarray], tuple[float, np.ndarray, np.ndarray]], known: np.ndarray, wanted: int, seed: int, floor: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest singular values of a tall matrix X beside its ``known`` right directions (columns), and their directions.

    ``product(left, v)`` returns |Xv|^2, (X left)' Xv and X' Xv. Fewer come back
    if X has no more than that. The search ends early, with a rough result,
    once the largest value has settled below ``floor``.
    """
    size = len(known)
    start = _orthogonal(np.random.default_rng(seed).normal(size=size), known)
    right = (start / np.linalg.norm(start))[:, None]
    left, back = np.zeros((size, 0)), np.zeros((size, 0))  # the k-th left direction is X left[:, k]; back holds X' times it
    diagonal, above = [], []
    while True:
        square, along, returned = product(left, right[:, -1])
        length = float(np.sqrt(max(square - along @ along, 0.0)))
        spent = length <= TOLERANCE * max([*diagonal, np.sqrt(square), 1e-300])
        diagonal.append(0.0 if spent else length)
        if not spent:
            left = np.column_stack([left, (right[:, -1] - left @ along) / length])
            back = np.column_stack([back, (returned - back @ along) / length])
            rest = _orthogonal(back[:, -1], np.column_stack([known, right]))
            above.append(float(np.linalg.norm(rest)))
        small = np.diag(diagonal) + np.diag(above[: len(diagonal) - 1], 1)
        u, values, v = np.linalg.svd(small)
        open_end = 0.0 if spent else above[-1] * np.abs(u[-1, :wanted]).max()
        full = right.shape[1] + known.shape[1] == size
        settled = len(values) >= wanted and open_end <= TOLERANCE * values[0]
        low = open_end <= 0.01 * values[0] and values[0] + open_end < floor
        if spent or full or settled or low or above[-1] <= TOLERANCE * values[0]:
            return values[:wanted], right @ v.T[:, :wanted]
        right = np.column_stack([right, rest / above[-1]])


def fit_whitening(grid: DataFrame, components: int = 4) -> Whitening | None:
    """The main components of the distinct x of ``grid``; None if it has no rows.

    Components without variance are left out. After the largest ones are found,
    the search starts again beside them, as one start finds only one
    of several directions with the same variance.
    """
    path = scratch_path(grid.sparkSession, "distinct-vectors")
    grid.select("x").distinct().write.parquet(path)
    fit = grid.sparkSession.read.schema("x array<long>").parquet(path)
    first = fit.first()
    if first is None:
        return None
    size, rows = len(first.x), fit.count()
    sums = _column_sums(fit, size, size, lambda x: x.sum(axis=0), "int64")
    mean = sums / rows
    total = _column_sums(fit, size, 1, lambda x: np.array([((x - mean) ** 2).sum()]), "float64")[0]

    def product(left: np.ndarray, v: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def sums_of(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            p = centred @ v
            return np.concatenate([[p @ p], (centred @ left).T @ p, centred.T @ p])

        out = _column_sums(fit, size, 1 + left.shape[1] + size, sums_of, "float64")
        return float(out[0]), out[1 : 1 + left.shape[1]], out[1 + left.shape[1] :]

    values, axes = np.zeros(0), np.zeros((size, 0))
    while total > 0 and len(values) < size:
        floor = np.sort(values)[-components] if len(values) >= components else 0.0
        more, directions = leading_directions(product, axes, 1 if len(values) else min(components, size), len(values), floor)
        values, axes = np.append(values, more), np.column_stack([axes, directions])
        if more[0] <= 1e-12 * values.max() or len(values) > components and more[0] <= np.sort(values)[-components]:
            break
    order = [k for k in np.argsort(-values, kind="stable")[:components] if values[k] > 1e-12 * values.max()]
    axes, variances = axes[:, order], values[order] ** 2 / rows

    def spread(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ axes / np.sqrt(variances)
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    k = len(order)
    out = _column_sums(fit, size, k + k * k, spread, "float64") / rows
    error = np.abs(out[k:].reshape(k, k) - np.outer(out[:k], out[:k]) - np.eye(k)).max(initial=0.0)
    return Whitening(rows, sums, axes, variances, float(total / rows), float(error))


def _deviation(x: np.ndarray, model: Whitening) -> pa.Array:
    """Sum over dimensions of (rows * x - sums)^2, exact; null where it needs more than 64 bits."""
    limit = (float(np.abs(x).max(initial=0)) * model.rows + float(np.abs(model.sums).max())) ** 2 * x.shape[1]
    if limit < 2**62:
        return pa.array(((x * model.rows - model.sums) ** 2).sum(axis=1))
    exact = ((x.astype(object) * model.rows - model.sums.astype(object)) ** 2).sum(axis=1)
    return pa.array([int(v) if v < 2**63 else None for v in exact], pa.int64())


def whiten(grid: DataFrame, model: Whitening | None) -> DataFrame:
    """vec_id, component (from 1), deviation and whitened for every row of ``grid`` and component of ``model``.

    deviation is the vector's squared distance from the mean times the squared
    number of fitted rows. Null ids and repeated rows stay.
    """
    schema = "vec_id long, component int, deviation long, whitened double"
    if model is None:
        return grid.sparkSession.createDataFrame([], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(model.variances)
        for piece, x in _blocks(batches, len(model.sums)):
            white = (x - model.sums / model.rows) @ model.axes / np.sqrt(model.variances)
            each = pa.array(np.repeat(np.arange(len(x)), k))
            component = np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))
            yield pa.RecordBatch.from_arrays([piece.column("vec_id").take(each), pa.array(component), _deviation(x, model).take(each), pa.array(white.ravel())], names=["vec_id", "component", "deviation", "whitened"])

    return grid.select(F.col("vec_id").cast("long").alias("vec_id"), "x").mapInArrow(run, schema)
