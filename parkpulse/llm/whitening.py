"""Whitening of embeddings by their leading principal components.

Spark sums up the vectors and their centred products.  The covariance has a row
for each component and so fits the driver, which finds the leading eigenvalues
and eigenvectors: Householder reflections make it tridiagonal, Sturm counts
bracket the eigenvalues by bisection, and inverse iteration gives the vectors,
made orthogonal again where eigenvalues lie close.  All rows are then projected
where they are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkpulse.llm.common import read_table
from parkpulse.llm.vectors import finite_vectors, padded

STEPS, SHIFT = 64, 1_000_000
"""A component c becomes the whole number floor(STEPS * c) + SHIFT."""
LIMIT = 2.0**31
"""Components count as at most so many steps from zero."""
CLOSE = 1e-3
"""Eigenvalues this near, relative to the largest, have their vectors made
orthogonal to each other."""


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a similar matrix, and the reflections that lead to it."""
    a, reflections = matrix.astype(float), []
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        turned = -np.copysign(np.linalg.norm(v), v[0])
        v[0] -= turned
        length = np.linalg.norm(v)
        if length:
            v /= length
            rest = a[k + 1 :, k + 1 :]
            along = rest @ v
            w = 2 * (along - (v @ along) * v)
            rest -= np.outer(v, w) + np.outer(w, v)
        a[k + 1, k] = turned if length else 0.0
        reflections.append(v)
    return a.diagonal().copy(), a.diagonal(-1).copy(), reflections


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, in falling order."""
    reach = np.append(np.abs(off), 0) + np.append(0, np.abs(off))
    tiny = np.finfo(float).tiny
    squares = np.append(0, off**2)
    wanted = len(diagonal) - np.arange(count)  # eigenvalues up to and including each one
    low, high = np.full(count, (diagonal - reach).min() - 1), np.full(count, (diagonal + reach).max() + 1)
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        below, pivot = np.zeros(count, int), np.ones(count)
        for d, square in zip(diagonal, squares, strict=True):
            pivot = d - middle - square / pivot
            pivot[pivot == 0] = -tiny ** 0.5
            below += pivot < 0
        high, low = np.where(below >= wanted, middle, high), np.where(below >= wanted, low, middle)


def _solve(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solve (T - shift) x = right for a tridiagonal T with entries up to 1,
    exchanging rows where this gives larger pivots."""
    n, least = len(diagonal), float(np.finfo(float).eps)
    main, upper, second = (diagonal - shift).tolist(), [*off.tolist(), 0.0], [0.0] * n
    lower, x = off.tolist(), right.tolist()
    for k in range(n - 1):
        if abs(lower[k]) > abs(main[k]):
            main[k], lower[k] = lower[k], main[k]
            upper[k], main[k + 1] = main[k + 1], upper[k]
            second[k], upper[k + 1] = upper[k + 1], 0.0
            x[k], x[k + 1] = x[k + 1], x[k]
        main[k] = main[k] or least
        factor = lower[k] / main[k]
        main[k + 1] -= factor * upper[k]
        upper[k + 1] -= factor * second[k]
        x[k + 1] -= factor * x[k]
    for k in range(n - 1, -1, -1):
        after = (upper[k] * x[k + 1] if k + 1 < n else 0.0) + (second[k] * x[k + 2] if k + 2 < n else 0.0)
        x[k] = (x[k] - after) / (main[k] if abs(main[k]) > least else least)
    return np.array(x)


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix and their unit
    eigenvectors as columns."""
    size = np.abs(matrix).max() or 1.0
    diagonal, off, reflections = tridiagonal(matrix / size)
    values = leading_eigenvalues(diagonal, off, count)
    vectors = np.zeros((len(diagonal), count))
    draw = np.random.RandomState(5)
    for k, value in enumerate(values):
        near = vectors[:, :k][:, np.abs(values[:k] - value) <= CLOSE * max(abs(values[0]), 1e-300)]
        x = draw.standard_normal(len(diagonal))
        for _ in range(4):
            x = _solve(diagonal, off, value, x / np.abs(x).max())
            x /= np.linalg.norm(x)
            for _ in range(2):
                x -= near @ (near.T @ x)
            x /= np.linalg.norm(x)
        vectors[:, k] = x
    for k in range(len(reflections) - 1, -1, -1):
        v, part = reflections[k], vectors[k + 1 :]
        part -= 2 * np.outer(v, v @ part)
    return values * size, vectors


@dataclass
class Whitening:
    """What is learned from all vectors: their number, the sums of their whole
    numbers, the leading eigenvalues and eigenvectors, and each one's share of
    the variance."""

    rows: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    shares: np.ndarray

    def centred(self, column: pa.Array) -> np.ndarray:
        """n * x - S of each vector, exactly."""
        return self.rows * _whole(column, len(self.sums)) - self.sums

    def whitened(self, centred: np.ndarray) -> np.ndarray:
        return centred / self.rows @ self.vectors / np.sqrt(self.values)


def _whole(column: pa.Array, width: int) -> np.ndarray:
    return np.clip(np.floor(STEPS * padded(column, width)), -LIMIT, LIMIT).astype(np.int64) + SHIFT


def _products(vectors: DataFrame, of: Callable[[pa.Array], np.ndarray], width: int) -> np.ndarray:
    """Sum of the outer products of all rows of ``of(embedding)``."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            part = of(batch.column(0))
            total += part.T @ part
        i, j = np.triu_indices(width)
        yield pa.record_batch([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "value"])

    out = np.zeros((width, width))
    for i, j, value in vectors.select("embedding").mapInArrow(partial, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value")).collect():
        out[i, j] = out[j, i] = value
    return out


def learn_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Learn from all ``vectors`` (see ``finite_vectors``); None if none has a component."""
    rows, width = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not width:
        return None

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64)
        for batch in batches:
            total += _whole(batch.column(0), width).sum(0)
        yield pa.record_batch([pa.array(np.arange(width)), pa.array(total)], ["i", "total"])

    sums = np.zeros(width, np.int64)
    for i, total in vectors.select("embedding").mapInArrow(partial, "i long, total long").groupBy("i").agg(F.sum("total")).collect():
        sums[i] = total
    model = Whitening(rows, sums, np.zeros(0), np.zeros((width, 0)), np.zeros(0))
    covariance = _products(vectors, lambda column: model.centred(column) / rows, width) / rows
    values, found = leading_eigenvectors(covariance, min(components, width))
    varies = values > width * np.finfo(float).eps * values[0]
    model.values, model.vectors = values[varies], found[:, varies]
    model.shares = model.values / (covariance.trace() or 1)
    return model


def whiten(table: DataFrame, components: int = 32) -> DataFrame:
    """Project all vectors on their leading principal components, with variance 1 in each.

    Input: vec_id, embedding (other columns are ignored).  Output: a row for each
    vector and component: vec_id, component (from 1, by falling variance), n
    (vectors), deviation (sum of (n * x - S)^2 over the components x of the
    vector, exact), whitened, explained (share of the variance) and
    identity_error (how far the measured covariance of all whitened vectors is
    from the identity at most).

    Vectors that are null or hold null or non-finite components are left out, and
    components without variance too: if all vectors are equal there is no row.
    Repeated rows count, and come out, as often as they occur.  Shorter vectors
    count as zero in the components they lack.
    """
    vectors = finite_vectors(table)
    out = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    model = learn_whitening(vectors, components)
    if model is None or not len(model.values):
        return table.sparkSession.createDataFrame([], out)
    count = len(model.values)
    error = np.abs(_products(vectors, lambda column: model.whitened(model.centred(column)), count) / model.rows - np.eye(count)).max()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = model.centred(batch.column(1))
            small = float(np.abs(centred).max(initial=0)) ** 2 * centred.shape[1] < 2**62
            squares = (centred if small else centred.astype(object)) ** 2
            flat = pa.array(model.whitened(centred).ravel())
            whitened = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, count), pa.int32()), flat)
            yield pa.record_batch(
                [batch.column(0), pa.array([Decimal(int(s)) for s in squares.sum(1)], pa.decimal128(38, 0)), whitened],
                ["vec_id", "deviation", "whitened"])

    shares = F.array(*[F.lit(float(s)) for s in model.shares])
    return vectors.mapInArrow(project, "vec_id long, deviation decimal(38,0), whitened array<double>").select(
        "vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their 32 leading components.  A deviation beyond the
    range of a long is null."""
    return whiten(read_table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))
