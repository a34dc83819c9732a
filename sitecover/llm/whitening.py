"""Whiten embeddings: uncorrelated components of variance one.

Shifted CholeskyQR on centred rows.  Each pass sends every task's small Gram matrix through
Spark and factors the sum; the next pass first divides the rows by the factors found so far
(a triangular solve), so that its Gram matrix is closer to the identity and loses no
digits to large differences between directions.  The first factorisation is shifted to
succeed on any input.  The product of the factors stands for the whole table: its
singular vectors are the components, its singular values their spread.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecover.llm.vectors import vector_slices

PASSES = 3
LEAST_SPREAD = 1e-12  # of a component, relative to the largest; below it lies only rounding


@dataclass
class Whitening:
    """What the tasks need to whiten a vector, and how well the components explain the table."""
    rows: int
    sums: np.ndarray  # per dimension, of the components in whole steps
    weights: np.ndarray  # dimension x component
    explained: np.ndarray  # share of the total variance, per component

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return _centred(vectors, self.rows, self.sums)


def _centred(vectors: np.ndarray, rows: int, sums: np.ndarray) -> np.ndarray:
    """Vectors minus the mean; whole numbers are taken off first, so no digit is lost."""
    whole = sums // rows
    return (vectors - whole) - (sums - whole * rows) / rows


def _matrix_sum(vectors: DataFrame, length: int, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all tasks of ``part(slice of vectors)``, a matrix of ``width`` columns."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, some in vector_slices(batches, length):
            total = part(some) if total is None else total + part(some)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())],
                                             names=["place", "value"])

    cells = vectors.mapInArrow(add, "place long, value double").groupBy("place").agg(F.sum("value")).collect()
    out = np.zeros(max((place + 1 for place, _ in cells), default=0))
    for place, value in cells:  # width x width numbers at most
        out[place] = value
    return out.reshape(-1, width)


def _count_and_sums(vectors: DataFrame, length: int) -> tuple[int, np.ndarray]:
    """Number of usable vectors and the exact sum of each component."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length + 1, np.int64)
        for _, some in vector_slices(batches, length):
            total += np.append(some.sum(axis=0), len(some))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(length + 1)), pa.array(total)], names=["place", "value"])

    cells = dict(vectors.mapInArrow(add, "place long, value long").groupBy("place").agg(F.sum("value")).collect())
    sums = np.array([cells.get(i, 0) for i in range(length + 1)], np.int64)
    return int(sums[-1]), sums[:-1]


def fit(vectors: DataFrame, length: int = 64, components: int = 32) -> Whitening | None:
    """Components of all usable vectors, by falling variance; None without variance.

    Directions without variance are no components, so there can be fewer than asked for.
    """
    rows, sums = _count_and_sums(vectors, length)
    if not rows:
        return None
    factor = np.eye(length)
    for number in range(PASSES):
        def gram(some: np.ndarray) -> np.ndarray:
            turned = np.linalg.solve(factor.T, _centred(some, rows, sums).T)  # factor is triangular
            return turned @ turned.T

        table = _matrix_sum(vectors, length, length, gram)
        if not table.trace() > 0:
            return None
        if number < PASSES - 1:
            factor = _cholesky(table, shift=number == 0) @ factor
    # The last Gram matrix is close to the identity, or to zero where there is no variance.
    size, turn = np.linalg.eigh((table + table.T) / 2)
    _, spread, directions = np.linalg.svd((np.sqrt(np.maximum(size, 0))[:, None] * turn.T) @ factor)
    kept = np.flatnonzero(spread > LEAST_SPREAD * spread[0])[:components]
    variance = spread ** 2 / rows
    return Whitening(rows, sums, directions[kept].T / np.sqrt(variance[kept]), variance[kept] / variance.sum())


def _cholesky(gram: np.ndarray, shift: bool) -> np.ndarray:
    """Upper triangular R with R'R = ``gram``, plus a small multiple of the identity if asked for or needed."""
    least = 11 * len(gram) * (len(gram) + 1) * np.finfo(float).eps * gram.trace()
    extra = least if shift else 0.0
    while True:
        try:
            return np.linalg.cholesky(gram + extra * np.eye(len(gram))).T
        except np.linalg.LinAlgError:  # some direction has no variance
            extra = max(least, 100 * extra)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    width = model.weights.shape[1]

    def part(some: np.ndarray) -> np.ndarray:
        white = model.centred(some) @ model.weights
        return np.vstack([white.T @ white, white.sum(axis=0)])

    total = _matrix_sum(vectors, len(model.sums), width, part) / model.rows
    return float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(width)).max())


def _deviations(vectors: np.ndarray, rows: int, sums: np.ndarray) -> pa.Array:
    """Sum over dimensions of (rows * component - sum) squared; null where a long can't hold it."""
    whole = sums // rows
    near, rest = vectors - whole, sums - whole * rows
    if float(np.abs(near).max() + 1) ** 2 * float(rows) ** 2 * len(sums) < 2 ** 62:
        return pa.array(np.square(near * rows - rest).sum(axis=1))
    exact = [sum((int(x) * rows - int(r)) ** 2 for x, r in zip(row, rest)) for row in near]
    return pa.array([value if value < 2 ** 63 else None for value in exact], pa.int64())


def whiten(vectors: DataFrame, model: Whitening | None) -> DataFrame:
    """``(vec_id, deviation, whitened)`` of every usable vector; ``whitened`` holds its components.

    ``deviation`` is the squared distance to the mean, times the squared number of vectors,
    exact in whole steps; it is null where it outgrows a long.  Rows that share an id have a row each.  Vectors
    that are null, of another length, or with null, infinite or huge components have none.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    if model is None:
        return rows.limit(0).selectExpr("vec_id", "cast(null as long) deviation", "cast(null as array<double>) whitened")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = model.weights.shape[1]
        for ids, some in vector_slices(batches, len(model.sums)):
            white = (model.centred(some) @ model.weights).ravel()
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(white) + 1, width), pa.int32()), pa.array(white))
            yield pa.RecordBatch.from_arrays([ids, _deviations(some, model.rows, model.sums), lists],
                                             names=["vec_id", "deviation", "whitened"])

    return rows.mapInArrow(apply, "vec_id long, deviation long, whitened array<double>")


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading components of every vector of ``embeddings``, one row each."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    model = fit(vectors)
    explained = [] if model is None else model.explained.tolist()
    error = None if model is None else identity_error(vectors, model)
    return (whiten(vectors, model)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"),
                    F.lit(model.rows if model else 0).cast("long").alias("n"), "deviation", "whitened",
                    F.element_at(F.array(*map(F.lit, explained)).cast("array<double>"), F.col("place") + 1)
                    .alias("explained"), F.lit(error).cast("double").alias("identity_error")))
