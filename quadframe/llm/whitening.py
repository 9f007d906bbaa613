"""Embedding whitening: leading components of equal variance and without correlation.

Entries become whole numbers of 1/64 first, so sums and deviations are exact. Means
and the covariance are summed over all rows, each task adding up its own rows; the
vectors are centred before they are multiplied. What reaches the driver is one
matrix of the size of a vector squared. Its leading eigenvectors, scaled, are sent to
the tasks, which project every vector.

Rows without a vector, and vectors that are empty or hold a null, NaN or infinite
entry, are dropped. Of vectors of different lengths, the most frequent length counts
(the longer one on a tie) and the others are dropped. Entries beyond 2^40 are
taken as 2^40. Components whose variance is only rounding are left out, so equal
vectors have none. A table without vectors gives no rows. Repeated rows and null ids
count like any others. Columns besides ``vec_id`` and ``embedding`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadframe.llm.symmetric_eigen import leading_eigenvectors

COMPONENTS = 32
STEPS, ZERO = 64, 1_000_000  # an entry c becomes floor(STEPS * c) + ZERO
_ROUNDING = 1e-12  # a smaller share of the largest variance is none
_ROWS = 8192


def _vectors(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The usable vectors of a batch as whole numbers, a matrix for each length, and their rows."""
    for start in range(0, batch.num_rows, _ROWS):
        lists = batch["embedding"].slice(start, _ROWS)
        sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        entries = lists.flatten().to_numpy(zero_copy_only=False).astype(float)
        begins = np.cumsum(sizes) - sizes
        for size in set(sizes.tolist()) - {0}:
            rows = np.flatnonzero(sizes == size)
            found = entries[begins[rows][:, None] + np.arange(size)]
            whole = np.isfinite(found).all(axis=1)
            limit = float(STEPS << 40)
            yield np.floor((found[whole] * STEPS).clip(-limit, limit)).astype(np.int64) + ZERO, start + rows[whole]


@dataclass
class Whitening:
    """What projects vectors of one length: their number and sums, and the scaled components."""
    n: int
    sums: np.ndarray
    projection: np.ndarray
    explained: list[float]
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x less the mean; whole numbers are subtracted first, so nothing is rounded away."""
        near = self.sums // self.n
        return (x - near) - (self.sums - near * self.n) / self.n


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number of the vectors of the most frequent length, and their sums."""
    def add(batches):
        n, sums = {}, {}
        for batch in batches:
            for x, _ in _vectors(batch):
                if len(x):
                    n[x.shape[1]] = n.get(x.shape[1], 0) + len(x)
                    sums[x.shape[1]] = sums.get(x.shape[1], 0) + x.sum(axis=0)
        for size in n:
            yield pa.RecordBatch.from_pydict({"n": [n[size]], "sums": [sums[size].tolist()]})

    each = vectors.mapInArrow(add, "n LONG, sums ARRAY<LONG>").select(F.size("sums").alias("size"), "n", F.posexplode("sums"))
    total = each.groupBy("size", "pos").agg(F.sum("n").alias("n"), F.sum("col").alias("sum"))
    most = total.groupBy("size").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"].alias("sums"))
    top = most.orderBy(F.desc("n"), F.desc("size")).first()
    return (top["n"], np.array(top["sums"], np.int64)) if top else (0, np.empty(0, np.int64))


def _covariance(vectors: DataFrame, fit: Whitening) -> np.ndarray:
    """Covariance of the projected vectors. Their mean is that of the centred ones, 0."""
    def multiply(batches):
        total = np.zeros((fit.projection.shape[1],) * 2)
        for batch in batches:
            for x, _ in _vectors(batch):
                if x.shape[1] == len(fit.sums):
                    seen = fit.centred(x) @ fit.projection
                    total += seen.T @ seen
        yield pa.RecordBatch.from_pydict({"row": np.arange(len(total)), "products": list(total)})

    added = (vectors.mapInArrow(multiply, "row LONG, products ARRAY<DOUBLE>").select("row", F.posexplode("products"))
             .groupBy("row", "pos").agg(F.sum("col").alias("sum")).toArrow())
    matrix = np.zeros((fit.projection.shape[1],) * 2)
    matrix[added["row"].to_numpy(), added["pos"].to_numpy()] = added["sum"].to_numpy() / fit.n
    return matrix


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fits over all rows of ``vectors``; None where there is no usable vector."""
    vectors = vectors.select("embedding")
    n, sums = _sums(vectors)
    if not n:
        return None
    fit = Whitening(n, sums, np.eye(len(sums)), [])
    matrix = _covariance(vectors, fit)
    values, columns = leading_eigenvectors(matrix, components)
    real = values > _ROUNDING * values.max(initial=0)
    fit.projection = columns[:, real] / np.sqrt(values[real])
    fit.explained = (values[real] / np.trace(matrix)).tolist() if real.any() else []
    if fit.explained:
        fit.identity_error = float(np.abs(_covariance(vectors, fit) - np.eye(len(fit.explained))).max())
    return fit


def whiten(vectors: DataFrame, fit: Whitening | None) -> DataFrame:
    """vec_id, deviation and whitened for each usable vector: the square of n times its distance
    from the mean, null from 2^63 on, and its components."""
    def project(batches):
        for batch in batches:
            for x, rows in _vectors(batch):
                if fit and x.shape[1] == len(fit.sums):
                    away = fit.n * x - fit.sums
                    fits = (fit.centred(x) * fit.n).__pow__(2).sum(axis=1) < 2.0 ** 63
                    yield pa.RecordBatch.from_arrays(
                        [batch["vec_id"].take(pa.array(rows)), pa.array((away * away).sum(axis=1), mask=~fits),
                         pa.array(list(fit.centred(x) @ fit.projection), pa.list_(pa.float64()))],
                        ["vec_id", "deviation", "whitened"])

    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
            .mapInArrow(project, "vec_id LONG, deviation LONG, whitened ARRAY<DOUBLE>"))
