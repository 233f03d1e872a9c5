"""Whitening of embeddings by shifted Cholesky QR.

Vectors are first rounded down to a grid, and the fit counts each distinct vector once, so copies do
not bend it. A pass over the centred vectors adds up their Gram matrix in parallel; its Cholesky
factor R makes the vectors nearly orthogonal by a triangular solve. Another pass starts from there,
and after three the product of the factors is the R of a QR decomposition, to double precision even
where the covariance itself would be badly conditioned. The shift keeps the first factor positive.
The singular values and vectors of R are the components. The driver only sees matrices of
dimensions by dimensions, never vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obslayers.llm.columns import settle

GRID = 256
PASSES = 3
# Directions with less than this share of the largest deviation count as having none.
NO_DEVIATION = 1e-9
# Grid values up to here can be added up over an Arrow batch in 64 bits.
_SAFE = 1 << 40


@dataclass
class Whitening:
    """``n`` fitted vectors with exact ``sums`` by dimension, and components as columns."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        return x - np.array([s / self.n for s in self.sums])

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.variances)

    def deviation(self, x: np.ndarray) -> np.ndarray:
        """Exact sum of ``(n * x - sums)^2`` over the dimensions, as Python integers if need be."""
        largest = self.n * max(map(abs, (int(x.max()), int(x.min())))) + max(map(abs, self.sums))
        fits = len(self.sums) * largest ** 2 < 1 << 63
        kind = np.int64 if fits else object
        return ((self.n * x.astype(kind) - np.array(self.sums, kind)) ** 2).sum(axis=1)


def to_grid(df: DataFrame, key: str = "vec_id", vector: str = "embedding", grid: int = GRID) -> DataFrame:
    """``key`` and ``x``, the vector in whole steps of ``1 / grid``, stored once.

    Vectors that are missing or hold a missing or non-finite entry are left out. Shorter vectors
    count as followed by zeros.
    """
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    points = settle(df.where(F.col(vector).isNotNull() & finite).select(
        F.col(key).alias("key"), F.transform(vector, lambda c: F.floor(c.cast("double") * grid)).alias("x")))
    shortest, longest = points.agg(F.min(F.size("x")), F.max(F.size("x"))).first()
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(longest or 0) - F.size("x"))
    return points if shortest == longest else points.withColumn("x", F.concat("x", zeros))


def fit_whitening(points: DataFrame, components: int = 4) -> Whitening:
    """Fit up to ``components`` components to the distinct vectors ``x`` of :func:`to_grid`.

    There are fewer where the vectors have fewer dimensions with any deviation.
    """
    fit = settle(points.select("x").distinct())
    n = fit.count()
    totals = _add_up(fit, _exact_sums, "decimal(38,0)") if n else []
    model = Whitening(n, [int(t) for t in totals], np.zeros((len(totals), 0)), np.zeros(0), np.zeros(0))
    if not totals:
        return model
    size = len(totals)
    factors: list[np.ndarray] = []
    for _ in range(PASSES):
        gram = _gram(fit, lambda x: _orthogonalised(model.centred(x), factors), size)
        if not gram.any():  # All vectors are equal.
            return model
        factors.append(_cholesky(gram, n, shifted=not factors))
    r = np.linalg.multi_dot(factors[::-1])
    _, deviations, rows = np.linalg.svd(r)
    variances = deviations ** 2 / n
    kept = int((deviations[:components] > NO_DEVIATION * deviations[0]).sum())
    model.components, model.variances = rows[:kept].T, variances[:kept]
    model.explained = model.variances / (variances.sum() or 1)
    if kept:
        spread = _gram(fit, model.whiten, kept) / n
        model.identity_error = float(np.abs(spread - np.eye(kept)).max())
    return model


def whiten(points: DataFrame, model: Whitening) -> DataFrame:
    """Per vector ``key``, its exact squared ``deviation`` from the mean, times ``n^2``, and ``whitened``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(map(str, model.deviation(x).tolist()), pa.string()),
                     pa.array(model.whiten(x).tolist(), pa.list_(pa.float64()))], ["key", "deviation", "whitened"])

    kind = points.schema["key"].dataType.simpleString()
    known = points.where(F.size("x") > 0).select("key", "x")
    found = known.mapInArrow(rows, f"key {kind}, deviation string, whitened array<double>")
    return found.withColumn("deviation", F.col("deviation").cast("decimal(38,0)"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _exact_sums(x: np.ndarray) -> np.ndarray:
    return (x if np.abs(x).max(initial=0) < _SAFE else x.astype(object)).sum(axis=0).astype(object)


def _orthogonalised(x: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """``x`` times the inverses of the upper triangular factors, column by column."""
    for r in factors:
        solved = np.empty_like(x)
        for j in range(len(r)):
            solved[:, j] = (x[:, j] - solved[:, :j] @ r[:j, j]) / r[j, j]
        x = solved
    return x


def _cholesky(gram: np.ndarray, n: int, shifted: bool) -> np.ndarray:
    """Upper factor of a Gram matrix of ``n`` rows, shifted by its rounding error where needed."""
    size = len(gram)
    shift = 11 * (n * size + size * (size + 1)) * np.finfo(float).eps * (np.linalg.norm(gram, 2) or 1)
    if not shifted:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:  # Some direction has no deviation.
            pass
    return np.linalg.cholesky(gram + shift * np.eye(size)).T


def _gram(fit: DataFrame, change: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Gram matrix of all changed rows."""
    def products(x: np.ndarray) -> np.ndarray:
        changed = change(x)
        return (changed.T @ changed).ravel()

    return np.array(_add_up(fit, products, "double")).reshape(size, size)


def _add_up(fit: DataFrame, function: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """Sum of ``function`` over all batches of vectors, cell by cell.

    Each task sends one row per cell, and Spark adds them up.
    """
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = function(_matrix(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(total)), pa.int32()), pa.array(map(repr, total.tolist()), pa.string())],
                ["cell", "value"])

    parts = fit.mapInArrow(cells, "cell int, value string")
    sums = parts.groupBy("cell").agg(F.sum(F.col("value").cast(kind)).alias("value"))
    return [row["value"] for row in sums.orderBy("cell").collect()]
