"""Whitening of vectors by eigenvectors that are found in single precision and then refined.

Spark sums up the covariance.  Its eigenvectors are first solved in float32, which leaves half of the digits wrong.
Iterations after Ogita and Aishima then correct them: each multiplies a few matrices in higher
precision and about doubles the number of right digits.  They cannot part eigenvectors whose eigenvalues
are closer than the error of the moment.  Each such cluster is solved on its own, as a small problem shifted
by its mean eigenvalue.

Components are integers here, and sums of their products are exact, so the covariance has no rounding error
from the order or the size of the data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.common import finite_vector, vector_matrix

SCALE, SHIFT = 1024, 100_000
COMPONENTS = 8
LARGEST = float(1 << 13)  # components below this keep the sums of a batch within 64 bits
FLAT = 1e-13  # a share of the variance that is only rounding
STEPS = 12

_EXACT = 1 << 53


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, to double precision."""
    size = np.abs(matrix).max()
    if not size:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    a = (matrix / size).astype(np.longdouble)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    norm, one = np.linalg.norm(a), np.eye(len(a), dtype=np.longdouble)
    for _ in range(STEPS):
        off = one - x.T @ x
        s = x.T @ a @ x
        values = np.diag(s) / (1 - np.diag(off))
        error = 2 * (np.linalg.norm(s - np.diag(values)) + norm * np.linalg.norm(off))
        if error < 1e-17 * len(a) * norm:
            break
        gap = values - values[:, None]
        apart = np.abs(gap) > error
        turn = np.where(apart, (s + (values + values[:, None]) / 2 * off) / np.where(apart, gap, 1), 0)
        # Exactly antisymmetric, or a small gap would blow up rounding into vectors that are not orthogonal.
        x = x + x @ (off / 2 + (turn - turn.T) / 2)
        order = np.argsort(-values, kind="stable")
        x, values = x[:, order], values[order]
        edges = np.flatnonzero(np.abs(np.diff(values)) > error) + 1
        for part in np.split(np.arange(len(a)), edges):
            if len(part) > 1:
                basis = x[:, part]
                inner = basis.T @ (a @ basis - basis * values[part].mean())
                x[:, part] = basis @ np.linalg.eigh(((inner + inner.T) / 2).astype(np.float64))[1][:, ::-1]
    x = x + x @ (one - x.T @ x) / 2
    x = x * np.where(x[np.abs(x).argmax(axis=0), np.arange(len(a))] < 0, -1, 1)
    values = ((a @ x) * x).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return values[order].astype(np.float64) * size, x[:, order].astype(np.float64)


def exact_products(z: np.ndarray) -> np.ndarray:
    """``z.T @ z`` of integers, by floating-point products small enough to be exact."""
    rows = max(1, _EXACT // max(1, int(np.abs(z).max(initial=0)) ** 2))
    out = np.zeros((z.shape[1],) * 2, dtype=np.int64)
    for at in range(0, len(z), rows):
        part = z[at:at + rows].astype(np.float64)
        out += (part.T @ part).astype(np.int64)
    return out


@dataclass
class Whitening:
    """A fitted whitening: ``n`` vectors with these sums, and the directions found."""
    n: int
    sums: list[int]  # of the integer components
    values: np.ndarray  # variances along the directions, falling
    vectors: np.ndarray  # unit directions, as columns
    trace: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        middle = np.array([s // self.n for s in self.sums], dtype=np.int64)
        rest = np.array([s % self.n / self.n for s in self.sums])
        return (x - middle) - rest

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Coordinates of integer vectors with unit variance; NaN along directions without variance."""
        scale = np.where(self.values > FLAT * self.trace, self.values, np.nan)
        return self.centred(x) @ self.vectors / np.sqrt(scale)

    def deviation(self, x: np.ndarray) -> list[int]:
        """The sum over dimensions of ``(n * x - sum) ** 2``, exactly."""
        middle = np.array([s // self.n for s in self.sums], dtype=np.int64)
        z, rest = x - middle, [s % self.n for s in self.sums]
        if (int(np.abs(z).max(initial=0)) + 1) ** 2 * self.n ** 2 * x.shape[1] < 1 << 63:
            return ((z * self.n - np.array(rest)) ** 2).sum(axis=1).tolist()
        return ((z.astype(object) * self.n - np.array(rest, dtype=object)) ** 2).sum(axis=1).tolist()


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the components as integers ``floor(1024 * c) + 100000``, of usable vectors."""
    values = F.col("embedding").cast("array<double>")
    usable = vectors.where(finite_vector(values, LARGEST)).select(
        "vec_id", F.transform(values, lambda c: F.floor(c * SCALE) + SHIFT).alias("x"))
    common = usable.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    return usable.where(F.size("x") == (common.dims if common else 0))


def fit_whitening(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit a whitening to all ``rows`` of ``integer_vectors``; None where there are none.

    The driver gets one row per dimension, with one number per dimension.
    """
    if rows.isEmpty():
        return None
    dims = len(rows.first().x)
    n, *sums = map(int, rows.agg(F.count("*"), *[F.sum(F.col("x")[i]) for i in range(dims)]).first())
    middle = np.array([s // n for s in sums], dtype=np.int64)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                total = exact_products(vector_matrix(batch.column(0), np.int64) - middle)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(dims), pa.int32()), pa.array(list(total), pa.list_(pa.int64()))], ["i", "row"])

    summed = rows.select("x").mapInArrow(products, "i int, row array<long>").groupBy("i").agg(
        F.array(*[F.sum(F.col("row")[j].cast("decimal(38,0)")) for j in range(dims)]).alias("row"))
    total = np.array([[int(v) for v in r.row] for r in sorted(summed.collect())], dtype=object)
    rest = np.array([s % n for s in sums], dtype=object)
    covariance = ((n * total - np.outer(rest, rest)) / (n * n)).astype(np.float64)
    values, directions = refined_eigenvectors(covariance)
    return Whitening(n, sums, values[:components], directions[:, :components], math.fsum(np.diag(covariance)))


def identity_error(rows: DataFrame, fitted: Whitening) -> float | None:
    """How far the covariance of the whitened rows is from the identity, at the worst entry.

    Directions without variance are left out; None where there is no other.
    """
    varied = np.flatnonzero(fitted.values > FLAT * fitted.trace)
    if not len(varied):
        return None

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                w = fitted.apply(vector_matrix(batch.column(0), np.int64))[:, varied]
                w = np.column_stack([np.ones(len(w)), w])
                yield pa.RecordBatch.from_arrays([pa.array([(w.T @ w).ravel()], pa.list_(pa.float64()))], ["products"])

    size = len(varied) + 1
    summed = rows.select("x").mapInArrow(products, "products array<double>").agg(
        F.array(*[F.sum(F.col("products")[i]) for i in range(size * size)])).first()[0]
    total = np.array(summed).reshape(size, size) / fitted.n
    return float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(size - 1)).max())


def whiten_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Coordinates along the strongest directions, in one row per vector and component.

    ``vec_id, component, n, deviation, whitened, explained, identity_error``: ``n`` vectors were fitted;
    ``deviation`` is the exact squared distance from their mean, times ``n ** 2``; ``whitened`` has mean 0
    and variance 1; ``explained`` is the component's share of the variance, and ``identity_error`` is
    measured over all whitened rows.

    Vectors that are null, empty, or hold a null, non-finite or huge (8,192 or more) component take no part, nor do
    those of another length than most (of equally common lengths the largest counts).  Rows that repeat an id are vectors of their own.  There are no more components
    than dimensions.  Along a direction without variance ``whitened`` is null, and if all vectors are equal, so are
    ``explained`` and ``identity_error``.  An empty table gives no rows.
    """
    schema = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    rows = integer_vectors(vectors)
    fitted = fit_whitening(rows, components)
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], schema)
    error = identity_error(rows, fitted)
    found = len(fitted.values)
    explained = fitted.values / fitted.trace if fitted.trace else np.full(found, np.nan)

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = vector_matrix(batch.column(1), np.int64)
                each = np.repeat(np.arange(len(x)), found)
                deviation = pd.Series(fitted.deviation(x), dtype=object).map(str)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, found + 1), len(x)), pa.int32()),
                     pa.array(deviation.to_numpy()[each], pa.string()),
                     pa.array(fitted.apply(x).ravel(), from_pandas=True),
                     pa.array(np.tile(explained, len(x)), from_pandas=True)],
                    ["vec_id", "component", "deviation", "whitened", "explained"])

    done = rows.mapInArrow(whitened, "vec_id long, component int, deviation string, whitened double, explained double")
    return done.select("vec_id", "component", F.lit(fitted.n).cast("long").alias("n"), F.col("deviation").cast("decimal(38,0)"),
                       "whitened", "explained", F.lit(error).cast("double").alias("identity_error"))
