"""Whitening of embeddings: their leading principal components, scaled to unit variance."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wifiprint.llm.tables import read_table, saved
from wifiprint.llm.vectors import usable

#: Components returned, at most.
COMPONENTS = 16

_ROWS = 4096  # vectors multiplied at a time
#: Components whose share of the variance is below this are rounding, not directions of the data.
_LEAST_SHARE = 1e-13


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a tridiagonal matrix similar to the symmetric ``a``, and the
    Householder vectors of the reflections that lead there."""
    a = a.copy()
    n = len(a)
    vectors = []
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        length = np.linalg.norm(v)
        v[0] += np.copysign(length, v[0])
        size = np.linalg.norm(v)
        if size:
            v /= size
            rest = a[k + 1 :, k + 1 :]
            p = rest @ v
            q = 2 * (p - (v @ p) * v)
            rest -= np.outer(v, q) + np.outer(q, v)
            a[k + 1 :, k] -= 2 * v * (v @ a[k + 1 :, k])
        vectors.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), vectors


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues of a tridiagonal matrix, falling, by bisection.

    A Sturm sequence counts the eigenvalues below a number. All ``k`` intervals are halved at once."""
    reach = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    bound = float((np.abs(diagonal) + reach).max()) or 1.0
    tiny = np.finfo(float).tiny * max(1.0, float((beside**2).max(initial=0)))
    low, high = np.full(k, -bound), np.full(k, bound)
    rank = len(diagonal) - 1 - np.arange(k)
    for _ in range(120):
        middle = (low + high) / 2
        pivot = diagonal[0] - middle
        below = (pivot < 0).astype(int)
        for d, b in zip(diagonal[1:], beside, strict=True):
            pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
            pivot = d - middle - b**2 / pivot
            below += pivot < 0
        low, high = np.where(below <= rank, middle, low), np.where(below <= rank, high, middle)
    return (low + high) / 2


def _solve(diagonal: list[float], beside: list[float], right: list[float], tiny: float) -> np.ndarray:
    """The solution of a symmetric tridiagonal system, by elimination with row exchanges. A pivot of 0
    counts as ``tiny``, as inverse iteration needs it next to an eigenvalue."""
    n = len(diagonal)
    rows: list[tuple[float, float, float, float]] = []
    own, up, value = diagonal[0], beside[0] if n > 1 else 0.0, right[0]
    for i in range(1, n):
        first = (own, up, 0.0, value)
        second = (beside[i - 1], diagonal[i], beside[i] if i < n - 1 else 0.0, right[i])
        if abs(second[0]) > abs(first[0]):
            first, second = second, first
        factor = second[0] / (first[0] or tiny)
        own, up, value = (second[j] - factor * first[j] for j in (1, 2, 3))
        rows.append(first)
    rows.append((own, 0.0, 0.0, value))
    out = np.zeros(n + 2)
    for i in range(n - 1, -1, -1):
        own, up, further, value = rows[i]
        out[i] = (value - up * out[i + 1] - further * out[i + 2]) / (own if abs(own) > tiny else tiny)
    return out[:n]


def leading_components(a: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of the symmetric ``a``, falling, and their unit eigenvectors as rows.

    Inverse iteration finds each eigenvector of the tridiagonal form. Those of nearly equal
    eigenvalues are made orthogonal to each other in every step."""
    diagonal, beside, reflections = tridiagonal(a)
    values = leading_eigenvalues(diagonal, beside, k)
    size = max(float(np.abs(diagonal).max()), float(np.abs(beside).max(initial=0)), np.finfo(float).tiny)
    rng = np.random.default_rng(5)
    found = np.empty((k, len(a)))
    for i, value in enumerate(values):
        cluster = found[:i][values[:i] - value < 1e-3 * size]
        x = rng.normal(size=len(a))
        for _ in range(5):
            x = _solve((diagonal - value).tolist(), beside.tolist(), (x / np.linalg.norm(x)).tolist(), np.finfo(float).eps * size)
            x /= np.abs(x).max()
            for _ in range(2):
                x -= cluster.T @ (cluster @ x)
        found[i] = x / np.linalg.norm(x)
    for j, v in reversed(list(enumerate(reflections))):
        found[:, j + 1 :] -= 2 * np.outer(found[:, j + 1 :] @ v, v)
    return values, found


@dataclass
class Whitening:
    """What was learnt from ``n`` distinct vectors with sums ``total``: eigenvalues of their covariance,
    falling, unit eigenvectors as rows, and the sum of all eigenvalues."""

    n: int
    total: np.ndarray
    values: np.ndarray
    components: np.ndarray
    variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        whole = self.total // self.n  # taken off first, so that no digits are lost
        return (x - whole).astype(np.float64) - (self.total - whole * self.n) / self.n

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components.T / np.sqrt(self.values)


def _whole(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _added_up(fit: DataFrame, length: int, sums: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """``sums`` of all vectors: an array of fixed size from each block of vectors, added in the tasks
    and then entry by entry. The number of tasks follows the cluster, not the vectors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                part = sums(_whole(batch.column(0).slice(at, _ROWS), length))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["entry", "value"])

    tasks = 2 * fit.sparkSession.sparkContext.defaultParallelism
    parts = fit.select("x").coalesce(tasks).mapInArrow(add, f"entry long, value {kind}")
    table = parts.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
    return table.column("value").to_numpy()[np.argsort(table.column("entry").to_numpy())]


def _covariance(fit: DataFrame, length: int, n: int, image: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Mean outer product of ``image`` of all vectors, which must have mean 0."""
    upper = np.triu_indices(size)

    def products(x: np.ndarray) -> np.ndarray:
        y = image(x)
        return (y.T @ y)[upper]

    out = np.zeros((size, size))
    out[upper] = _added_up(fit, length, products, "double") / n
    return out + np.triu(out, 1).T


def fit_whitening(fit: DataFrame, length: int, components: int = COMPONENTS) -> Whitening:
    """The whitening of the distinct integer vectors ``x`` in ``fit``, all of the same ``length``.

    The driver holds one matrix of ``length`` x ``length``. Directions in which the vectors do
    not differ are left out, so there can be fewer ``components``."""
    sums = _added_up(fit, length, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    found = Whitening(int(sums[-1]), sums[:-1], np.empty(0), np.empty((0, length)), 0.0)
    covariance = _covariance(fit, length, found.n, found.centred, length)
    values, vectors = leading_components(covariance, min(components, length))
    found.variance = float(np.trace(covariance))
    real = (values > _LEAST_SHARE * found.variance) & (found.variance > 0)
    found.values, found.components = values[real], vectors[real]
    return found


def identity_error(fit: DataFrame, length: int, whitening: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    k = len(whitening.values)
    return float(np.abs(_covariance(fit, length, whitening.n, whitening.apply, k) - np.eye(k)).max()) if k else 0.0


def _whitened(rows: DataFrame, length: int, whitening: Whitening) -> DataFrame:
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                part = batch.slice(at, _ROWS)
                x = _whole(part.column("x"), length)
                off = whitening.n * x - whitening.total
                fits = (off.astype(np.float64) ** 2).sum(axis=1) < 2.0**63
                result = whitening.apply(x)
                ends = pa.array((np.arange(len(x) + 1) * result.shape[1]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("vec_id"),
                        pa.array((off**2).sum(axis=1), mask=~fits),
                        pa.ListArray.from_arrays(ends, pa.array(result.ravel())),
                    ],
                    ["vec_id", "deviation", "whitened"],
                )

    kind = rows.schema["vec_id"].dataType.simpleString()
    return rows.select("vec_id", "x").mapInArrow(apply, f"vec_id {kind}, deviation long, whitened array<double>")


def whitened_vectors(
    vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS, scale: int = 64, offset: int = 1_000_000
) -> DataFrame:
    """Every usable vector of ``vectors``, projected on the leading components of all of them and scaled
    to unit variance.

    Numbers are taken in fixed point, as floor(``scale`` * c) + ``offset``, so that sums and
    distances are exact. Equal vectors count once in means and variances; every row gets its
    result. Columns: ``vec_id``, ``whitened`` (one number per component), ``n`` (distinct vectors),
    ``deviation`` (the squared distance from the mean, times n squared; null if no long holds it),
    ``explained`` (each component's share of the variance) and ``identity_error``.

    Vectors that are null or empty, or hold null, non-finite or (from 2^52 / ``scale`` on) too large
    numbers are left out. Vectors of different lengths are whitened apart. Vectors that are all
    equal have no components. Other columns are dropped.
    """
    small = F.forall(column, lambda c: F.abs(c.cast("double")) * scale < 2.0**52)
    x = F.transform(column, lambda c: F.floor(c.cast("double") * scale) + offset).alias("x")
    rows = vectors.where(usable(column)).where(small).select("vec_id", x)
    lengths = sorted(r.length for r in rows.select(F.size("x").alias("length")).distinct().collect())
    results = []
    for length in lengths:
        own = rows.where(F.size("x") == length)
        fit = saved(own.select("x").distinct(), "distinct_vectors")
        found = fit_whitening(fit, length, components)
        shares = F.array(*(F.lit(float(v / found.variance)) for v in found.values)).cast("array<double>")
        results.append(
            _whitened(own, length, found).select(
                "vec_id",
                "whitened",
                F.lit(found.n).cast("long").alias("n"),
                "deviation",
                shares.alias("explained"),
                F.lit(identity_error(fit, length, found)).alias("identity_error"),
            )
        )
    nothing = rows.where("false").selectExpr(
        "vec_id", "array(0d) whitened", "0L n", "0L deviation", "array(0d) explained", "0d identity_error"
    )
    return reduce(DataFrame.unionByName, results or [nothing])


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """One row per embedding and component, numbered from 1 by falling share of the variance."""
    found = whitened_vectors(read_table(spark, folder, "embeddings"))
    each = found.select("*", F.posexplode("whitened").alias("place", "value"))
    return each.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        "deviation",
        F.col("value").alias("whitened"),
        F.element_at("explained", F.col("place") + 1).alias("explained"),
        "identity_error",
    )
