"""Vectors of a table of embeddings as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether a vector is neither null nor empty and holds only finite numbers."""
    return F.coalesce(
        (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))),
        F.lit(False),
    )


def lengths(vectors: DataFrame, vector: str) -> list[int]:
    """The lengths that vectors have, which are few: a table holds the output of one or a few models."""
    return sorted(r.length for r in vectors.select(F.size(vector).alias("length")).distinct().collect())


def matrix(column: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """Equally long lists of numbers as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)


def k_means(rows: np.ndarray, k: int, passes: int = 8) -> np.ndarray:
    """At most ``k`` centres of ``rows``."""
    rng = np.random.default_rng(3)
    centres = rows[rng.permutation(len(rows))[:k]].copy()
    for _ in range(passes if len(rows) > k else 0):
        nearest = np.argmin((centres**2).sum(axis=1) - 2 * rows @ centres.T, axis=1)
        counts = np.bincount(nearest, minlength=len(centres))
        order = np.argsort(nearest, kind="stable")
        used = np.flatnonzero(counts)
        centres[used] = np.add.reduceat(rows[order], np.searchsorted(nearest[order], used), axis=0) / counts[used, None]
    return centres
