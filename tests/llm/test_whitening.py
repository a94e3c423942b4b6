from __future__ import annotations

import math

import numpy as np
import pytest

from wifiprint.llm.whitening import leading_components, whitened_vectors

ODD = [(900, None), (901, []), (902, [math.nan] * 5), (903, [1.0, None, 0.0, 0.0, 0.0]), (904, [1e300] * 5), (905, [math.inf] * 5)]


def residual(a, values, vectors):
    return np.abs(a @ vectors.T - vectors.T * values).max() / (np.abs(a).max() or 1)


@pytest.mark.parametrize("n", [1, 2, 3, 17, 64])
def test_components_equal_those_of_numpy(n):
    x = np.random.default_rng(n).normal(size=(3 * n, n)) * np.geomspace(1, 1e-3, n)
    a = x.T @ x
    values, vectors = leading_components(a, min(n, 16))
    assert np.allclose(values, np.linalg.eigvalsh(a)[::-1][:16], rtol=1e-10, atol=1e-14 * values[0])
    assert residual(a, values, vectors) < 1e-13
    assert np.allclose(vectors @ vectors.T, np.eye(len(vectors)), atol=1e-12)


@pytest.mark.parametrize("spectrum", [[5, 5, 5, 5, 1, 1, 1, 0], [3, 3 - 1e-9, 3 - 2e-9, 1, 0, 0, 0, 0], [0] * 8, [1] * 8])
def test_equal_eigenvalues(spectrum):
    turn = np.linalg.qr(np.random.default_rng(4).normal(size=(8, 8)))[0]
    for a in (turn * spectrum @ turn.T, np.diag(np.array(spectrum, float))):
        values, vectors = leading_components((a + a.T) / 2, 8)
        assert np.allclose(values, sorted(spectrum, reverse=True), atol=1e-9)
        assert residual(a, values, vectors) < 1e-9
        assert np.allclose(vectors @ vectors.T, np.eye(8), atol=1e-9)


def test_whitened_rows(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 5)) @ rng.normal(size=(5, 5)) + 3
    x = np.concatenate([x, x[:50], np.tile(x[0], (300, 1))])
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())] + ODD, "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in whitened_vectors(vectors, components=4).repartition(7).collect()}
    assert set(found) == set(range(len(x)))
    whole = np.floor(64 * x).astype(int) + 1_000_000
    fit = np.unique(whole, axis=0)
    off = len(fit) * whole - fit.sum(axis=0)
    assert all(r.n == len(fit) and r.deviation == (off[i] ** 2).sum() for i, r in found.items())
    values, components = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (whole - fit.mean(axis=0)) @ components[:, :0:-1] / np.sqrt(values[:0:-1])
    result = np.array([found[i].whitened for i in range(len(x))])
    assert np.allclose(np.abs(result), np.abs(expected), atol=1e-9)
    assert np.allclose(found[0].explained, values[:0:-1] / values.sum(), rtol=1e-9)
    assert 0 <= found[0].identity_error < 1e-9


def test_lengths_apart_and_no_rows(spark):
    rows = [(1, [1.0, 2.0]), (2, [3.0, 1.0]), (None, [3.0, 1.0]), (3, [1.0]), (4, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = sorted((r.vec_id or 0, r.n, len(r.whitened)) for r in whitened_vectors(vectors).collect())
    assert found == [(0, 2, 1), (1, 2, 1), (2, 2, 1), (3, 1, 0), (4, 1, 0)]
    assert whitened_vectors(vectors.where("vec_id > 9")).count() == 0
