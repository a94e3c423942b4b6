from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from wifiprint.llm.similar_vectors import similar_vectors
from wifiprint.llm.top_matches import top_matches

ODD = [(9000, None), (9001, []), (9002, [0.0] * 6), (9003, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (9004, [math.nan] * 6), (9005, [math.inf] + [1.0] * 5), (9006, [1.0, 2.0])]


def made(seed, groups, size):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(groups, 6))
    return np.concatenate([c + rng.normal(scale=0.12, size=(size, 6)) for c in centres])


def test_links_equal_all_pairs(spark):
    x = made(1, 30, 20)
    x = np.concatenate([x, x[:40], 3 * x[:5]])
    rows = [(i, v) for i, v in enumerate(x.tolist())] + ODD
    found = {r.vec_id: r for r in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    group = np.arange(len(x))
    for _ in range(len(x)):
        group = np.array([min(g, group[row].min(initial=g)) for g, row in zip(group, linked, strict=True)])
    assert [found[i].n_links for i in range(len(x))] == linked.sum(axis=1).tolist()
    assert [found[i].component_id for i in range(len(x))] == group.tolist()
    assert all(found[i].n_links == 0 and found[i].component_id == i for i, _ in ODD)


def test_matches_equal_all_scores(spark):
    x = np.floor(64 * np.concatenate([made(2, 10, 60), np.ones((300, 6))]))
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())] + ODD, "vec_id long, vector array<double>")
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_matches(vectors.where("vec_id <> 9002"), F.col("vec_id") % 20 == 0).collect()}
    for q in range(0, len(x), 20):
        scores = x @ x[q]
        best = [i for i in np.lexsort((np.arange(len(x)), -scores)) if i != q][:20]
        assert [found[q, rank + 1] for rank in range(20)] == [(i, int(scores[i])) for i in best]
    assert len(found) == 20 * len(range(0, len(x), 20))


def test_few_and_no_rows(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0])], "vec_id long, vector array<double>")
    assert [(r.vec_id, r.score) for r in top_matches(few, F.col("vec_id") == 0).collect()] == [(1, 1)]
    assert top_matches(few.where("false"), F.lit(True)).count() == 0
    assert similar_vectors(few.where("false"), "vector").count() == 0


def test_few_probes_find_planted_neighbours(spark):
    """Each of 15,000 vectors has a neighbour at a cosine between 0.95 and 0.99, in 30 inverted lists."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(15_000, 24))
    x /= np.linalg.norm(x, axis=1)[:, None]
    aside = rng.normal(size=x.shape)
    aside -= (aside * x).sum(axis=1)[:, None] * x
    aside /= np.linalg.norm(aside, axis=1)[:, None]
    cosine = rng.uniform(0.951, 0.99, len(x))[:, None]
    both = np.concatenate([x, cosine * x + np.sqrt(1 - cosine**2) * aside])
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate(both.tolist())], "vec_id long, embedding array<double>")
    group = {r.vec_id: r.component_id for r in similar_vectors(vectors).collect()}
    assert np.mean([group[i] == group[i + len(x)] for i in range(len(x))]) >= 0.99


def test_lengths_are_compared_apart(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0, 0.0]), (3, [1.0, 0.01]), (4, [0.9, 0.0, 0.01]), (5, [5.0, 0.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    assert {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors(vectors, "vector").collect()} == {
        1: (1, 1), 2: (2, 2), 3: (1, 1), 4: (2, 2), 5: (2, 2)
    }
    assert {(r.query_id, r.rank, r.vec_id) for r in top_matches(vectors, F.col("vec_id") < 3).collect()} == {(1, 1, 3), (2, 1, 5), (2, 2, 4)}
