"""Exact search for the highest inner products with M-trees."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wifiprint.llm.tables import read_table, saved
from wifiprint.llm.vectors import k_means, lengths, matrix, usable

#: Vectors that the trees' centres and the first bounds come from, at most. All vectors are searched.
FIT_ROWS = 4096

_TREE_ROWS = 4096
_MOST_TREES = 4096
_QUERIES = 2048  # searched in one task together
_PAGE = 1024
_FANOUT = 16
_SLACK = 1e-9  # for rounding in bounds, as a share of the squared lengths


class Space:
    """A metric in which near means a high inner product.

    Every vector x gets one more coordinate that brings it to the length of the longest one;
    that of a query q is 0. Then distance^2 = q^2 + longest^2 - 2 (q . x)."""

    def __init__(self, longest: float):
        self.longest = longest

    def lift(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([x, np.sqrt(np.maximum(self.longest - (x**2).sum(axis=1), 0))])

    def reach(self, q: np.ndarray, score: float) -> float:
        """The distance within which all vectors of at least ``score`` lie."""
        both = float(q @ q) + self.longest
        return np.sqrt(max(both - 2 * score, 0) + _SLACK * both) if score > -np.inf else np.inf


@dataclass
class Node:
    """A page of an M-tree: its centre, covering radius, and its entries with their distances
    to the centre. Entries are child pages, or vectors in a leaf."""

    centre: np.ndarray
    radius: float
    to_centre: np.ndarray
    rows: np.ndarray | None = None
    children: list[Node] | None = None
    centres: np.ndarray | None = None
    radii: np.ndarray | None = None


def build_tree(points: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """An M-tree of ``points`` in pages of at most 1024 vectors or about 16 child pages."""
    rows = np.arange(len(points)) if rows is None else rows
    own = points[rows]
    centre = own[np.argmin(((own - own.mean(axis=0)) ** 2).sum(axis=1))]
    distance = np.sqrt(((own - centre) ** 2).sum(axis=1))
    if len(rows) <= _PAGE:
        return Node(centre, float(distance.max()), distance, rows=rows)
    k = min(_FANOUT, -(-len(rows) // (_PAGE // 2)))
    middles = k_means(own, k, 3)
    nearest = np.argmin((middles**2).sum(axis=1) - 2 * own @ middles.T, axis=1)
    groups = [rows[nearest == i] for i in range(k)]
    if max(map(len, groups)) > 0.9 * len(rows):  # (nearly) equal vectors
        groups = np.array_split(rows[np.argsort(distance, kind="stable")], k)
    children = [build_tree(points, g) for g in groups if len(g)]
    centres = np.array([c.centre for c in children])
    return Node(
        centre, float(distance.max()), np.sqrt(((centres - centre) ** 2).sum(axis=1)),
        children=children, centres=centres, radii=np.array([c.radius for c in children]),
    )  # fmt: off


def search_tree(
    root: Node, vectors: np.ndarray, ids: np.ndarray, space: Space, query: np.ndarray, own_id: int, k: int, least: float
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best of ``vectors`` for ``query``, without ``own_id`` and any below
    ``least``; ties go to smaller ids.

    Pages are visited in the order of the best score they can hold, until that is worse than
    the k-th found. Stored distances to a page's centre rule out entries before theirs are computed."""
    lifted = np.append(query, 0.0)
    best_ids, best = np.empty(0, np.int64), np.empty(0)
    reach = space.reach(query, least)
    start = float(np.sqrt(((root.centre - lifted) ** 2).sum()))
    heap = [(start - root.radius, 0, start, root)]
    pushed = 1
    while heap:
        bound, _, to_query, node = heapq.heappop(heap)
        if bound > reach:
            break
        if node.children is not None:
            open_ = np.flatnonzero(np.abs(to_query - node.to_centre) - node.radii <= reach)
            distances = np.sqrt(((node.centres[open_] - lifted) ** 2).sum(axis=1))
            for i, d in zip(open_.tolist(), distances.tolist(), strict=True):
                if d - node.radii[i] <= reach:
                    heapq.heappush(heap, (d - node.radii[i], pushed, d, node.children[i]))
                    pushed += 1
            continue
        rows = node.rows[np.abs(to_query - node.to_centre) <= reach]
        scores = vectors[rows] @ query
        good = scores >= least
        if good.any():
            rows, scores = rows[good], scores[good]
            other = ids[rows] != own_id
            best_ids, best = np.append(best_ids, ids[rows[other]]), np.append(best, scores[other])
            order = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[order], best[order]
            if len(best) == k and best[-1] > least:
                least = float(best[-1])
                reach = space.reach(query, least)
    return best_ids, best


def _placing(centres: np.ndarray, space: Space, length: int) -> Callable:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The tree of each vector and its distance to the tree's centre."""
        for batch in batches:
            x = matrix(batch.column("vector"), length)
            lifted = space.lift(x)
            tree = np.argmin((centres**2).sum(axis=1) - 2 * lifted @ centres.T, axis=1)
            away = np.sqrt(((lifted - centres[tree]) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(tree.astype(np.int32)), pa.array(away), pa.array([v.tobytes() for v in x], pa.binary())],
                ["id", "tree", "away", "vector"],
            )

    return place


def _asking(
    centres: np.ndarray, radii: np.ndarray, space: Space, sample: np.ndarray, sample_ids: np.ndarray, length: int, k: int
) -> Callable:
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each tree that can hold one of the query's ``k`` best. The k-th best score in the
        sample is a first bound."""
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                x, ids = matrix(part.column("vector"), length), part.column("id").to_numpy()
                scores = np.where(sample_ids[None] == ids[:, None], -np.inf, x @ sample.T)
                least = np.partition(scores, -k, axis=1)[:, -k] if len(sample) > k else np.full(len(x), -np.inf)
                lifted = np.column_stack([x, np.zeros(len(x))])
                away = np.sqrt(((lifted[:, None] - centres[None]) ** 2).sum(axis=2)) if len(centres) < 64 else np.sqrt(
                    np.maximum((lifted**2).sum(axis=1)[:, None] - 2 * lifted @ centres.T + (centres**2).sum(axis=1), 0)
                )
                reach = np.array([space.reach(q, s) for q, s in zip(x, least, strict=True)])
                row, tree = np.nonzero((away - radii) * (1 - 1e-9) <= reach[:, None] * (1 + 1e-9))
                data = [v.tobytes() for v in x]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[row]), pa.array(tree.astype(np.int32)), pa.array(least[row]), pa.array([data[i] for i in row], pa.binary())],
                    ["id", "tree", "away", "vector"],
                )

    return ask


def top_matches(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query: ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``.

    ``vectors`` has ``vec_id`` and ``vector``; ``is_query`` picks the queries among the rows. All rows
    but the query's own are candidates; ties go to the smaller ``vec_id``. The result is exact as long
    as products of whole numbers stay below 2^53.

    Vectors near each other share an M-tree of at most about 4096 rows. A query visits the trees
    that can hold one of its best, in blocks of queries, and each returns at most ``k`` rows, which
    are ranked at last. Vectors that are null or empty or hold null or non-finite components take no
    part. Vectors are compared with those of their own length. Equal vectors and repeated rows are
    candidates each for itself. Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("vector").cast("array<double>"), is_query.alias("asks"))
    rows = rows.where(usable("vector") & F.col("id").isNotNull())
    found = [_matches(saved(rows.where(F.size("vector") == n), "search_vectors"), n, k) for n in lengths(rows, "vector")]
    nothing = rows.where("false").selectExpr("id query_id", "0 rank", "id vec_id", "0L score")
    return reduce(DataFrame.unionByName, found or [nothing])


def _matches(rows: DataFrame, length: int, k: int) -> DataFrame:
    """:func:`top_matches` of vectors of one length."""
    norm = F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v)
    about = rows.agg(F.count("*").alias("n"), F.max(norm).alias("longest")).first()
    space = Space(about["longest"] or 0.0)
    fit = rows.orderBy(F.xxhash64("id"), "id").limit(FIT_ROWS).select("id", "vector").toArrow()
    sample, sample_ids = matrix(fit.column("vector"), length), fit.column("id").to_numpy()
    trees = int(np.clip(about["n"] // _TREE_ROWS, 1, _MOST_TREES))
    centres = k_means(space.lift(sample), trees) if len(sample) else np.zeros((1, length + 1))
    schema = "id long, tree int, away double, vector binary"
    placed = saved(rows.select("id", "vector").mapInArrow(_placing(centres, space, length), schema), "search_trees")
    sizes = placed.groupBy("tree").agg(F.max("away").alias("radius"), F.count("*").alias("size")).collect()  # a row per tree
    radii = np.full(len(centres), -np.inf)
    radii[[r["tree"] for r in sizes]] = [r["radius"] for r in sizes]
    ask = _asking(centres, radii, space, sample, sample_ids, length, k)
    asked = rows.where("asks").select("id", "vector").mapInArrow(ask, schema)
    queries = saved(asked, "search_queries")
    # One row per tree, so at most 4096 are broadcast.
    blocks = (
        placed.groupBy("tree").agg(F.ceil(F.count("*") / (2 * _TREE_ROWS)).cast("int").alias("row_blocks"))
        .join(queries.groupBy("tree").agg(F.ceil(F.count("*") / _QUERIES).cast("int").alias("query_blocks")), "tree")
    )  # fmt: off
    own = lambda n: F.array(F.pmod(F.xxhash64("id"), F.col(n)).cast("int"))
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    both = placed.withColumn("asks", F.lit(False)).unionByName(queries.withColumn("asks", F.lit(True))).join(F.broadcast(blocks), "tree")
    both = (
        both.withColumn("row_block", F.explode(F.when(F.col("asks"), every("row_blocks")).otherwise(own("row_blocks"))))
        .withColumn("query_block", F.explode(F.when(F.col("asks"), own("query_blocks")).otherwise(every("query_blocks"))))
        .select("tree", "row_block", "query_block", "asks", "id", "away", "vector")
    )

    def search(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        x = np.frombuffer(b"".join(table.column("vector").to_pylist())).reshape(len(asks), length)
        ids, away = table.column("id").to_numpy(), table.column("away").to_numpy()
        own_vectors, own_ids = x[~asks], ids[~asks]
        found: list[tuple] = []
        if len(own_ids):
            root = build_tree(space.lift(own_vectors))
            for query, name, least in zip(x[asks], ids[asks].tolist(), away[asks].tolist(), strict=True):
                best, scores = search_tree(root, own_vectors, own_ids, space, query, name, k, least)
                found.append((np.full(len(best), name, np.int64), best, scores.astype(np.int64)))
        parts = [np.concatenate(f) if found else np.empty(0, np.int64) for f in zip(*found, strict=True)] or [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), parts, strict=True)))

    found = both.groupBy("tree", "row_block", "query_block").applyInArrow(search, "query_id long, vec_id long, score long")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("vec_id"))
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others, by the inner product
    of components rounded down to 64ths."""
    scaled = F.when(usable("embedding"), F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("double")))
    vectors = read_table(spark, folder, "embeddings").select("vec_id", scaled.alias("vector"))
    return top_matches(vectors, F.col("vec_id") % 20 == 0)
