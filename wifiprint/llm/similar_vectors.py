"""Near-duplicate embeddings from inverted lists with product-quantised residuals."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wifiprint.functions.components import connected_components
from wifiprint.llm.tables import read_table, saved
from wifiprint.llm.vectors import k_means, lengths, matrix, usable

#: Vectors are linked from this cosine on.
COSINE = 0.95
#: Vectors that the index is fitted on, at most. All vectors are indexed.
FIT_ROWS = 16_384
#: Nearest inverted lists that a vector searches, at most.
PROBES = 6

_LIST_ROWS = 1000  # vectors in an inverted list, on average
_MOST_LISTS = 4096
_SUBSPACES = 8
_CODES = 128
_BLOCK = 2048  # vectors of a list compared at a time
_MARGIN = 1e-5  # for rounding in bounds


@dataclass
class Index:
    """Centres of the inverted lists, and code books for what is left of a vector after its centre."""

    centres: np.ndarray
    books: list[np.ndarray]

    def cuts(self) -> list[slice]:
        ends = np.cumsum([b.shape[1] for b in self.books]).tolist()
        return [slice(a, b) for a, b in zip([0, *ends], ends, strict=False)]

    def encode(self, rest: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                np.argmin((book**2).sum(axis=1) - 2 * rest[:, cut] @ book.T, axis=1)
                for book, cut in zip(self.books, self.cuts(), strict=True)
            ]
        ).astype(np.uint8)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        return np.column_stack([book[codes[:, i]] for i, book in enumerate(self.books)])

    def distances(self, rest: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Distance of each row of ``rest`` to each coded vector, added up from one table per subspace."""
        total = np.zeros((len(rest), len(codes)), dtype=np.float32)
        for i, (book, cut) in enumerate(zip(self.books, self.cuts(), strict=True)):
            part = rest[:, cut]
            table = (part**2).sum(axis=1)[:, None] - 2 * part @ book.T + (book**2).sum(axis=1)
            total += np.take(table.astype(np.float32), codes[:, i], axis=1)
        return np.sqrt(np.maximum(total, 0))


def fit_index(sample: np.ndarray, rows: int) -> Index:
    centres = k_means(sample, int(np.clip(rows // _LIST_ROWS, 1, _MOST_LISTS)))
    rest = sample - centres[np.argmin((centres**2).sum(axis=1) - 2 * sample @ centres.T, axis=1)]
    return Index(centres, [k_means(part, _CODES) for part in np.array_split(rest, min(_SUBSPACES, sample.shape[1]), axis=1)])


def _placing(index: Index, length: int, radius: float, probes: int | None) -> Callable:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for the list that a vector belongs to, and one for each list that it must search."""
        centres = index.centres
        apart = np.sqrt(np.maximum(((centres[:, None] - centres[None]) ** 2).sum(axis=2), 1e-12)) if len(centres) <= 512 else None
        for batch in batches:
            for at in range(0, len(batch), 2048):
                part = batch.slice(at, 2048)
                x = matrix(part.column("vector"), length)
                x /= np.linalg.norm(x, axis=1)[:, None]
                square = np.maximum((x**2).sum(axis=1)[:, None] - 2 * x @ centres.T + (centres**2).sum(axis=1), 0)
                own = np.argmin(square, axis=1)
                gap = (
                    apart[own]
                    if apart is not None
                    else np.stack([np.sqrt(np.maximum(((centres - centres[o]) ** 2).sum(axis=1), 1e-12)) for o in own])
                )
                # A vector of another list lies beyond the plane halfway between the two centres.
                beyond = (square - square[np.arange(len(x)), own][:, None]) / (2 * gap)
                near = beyond <= radius + _MARGIN
                if probes and probes < len(centres):
                    near &= square <= np.partition(square, probes - 1, axis=1)[:, probes - 1 : probes]
                row, searched = np.nonzero(near)
                rows, lists = np.append(np.arange(len(x)), row), np.append(own, searched)
                kinds = np.arange(len(rows)) >= len(x)
                values = [part.column(c).take(pa.array(rows)) for c in ("id", "copies")]
                data = [x[i].tobytes() for i in range(len(x))]
                yield pa.RecordBatch.from_arrays(
                    [*values, pa.array(lists.astype(np.int32)), pa.array(kinds), pa.array([data[i] for i in rows], pa.binary())],
                    ["id", "copies", "list", "asks", "vector"],
                )

    return place


def _local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of the links ``a``-``b`` and the smallest node each is connected with."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        before = root.copy()
        np.minimum.at(root, root[a], before[b])
        np.minimum.at(root, root[b], before[a])
        np.minimum.at(root, a, before[b])
        np.minimum.at(root, b, before[a])
        root = root[root]
        if np.array_equal(root, before):
            return nodes, nodes[root]


def _searching(index: Index, length: int, cosine: float) -> Callable:
    radius = np.sqrt(2 - 2 * cosine)

    def search(table: pa.Table) -> pa.Table:
        """Links between the vectors that search a block of a list and those that belong to it:
        how many each searcher has, and which vectors are connected."""
        asks = table.column("asks").to_numpy()
        x = np.frombuffer(b"".join(table.column("vector").to_pylist())).reshape(len(asks), length)
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        centre = index.centres[table.column("list")[0].as_py()]
        members, member_ids, member_copies = x[~asks], ids[~asks], copies[~asks]
        codes = index.encode(members - centre)
        error = np.linalg.norm(members - centre - index.decode(codes), axis=1)
        found: list[tuple[np.ndarray, np.ndarray]] = []
        searchers, searcher_ids = x[asks], ids[asks]
        counts = np.zeros(len(searchers), dtype=np.int64)
        for at in range(0, len(searchers) if len(members) else 0, 256):
            near = index.distances(searchers[at : at + 256] - centre, codes) <= radius + error + 1e-3
            i, j = np.nonzero(near)
            i += at
            for cut in range(0, len(i), 65_536):
                p, q = i[cut : cut + 65_536], j[cut : cut + 65_536]
                linked = (np.einsum("ij,ij->i", searchers[p], members[q]) >= cosine) & (searcher_ids[p] != member_ids[q])
                p, q = p[linked], q[linked]
                counts += np.bincount(p, member_copies[q], len(counts)).astype(np.int64)
                found.append(_local_roots(searcher_ids[p], member_ids[q]))
        nodes, roots = (np.concatenate([f[k] for f in found]) if found else np.empty(0, np.int64) for k in (0, 1))
        nodes, roots = _local_roots(nodes, roots)
        return pa.table(
            {
                "id": pa.array(np.concatenate([searcher_ids, nodes]).astype(np.int64)),
                "links": pa.array(np.concatenate([counts, np.zeros(len(nodes), np.int64)])),
                "root": pa.array(np.concatenate([searcher_ids, roots]).astype(np.int64)),
            }
        )

    return search


def _linked(good: DataFrame, length: int, cosine: float, probes: int | None) -> DataFrame:
    """``linked``, ``n_links`` and ``component_id`` of vectors of one length."""
    hashed = good.select("id", "vector", F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")).alias("content"))
    copies = saved(hashed.groupBy("content").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "vector_copies")
    single = saved(
        hashed.join(copies, "content").where("id = first").dropDuplicates(["content"]).select("id", "copies", "vector"), "single_vectors"
    )
    sample = matrix(single.orderBy(F.xxhash64("id")).limit(FIT_ROWS).select("vector").toArrow().column(0), length)
    index = fit_index(sample / np.linalg.norm(sample, axis=1)[:, None], single.count())
    placed = saved(
        single.mapInArrow(
            _placing(index, length, np.sqrt(2 - 2 * cosine), probes), "id long, copies long, list int, asks boolean, vector binary"
        ),
        "placed_vectors",
    )
    # One row per list, so at most 4096 are broadcast. The members and the searchers of a large list are both cut into blocks, and each block of one meets each of the other.
    sizes = placed.groupBy("list").agg(
        F.ceil(F.count_if(~F.col("asks")) / _BLOCK).cast("int").alias("member_blocks"),
        F.ceil(F.count_if("asks") / (4 * _BLOCK)).cast("int").alias("search_blocks"),
    ).where("member_blocks > 0")
    own = lambda blocks: F.array(F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int"))
    every = lambda blocks: F.sequence(F.lit(0), F.col(blocks) - 1)
    spread = (
        placed.join(F.broadcast(sizes), "list")
        .withColumn("member_block", F.explode(F.when(F.col("asks"), every("member_blocks")).otherwise(own("member_blocks"))))
        .withColumn("search_block", F.explode(F.when(F.col("asks"), own("search_blocks")).otherwise(every("search_blocks"))))
        .drop("member_blocks", "search_blocks")
    )
    found = saved(
        spread.groupBy("list", "member_block", "search_block").applyInArrow(_searching(index, length, cosine), "id long, links long, root long"),
        "vector_links",
    )
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    firsts = (
        copies.join(links, F.col("first") == links["id"])
        .join(groups, F.col("first") == F.col("node"), "left")
        .select("content", (F.col("links") + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    )
    return hashed.select("id", "content").join(firsts, "content").groupBy(F.col("id").alias("linked")).agg(
        F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id")
    )


def similar_vectors(
    vectors: DataFrame, column: str = "embedding", cosine: float = COSINE, probes: int | None = PROBES
) -> DataFrame:
    """``vec_id``, ``n_links`` (other vectors with at least this ``cosine``) and ``component_id`` (smallest
    ``vec_id`` that links lead to) for each row of ``vectors``.

    Equal vectors are reduced to one that counts for all. A bounded sample gives the centres of
    inverted lists and the code books of the residuals; every vector is indexed. A vector
    searches the ``probes`` nearest lists, without those that planes between the centres rule out;
    ``None`` searches every list that can hold a neighbour, so that no link is lost, at a cost that
    grows with the square of the rows. Distances from lookup tables, with each code's own error
    added, pick the candidates, and exact cosines decide. Large lists are searched in
    blocks, which return counts and connected vectors, never all pairs.

    Null, empty and zero vectors and those with null or non-finite components link with nothing,
    and vectors of different lengths not with each other. Rows of equal ``vec_id`` count as
    several vectors. Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col(column).cast("array<double>").alias("vector"))
    norm = F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v)
    good = rows.where("id is not null").where(usable("vector")).where((norm > 0) & (norm < float("inf")))
    found = [_linked(good.where(F.size("vector") == n), n, cosine, probes) for n in lengths(good, "vector")]
    result = vectors.select(F.col("vec_id"), F.col("vec_id").cast("long").alias("id"))
    if not found:
        return result.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    linked = reduce(DataFrame.unionByName, found)
    if len(found) > 1:  # rows of one vec_id may have several lengths
        linked = linked.groupBy("linked").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return result.join(linked, F.col("id") == F.col("linked"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding: its links of cosine 0.95 or more, its group, and whether it is the one to keep."""
    groups = similar_vectors(read_table(spark, folder, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))
