"""Groups of near-duplicate documents from ProbMinHash sketches of weighted word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wifiprint.functions.components import connected_components
from wifiprint.llm.tables import free_name, read_table, saved
from wifiprint.llm.words import distinct, mix, shingles, slices, split_words

#: Words in a shingle.
SHINGLE_WORDS = 5
#: Two documents are near duplicates from this share of common shingles on.
SIMILARITY = 0.8

#: A sketch has 256 places, the first 64 of them in 16 bands of 4. At similarity 0.8 two
#: documents share a band with a probability of 0.9998.
_PLACES, _BANDS, _BAND = 256, 16, 4
#: Estimates scatter by 0.025, so pairs from this share of equal places on are verified.
_ESTIMATE = SIMILARITY - 0.08
#: What a shingle weighs more, at most, for being repeated in its text. Similarity counts distinct
#: shingles, and this much lowers the estimate of it by a twentieth at most.
_REPEATED = 0.05
#: Sketches compared with each other at a time.
_BLOCK = 1024


def sketch(values: np.ndarray, rows: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """ProbMinHash of ``n`` weighted sets: for each of 256 places, a hash of the element that
    arrives there first.

    Every element arrives again and again, after exponential waits that are shorter the more it
    weighs, each time at a random place. The share of places where two sets agree estimates
    their probability Jaccard similarity. An element stops once its next arrival comes
    after all places of its set are taken, which for most is the first or second one."""
    first = np.full(n * _PLACES, np.inf)
    out = np.zeros(n * _PLACES, dtype=np.uint64)
    state, time = values, np.zeros(len(values))
    while len(values):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log((state >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54) / weights
        place = rows * _PLACES + (mix(state) & np.uint64(_PLACES - 1)).astype(np.int64)
        np.minimum.at(first, place, time)
        wins = first[place] == time
        out[place[wins]] = values[wins]
        goes_on = time < first.reshape(n, _PLACES).max(axis=1)[rows]
        state, time, values, rows, weights = (x[goes_on] for x in (state, time, values, rows, weights))
    return out.reshape(n, _PLACES)


def _sketches(texts: pa.Array) -> pa.Array:
    """Sketch, with one byte of each place, and band hashes of each text, null where it has no words."""
    parts = []
    for part in slices(texts):
        value, row, count = distinct(*shingles(split_words(part), SHINGLE_WORDS))
        places = sketch(value, row, 1 + _REPEATED * (1 - 1 / count), len(part))
        bands = places[:, : _BANDS * _BAND].reshape(len(part), _BANDS, _BAND)
        own = np.zeros(bands.shape[:2], dtype=np.uint64) + np.arange(bands.shape[1], dtype=np.uint64)
        for i in range(_BAND):
            own = mix(own * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, i])
        empty = np.bincount(row, minlength=len(part)) == 0
        signature = [None if e else s.tobytes() for s, e in zip(places.astype(np.uint8), empty, strict=True)]
        cuts = np.arange(len(part) + 1, dtype=np.int32) * own.shape[1]
        parts.append(
            pa.StructArray.from_arrays(
                [pa.array(signature, pa.binary()), pa.ListArray.from_arrays(pa.array(cuts), pa.array(own.ravel().view(np.int64)))],
                ["signature", "bands"],
            )
        )
    return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("signature", pa.binary()), ("bands", pa.list_(pa.int64()))]))


def similarities(first: pa.Array, second: pa.Array) -> np.ndarray:
    """The share of distinct shingles that the texts of each pair have in common."""
    sets = [distinct(*shingles(split_words(t), SHINGLE_WORDS))[:2] for t in (first, second)]
    values, rows = (np.concatenate(x) for x in zip(*sets, strict=True))
    _, row, held_by = distinct(values, rows)
    common = np.bincount(row, held_by == 2, len(first))
    return common / np.maximum(np.bincount(row, minlength=len(first)), 1)


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose texts are similar enough, all shingles counted."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for wide in slices(batch, "text_a"):
                for part in slices(wide, "text_b"):
                    alike = similarities(part.column("text_a"), part.column("text_b")) >= SIMILARITY
                    yield part.select(["a", "b"]).filter(pa.array(alike))

    return (
        pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(check, pairs.select("a", "b").schema)
    )


def _blocks(buckets: DataFrame, groups: DataFrame, sketches: DataFrame) -> DataFrame:
    """The documents to compare with each other, per ``bucket``, ``block`` and ``asker_block``.

    In each bucket, those outside the group of its smallest id ask all others. Both sides
    are cut into blocks, and each block of one meets each of the other."""
    members = buckets.join(groups, F.col("id") == F.col("node"), "left").select(
        "bucket", "band", "id", F.coalesce("component", "id").alias("group")
    )
    sizes = members.groupBy("bucket", "group").agg(F.min("id").alias("least"), F.count("*").alias("held"))
    about = (
        sizes.groupBy("bucket")
        .agg(F.min(F.struct("least", "group", "held")).alias("main"), F.sum("held").alias("size"))
        .withColumn("askers", F.col("size") - F.col("main.held"))
        .where("askers > 0")
        .select(
            "bucket",
            F.col("main.group").alias("main"),
            F.ceil(F.col("size") / _BLOCK).cast("int").alias("blocks"),
            F.ceil(F.col("askers") / (4 * _BLOCK)).cast("int").alias("asker_blocks"),
        )
    )
    rows = saved(members.join(about, "bucket").join(sketches, "id"), "open_buckets")
    own = lambda blocks: F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    held = ["bucket", "band", "id", "signature", "bands", "group"]
    everyone = rows.select(*held, own("blocks").alias("block"), every("asker_blocks").alias("asker_block"), F.lit(False).alias("asks"))
    askers = rows.where("`group` <> main").select(
        *held, every("blocks").alias("block"), own("asker_blocks").alias("asker_block"), F.lit(True).alias("asks")
    )
    return everyone.unionByName(askers)


def _across(buckets: DataFrame, groups: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs that look similar by their sketches, share a bucket and are in different groups so far."""

    def compare(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        places = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(len(asks), _PLACES)
        bands = pc.list_flatten(table.column("bands")).to_numpy().reshape(len(asks), _BANDS)
        ids, band = table.column("id").to_numpy(), table.column("band")[0].as_py()
        group = table.column("group").to_numpy()
        others, of_group, other_ids, other_bands = places[~asks], group[~asks], ids[~asks], bands[~asks]
        found: list[np.ndarray] = [np.empty((0, 2), dtype=np.int64)]
        for asker, own, name, own_bands in zip(places[asks], group[asks], ids[asks], bands[asks], strict=True):
            alike = np.flatnonzero((np.count_nonzero(others == asker, axis=1) >= _ESTIMATE * _PLACES) & (of_group != own))
            # A pair that shares several buckets counts in the first of them only.
            first = (other_bands[alike] == own_bands).argmax(axis=1)
            partner = other_ids[alike[first == band]]
            found.append(np.column_stack([np.minimum(partner, name), np.maximum(partner, name)]))
        pairs = np.unique(np.concatenate(found), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    blocks = _blocks(buckets, groups, sketches).groupBy("bucket", "block", "asker_block")
    return blocks.applyInArrow(compare, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``group_id``, the smallest ``doc_id`` among its near duplicates, for each
    document.

    Two documents are near duplicates if they share at least 0.8 of their distinct runs of five
    words (a shorter text is one run), and groups are closed under that. Equal texts are
    reduced to one first. The others meet in the buckets of their sketches' bands. Each is compared
    with the smallest document of its buckets; then the documents of a bucket that are still
    in different groups are compared with each other. Whole texts decide about every link.

    Texts that are null or hold no words are in no one else's group. Rows that share a
    ``doc_id`` are one document, and rows without one are left out. Other columns are ignored.
    """
    hashed = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.md5("text").alias("content"), F.arrow_udf(_sketches, "signature binary, bands array<long>")("text").alias("sketch")
    )
    rows = saved(hashed.select("doc_id", "content", "sketch.*"), "sketches")
    some = rows.where("signature is not null")
    copies = saved(some.groupBy("content").agg(F.min("doc_id").alias("first")), "copies")
    single = some.join(copies.select(F.col("first").alias("doc_id"), F.col("content").alias("of")), "doc_id").where("content = of")
    sketches = saved(single.dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("id"), "signature", "bands"), "single_sketches")
    banded = sketches.select("id", F.posexplode("bands").alias("band", "bucket"))
    shared = banded.groupBy("bucket").agg(F.min("id").alias("least"), F.count("*").alias("size")).where("size > 1").drop("size")
    buckets = saved(banded.join(shared, "bucket"), "buckets")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(
        buckets.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi"
    )
    texts = saved(texts.dropDuplicates(["doc_id"]), "bucket_texts")
    # Of its buckets' smallest documents, each document first tries the one it shares most bands with.
    met = buckets.where("id <> least").groupBy(F.col("least").alias("a"), F.col("id").alias("b")).agg(F.count("*").alias("bands"))
    met = saved(met, "met")
    best = met.groupBy("b").agg(F.max(F.struct("bands", (-F.col("a")).alias("a"))).alias("best"))
    links = saved(_verified(best.select((-F.col("best.a")).alias("a"), "b"), texts), "near_links")
    groups = saved(connected_components(links), "groups")
    for found in (lambda: met.select("a", "b"), lambda: _across(buckets, groups, sketches)):
        pairs = _between_groups(found(), groups)
        more = saved(_verified(pairs, texts), "near_links")
        if not more.isEmpty():
            links = links.unionByName(more)
            groups = saved(connected_components(links), "groups")
    firsts = copies.join(groups, F.col("first") == F.col("node"), "left").select(
        "content", F.coalesce("component", "first").alias("group_id")
    )
    # A doc_id may stand on several rows with different texts; that links their groups.
    placed = rows.select("doc_id", F.when(F.col("signature").isNotNull(), F.col("content")).alias("content")).join(firsts, "content", "left")
    return placed.groupBy("doc_id").agg(F.coalesce(F.min("group_id"), F.col("doc_id")).alias("group_id"))


def _between_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    of_a = groups.select(F.col("node").alias("a"), F.col("component").alias("group_a"))
    of_b = groups.select(F.col("node").alias("b"), F.col("component").alias("group_b"))
    return (
        pairs.join(of_a, "a", "left")
        .join(of_b, "b", "left")
        .where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b"))
        .select("a", "b")
    )


def _repeated_blanks(docs: DataFrame) -> DataFrame:
    """Documents whose text has no words and is that of a document with a smaller ``doc_id``."""
    blank = F.coalesce(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    marked = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), blank.alias("blank"), F.when(blank, F.col("text")).alias("text")
    )
    # A doc_id may stand on several rows; one with words keeps them all.
    blanks = saved(marked.groupBy("doc_id").agg(F.min("text").alias("text"), F.bool_and("blank").alias("blank")).where("blank"), "blank_texts")
    firsts = blanks.groupBy("text").agg(F.min("doc_id").alias("first"))
    return blanks.join(firsts, F.col("doc_id") == F.col("first"), "left_anti")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that have a near duplicate with a smaller ``doc_id`` in their
    group. Of the documents with the same text without words, the one with the smallest ``doc_id``
    stays. Rows without a ``doc_id`` and null texts stay."""
    gone = free_name(docs.columns, "repeated_id")
    repeated = near_duplicate_groups(docs).where("doc_id <> group_id").select(F.col("doc_id").alias(gone))
    repeated = repeated.unionByName(_repeated_blanks(docs).select(F.col("doc_id").alias(gone)))
    return docs.join(repeated, F.col("doc_id") == F.col(gone), "left_anti")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and whether the document is the one to keep."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("group_id"))
