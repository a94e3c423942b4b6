"""Division of documents into shards of bounded size by extendible hashing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wifiprint.functions.running import running_totals
from wifiprint.llm.tables import read_table, saved

#: Bytes of text in one shard, at most.
SHARD_BYTES = 64 << 20

#: The directory grows by so many hash bits at a time.
_BITS = 12
_HASH_BITS = 60


def _prefix(bits: Column | int) -> Column:
    """The first ``bits`` of the 60 hash bits."""
    return F.call_function("shiftright", F.col("hash"), (F.lit(_HASH_BITS) - bits).cast("int"))


def _directory(sizes: DataFrame, before: int, limit: int) -> DataFrame:
    """The cells of a directory with ``before + 12`` hash bits, and the bucket of each.

    ``sizes`` has the bytes of each cell. A bucket is as many neighbouring cells as fit: the
    shortest prefix, of over ``before`` bits if any are fixed, with at most ``limit`` bytes.
    A cell that is too large for itself gets no bucket and must be split on further bits."""
    depths = range(before + 1 if before else 0, before + _BITS + 1)
    cells = sizes.select(
        "cell", "bytes", F.explode(F.array(*(F.lit(d) for d in depths))).alias("depth")
    ).withColumn("prefix", F.expr(f"shiftright(cell, {before + _BITS} - depth)"))
    buckets = cells.groupBy("depth", "prefix").agg(F.sum("bytes").alias("shard_bytes")).where(F.col("shard_bytes") <= limit)
    return cells.join(buckets, ["depth", "prefix"]).groupBy("cell").agg(
        F.min(F.struct("depth", "prefix", "shard_bytes")).alias("bucket")
    )


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """The shard of each document: ``doc_id``, ``bytes`` (of its text), ``shard`` and ``shard_bytes``.

    A shard is a range of hashes with a common prefix, written as its bits. All documents
    start in one shard without a prefix; only shards of over ``limit`` bytes are split on the next
    bit. Their sizes come from counts per cell of 12 more bits, so a few passes over a table of
    hashes settle any number of shards, and a new document finds its shard from its hash alone.

    Documents whose hashes are equal in all bits (repeated rows) cannot be split by hash. They
    are numbered and dealt to shards ``<bits>+0``, ``<bits>+1`` ..., each within the limit. A text that
    is itself larger than ``limit`` gets a shard of its own. A null text has no bytes, a null ``doc_id``
    is hashed by its text. Other columns are ignored.
    """
    hashed = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - _HASH_BITS)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rest = saved(docs.select("doc_id", size.alias("bytes"), hashed.alias("hash")), "shard_hashes")
    done = []
    for before in range(0, _HASH_BITS, _BITS):
        rows = rest.withColumn("cell", _prefix(F.lit(before + _BITS)))
        directory = _directory(rows.groupBy("cell").agg(F.sum("bytes").alias("bytes")), before, limit)
        found = saved(rows.join(directory, "cell", "left").drop("cell"), "shard_buckets")
        bits = F.lpad(F.bin("bucket.prefix"), F.col("bucket.depth"), F.lit("0"))
        done.append(
            found.where("bucket is not null").select(
                "doc_id", "bytes", F.when(F.col("bucket.depth") == 0, "").otherwise(bits).alias("shard"), "bucket.shard_bytes"
            )
        )
        rest = found.where("bucket is null").drop("bucket")
        if rest.isEmpty():
            return reduce(DataFrame.unionByName, done)
    numbered = running_totals(rest, ["hash", "bytes"], [F.asc("doc_id")], {"number": F.lit(1)})
    together = F.greatest(F.lit(1), F.floor(F.lit(limit) / F.greatest("bytes", F.lit(1))))
    part = F.floor((F.col("number") - 1) / together)
    name = F.concat(F.lpad(F.bin("hash"), _HASH_BITS, "0"), F.lit("+"), part.cast("string"))
    numbered = numbered.withColumn("shard", name)
    sizes = numbered.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes"))
    done.append(numbered.join(sizes, "shard").select("doc_id", "bytes", "shard", "shard_bytes"))
    return reduce(DataFrame.unionByName, done)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, with shards of at most 64 MiB of text."""
    return assign_shards(read_table(spark, folder, "documents"))
