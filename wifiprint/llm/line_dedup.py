"""Removal of lines that many documents repeat (menus, notices, disclaimers)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wifiprint.llm.tables import WHITE_SPACE, free_name, read_table, replace_columns

#: Shorter lines are common by chance and always stay.
MIN_LINE_CHARS = 40
#: A line found in so many documents is boilerplate.
MIN_DOCUMENTS = 5

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _key_hash(line: Column) -> Column:
    """Hash of the line without outer white space and with A-Z lower-cased."""
    return F.xxhash64(F.translate(F.btrim(line, F.lit(WHITE_SPACE)), _UPPER, _UPPER.lower()))


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_LINE_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """``docs`` with repeated lines cut out of ``text``, and the columns ``n_lines`` (before)
    and ``n_dropped``.

    Lines are compared without outer white space and with A-Z lower-cased. A line of at
    least ``min_chars`` characters that occurs in at least ``min_documents`` documents stays
    only in the document with the largest ``doc_id`` that holds it. All other lines keep
    their place.

    Lines are exploded, hashed and counted per hash; only the hashes to drop travel back
    to the documents, as one list per document. A null text is an empty one, with one
    empty line. Rows that share a ``doc_id`` count as one document. Rows without a
    ``doc_id`` keep all their lines and count for none. Existing columns ``n_lines`` and
    ``n_dropped`` are replaced; all others pass through.
    """
    long_lines = F.filter(
        _lines(F.col("text")), lambda x: F.length(F.btrim(x, F.lit(WHITE_SPACE))) >= min_chars
    )
    # The outer form keeps Spark from hashing all lines once more for a filter on empty arrays.
    held = (
        docs.where("doc_id is not null and text is not null")
        .select("doc_id", F.explode_outer(F.array_distinct(F.transform(long_lines, _key_hash))).alias("line"))
        .where("line is not null")
    )
    repeated = (
        held.groupBy("line")
        .agg(F.count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("keeper"))
        .where(F.col("documents") >= min_documents)
        .select("line", "keeper")
    )
    drops = (
        held.join(repeated, "line")
        .where("doc_id < keeper")
        .groupBy("doc_id")
        .agg(F.collect_set("line").alias("lines"))
    )
    key, cut = free_name(docs.columns, "dropped_id"), free_name(docs.columns, "dropped_lines")
    joined = docs.join(
        drops.select(F.col("doc_id").alias(key), F.col("lines").alias(cut)), F.col("doc_id") == F.col(key), "left"
    )
    lines = _lines(F.col("text"))
    kept = F.when(F.col(cut).isNull(), lines).otherwise(
        F.filter(
            lines,
            lambda x: ~(
                (F.length(F.btrim(x, F.lit(WHITE_SPACE))) >= min_chars) & F.array_contains(F.col(cut), _key_hash(x))
            ),
        )
    )
    arrays = replace_columns(joined, {"n_lines": F.size(lines).cast("long"), cut: kept})
    result = replace_columns(arrays, {"n_dropped": F.col("n_lines") - F.size(cut)})
    text = F.when(F.col("text").isNull(), F.col("text")).otherwise(F.array_join(F.col(cut), "\n"))
    return result.withColumn("text", text).drop(key, cut)


def repeated_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many were dropped as repeated, and the SHA-256 of what stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )
