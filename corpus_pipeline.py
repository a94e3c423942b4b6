"""Preparation of a document collection for training, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns a table. ``run`` writes every result to the
cluster's shared folder and hands it to the next stage, so that a lost executor costs one stage's
tasks at most. All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wifiprint.llm.line_dedup import drop_repeated_lines
from wifiprint.llm.mixing import mix_documents
from wifiprint.llm.near_duplicates import drop_near_duplicates
from wifiprint.llm.packing import VOCABULARY, pack_documents
from wifiprint.llm.tables import read_table, saved
from wifiprint.llm.toxicity import fit_toxicity, score_toxicity


def _apart(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with all other columns in the struct ``others``, where no operator replaces them."""
    return docs.select("doc_id", "text", F.struct(*(f"`{c}`" for c in docs.columns if c not in ("doc_id", "text"))).alias("others"))


def _together(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*(F.col(c) if c in ("doc_id", "text") else F.col(f"others.`{c}`") for c in columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier, fitted on ``labels``, does not reject.

    Null and empty texts stay. Equal texts share their fate; repeated rows stay repeated."""
    chain = fit_toxicity(docs, read_table(spark, folder, "labels"))
    return _together(score_toxicity(_apart(docs), chain).where(~F.col("is_toxic")), docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that many of them repeat; ``n_chars`` is counted anew.

    A null text becomes an empty one. Of documents that hold a repeated line, that with the largest ``doc_id`` keeps it."""
    return _together(drop_repeated_lines(_apart(docs)), docs.columns).withColumn("n_chars", F.length("text").cast("long"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, repeated rows and texts without words included."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the weights of their sources ask for. Those without words add nothing to a source, and a
    null source is one of its own."""
    return mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces laid out in training sequences. A text without words is its end token alone. TOKENIZER_DIR names
    the vocabulary's folder."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near-duplicate removal", drop_copies),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences made from ``documents`` in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, folder), "corpus")
    return docs
