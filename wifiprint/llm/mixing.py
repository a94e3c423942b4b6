"""Mixing of sources to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wifiprint.functions.running import running_totals
from wifiprint.llm.tables import free_name, read_table, saved

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: Words in the mix as a share of all words.
SHARE = 1.5
#: No source, and no document, is taken more often.
MAX_COPIES = 2
#: Documents are sampled in classes of their share in the source, the longest first.
_CLASSES = (0.1, 0.01, 0.001, 0.0)


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, max_copies: int) -> DataFrame:
    """``sources`` (``source``, ``source_size``; one row each) with ``target``, the words to
    take from each.

    The mix holds ``share`` times all words, dealt out by weight. A source that would be
    taken more than ``max_copies`` times stops there, and the others share the excess by
    weight, until none is above. The windows below run over one row per source.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(
        F.array(*(F.lit(float(w)) for w in weights)), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    )
    filled = Window.orderBy("full_at", F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    level = (share * F.sum("source_size").over(everything) - F.col("full_before")) / F.col("weight_left")
    return (
        sources.withColumn("weight", weight)
        .withColumn("full_at", max_copies * F.col("source_size") / F.col("weight"))
        .withColumn(
            "full_before",
            F.coalesce(
                F.sum(max_copies * F.col("source_size")).over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ),
        )
        .withColumn("weight_left", F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.max(F.when(level <= F.col("full_at"), level)).over(everything))
        .withColumn(
            "target",
            F.least(
                F.col("weight") * F.coalesce("level", F.lit(float("inf"))), (max_copies * F.col("source_size")).cast("double")
            ),
        )
        .select("source", "source_size", "target")
    )


def mix_copies(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
    keep: Sequence[str] = (),
) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` and ``copies``.

    Every document of a source is expected ``target / source_size`` times. Summed up from
    the longest document to the shortest and shifted by one random offset per source, the
    expected copies cross whole numbers; each crossing emits the document once. The
    longest documents come first as classes of their own, and what rounding left there is
    made up by the expected copies of the shorter ones, so that a source's words come near
    its target. The same input and ``seed`` give the same mix.

    A null text has no words, a null ``source`` is a source of its own, repeated rows count
    each for itself, and a null ``doc_id`` is kept. Of the other columns, those in ``keep`` are
    returned too.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    rows = saved(docs.select("doc_id", "source", size.alias("size"), *keep), "mix_sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = saved(source_targets(sizes, weights, share, max_copies), "mix_targets")
    of_source = sources.withColumnRenamed("source", "of_source")
    part = reduce(
        lambda rest, i: F.when(F.col("size") > _CLASSES[i] * F.col("source_size"), F.lit(i)).otherwise(rest),
        reversed(range(len(_CLASSES) - 1)),
        F.lit(len(_CLASSES) - 1),
    )
    ranked = saved(
        running_totals(
            rows.join(of_source, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source").withColumn("class", part),
            ["source", "class"],
            [F.desc("size"), F.asc("doc_id")],
            {"rank": F.lit(1)},
        ),
        "mix_ranks",
    )
    offset = F.pmod(F.xxhash64(F.lit(seed), F.coalesce("source", F.lit(""))), F.lit(1 << 30)) / float(1 << 30)
    open_words = sources.select(
        F.col("source").alias("of_source"), F.col("target").alias("open"), F.col("source_size").alias("left")
    )
    taken = []
    for i in range(len(_CLASSES)):
        rate = F.least(F.greatest(F.try_divide(F.col("open"), F.col("left")), F.lit(0.0)), F.lit(float(max_copies)))
        sums = F.coalesce(rate, F.lit(0.0))
        copies = F.floor(sums * F.col("rank") + offset) - F.floor(sums * (F.col("rank") - 1) + offset)
        now = (
            ranked.where(F.col("class") == i)
            .join(open_words, F.col("source").eqNullSafe(F.col("of_source")))
            .withColumn("copies", F.least(copies, F.lit(max_copies)).cast("long"))
        )
        taken.append(now.select("doc_id", "source", "size", "source_size", "target", "copies", *keep))
        if i < len(_CLASSES) - 1:
            used = now.groupBy(F.col("source").alias("used_source")).agg(
                F.sum(F.col("copies") * F.col("size")).alias("used"), F.sum("size").alias("gone")
            )
            open_words = saved(
                open_words.join(used, F.col("of_source").eqNullSafe(F.col("used_source")), "left").select(
                    "of_source",
                    (F.col("open") - F.coalesce("used", F.lit(0))).alias("open"),
                    (F.col("left") - F.coalesce("gone", F.lit(0))).alias("left"),
                ),
                "mix_open",
            )
    return reduce(DataFrame.unionByName, taken)


def mix_documents(docs: DataFrame, **settings: object) -> DataFrame:
    """``docs`` as the mix holds them: each row as often as :func:`mix_copies` takes it, with
    all its columns. Rows without a ``doc_id``, or with the same one, count each for itself.

    Each partition is sorted by a hash of row and copy, so that copies of a document lie far apart."""
    row, key, times = (free_name(docs.columns, name) for name in ("mixed_row", "mixed_key", "mixed_times"))
    # Stored, so that the numbers stay with their rows.
    rows = saved(docs.withColumn(row, F.monotonically_increasing_id()), "mix_rows")
    copies = mix_copies(rows, **settings, keep=[row]).select(F.col(row).alias(key), F.col("copies").alias(times))
    return (
        rows.join(copies.where(F.col(times) > 0), F.col(row) == F.col(key))
        .withColumn(times, F.explode(F.sequence(F.lit(1), F.col(times).cast("int"))))
        .withColumn(key, F.xxhash64(row, times))
        .sortWithinPartitions(key)
        .drop(row, key, times)
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words that the mix takes of it, and what its source has and should give."""
    mixed = mix_copies(read_table(spark, folder, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source"
    )
