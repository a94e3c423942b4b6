"""A bounded sample of labelled documents to fit classifiers on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wifiprint.llm.tables import saved


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Up to ``per_class`` documents with ``label`` 1 and as many with 0: ``text``, ``label`` and
    ``weight``, the number of labelled documents that one row stands for.

    The choice depends on ``doc_id`` alone, so reruns agree. Other labels, null ones included,
    take no part. At most ``2 * per_class`` ids are broadcast."""
    usable = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    counts = {row["label"]: row["count"] for row in usable.groupBy("label").count().collect()}
    chosen = reduce(
        DataFrame.unionByName,
        [
            usable.where(F.col("label") == value)
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(per_class)
            .withColumn("weight", F.lit(max(1.0, counts.get(value, 0) / per_class)))
            for value in (0, 1)
        ],
    ).dropDuplicates(["doc_id"])
    return saved(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").drop("doc_id"), "labelled_sample")
