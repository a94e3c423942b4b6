"""Connected components of a graph stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wifiprint.sources.sinks import stage_write
from wifiprint.sources.tables import run_dir


def _saved(df: DataFrame, job: str) -> DataFrame:
    return stage_write(df, run_dir(df.sparkSession, job))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for every node in
    ``links`` (columns ``a`` and ``b``).

    In each step every node points to the neighbour, or itself, that comes first in a random
    order, and the links are redrawn between the nodes pointed to. That halves the graph
    or better, whatever its shape, so the steps grow with the logarithm of the longest chain.
    Each step is stored; no component is gathered in one task."""
    links = _saved(links.select("a", "b").where("a <> b").distinct(), "links")
    pointers = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        place = F.struct(F.xxhash64("b").alias("order"), F.col("b").alias("node"))
        first = F.least(F.min(place), F.struct(F.xxhash64("a").alias("order"), F.col("a").alias("node")))
        pointers.append(_saved(both.groupBy("a").agg(first["node"].alias("to")), "pointers"))
        ends = pointers[-1]
        links = _saved(
            links.join(ends.withColumnRenamed("to", "to_a"), "a")
            .join(ends.select(F.col("a").alias("b"), F.col("to").alias("to_b")), "b")
            .where("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct(),
            "links",
        )
    if not pointers:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    reached = pointers[0].select(F.col("a").alias("node"), "to")
    for step in pointers[1:]:
        further = step.select(F.col("a").alias("to"), F.col("to").alias("further"))
        reached = reached.join(further, "to", "left").select("node", F.coalesce("further", "to").alias("to"))
    reached = _saved(reached, "components")
    smallest = reached.groupBy("to").agg(F.min("node").alias("component"))
    return reached.join(smallest, "to").select("node", "component")
