"""Exact order statistics of groups of any size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wifiprint.functions.running import running_totals


def values_at_ranks(df: DataFrame, group: str, value: str, ranks: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """Per ``group``, the number ``n`` of its values and those at given ranks (from 1, ascending).

    ``ranks`` maps a result column to a function of ``n``. NULL values do not count. Equal values are
    counted before they are sorted, and no group is sorted in one task.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_times"))
    placed = running_totals(counted, [group], [F.col(value)], {"_upto": F.col("_times")})
    sizes = placed.groupBy(group).agg(F.max("_upto").alias("n"))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_upto") >= rank) & (F.col("_upto") - F.col("_times") < rank), F.col(value)))

    return placed.join(sizes, group).groupBy(group, "n").agg(*(at(r(F.col("n"))).alias(k) for k, r in ranks.items()))
