"""Running totals and row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wifiprint.sources.sinks import stage_write
from wifiprint.sources.tables import run_dir

_PART, _BEFORE = "running_part_", "running_before_"


def running_totals(df: DataFrame, group: list[str], order: list[Column], totals: dict[str, Column]) -> DataFrame:
    """``df`` with one column per entry of ``totals``: the sum of that expression over the
    rows of the same ``group`` up to and including this one, in ``order``.

    A plain window would sort each group in one task. Here the rows are range-partitioned
    by group and order, so that a large group lies in many partitions, and stored, so that
    the partitions stay as they are. Each partition sums its own rows; what earlier
    partitions hold of the group is added from a table with one row per partition and
    group. Rows that ``order`` does not tell apart come in any order.
    """
    spark = df.sparkSession
    parts = df.repartitionByRange(*(F.col(g) for g in group), *order).withColumn(_PART, F.spark_partition_id())
    rows = stage_write(parts, run_dir(spark, "running_totals"))
    sums = rows.groupBy(_PART, *group).agg(*(F.sum(v).alias(f"{_BEFORE}{k}") for k, v in totals.items()))
    earlier = Window.partitionBy(*group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    # Only a partition's first group can have begun before it, so there are fewer of these rows than partitions.
    before = sums.select(
        F.col(_PART).alias(f"{_PART}b"),
        *(F.col(g).alias(f"{_BEFORE}by_{g}") for g in group),
        *(F.sum(f"{_BEFORE}{k}").over(earlier).alias(f"{_BEFORE}{k}") for k in totals),
        F.count(F.lit(1)).over(earlier).alias(f"{_PART}n"),
    ).where(F.col(f"{_PART}n") > 0)
    own = Window.partitionBy(_PART, *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = rows.withColumns({k: F.sum(v).over(own) for k, v in totals.items()})
    same = F.col(_PART) == F.col(f"{_PART}b")
    for g in group:
        same &= F.col(g).eqNullSafe(F.col(f"{_BEFORE}by_{g}"))
    return local.join(F.broadcast(before), same, "left").select(
        *(c for c in df.columns if c not in totals),
        *((F.col(k) + F.coalesce(F.col(f"{_BEFORE}{k}"), F.lit(0))).alias(k) for k in totals),
    )
