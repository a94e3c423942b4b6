"""Refining access-point positions beyond the plain centroid.

Per (area, MAC), positions are planar (lon, lat) degrees.  The estimate
starts at the plain mean; each round measures every row's distance ``d`` to
the estimate, keeps rows with ``d <= 2 * median(d)`` (all rows when the
median is 0), and moves the estimate to the mean of the kept positions
weighted by ``10^(rssi/20)``.  A group stops when the estimate moves less than
``tolerance`` degrees or after ``max_rounds`` rounds.

The median is exact without gathering a group in one task.  A
Greenwald-Khanna sketch (merged map-side) gives, per group, values ``lo`` and
``hi`` whose ranks bracket the middle rank; one more pass counts the rows
below ``lo`` and gathers the distinct values between ``lo`` and ``hi`` with how
often each occurs, from which the middle values are picked by rank.  Equal
distances, as of a phone that stays in place, are one such value.

Per-group tables are stored, so Spark knows their size in bytes and broadcasts
them while that is below the session's threshold.  Observations are then not
shuffled by group key, and an AP holding a large share of the rows stays spread
over all tasks; beyond the threshold adaptive execution splits its partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wifiprint.sources.sinks import stage_write
from wifiprint.sources.tables import run_dir

KEYS = ["area_id", "apMACAddress"]


def _stored(groups: DataFrame) -> DataFrame:
    return stage_write(groups, run_dir(groups.sparkSession, "refine_groups"))


def refine_input(stationary: DataFrame) -> DataFrame:
    """Rows with an integer RSSI: group keys, position and signal weight."""
    rssi = F.when(F.col("apSignalStrength").rlike(r"^-?[0-9]+\z"), F.col("apSignalStrength").try_cast("double"))
    lat = F.col("gt_latitude").try_cast("double")
    lon = F.col("gt_longitude").try_cast("double")
    return stationary.select(*KEYS, lon.alias("x"), lat.alias("y"), F.pow(F.lit(10.0), rssi / 20).alias("w")).where(
        F.col("w").isNotNull() & F.col("x").isNotNull() & F.col("y").isNotNull()
    )


def _distance(est_x: Column, est_y: Column) -> Column:
    return F.sqrt(F.pow(F.col("x") - est_x, 2) + F.pow(F.col("y") - est_y, 2))


def exact_medians(dist: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per group, the exact median of ``d`` (mean of the two middle values for
    an even count), computed as described in the module docstring."""
    delta = 2.0 / accuracy
    bracket = _stored(dist.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("d", [max(0.0, 0.5 - delta), min(1.0, 0.5 + delta)], accuracy).alias("b"),
    ).select(*KEYS, "n", F.col("b")[0].alias("lo"), F.col("b")[1].alias("hi")))
    between = F.when(F.col("d").between(F.col("lo"), F.col("hi")), F.col("d"))
    values = dist.join(bracket, KEYS).groupBy(*KEYS, "n", between.alias("value")).agg(
        F.count(F.lit(1)).alias("times"), F.count_if(F.col("d") < F.col("lo")).alias("below")
    )
    within = values.groupBy(*KEYS, "n").agg(
        F.sum("below").alias("below"),
        F.array_sort(F.collect_list(F.when(F.col("value").isNotNull(), F.struct("value", "times")))).alias("mid"),
    )

    def at_rank(k: Column) -> Column:
        def step(seen: Column, v: Column) -> Column:
            upto = seen["upto"] + v["times"]
            here = (seen["upto"] < k) & (k <= upto)
            return F.struct(upto.alias("upto"), F.when(here, v["value"]).otherwise(seen["value"]).alias("value"))

        start = F.struct(F.col("below").alias("upto"), F.lit(None).cast("double").alias("value"))
        return F.aggregate("mid", start, step, lambda seen: seen["value"])

    middle_low = at_rank(F.floor((F.col("n") + 1) / 2))
    middle_high = at_rank(F.floor(F.col("n") / 2) + 1)
    return within.select(*KEYS, ((middle_low + middle_high) / 2).alias("median"))


def refine_round(obs: DataFrame, est: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """One round for the groups of ``est`` (keys, est_x, est_y): the new
    estimate and the number of rows kept."""
    dist = obs.join(est.select(*KEYS, "est_x", "est_y"), KEYS).withColumn(
        "d", _distance(F.col("est_x"), F.col("est_y"))
    )
    kept = dist.join(_stored(exact_medians(dist, accuracy)), KEYS).where(
        (F.col("median") == 0) | (F.col("d") <= 2 * F.col("median"))
    )
    return kept.groupBy(*KEYS).agg(
        (F.sum(F.col("w") * F.col("x")) / F.sum("w")).alias("new_x"),
        (F.sum(F.col("w") * F.col("y")) / F.sum("w")).alias("new_y"),
        F.count(F.lit(1)).alias("n_used"),
    )


def ap_location_refine(
    obs: DataFrame, max_rounds: int = 20, tolerance: float = 1e-7, accuracy: int = 10_000
) -> DataFrame:
    """Refined position per (area, MAC).  ``obs`` is :func:`refine_input`'s
    output; it should be a stored table, since every round reads it.  Each
    round's estimates are stored, so the lineage stays one round deep."""
    est = _stored(obs.groupBy(*KEYS).agg(F.avg("x").alias("est_x"), F.avg("y").alias("est_y")).select(
        *KEYS, "est_x", "est_y", F.lit(0).alias("rounds"), F.lit(None).cast("long").alias("n_used"),
        F.lit(False).alias("done"),
    ))
    for _ in range(max_rounds):
        active = est.where(~F.col("done"))
        if active.isEmpty():
            break
        step = refine_round(obs, active, accuracy)
        moved = active.drop("n_used").join(step, KEYS).select(
            *KEYS,
            F.col("new_x").alias("est_x"), F.col("new_y").alias("est_y"),
            (F.col("rounds") + 1).alias("rounds"), F.col("n_used"),
            (F.sqrt(F.pow(F.col("new_x") - F.col("est_x"), 2) + F.pow(F.col("new_y") - F.col("est_y"), 2))
             < tolerance).alias("done"),
        )
        est = _stored(est.where(F.col("done")).unionByName(moved))
    return est.select(
        *KEYS, F.col("est_y").alias("est_lat"), F.col("est_x").alias("est_lon"),
        F.col("rounds").cast("int").alias("rounds"), F.col("n_used").cast("long").alias("n_used"),
    )
