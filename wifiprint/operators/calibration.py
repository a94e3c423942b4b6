"""How strongly each phone model reads Wi-Fi signals compared with the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wifiprint.functions.components import connected_components
from wifiprint.functions.numbers import integer_of
from wifiprint.sources.sinks import stage_write
from wifiprint.sources.tables import run_dir

#: The solution is refined until no model's level is still pulled by more than this, in dBm.
TOLERANCE = 1e-8
_MOST_STEPS = 500
_AP = ["area_id", "apMACAddress"]


def phone_levels(obs: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """The level of each ``msmodel`` when every reading is an access point's value plus a phone model's, by least squares.

    Only models that share access points, directly or through others, compare; ``link_group`` names the smallest of
    them. Readings without a phone model, a MAC or a whole number take no part. The readings are first reduced to one
    row per access point and model. The access points' values are eliminated, and conjugate gradients find the models'
    values; each step is two joins with that table, and only sums reach the driver."""
    spark = obs.sparkSession
    root = run_dir(spark, "phone_levels")
    readings = obs.select(*_AP, "msmodel", integer_of("apSignalStrength").alias("dbm")).dropna(subset=["apMACAddress", "msmodel", "dbm"])
    counts = stage_write(readings.groupBy(*_AP, "msmodel").agg(F.count("dbm").alias("n"), F.sum("dbm").alias("total")), f"{root}/counts")
    aps = counts.groupBy(*_AP).agg(F.sum("n").alias("n_ap"), F.sum("total").alias("total_ap"), F.min("msmodel").alias("first"))
    cells = stage_write(counts.join(aps, _AP), f"{root}/cells")

    groups = connected_components(cells.select(F.col("first").alias("a"), F.col("msmodel").alias("b")))
    models = cells.groupBy("msmodel").agg(
        F.sum("n").alias("n_obs"), F.sum("total").alias("total"),
        F.sum(F.col("total") - F.col("n") * F.col("total_ap") / F.col("n_ap")).alias("rest"),
    )
    start = models.join(groups, models.msmodel == groups.node, "left").select(
        "msmodel", F.coalesce("component", "msmodel").alias("link_group"), "n_obs", "total",
        F.lit(0.0).alias("level"), "rest", (F.col("rest") / F.col("n_obs")).alias("way"),
    )
    state = stage_write(start, f"{root}/step0")
    pull = F.col("rest") / F.col("n_obs")
    for step in range(1, _MOST_STEPS + 1):
        size, most = state.agg(F.sum(F.col("rest") * pull), F.max(F.abs(pull))).first()
        if most is None or most <= tolerance:
            break
        means = cells.join(state.select("msmodel", "way"), "msmodel").groupBy(*_AP).agg((F.sum(F.col("n") * F.col("way")) / F.first("n_ap")).alias("mean"))
        shared = cells.join(means, _AP).groupBy("msmodel").agg(F.sum(F.col("n") * F.col("mean")).alias("shared"))
        moved = stage_write(
            state.join(shared, "msmodel").withColumn("change", F.col("n_obs") * F.col("way") - F.col("shared")).drop("shared"), f"{root}/change{step}"
        )
        length = size / moved.agg(F.sum(F.col("way") * F.col("change"))).first()[0]
        nearer = moved.withColumns({"level": F.col("level") + length * F.col("way"), "rest": F.col("rest") - length * F.col("change")}).drop("change")
        turn = nearer.agg(F.sum(F.col("rest") * pull)).first()[0] / size
        state = stage_write(nearer.withColumn("way", pull + turn * F.col("way")), f"{root}/step{step}")
    else:
        raise RuntimeError(f"phone levels did not settle in {_MOST_STEPS} steps")

    shifts = state.groupBy("link_group").agg(
        ((F.sum("total") - F.sum(F.col("n_obs") * F.col("level"))) / F.sum("n_obs")).alias("shift")
    )
    return state.join(shifts, "link_group").select("msmodel", "link_group", "n_obs", (F.col("level") + F.col("shift")).alias("level_dbm"))
