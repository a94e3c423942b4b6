"""Trips of devices, rebuilt from the positions and times of their scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wifiprint.functions.numbers import double_of
from wifiprint.operators.positioning import haversine_m
from wifiprint.operators.reports import usable_position

#: Seconds without a scan that end a trip.
LONGEST_PAUSE = 1800
#: Metres per second beyond which two positions cannot both be right.
FASTEST = 100


def _linked(parts: DataFrame, group: list[str], pause: int, fastest: float) -> DataFrame:
    """Join the ``parts`` of trips that follow each other within ``pause`` seconds in the same ``group``."""
    order = Window.partitionBy(*group).orderBy("first")
    here, there = F.col("first"), F.col("_before")
    gap = here["second"] - there["second"]
    steps = parts.withColumn("_before", F.lag("last").over(order)).withColumns({
        "_follows": F.coalesce(gap <= pause, F.lit(False)),
        "_step": haversine_m(there["lat"], there["lon"], here["lat"], here["lon"]),
        "_allowed": fastest * F.greatest(gap, F.lit(1)),
    })
    far = F.col("_follows") & (F.col("_step") > F.col("_allowed"))
    trips = steps.withColumn("_trip", F.count_if(~F.col("_follows")).over(order))
    return trips.groupBy(*group, "_trip").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n_scans").alias("n_scans"),
        F.sum(F.col("length_m") + F.when(F.col("_follows"), F.col("_step")).otherwise(0.0)).alias("length_m"),
        F.sum(F.col("n_jumps") + far.cast("long")).alias("n_jumps"),
    ).drop("_trip")


def device_trips(scans: DataFrame, pause: int = LONGEST_PAUSE, fastest: float = FASTEST) -> DataFrame:
    """One row per trip of each device: first and last second, scans, length and impossible jumps.

    Scans without a usable position, or whose time is not written as epoch seconds or milliseconds, take no part.
    Trips are put together within each hour first and then across hours, so a device with very many scans does not
    fill one task."""
    time = F.col("collecttime")
    fixes = scans.select(
        "android_id",
        F.struct(
            F.when(time.rlike(r"^([0-9]{10}|[0-9]{13})\z"), F.substring(time, 1, 10).cast("long")).alias("second"),
            double_of("gt_latitude").alias("lat"), double_of("gt_longitude").alias("lon"),
        ).alias("first"),
    ).where(F.col("first.second").isNotNull() & usable_position(F.col("first.lat"), F.col("first.lon")))
    points = fixes.groupBy("android_id", "first").agg(F.count(F.lit(1)).alias("n_scans")).select(
        "*", F.col("first").alias("last"), F.lit(0.0).alias("length_m"), F.lit(0).cast("long").alias("n_jumps"),
        F.floor(F.col("first.second") / 3600).alias("hour"),
    )
    trips = _linked(_linked(points, ["android_id", "hour"], pause, fastest), ["android_id"], pause, fastest)
    return trips.select(
        "android_id", F.col("first.second").alias("start_s"), F.col("last.second").alias("end_s"), "n_scans", "length_m", "n_jumps"
    )
