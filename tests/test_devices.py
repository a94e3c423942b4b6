"""Trips, moved access points, uncovered places and erasure on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from wifiprint.operators.access_points import relocations
from wifiprint.operators.trips import device_trips


def test_trips_cross_hours(spark):
    hour = 1_712_000_400 - 1_712_000_400 % 3600
    rows = [("a", hour - 60, "37.0"), ("a", hour + 60, "37.001"), ("a", hour + 60, "37.001"), ("a", hour + 61, "37.1"),
            ("a", hour + 61 + 1800, "37.1"), ("a", hour + 61 + 3601, "37.1"), ("b", hour, "0"), ("b", None, "37")]
    scans = spark.createDataFrame([(d, t and str(t), lat, "127") for d, t, lat in rows], "android_id string, collecttime string, gt_latitude string, gt_longitude string")
    for case in (scans, scans.withColumn("collecttime", F.concat("collecttime", F.lit("999")))):
        first, second = sorted(device_trips(case).collect(), key=lambda r: r.start_s)
        assert (first.start_s, first.end_s, first.n_scans, first.n_jumps) == (hour - 60, hour + 1861, 5, 1)
        assert first.length_m == pytest.approx(11119.5, abs=0.1)
        assert (second.start_s, second.end_s, second.n_scans, second.length_m, second.n_jumps) == (hour + 3662, hour + 3662, 1, 0, 0)


def test_moved_access_points(spark):
    day = lambda d: dt.date(2024, 4, d)
    rows = [("moved", day(1 + i % 3), "37.0") for i in range(15)] + [("moved", day(4 + i % 2), "37.05") for i in range(12)]
    rows += [("bus", day(1 + i), f"37.{i % 2}") for i in range(12)] + [("still", day(1 + i), "37") for i in range(12)] + [(None, day(1), "37"), (None, day(2), "38")]
    obs = spark.createDataFrame(rows, "apMACAddress string, collect_dt date, gt_latitude string").withColumn("gt_longitude", F.lit("127"))
    assert {tuple(r) for r in relocations(obs).collect()} == {("moved", 27, day(4), 12), ("bus", 12, None, None)}
