"""Polygons clipped to grid cells against a plain crossing-number test over the whole ring."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from wifiprint.functions.geo import point_of
from wifiprint.operators.areas import _area_table, _with_cells, _with_grid, assign_areas

POLYGON = "area_id string, ring array<struct<lon: double, lat: double>>"


def whole(degrees) -> int:
    return round(float(degrees) * 10**9)


def inside(ring, x, y):
    x, y = whole(x), whole(y)
    corners = [(whole(a), whole(b)) for a, b in ring]
    odd = False
    for (ax, ay), (bx, by) in zip(corners, corners[1:] + corners[:1]):
        z = (bx - ax) * (y - ay) - (x - ax) * (by - ay)
        if z == 0 and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by):
            return False
        if (ay > y) != (by > y) and (z > 0) == (by > ay):
            odd = not odd
    return odd


def placed(spark, rings, points):
    polygons = spark.createDataFrame(list(rings.items()), POLYGON)
    scans = spark.createDataFrame(points, "lon string, lat string").withColumn("gt_point", point_of("lon", "lat")).withColumn("collecttype", F.lit("1"))
    return sorted(tuple(r) for r in assign_areas(scans, None, polygons, columns=["area_id", "lon", "lat"]).collect())


def test_borders_on_cell_borders(spark):
    """Made-up rings whose corners, and points which, often lie on the borders of cells and on each other."""
    rng = random.Random(5)
    step = lambda: round(rng.randint(-8, 8) * 0.005, 3)
    rings = {f"r{i}": [(step(), step()) for _ in range(rng.randint(1, 9))] for i in range(40)}
    rings["far"] = [(-170.0, -80.0), (170.0, -80.0), (0.0, 80.0)]
    rings["wide"] = [(-3.0, -2.0), (4.0, -2.0), (4.0, 2.0), (0.0, 0.0), (-3.0, 2.0)]
    points = [(str(round(rng.randint(-18, 18) * 0.0025, 4)), str(round(rng.randint(-18, 18) * 0.0025, 4))) for _ in range(300)]
    expected = sorted((name, x, y) for name, ring in rings.items() for x, y in points if inside(ring, x, y))
    assert len(expected) > 1000
    assert placed(spark, rings, points) == expected


def test_long_border_is_not_copied(spark):
    n = 20_000
    turn = lambda i: (2 * math.pi * i / n, 0.1 + 0.03 * math.sin(40 * math.pi * i / n))
    ring = [(round(127 + r * math.cos(a), 9), round(37 + r * math.sin(a), 9)) for a, r in map(turn, range(n))]
    cells = _with_cells(_with_grid(_area_table(None, spark.createDataFrame([("star", ring)], POLYGON)), 10_000), 10_000)
    sizes = [r.n for r in cells.select(F.size("edges").alias("n")).collect()]
    assert n <= sum(sizes) < 1.2 * n and sizes.count(0) > 100
    rng = random.Random(6)
    points = [(f"{127 + rng.uniform(-0.14, 0.14):.6f}", f"{37 + rng.uniform(-0.14, 0.14):.6f}") for _ in range(60)]
    assert placed(spark, {"star": ring}, points) == sorted(("star", x, y) for x, y in points if inside(ring, x, y))
