"""AP position refinement against a plain per-group loop."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest

from tests.conftest import data_root
from wifiprint.operators.ap_refine import ap_location_refine, exact_medians, refine_input
from wifiprint.plans import build_queries as q


def loop_refine(rows, max_rounds=20, tol=1e-7):
    x = np.array([r[0] for r in rows])
    y = np.array([r[1] for r in rows])
    w = np.array([r[2] for r in rows])
    ex, ey = x.mean(), y.mean()
    rounds, used = 0, None
    for _ in range(max_rounds):
        d = np.sqrt((x - ex) ** 2 + (y - ey) ** 2)
        m = float(np.median(d))
        keep = np.ones(len(d), bool) if m == 0 else d <= 2 * m
        nx, ny = (w[keep] * x[keep]).sum() / w[keep].sum(), (w[keep] * y[keep]).sum() / w[keep].sum()
        rounds, used = rounds + 1, int(keep.sum())
        moved = math.hypot(nx - ex, ny - ey)
        ex, ey = nx, ny
        if moved < tol:
            break
    return ey, ex, rounds, used


def test_exact_median_with_coarse_sketch(spark):
    rng = random.Random(7)
    # Made-up distances: a large group with ties, an even-sized one and a single row.
    rows = [("A", "m1", float(rng.randint(0, 500))) for _ in range(4001)]
    rows += [("A", "m2", float(v)) for v in (5, 1, 3, 8)] + [("B", "m1", 2.5)]
    df = spark.createDataFrame(rows, "area_id string, apMACAddress string, d double")
    got = {(r.area_id, r.apMACAddress): r.median for r in exact_medians(df, accuracy=50).collect()}
    for key in got:
        values = [d for a, m, d in rows if (a, m) == key]
        assert got[key] == pytest.approx(float(np.median(values)))


def test_refine_made_up_groups(spark):
    rng = random.Random(3)
    # Made-up observations: a cluster with two far outliers, and a group of identical positions.
    rows = [("A", "ap1", str(127.0 + rng.gauss(0, 1e-4)), str(37.5 + rng.gauss(0, 1e-4)), str(rng.randint(-90, -40)))
            for _ in range(60)]
    rows += [("A", "ap1", "127.01", "37.51", "-50"), ("A", "ap1", "126.99", "37.49", "-80")]
    rows += [("B", "ap2", "127.1", "37.6", "-60")] * 3
    df = spark.createDataFrame(rows, "area_id string, apMACAddress string, gt_longitude string, gt_latitude string, apSignalStrength string")
    got = {(r.area_id, r.apMACAddress): r for r in ap_location_refine(refine_input(df)).collect()}
    for key in (("A", "ap1"), ("B", "ap2")):
        pts = [(float(lo), float(la), 10 ** (int(s) / 20)) for a, m, lo, la, s in rows if (a, m) == key]
        lat, lon, rounds, used = loop_refine(pts)
        r = got[key]
        assert (r.rounds, r.n_used) == (rounds, used)
        assert r.est_lat == pytest.approx(lat, abs=1e-9) and r.est_lon == pytest.approx(lon, abs=1e-9)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_refine_given_tables(spark, name):
    path = os.path.join(data_root(), name)
    obs = refine_input(q._stationary(spark, path)).cache()
    groups = {}
    for r in obs.collect():
        groups.setdefault((r.area_id, r.apMACAddress), []).append((r.x, r.y, r.w))
    got = {(r.area_id, r.apMACAddress): r for r in ap_location_refine(obs).collect()}
    assert set(got) == set(groups)
    for key, pts in groups.items():
        lat, lon, rounds, used = loop_refine(pts)
        r = got[key]
        assert (r.rounds, r.n_used) == (rounds, used)
        assert r.est_lat == pytest.approx(lat, abs=1e-9) and r.est_lon == pytest.approx(lon, abs=1e-9)
