"""Levels of phone models against a dense least-squares solution, on made-up readings."""

from __future__ import annotations

import random

import numpy as np
import pytest

from wifiprint.operators.calibration import phone_levels

COLUMNS = "area_id string, apMACAddress string, msmodel string, apSignalStrength string"


def plain_levels(rows, group):
    rows = [r for r in rows if r[2] in group]
    aps, models = sorted({r[:2] for r in rows}), sorted(group)
    design = np.zeros((len(rows), len(aps) + len(models)))
    for i, r in enumerate(rows):
        design[i, aps.index(r[:2])] = design[i, len(aps) + models.index(r[2])] = 1
    values = np.array([float(r[3]) for r in rows])
    levels = np.linalg.lstsq(design, values, rcond=None)[0][len(aps):]
    of_rows = np.array([levels[models.index(r[2])] for r in rows])
    return dict(zip(models, levels - of_rows.mean() + values.mean()))


def test_levels_are_least_squares(spark):
    rng = random.Random(3)
    # Each model meets only the next one, so the comparison runs along a chain; "x" and "y" stand apart.
    rows = [("A", f"m{i + rng.randint(0, 1)}", f"p{i}", str(rng.randint(-90, -40))) for i in range(6) for _ in range(rng.randint(8, 30))]
    rows += [("B", "m1", "x", "-50"), ("B", "m1", "x", "-53"), ("B", "m2", "y", "-60")]
    odd = [("A", None, "p1", "-50"), ("A", "m1", None, "-50"), ("A", "m1", "p1", "-5.5"), ("A", "m1", "z", None)]
    found = {r.msmodel: r for r in phone_levels(spark.createDataFrame(rows + odd, COLUMNS)).collect()}
    chain = {f"p{i}" for i in range(6)}
    assert set(found) == chain | {"x", "y"}
    for group in (chain, {"x"}, {"y"}):
        for model, level in plain_levels(rows, group).items():
            assert found[model].level_dbm == pytest.approx(level, abs=1e-5)
            assert (found[model].link_group, found[model].n_obs) == (min(group), sum(r[2] == model for r in rows))


def test_no_readings(spark):
    assert phone_levels(spark.createDataFrame([], COLUMNS)).count() == 0
