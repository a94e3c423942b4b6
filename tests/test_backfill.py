"""A backfill from staged area scans writes the same datasets as daily builds."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from tests.conftest import data_root
from wifiprint.config import BuildParams
from wifiprint.plans import dataset as ds
from wifiprint.sources.tables import Tables, run_dir


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_backfill_equals_daily_builds(spark, name):
    t = Tables(spark, os.path.join(data_root(), name))
    scans, boxes, polygons, words = t.wifi_scans(), t.area_boxes(), t.area_polygons(), t.ssid_keywords()
    first, last = dt.date(2024, 4, 8), dt.date(2024, 4, 11)
    done = ds.dataset_backfill(spark, scans, boxes, polygons, words, run_dir(spark, "backfill"), first, last)
    assert [d for d, _ in done] == [first + dt.timedelta(days=i) for i in range(4)]
    daily_root = run_dir(spark, "daily")
    for day, folder in done:
        single = ds.fingerprint_dataset(spark, scans, boxes, polygons, words, daily_root, BuildParams(as_of=day))
        for a, b in ((ds.read_rssi(spark, folder), ds.read_rssi(spark, single)),
                     (ds.written_summary(spark, folder), ds.written_summary(spark, single))):
            assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))
