from __future__ import annotations

import datetime as dt

import pytest

from wifiprint.schema import SCAN_COLUMNS, SCAN_SCHEMA
from wifiprint.sources.scan_layouts import layout_columns, read_scan_layouts

LAYOUTS = (105, 107, 111, 175, 177)


def test_sizes_of_the_layouts():
    assert [len(layout_columns(n)) for n in LAYOUTS] == list(LAYOUTS)
    with pytest.raises(ValueError, match="106"):
        layout_columns(106)


def test_mixed_layouts_read_as_one_table(spark, scratch):
    """One row per layout, with made-up values: every text column holds its own name, and one is empty."""
    for i, n in enumerate(LAYOUTS):
        values = [dt.date(2024, 3, 1 + i // 2) if t == "date" else ("" if c == "mcc" else c) if t == "string" else None for c, t in ((c, k.simpleString()) for c, k in SCAN_COLUMNS)]
        row = spark.createDataFrame([values], SCAN_SCHEMA).select(*layout_columns(n))
        row.write.mode("append").partitionBy("collect_dt").parquet(f"{scratch}/scans")
    rows = read_scan_layouts(spark, f"{scratch}/scans").collect()
    assert sorted(r.layout for r in rows) == list(LAYOUTS)
    for r in rows:
        stored = set(layout_columns(r.layout))
        assert len(r) == 178
        for name, kind in SCAN_COLUMNS:
            if kind.simpleString() == "string":
                assert r[name] == (("" if name == "mcc" else name) if name in stored else None)
