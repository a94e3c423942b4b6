"""Monitoring and upkeep queries against their reference SQL, and the
approximate reports against exact brute-force answers within their bounds."""

from __future__ import annotations

import json
import math
import os
from collections import Counter

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same, duck
from wifiprint.plans import monitor_queries as q
from wifiprint.plans import monitor_sql
from wifiprint.plans.build_sql import _AREA


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def table_dir(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.mark.parametrize("name", sorted(monitor_sql.ORACLES))
def test_query_matches_sql(spark, table_dir, name):
    df = getattr(q, name)(spark, table_dir)
    assert_same(df, monitor_sql.ORACLES[name], table_dir)


def test_cell_id_laws(spark):
    from wifiprint.operators.monitoring import cell_id_parts
    from pyspark.sql import functions as F

    df = spark.createDataFrame(
        [("LTE", "25609"), ("NR", "1638405"), ("LTE", "-5"), ("GSM", "77"), ("NR", None), ("LTE", "1e3")],
        "t string, ci string",
    )
    parts = cell_id_parts(F.col("t"), F.col("ci"))
    got = [tuple(r) for r in df.select(parts["station"], parts["sector"], parts["recomposed"]).collect()]
    assert got == [(100, 2, 25611), (100, 5, 1638405)] + [(None, None, None)] * 4


def test_approx_area_devices_within_bounds(spark, table_dir):
    got = {(r.area_id, r.collect_dt): r for r in q.approx_area_devices(spark, table_dir).collect()}
    _, exact = duck(f"""WITH {_AREA}
        SELECT area_id, collect_dt, count(*), count(DISTINCT android_id) FROM area_scans
        GROUP BY area_id, collect_dt""", table_dir)
    assert len(got) == len(exact)
    for area, day, n, d in exact:
        r = got[(area, day)]
        assert r.n_scans == n
        if d <= 10:
            assert r.n_devices_est == d
        else:
            assert abs(r.n_devices_est - d) <= 0.1 * d


def test_approx_hot_macs_bounds(spark, table_dir):
    got = {r.apMACAddress: r.count_est for r in q.approx_hot_macs(spark, table_dir).collect()}
    _, rows = duck("SELECT w.apMACAddress, count(*) FROM (SELECT unnest(wifiinfo) AS w FROM wifi_scans) GROUP BY 1", table_dir)
    total = sum(c for _, c in rows)
    exact = dict(rows)
    for mac, c in exact.items():
        if c > 0.01 * total:
            assert mac in got
        if c < 0.005 * total:
            assert mac not in got
    for mac, est in got.items():
        assert abs(est - exact[mac]) <= 0.001 * total


def test_approx_rssi_quantiles_ranks(spark, table_dir):
    from wifiprint.plans.build_sql import STATIONARY_OBSERVATION_BUILD

    got = {(r.area_id, r.apMACAddress): r for r in q.approx_ap_rssi_quantiles(spark, table_dir).collect()}
    _, rows = duck(f"""WITH s AS ({STATIONARY_OBSERVATION_BUILD})
        SELECT area_id, apMACAddress, list(CAST(apSignalStrength AS INTEGER) ORDER BY CAST(apSignalStrength AS INTEGER))
        FROM s WHERE regexp_full_match(apSignalStrength, '-?[0-9]+') GROUP BY 1, 2""", table_dir)
    assert len(got) == len(rows)
    for area, mac, values in rows:
        r = got[(area, mac)]
        n = len(values)
        assert r.n == n
        for qv, est in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(qv * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def _as_json(v):
    return None if v is None else json.loads(v)


def _strip_nulls(v):
    if isinstance(v, list):
        return [_strip_nulls(x) for x in v]
    if isinstance(v, dict):
        return {k: _strip_nulls(x) for k, x in v.items() if x is not None}
    return v


def test_scan_table_export_round_trip(spark, table_dir):
    back = q.scan_table_export(spark, table_dir)
    src = spark.read.parquet(os.path.join(table_dir, "wifi_scans.parquet"))
    arrays = {f.name for f in src.schema.fields if f.dataType.typeName() == "array"}
    assert back.columns == src.columns

    def norm_back(r):
        return tuple(
            json.dumps(_strip_nulls(_as_json(r[c])), sort_keys=True) if c in arrays and r[c] is not None else r[c]
            for c in back.columns
        )

    def norm_src(r):
        out = []
        for c in src.columns:
            v = r[c]
            if c in arrays:
                v = None if v is None else json.dumps(_strip_nulls([x.asDict() for x in v]), sort_keys=True)
            elif c == "collect_dt":
                v = None if v is None else v.isoformat()
            elif v is not None and not isinstance(v, str):
                v = str(v)
            out.append(v)
        return tuple(out)

    assert Counter(norm_back(r) for r in back.collect()) == Counter(norm_src(r) for r in src.collect())
