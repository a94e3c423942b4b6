"""Every dataset-build query against its reference SQL, run by DuckDB.

The SQL states each result independently of the Spark plan (plain joins over
all candidate pairs, window functions over all rows), on the smallest scale
and on the odd tables (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same
from wifiprint.plans import build_queries as q
from wifiprint.plans import build_sql

ORDERED = {"ordered_points"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def table_dir(request):
    root = data_root()
    path = os.path.join(root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.mark.parametrize("name", sorted(build_sql.ORACLES))
def test_query_matches_sql(spark, table_dir, name):
    df = getattr(q, name)(spark, table_dir)
    assert_same(df, build_sql.ORACLES[name], table_dir, ordered=name in ORDERED)
