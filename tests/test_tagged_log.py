"""The tagged-feed fold against a plain sequential fold of the same lines."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_root
from wifiprint.plans import ingest_queries as q

WS = re.compile(r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$")
INT = re.compile(r"^-?[0-9]+$")
SCALARS = [
    ("lat", "1", 1), ("lon", "1", 2), ("numsat", "1", 3), ("declared_count", "1", 6), ("local_time", "1", 7),
    ("servuc_id", "2", 1), ("nettype", "2", 2), ("airpress", "6", 1), ("gt_accuracy", "8", 1),
]


def _tok(t, i):
    return t[i] if i < len(t) else ""


def sequential_fold(rows):
    """Walks each file's lines in order, the way the feed is written."""
    files = defaultdict(list)
    for path, no, line in rows:
        files[path].append((no, WS.sub("", line).split(",")))
    scans, rejects = [], []
    for path, lines in files.items():
        lines.sort()
        blocks, orphans = [], []
        for no, t in lines:
            if t[0] == "1":
                blocks.append([(no, t)])
            elif blocks:
                blocks[-1].append((no, t))
            else:
                orphans.append(no)
        if orphans:
            rejects.append((path, orphans[0], orphans[-1], "orphan", len(orphans)))
        for b in blocks:
            bad = any(t[0] == "4" and (len(t) < 7 or not INT.match(t[5])) for _, t in b)
            if bad:
                if any(t[0] == "M9" for _, t in b):
                    rejects.append((path, b[0][0], b[-1][0], "bad_ap_line", len(b)))
                continue
            wifi = [(_tok(t, 1), _tok(t, 3), "", _tok(t, 6), _tok(t, 2), str(int(t[5]) + 1)) for _, t in b if t[0] == "4"]
            mag = [tuple(t[i] if i < len(t) else None for i in (1, 2, 3)) for _, t in b if t[0] == "M4"]
            conn = [""] * 6
            for m9_no, m9 in b:
                if m9[0] != "M9":
                    continue
                if len(m9) > 6:
                    conn = m9[1:7]
                vals = []
                for _, tag, i in SCALARS:
                    before = [t for no, t in b if t[0] == tag and no < m9_no]
                    vals.append(_tok(before[-1], i) if before else "")
                scans.append((path, b[0][0], m9_no, *vals, *conn, tuple(wifi), tuple(mag)))
    return scans, rejects


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def table_dir(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.fixture(scope="module")
def expected(table_dir):
    t = pq.read_table(os.path.join(table_dir, "tagged_lines.parquet")).to_pylist()
    return sequential_fold([(r["file_path"], r["line_no"], r["line"]) for r in t])


def test_assemble_matches_sequential_fold(spark, table_dir, expected):
    got = [
        tuple(tuple(tuple(x) for x in v) if isinstance(v, list) else v for v in r)
        for r in q.tagged_log_assemble(spark, table_dir).collect()
    ]
    assert Counter(got) == Counter(expected[0])


def test_rejects_match_sequential_fold(spark, table_dir, expected):
    got = [tuple(r) for r in q.tagged_reject_sink(spark, table_dir).collect()]
    assert Counter(got) == Counter(expected[1])
