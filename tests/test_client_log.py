"""The client-feed decoder against a plain sequential decoder of the same lines."""

from __future__ import annotations

import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_root
from wifiprint.plans import ingest_queries as q

WS = re.compile(r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$")
INT = re.compile(r"^-?[0-9]+$")
MAC = re.compile(r"^[0-9A-Fa-f]{2}([:-][0-9A-Fa-f]{2}){5}$")


def _int(t):
    return int(t) if t is not None and INT.match(t) else None


class ParseError(Exception):
    pass


def decode(line):
    """(reason, layout) of one line, walking the sections left to right."""
    t = WS.sub("", line).split("|")
    n = len(t)

    def tok(i):
        return t[i] if 0 <= i < n else None

    def need_int(i, blank_zero=False):
        v = tok(i)
        if v is None:
            raise ParseError
        if blank_zero and v == "":
            return 0
        x = _int(v)
        if x is None:
            raise ParseError
        return max(x, 0)

    if n < 56:
        return "short_line", None
    w = _int(t[54])
    if w is None or w < 0 or n < 55 + 6 * w:
        return "bad_wifi_count", None
    if any(not MAC.match(t[55 + 6 * i]) for i in range(w)):
        return "bad_mac", None
    try:
        if _int(t[0]) is None:
            raise ParseError
        b = 55 + 6 * w
        nb = need_int(b)
        m = b + 1 + 3 * nb
        nm = need_int(m)
        c = m + 1 + 3 * nm
        f1 = tok(c)
        if f1 is None:
            raise ParseError
        if f1 == "1":
            nr = need_int(c + 49)
            if n < c + 50 + 6 * nr:
                raise ParseError
            d = c + 50 + 6 * nr
        else:
            d = c + 1
        is258 = t[2] == "258"
        f2 = tok(d)
        cell2 = False
        if f2 is None and not is258:
            e = None
        else:
            if f2 is None:
                raise ParseError
            if f2 == "1":
                nr2 = need_int(d + 49)
                if n < d + 50 + 6 * nr2:
                    raise ParseError
                e = d + 50 + 6 * nr2
                cell2 = True
            else:
                e = d + 1
        if is258:
            if n < e + 11:
                raise ParseError
            if t[e + 10] != "0":
                p = need_int(e + 12, blank_zero=True)
                if n < e + 13 + 2 * p:
                    raise ParseError
    except ParseError:
        return "parse_error", None
    return None, dict(n_wifi=w, n_bt=nb, n_mag=nm, cell_present=f1 == "1", cell2_present=cell2)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def table_dir(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.fixture(scope="module")
def lines(table_dir):
    return pq.read_table(os.path.join(table_dir, "client_lines.parquet")).to_pylist()


def test_validate_matches_sequential_decoder(spark, table_dir, lines):
    got = Counter(tuple(r) for r in q.log_validate(spark, table_dir).collect())
    expected = Counter((r["file_path"], r["line_no"], decode(r["line"])[0]) for r in lines)
    assert got == expected


def test_ingest_summary_matches_sequential_decoder(spark, table_dir, lines):
    picked = re.compile(r"(^|/)inbox/[0-9]{8}/(ctx_a|ctx_b)/context_[^/]*$")
    expected = Counter()
    for r in lines:
        reason, layout = decode(r["line"])
        if reason is None and picked.search(r["file_path"]):
            expected[(r["file_path"], r["line_no"], layout["n_wifi"], layout["n_bt"], layout["n_mag"],
                      layout["cell_present"], layout["cell2_present"])] += 1
    got = Counter(
        (x.file_path, x.line_no, x.n_wifi, x.n_bt, x.n_mag, x.cell_present, x.cell2_present)
        for x in q.client_log_ingest(spark, table_dir).collect()
    )
    assert got == expected


def test_wifi_rows_match_tokens(spark, table_dir, lines):
    expected = Counter()
    for r in lines:
        reason, layout = decode(r["line"])
        if reason is None:
            t = WS.sub("", r["line"]).split("|")
            for i in range(layout["n_wifi"]):
                expected[(r["file_path"], r["line_no"], i, *t[55 + 6 * i: 61 + 6 * i])] += 1
    got = Counter(tuple(x) for x in q.log_wifi(spark, table_dir).collect())
    assert got == expected
