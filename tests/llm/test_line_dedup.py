from __future__ import annotations

import hashlib
from collections import defaultdict

from tests.llm.conftest import ODD, prose
from wifiprint.llm.line_dedup import drop_repeated_lines

MENU = "Home | About | Contact | Imprint | Privacy | Terms"


def plain(rows):
    """The same rule, line by line."""
    key = lambda x: "".join(c.lower() if c.isascii() else c for c in x.strip(" \t\n\x0b\f\r"))
    holders = defaultdict(set)
    for doc_id, text in rows:
        if doc_id is not None:
            for line in (text or "").split("\n"):
                holders[key(line)].add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [
            x for x in lines
            if doc_id is None or len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == doc_id
        ]  # fmt: off
        out.append((doc_id, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(out, key=str)


def test_equals_a_plain_version(documents):
    rows = [(i, "\n".join([" ".join(prose(i, 9)), f" {MENU.upper()}\t", "", MENU])) for i in range(7)]
    rows += [(i, "\n".join([MENU + "é", "tail"])) for i in range(10, 14)] + ODD
    result = drop_repeated_lines(documents(rows))
    assert {"doc_id", "text", "lang", "source", "n_chars", "words", "n_lines", "n_dropped"} == set(result.columns)
    got = [(r.doc_id, r.n_lines, r.n_dropped, hashlib.sha256((r.text or "").encode()).hexdigest()) for r in result.collect()]
    assert sorted(got, key=str) == plain(rows)


def test_empty_table(documents):
    assert drop_repeated_lines(documents([])).count() == 0
