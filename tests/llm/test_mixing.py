from __future__ import annotations

from collections import defaultdict

import pytest

from tests.llm.conftest import ODD, prose
from wifiprint.llm.mixing import mix_copies, mix_documents


def plain_targets(sizes, weights=(3, 1, 2)):
    """Shares the words out by weight again and again until no source is above twice its size."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    left, open_, out = 1.5 * sum(sizes.values()), set(names), {}
    while open_:
        total = sum(weight[s] for s in open_)
        above = {s for s in open_ if left * weight[s] / total > 2 * sizes[s]}
        if not above:
            return out | {s: left * weight[s] / total for s in open_}
        out |= {s: 2.0 * sizes[s] for s in above}
        left -= sum(2.0 * sizes[s] for s in above)
        open_ -= above
    return out


def test_targets_and_taken_words(documents):
    rows = [(i, " ".join(prose(i, 5 + i * 7 % 90)), f"s{i % 5}" if i % 11 else None) for i in range(1500)]
    found = mix_copies(documents(rows)).collect()
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.copies * r["size"]
        targets[r.source] = r.target
        assert 0 <= r.copies <= 2
    expected = plain_targets(sizes)
    for source, target in targets.items():
        assert target == pytest.approx(expected[source])
        assert taken[source] == pytest.approx(target, rel=0.02)
    again = mix_copies(documents(rows)).collect()
    assert sorted((r.doc_id, r.copies) for r in found) == sorted((r.doc_id, r.copies) for r in again)


def test_mixed_rows_repeat_as_counted(documents):
    docs = documents([(i, f"a b {i}", "s") for i in range(40)] + ODD)
    times = {r.doc_id: r.copies for r in mix_copies(docs).collect()}
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    seen = defaultdict(int)
    for r in mixed.collect():
        seen[r.doc_id] += 1
    assert all(seen[i] == times[i] for i in range(40))


def test_rows_without_own_ids_keep_their_own_counts(documents):
    rows = [(None if i % 2 else 7, " ".join(prose(i, 5 + i % 20)), f"s{i % 3}") for i in range(900)]
    docs, taken = documents(rows), defaultdict(int)
    for r in mix_documents(docs).collect():
        taken[r.source] += len(r.text.split())
    targets = {r.source: r.target for r in mix_copies(docs).collect()}
    assert taken == pytest.approx(targets, rel=0.02)


def test_no_words_and_no_rows(documents):
    assert [r.copies * r["size"] for r in mix_copies(documents([(1, None), (2, "")])).collect()] == [0, 0]
    assert mix_documents(documents([])).count() == 0
