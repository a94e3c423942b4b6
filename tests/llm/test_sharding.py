from __future__ import annotations

from collections import defaultdict

from tests.llm.conftest import ODD, prose
from wifiprint.llm.sharding import assign_shards


def test_shards_fit_and_split_only_where_needed(documents):
    rows = [(i, " ".join(prose(i, 20 + i % 60))) for i in range(3000)]
    found = assign_shards(documents(rows), 20_000).collect()
    assert sorted(r.doc_id for r in found) == list(range(3000))
    sizes = defaultdict(int)
    for r in found:
        sizes[r.shard] += r.bytes
    assert all(sizes[r.shard] == r.shard_bytes <= 20_000 for r in found)
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)
    for shard in sizes:  # what was split did not fit in one shard
        assert sum(v for k, v in sizes.items() if k.startswith(shard[:-1])) > 20_000


def test_equal_rows_are_dealt_out(documents):
    found = assign_shards(documents([(7, "x" * 100)] * 50 + [(8, "y" * 5000), *ODD]), 1000).collect()
    assert len(found) == 51 + len(ODD)
    assert all(r.shard_bytes <= 1000 or r.bytes > 1000 for r in found)
    assert len({r.shard for r in found if r.doc_id == 7}) == 5


def test_one_or_no_shard(documents):
    assert {r.shard for r in assign_shards(documents([(1, "a"), (2, "b")])).collect()} == {""}
    assert assign_shards(documents([])).count() == 0
