from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

from tests.llm.conftest import ODD, prose
from wifiprint.llm import near_duplicates
from wifiprint.functions.components import connected_components
from wifiprint.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups, sketch


def plain_groups(rows):
    """All pairs compared; groups are closed under similarity."""
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return group


def test_groups_equal_all_pairs(documents):
    """Chains of edited copies, exact copies, documents that share only a passage."""
    rows, passage = [], prose(99, 60)
    for family in range(12):
        words = prose(family, 200)
        for copy in range(8):
            rows.append((family * 10 + copy, " ".join(words)))
            words = list(words)
            words[(copy * 31 + family) % 200] = f"edit{copy}"
            words[(copy * 57 + 9) % 200] = f"other{copy}"
    rows += [(200 + i, " ".join(prose(50 + i, 90) + passage)) for i in range(40)] + [(300, rows[3][1]), (301, "x Y"), (302, "X y")]
    odd = [r for r in ODD if r[0] is not None]
    found = near_duplicate_groups(documents(rows + ODD)).collect()
    assert {r.doc_id: r.group_id for r in found} == plain_groups(rows + odd)
    assert len(found) == len({r[0] for r in rows + odd})


def test_one_document_of_each_group_stays(documents):
    copies = documents([(i, " ".join(prose(1, 50))) for i in range(5)] + [(9, " ".join(prose(2, 50))), (None, "a"), (10, ""), (11, None)])
    kept = drop_near_duplicates(copies)
    assert kept.columns == copies.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["0", "10", "11", "9", "None"]
    assert drop_near_duplicates(documents([])).count() == 0


def test_one_of_equal_texts_without_words_stays(documents):
    rows = [(1, ""), (2, ""), (3, ""), (4, " \n"), (5, " \n"), (6, None), (7, None), (8, ""), (8, "some words"), (None, ""), (None, "")]
    kept = [r.doc_id for r in drop_near_duplicates(documents(rows)).collect()]
    assert sorted(kept, key=str) == [1, 4, 6, 7, 8, 8, None, None]


def test_sketches_estimate_probability_jaccard():
    rng = np.random.default_rng(0)
    a = rng.integers(1, 2**63, 3000).astype(np.uint64)
    pairs = []
    for i in range(40):
        own = a + np.uint64(i)
        values = np.concatenate([own[:900], own[:800], own[2000:2100]])
        rows = np.repeat([0, 1], [900, 900])
        x, y = sketch(values, rows, np.ones(1800), 2)
        pairs.append((x == y).mean())
    assert abs(np.mean(pairs) - 0.8) < 0.03


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(300)] + [(1000, 1001), (5000, 5000)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(301)} | {1000: 1000, 1001: 1000}


def test_blocks_of_a_large_bucket_are_bounded(spark, monkeypatch):
    """800 documents of one bucket, all in groups of their own, so that all but one ask."""
    monkeypatch.setattr(near_duplicates, "_BLOCK", 16)
    buckets = spark.range(800).selectExpr("7L bucket", "0 band", "id")
    sketches = spark.range(800).selectExpr("id", "cast('' as binary) signature", "array(7L) bands")
    blocks = near_duplicates._blocks(buckets, spark.createDataFrame([], "node long, component long"), sketches)
    assert max(r["count"] for r in blocks.groupBy("bucket", "block", "asker_block").count().collect()) < 200
    met = blocks.where("asks").select("block", "asker_block", "id").join(
        blocks.where("not asks").selectExpr("block", "asker_block", "id other"), ["block", "asker_block"]
    )
    assert met.count() == met.select("id", "other").distinct().count() == 799 * 800


def test_pairs_count_in_the_first_bucket_they_share(spark):
    """Sketches that agree in every stored byte, while the hashes of the first band differ."""
    sketches = spark.createDataFrame(
        [(i, bytearray(256), [i] + [100 + k for k in range(1, 16)]) for i in (1, 2, 3)], "id long, signature binary, bands array<long>"
    )
    buckets = sketches.selectExpr("id", "posexplode(bands) as (band, bucket)")
    found = near_duplicates._across(buckets, spark.createDataFrame([], "node long, component long"), sketches)
    assert sorted(tuple(r) for r in found.collect()) == [(1, 2), (1, 3), (2, 3)]


def test_repeated_passages_keep_the_estimate_near_the_similarity():
    """Texts of nearly the same distinct runs of words; one repeats a third of them 50 times."""
    words = prose(3, 1500)
    texts = pa.array([" ".join(words), " ".join(words[:1000] + words[1000:] * 50)])
    assert near_duplicates.similarities(texts[:1], texts[1:])[0] > 0.99
    a, b = (np.frombuffer(s, np.uint8) for s in near_duplicates._sketches(texts).field("signature").to_pylist())
    assert (a == b).mean() > 0.95
