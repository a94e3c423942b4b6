"""The stages one after the other, on invented documents."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.conftest import ODD, prose

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, is_toxic string, n_lines string"


@pytest.fixture
def folder(spark, scratch):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")

    def write(rows):
        full = [(i, t, "en", s, len(t or ""), "own", "own") for i, t, s in rows]
        spark.createDataFrame(full, COLUMNS).repartition(2).write.parquet(f"{scratch}/documents.parquet")
        labels = [(i, int(i % 2), 0) for i in range(20)]
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
        return scratch

    return write


def test_copies_do_not_meet_in_a_sequence(spark, folder):
    rng = random.Random(3)
    rows = [(i, " ".join(prose(i + 10, rng.randint(20, 400))), f"s{i % 4}") for i in range(1500)]
    odd = [(i, t, None if k % 2 else "s0") for k, (i, t) in enumerate(ODD) if i != 903]
    copy = rows[7][1]
    packed = corpus_pipeline.run(spark, folder(rows + odd + [(5000, copy, "s1"), (5000, copy, "s1")])).collect()
    assert sum(r.doc_id in (7, 5000) for r in packed if r.start == 0) <= 2  # one of the three, at most twice
    times = Counter((r.doc_id, r.start, r.length) for r in packed)
    doubled = sum(n > 1 for n in times.values())
    met = sum(n > 1 for n in Counter((r.sequence_id, r.doc_id, r.start) for r in packed).values())
    assert doubled > 300
    assert met < 0.05 * doubled


def test_stages_keep_the_callers_columns(spark, folder):
    where = folder([(i, " ".join(prose(i, 30)), "s") for i in range(40)])
    docs = spark.read.parquet(f"{where}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, where)
        assert out.columns == docs.columns
        assert {(r.is_toxic, r.n_lines) for r in out.collect()} == {("own", "own")}


def test_no_documents(spark, folder):
    assert corpus_pipeline.run(spark, folder([])).count() == 0
