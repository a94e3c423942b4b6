from __future__ import annotations

import random

from tests.llm.conftest import ODD, prose
from wifiprint.llm.quality import fit_quality, score_quality
from wifiprint.llm.toxicity import fit_toxicity, score_toxicity


def test_quality_of_held_out_rows(spark, documents):
    """Every third invented document is shouted, which makes it a bad one here."""
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(prose(0, 400), k=60))) for i in range(600)]
    rows = [(i, t.upper().replace(" ", "!! ") if i % 3 == 0 else t) for i, t in rows]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)], "doc_id long, quality int")
    docs = documents(rows)
    found = score_quality(documents(rows + ODD), fit_quality(docs, labels)).collect()
    assert len(found) == len(rows) + len(ODD)
    assert all(0 <= r.score <= 1 for r in found)
    held_out = [r for r in found if r.doc_id is not None and 400 <= r.doc_id < 600]
    assert sum(r.predicted == int(r.doc_id % 3 > 0) for r in held_out) >= 0.97 * len(held_out)


def test_toxicity_of_held_out_rows(spark, documents):
    """Insults put into invented prose; "grumbel" and its forms are made up for the test."""
    rng = random.Random(2)
    bad = ["idiot", "stupid", "grumbela", "grumbeli", "grumbelu"]
    rows = []
    for i in range(600):
        words = rng.choices(prose(0, 400), k=50)
        if i % 4 == 0:
            words[rng.randrange(50)] = rng.choice(bad) + rng.choice(["", ",", "!!"])
        rows.append((i, " ".join(words)))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    docs = documents(rows)
    found = score_toxicity(documents(rows + ODD), fit_toxicity(docs, labels)).collect()
    assert len(found) == len(rows) + len(ODD)
    held_out = [r for r in found if r.doc_id is not None and 400 <= r.doc_id < 600]
    assert all(r.is_toxic == (r.doc_id % 4 == 0) for r in held_out)
    assert not any(r.is_toxic for r in found if r.doc_id is None or r.doc_id >= 900)


def test_without_labels_or_rows(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = documents(ODD)
    assert score_quality(docs, fit_quality(docs, labels)).count() == len(ODD)
    assert {r.is_toxic for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()} <= {True, False}
    assert score_toxicity(documents([]), fit_toxicity(documents([]), labels)).count() == 0
