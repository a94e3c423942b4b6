from __future__ import annotations

import random

import pytest

#: Invented documents: (doc_id, text, lang, source, n_chars, words), the last one an extra column
#: with a name that operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string"


def prose(seed: int, words: int) -> list[str]:
    """Invented words, different for each seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words)]


@pytest.fixture
def documents(spark):
    """Makes a documents table from (doc_id, text) or (doc_id, text, source) rows."""

    def make(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "s", len(r[1] or ""), "x") for r in rows]
        return spark.createDataFrame(full, SCHEMA)

    return make


#: Null ids, null, empty and blank texts, a long text, repeated rows.
ODD = [(None, "a b c"), (900, None), (901, ""), (902, " \n\t "), (903, " ".join(prose(5, 30_000))), (904, "x y"), (904, "x y")]


@pytest.fixture
def odd_rows():
    return ODD
