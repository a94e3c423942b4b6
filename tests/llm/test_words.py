from __future__ import annotations

import re
import tracemalloc

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from wifiprint.llm import words

TEXTS = st.lists(st.none() | st.text(alphabet="aAb. é\n\t\x0b ", max_size=40), max_size=8)


@settings(max_examples=60, deadline=None)
@given(TEXTS)
def test_words_equal_a_plain_split(texts):
    found = words.split_words(pa.array(texts, pa.string()), (1,))
    plain = [(i, re.sub("[A-Z]", lambda m: m[0].lower(), w)) for i, t in enumerate(texts) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")]
    assert found.row.tolist() == [i for i, _ in plain]
    names = {}
    for value, (_, word) in zip(found.hash.tolist(), plain, strict=True):
        assert names.setdefault(word, value) == value
    assert len(set(names.values())) == len(names)


def test_pieces_cut_no_word(monkeypatch):
    text = pa.array(["ab cde " * 50, "f" * 500 + " g", None, "h"])
    whole = words.split_words(text)
    monkeypatch.setattr(words, "PIECE", 16)
    assert words.split_words(text).hash.tolist() == whole.hash.tolist()


def test_splitting_needs_little_memory():
    text = pa.array([("x" * 999 + " ") * 1000] * 4)
    words._powers.cache_clear()
    tracemalloc.start()
    words.split_words(text)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert most < 20_000_000


def test_short_texts_have_one_shingle():
    hashes, rows = words.shingles(words.split_words(pa.array(["a b", "a b c d e f", "", "a b"])), 5)
    assert rows.tolist() == [0, 1, 1, 3]
    assert hashes[0] == hashes[3] != hashes[1]
