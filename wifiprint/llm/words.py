"""Words of Arrow text columns as 64-bit hashes, computed with numpy.

A word is a maximal run of bytes other than ASCII white space, with A-Z in
lower case.  All words of a batch are hashed at once from running sums over its
bytes, so no Python code runs per word and whole texts are read whatever their
length.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time. Bounds the temporary arrays, not the texts.
PIECE = 1 << 18
#: Text bytes in one slice of a batch, unless a single text is longer.
SLICE = 4 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)

_IS_WHITE = np.zeros(256, dtype=bool)
_IS_WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A well spread 64-bit hash of 64-bit numbers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    """One random-looking 64-bit value per byte, equal for A-Z and a-z."""
    lower = np.arange(256, dtype=np.uint64)
    lower[65:91] += np.uint64(32)
    return mix(lower + np.uint64(0x5851F42D4C957F2D))


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """Words in text order: their hash, the row of their text, and their bytes [start, end)."""

    hash: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    #: Hashes of each word's first bytes, one array per length asked for.
    prefixes: list[np.ndarray]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and the offsets of its rows in them. Null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, np.uint8)
    return (data[offsets[0] : offsets[-1]], offsets - offsets[0]) if len(texts) else (data[:0], np.zeros(1, np.int64))


def slices(batch: pa.RecordBatch | pa.Array, column: str = "", most: int = SLICE) -> Iterator[pa.RecordBatch | pa.Array]:
    """The rows of a text array, or of a batch with the text ``column``, in slices of about
    ``most`` bytes of text."""
    texts = batch.column(column) if column else batch
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        before = size[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(size, before + most, "right")))
        yield batch.slice(at, to - at)
        at = to


def _pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about ``PIECE`` bytes that cut no word."""
    at, size = 0, len(data)
    while at < size:
        to = min(at + PIECE, size)
        if to < size:
            next_text = int(offsets[np.searchsorted(offsets, to)])
            while to < next_text:
                gap = np.flatnonzero(_IS_WHITE[data[to : min(to + 4096, next_text)]])
                if len(gap):
                    to += int(gap[0])
                    break
                to = min(to + 4096, next_text)
        yield at, to
        at = to


def _marks(characters: str) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[list(characters.encode())] = True
    return out


_LETTER = _marks(string.ascii_letters + string.digits)
#: Without marks that tokenizers may join with letters: contractions ('s), special tokens (<|...|>).
_PUNCTUATION = _marks("".join(set(string.punctuation) - set("'|<>")))


def letter_edges(data: np.ndarray) -> np.ndarray:
    """Where Latin letters or digits meet punctuation: a cut for the ``parts`` of :func:`split_words`."""
    lead = data == 0xC3  # of the letters from A with grave to y with diaeresis
    lead[:-1] &= (data[1:] != 0x97) & (data[1:] != 0xB7)
    letter = _LETTER[data] | lead
    letter[1:] |= lead[:-1]
    mark = _PUNCTUATION[data]
    out = np.zeros(len(data), dtype=bool)
    out[1:] = letter[:-1] & mark[1:] | mark[:-1] & letter[1:]
    return out


def split_words(
    texts: pa.Array, prefixes: tuple[int, ...] = (), parts: Callable[[np.ndarray], np.ndarray] | None = None
) -> Words:
    """All words of ``texts``, hashed; with ``prefixes``, also the hashes of their first
    so many bytes (of the whole word where it is shorter). ``parts`` may mark bytes at
    which a word is cut in two."""
    data, offsets = text_bytes(texts)
    found: list[tuple] = []
    for lo, hi in _pieces(data, offsets):
        part = data[lo:hi]
        inside = ~_IS_WHITE[part]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        first = offsets[(offsets > lo) & (offsets < hi)] - lo
        opens[first] = inside[first]
        closes[first - 1] = inside[first - 1]
        if parts:
            cut = np.flatnonzero(parts(part) & inside)
            opens[cut] = True
            closes[cut[cut > 0] - 1] |= inside[cut[cut > 0] - 1]
        start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        size = 1 << max(PIECE.bit_length(), int(hi - lo).bit_length())
        power, inverse = _powers(_MULTIPLIER, size), _powers(_INVERSE, size)
        total = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_byte_values()[part] * power[: len(part)], out=total[1:])
        own = [mix((total[e] - total[start]) * inverse[start]) for e in (end, *(np.minimum(end, start + n) for n in prefixes))]
        found.append((start + lo, end + lo, *own))
    if not found:
        none = np.empty(0, dtype=np.int64)
        return Words(none.astype(np.uint64), none, none, none, [none.astype(np.uint64) for _ in prefixes])
    start, end, word, *rest = (np.concatenate(x) for x in zip(*found, strict=True))
    return Words(word, np.searchsorted(offsets, start, "right") - 1, start, end, rest)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` successive words of a text, and their rows. A text
    of fewer words has one run, of all its words."""
    n = len(words.hash)
    if not n:
        return words.hash, words.row
    total = np.zeros(n, dtype=np.uint64)
    keep = np.ones(n, dtype=bool)
    keep[1:] = words.row[1:] != words.row[:-1]  # the first word of each text
    whole = np.zeros(n, dtype=bool)
    for i in range(size):
        same = words.row[i:] == words.row[: n - i]
        total[: n - i][same] += mix(words.hash[i:][same] + np.uint64(i + 1))
        if i == size - 1:
            whole[: n - i] = same
    keep |= whole
    return mix(total[keep]), words.row[keep]


def distinct(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, value) pairs in row order, and how often each occurs."""
    if not len(values):
        return values, rows, np.empty(0, np.int64)
    order = np.lexsort((values, rows))
    values, rows = values[order], rows[order]
    first = np.ones(len(values), dtype=bool)
    first[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    at = np.flatnonzero(first)
    return values[at], rows[at], np.diff(np.append(at, len(values)))
