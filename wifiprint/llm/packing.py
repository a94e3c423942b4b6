"""Packing of tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from wifiprint.llm.tables import read_table
from wifiprint.llm.words import letter_edges, slices, split_words, text_bytes

CAPACITY = 2048
#: The id that ends every document.
END_ID = 1
VOCABULARY = "word_bpe_49k.json"

#: Words whose ids a worker remembers. It starts anew when full, so this bounds memory only.
_REMEMBERED_WORDS = 3_000_000
#: Text bytes tokenised at a time, unless a single text is longer.
_TEXT_AT_ONCE = 1 << 20
_ROWS_OUT = 4096
#: Latin letters alone or ASCII punctuation alone.
_PLAIN = re.compile(r"[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+|[!-&(-/:-;=?@\[-`{}~]+")


class _WordIds:
    """Token ids of whole texts, found once for each distinct word.

    The vocabulary never joins text across white space, nor letters with punctuation, so
    a document's ids are those of these parts in order. Parts are known by their hash."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        ids = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(ids.values()) + 1, dtype=bool)
        self.ends[[i for token, i in ids.items() if token.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.known = np.empty(0, np.uint64)  # sorted hashes
        self.at = self.count = np.empty(0, np.int64)  # where their ids lie in self.ids
        self.ids = np.empty(0, np.uint32)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        plain = np.array([bool(_PLAIN.fullmatch(w)) for w in words], dtype=bool)
        order, ids, counts = [], [self.ids], []
        for some in np.array_split(np.flatnonzero(plain), plain.sum() // 1000 + 1):
            coded = self.tokenizer.encode(" ".join([words[i] for i in some]), add_special_tokens=False).ids
            coded = np.array(coded, dtype=np.uint32)
            ends = np.flatnonzero(self.ends[coded]) + 1
            if len(ends) == len(some):
                order.append(some)
                ids.append(coded)
                counts.append(np.diff(ends, prepend=0))
            else:
                plain[some] = False
        others = np.flatnonzero(~plain)
        for i, coded in zip(
            others, self.tokenizer.encode_batch([words[i] for i in others], add_special_tokens=False), strict=True
        ):
            order.append([i])
            ids.append(np.array(coded.ids, dtype=np.uint32))
            counts.append([len(coded.ids)])
        count = np.concatenate(counts).astype(np.int64)
        known = np.concatenate([self.known, hashes[np.concatenate(order).astype(np.int64)]])
        at = np.concatenate([self.at, len(self.ids) + np.cumsum(count) - count])
        by = np.argsort(known)
        self.known, self.at, self.count = known[by], at[by], np.concatenate([self.count, count])[by]
        self.ids = np.concatenate(ids)

    def documents(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian 32-bit bytes."""
        found = split_words(texts, parts=letter_edges)
        if len(self.known) > _REMEMBERED_WORDS:
            self.forget()
        distinct, first, which = np.unique(found.hash, return_index=True, return_inverse=True)
        new = np.flatnonzero(~np.isin(distinct, self.known, assume_unique=True))
        if len(new):
            data = text_bytes(texts)[0].tobytes()
            at = first[new]
            spans = zip(found.start[at].tolist(), found.end[at].tolist(), strict=True)
            self.learn(distinct[new], [data[a:b].decode() for a, b in spans])
        place = np.searchsorted(self.known, distinct)
        at, count = self.at[place][which], self.count[place][which]
        total = np.cumsum(count)
        ids = self.ids[np.repeat(at - total + count, count) + np.arange(total[-1] if len(total) else 0)]
        coded = ids.astype("<u4").tobytes()
        words = np.searchsorted(found.row, np.arange(len(texts) + 1))
        cuts = (4 * np.append(0, total)[words]).tolist()
        return [coded[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]


def piece_size(rest: int, capacity: int) -> int:
    """The largest of ``capacity // 1, capacity // 2, capacity // 3 ...`` that fits in ``rest``."""
    return capacity // (capacity // (rest + 1) + 1)


class _Packer:
    """The open sequences of one worker: one for each piece size, and a second one for pieces that the first
    holds already, so that copies of a document do not meet in a sequence."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[tuple[int, bool], dict] = {}
        self.done: list[tuple] = []

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            self.done.append((doc_id, start, len(ids) // 4, doc_tokens, self.next_id, offset, ids))
            offset += len(ids) // 4
        self.next_id += 1

    def add(self, doc_id: object, ids: bytes) -> None:
        tokens, start = len(ids) // 4, 0
        while start < tokens:
            size = piece_size(min(tokens - start, self.capacity), self.capacity)
            again = (doc_id, start) in self.open.get((size, False), ())
            own = self.open.setdefault((size, again), {})
            # A third copy, and any piece without a doc_id, needs a key of its own.
            key = (doc_id, start) if doc_id is not None and (doc_id, start) not in own else (None, len(own))
            own[key] = (doc_id, start, ids[4 * start : 4 * (start + size)], tokens)
            if len(own) == self.capacity // size:
                self.close(list(self.open.pop((size, again)).values()))
            start += size

    def finish(self) -> None:
        """String the unfilled sequences together, cut them at the capacity, and the last
        at powers of two, which need no padding."""
        in_order = sorted(self.open, key=lambda kind: (kind[1], -kind[0]))
        rest = [p for kind in in_order for p in self.open[kind].values()]
        self.open = {}
        left = sum(len(p[2]) for p in rest) // 4
        room = own = None
        for doc_id, start, ids, tokens in rest:
            while ids:
                if not room:
                    room, own = (self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)), []
                    left -= room
                cut = min(room, len(ids) // 4)
                own.append((doc_id, start, ids[: 4 * cut], tokens))
                ids, start, room = ids[4 * cut :], start + cut, room - cut
                if not room:
                    self.close(own)


def pack_documents(docs: DataFrame, vocabulary_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Token pieces of all documents, laid out in sequences of ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of the document before the
    piece), ``length``, ``doc_tokens`` (with the closing ``end_id``), ``sequence_id``,
    ``offset`` (place in the sequence) and ``ids`` (unsigned 32-bit little-endian).

    Pieces have the sizes capacity/1, capacity/2, capacity/3 ... (rounded down). Each
    document is cut greedily into such sizes, usually two or three. A sequence takes
    pieces of one size, as many as fit, so every worker fills its sequences
    without knowing of the others and nothing is shuffled. What a worker has left at its
    end is strung together and cut at the capacity, and at last at powers of two.

    A null or empty text is the ``end_id`` alone. Equal rows are packed each for itself. A
    null ``doc_id`` stays null. Other columns are ignored. ``docs`` should come from
    stored files: a lost task is then repeated with the same rows and ids.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    fields = ["start", "length", "doc_tokens", "sequence_id", "offset"]
    schema = StructType(
        [StructField("doc_id", docs.schema["doc_id"].dataType)]
        + [StructField(x, LongType()) for x in fields]
        + [StructField("ids", BinaryType())]
    )
    return docs.select("doc_id", "text").mapInArrow(_packing(vocabulary, capacity, end_id), schema)


def _packing(vocabulary: object, capacity: int, end_id: int) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, kind = _WordIds(vocabulary.value), None
        packer = _Packer(capacity, TaskContext.get().partitionId() << 33)
        end = end_id.to_bytes(4, "little")

        def rows(least: int) -> Iterator[pa.RecordBatch]:
            while len(packer.done) > least:
                part, packer.done = packer.done[:_ROWS_OUT], packer.done[_ROWS_OUT:]
                columns = list(zip(*part, strict=True))
                types = [kind, *[pa.int64()] * 5, pa.binary()]
                names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for part in slices(batch, "text", _TEXT_AT_ONCE):
                ids_of = words.documents(part.column("text"))
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), ids_of, strict=True):
                    packer.add(doc_id, ids + end)
                yield from rows(_ROWS_OUT)
        packer.finish()
        yield from rows(0)

    return pack


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The layout of all documents in sequences of 2048 tokens, with a checksum of each piece's ids.

    The vocabulary file lies in the folder that the environment variable TOKENIZER_DIR names."""
    docs = read_table(spark, folder, "documents")
    pieces = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
