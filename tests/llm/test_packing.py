from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tests.llm.conftest import ODD, prose
from wifiprint.llm.packing import VOCABULARY, pack_documents, piece_size

PATH = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def test_pieces_give_back_all_ids_without_gaps(documents):
    texts = ["it's <|endoftext|>, x<|endoftext|>y a.'s ###'s 12,3 É. »,", "(×) foo.bar ΑΣ İ x y ≠", None, ""]
    texts += [" ".join(prose(i, i * 37 % 700)) for i in range(60)]
    rows = list(enumerate(texts))
    pieces = pack_documents(documents(rows), PATH).collect()
    ids, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        ids[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
        sequences[p.sequence_id].append((p.offset, p.length))
    tokenizer = Tokenizer.from_file(PATH)
    for doc_id, text in rows:
        whole = [i for _, part in sorted(ids[doc_id]) for i in part]
        assert whole == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    padding = total = 0
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
        total += at
        padding += 0 if at & (at - 1) == 0 else 2048 - at
    assert padding < 0.02 * total


def test_piece_sizes_are_fractions_of_the_capacity():
    assert [piece_size(n, 2048) for n in (2048, 2047, 1024, 1023, 700, 7, 1)] == [2048, 1024, 1024, 682, 682, 7, 1]


def test_odd_rows(documents):
    pieces = pack_documents(documents(ODD), PATH).collect()
    assert sum(p.length for p in pieces if p.doc_id == 901) == 1
    assert sum(p.length for p in pieces if p.doc_id == 904) == 2 * 3
    assert pack_documents(documents([]), PATH).count() == 0
