"""Ids, layout and bounds of packed documents."""

import os
import random
import zlib
from itertools import groupby

import numpy as np
import pytest
from tokenizers import Tokenizer

from specflow.llm import packing
from specflow.llm.tables import tokenizer_file

ODD = [None, "", "  \n", "Hello, world!! It's 3.14 o'clock...", "a<|endoftext|>b", "x\x1cy z", "ΟΔΟΣ J̌ ǰ İstanbul étude",
       "naïve café, Über. ÉTÉ", "漢字 and émojis 🙂🙂.", "'s 're", "ab.,.", ". , ..", "word " * 9000]


def test_ids_equal_whole_text_encoding():
    path = tokenizer_file("word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    own = packing.WordTokenizer(path)
    for _ in range(2):  # the second time from memory
        for text, ids in zip(ODD, own.encode(ODD)):
            assert list(np.frombuffer(ids, "<u4")) == whole.encode(text or "", add_special_tokens=False).ids, text[:40]


def test_layout_is_whole_and_gapless(make, monkeypatch):
    rng = random.Random(2)
    words = ["alpha", "beta", "gamma", "delta,", "one.", "Two"]
    texts = ODD + [" ".join(rng.choices(words, k=rng.randint(1, 3000))) for _ in range(150)]
    docs = make([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    path = tokenizer_file("word_bpe_49k.json")
    rows = packing.pack_documents(docs, path).collect()
    whole = Tokenizer.from_file(path)
    pieces = {}
    for i, t in enumerate(texts):
        ids = np.array([*whole.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        for k, a in enumerate(range(0, len(ids), 2048)):
            pieces[i, k] = (a, len(ids[a:a + 2048]), zlib.crc32(ids[a:a + 2048].tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == pieces
    assert len(rows) == len(pieces)
    _check_places(rows, 2048)
    counts = np.bincount([p[1] for p in pieces.values()], minlength=2049)
    assert len({r.sequence_id for r in rows}) <= 1.02 * packing.least_sequences(counts) + 1


def _check_places(rows, size):
    rows = sorted(rows, key=lambda r: (r.sequence_id, r.offset))
    for _, own in groupby(rows, key=lambda r: r.sequence_id):
        at = 0
        for r in own:
            assert r.offset == at
            at += r.length
        assert at <= size


def test_exchange_between_partitions(make):
    rng = random.Random(4)
    lengths = [rng.randint(1, 100) for _ in range(3000)]
    pieces = make([(i, n) for i, n in enumerate(lengths)], "doc_id long, length long")
    packing_rows = packing.pack(pieces, 100).collect()
    _check_places(packing_rows, 100)
    assert sorted(r.doc_id for r in packing_rows) == list(range(3000))


@pytest.mark.parametrize("seed", range(5))
def test_bound_never_exceeds_the_fewest_sequences(seed):
    rng = random.Random(seed)
    lengths = [rng.randint(1, 12) for _ in range(7)]

    def fewest(rest, rooms):
        if not rest:
            return len(rooms)
        n, rest = rest[0], rest[1:]
        options = [fewest(rest, rooms[:i] + (r - n,) + rooms[i + 1:]) for i, r in enumerate(rooms) if r >= n]
        return min([*options, fewest(rest, (*rooms, 12 - n))])

    bound = packing.least_sequences(np.bincount(lengths, minlength=13))
    assert bound <= fewest(tuple(lengths), ()) <= packing.best_fit(np.array(lengths), 12)[2]


def test_empty_table(make):
    assert packing.pack_documents(make([], "doc_id long, text string"), tokenizer_file("word_bpe_49k.json")).count() == 0
