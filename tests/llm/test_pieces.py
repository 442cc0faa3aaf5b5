"""Piece ids against the model's own library."""

import os
import random

import pytest
import sentencepiece

from specflow.llm import pieces
from specflow.llm.tables import read, tokenizer_file

MODEL = "piece_bpe_32k.model"
ODD = [None, "", " ", "   ", "  a  b ", "a\nb\t c", "▁x ▁▁ y", "漢字🙂 漢", "\0 a\0b", " \xa0x", " " * 40 + "end", "ﬁ Å", "the straightforward international", "x" * 500,
       "aaaaaaaaaaaaaaaa bbbbbb", "https://a.example/b?c=d&e=f", "é" * 30, "  漢  é", "𐀀 ÿ"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(MODEL))


def test_ids_and_texts_of_odd_and_random_text(library):
    own = pieces.PieceModel(tokenizer_file(MODEL))
    rng = random.Random(1)
    vocabulary = [p for p in own.ids if pieces.SPACE not in p]
    texts = ODD + ["".join(rng.choices(vocabulary + [" "] * 9000, k=rng.randint(1, 60))) for _ in range(1500)]
    texts += ["".join(rng.choices("aeinrst  ", k=60)) for _ in range(1500)]
    for text, ids in zip(texts, own.encode(texts)):
        assert ids.tolist() == library.encode(text or ""), repr(text)
        assert pieces.text_of(ids, tokenizer_file(MODEL)) == (text or "").replace("▁", " ")


def test_ids_of_documents(spark, library):
    docs = read(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "documents")
    path = tokenizer_file(MODEL)
    got = pieces.encode(docs, path).withColumn("text", pieces.decode("ids", path)).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert len(got) == len(texts)
    for r in got:
        assert r.ids == library.encode(texts[r.doc_id]) and r.text == texts[r.doc_id]


def test_empty_table(make):
    assert pieces.encode(make([], "doc_id long, text string"), tokenizer_file(MODEL)).count() == 0
