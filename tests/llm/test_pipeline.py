"""The stages from raw documents to packed sequences, on rows built here."""

import os
import random

import corpus_pipeline
import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


def _text(rng, n=150):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


def _rows(*texts):
    return [(i, t, "en", "web", len(t or "")) for i, t in texts]


def test_one_row_of_each_group_of_copies_stays(spark, make):
    rng = random.Random(1)
    a, b, c = (_text(rng) for _ in range(3))
    rows = _rows((1, a), (1, a), (2, a + " end"), (2, b), (3, b), (None, c), (5, None), (6, ""))
    kept = corpus_pipeline.drop_near_duplicates(spark, make(rows, DOCS), "")
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted([(1, a), (2, b), (0, c), (5, "")])


def test_unique_ids_keep_the_smallest(spark, make):
    rng = random.Random(2)
    a, b = _text(rng), _text(rng)
    kept = corpus_pipeline.drop_near_duplicates(spark, make(_rows((9, a), (3, a), (4, b)), DOCS), "")
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4]


def test_repeated_passages_go_and_lengths_follow(spark, make):
    rng = random.Random(3)
    shared, own = _text(rng, 60), _text(rng, 20)
    left = corpus_pipeline.cut_repeated_passages(spark, make(_rows((1, shared), (2, f"{own} {shared}"), (3, None)), DOCS), "")
    assert left.schema.simpleString() == make([], DOCS).schema.simpleString()
    assert {r.doc_id: (r.text, r.n_chars) for r in left.collect()} == {1: (shared, len(shared)), 2: (own, len(own)), 3: (None, None)}


@pytest.fixture()
def folder(spark, make, tmp_path):
    """Documents with insults or junk in some of them, all made up for the test, and their labels."""
    rng = random.Random(4)
    plain = "the river valley report describes water level trade school music garden history people market".split()
    rude, junk = "idiot moron stupid scum loser".split(), "click buy cheap casino bonus winner".split()
    docs, labels = [], []
    for i in range(600):
        kind = ("good", "good", "toxic", "poor")[i % 4]
        words = rng.choices(plain, k=80)
        if kind != "good":
            words = [rng.choice(rude if kind == "toxic" else junk) if rng.random() < 0.6 else w for w in words]
        docs.append((i, " ".join(words), "en", "web", 0))
        labels.append((i, int(kind == "toxic"), int(kind != "poor")))
    make(docs, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    make(labels, "doc_id long, toxic int, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_filters_drop_what_the_labels_mark(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    civil = {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs.drop("lang"), folder).select("doc_id").collect()}
    assert sum(i % 4 == 2 for i in civil) <= 5 and sum(i % 4 != 2 for i in civil) >= 440
    good = {r.doc_id for r in corpus_pipeline.drop_poor(spark, docs, folder).select("doc_id").collect()}
    assert sum(i % 4 == 3 for i in good) <= 5 and sum(i % 4 != 3 for i in good) >= 430


def test_all_stages(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in packed}
    assert len(ids) >= 280 and sum(i % 4 > 1 for i in ids) <= 10
    filled = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 2048
