"""Held-out accuracy of the text classifiers on built texts, and odd input."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from specflow.llm import quality, toxicity

ODD = [(10_000, None, None), (10_001, "", "en"), (10_002, "word " * 30_000, "xx")]  # made up for the test


def _scored(docs, score):
    return {r.doc_id: r.score for r in docs.select("doc_id", score.alias("score")).collect()}


def test_toxic_words_are_learnt(make):
    rng = random.Random(1)
    vocabulary = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(2000)]
    rows, truth = [], {}
    for i in range(1200):  # invented insults stand for toxic words; a toxic text has three
        words = rng.choices(vocabulary, k=rng.randint(20, 200))
        truth[i] = int(i % 4 == 0)
        if truth[i]:
            for at in rng.sample(range(len(words)), 3):
                words[at] = rng.choice(["Zorgface!", "blarghead", "Wugbrain,"])
        rows.append((i, " ".join(words), rng.choice(["en", "de"])))
    docs = make(rows + ODD, "doc_id long, text string, lang string")
    labels = make([(i, t) for i, t in truth.items() if i < 900] + [(5000, None), (10_000, None)], "doc_id long, label int")
    model = toxicity.fit_toxicity(docs, labels)
    scores = _scored(docs, model.score(F.col("text")))
    assert len(scores) == len(rows) + len(ODD) and all(0 <= s <= 1 for s in scores.values())
    held = range(900, 1200)
    assert sum((scores[i] >= 0.5) == truth[i] for i in held) > 0.95 * len(held)


def test_all_labelled_texts_are_learnt(make, monkeypatch):
    """A few texts are not enough to know all the insults, which are invented for the test."""
    monkeypatch.setattr(toxicity, "PART", 1200)
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(800)]
    insults = [f"zorg{i}face" for i in range(12)]
    rows = [(i, " ".join([*rng.choices(vocabulary, k=40), *[rng.choice(insults)] * (i % 2 * 3)]), "en") for i in range(3600)]
    docs = make(rows, "doc_id long, text string, lang string")
    model = toxicity.fit_toxicity(docs, make([(i, i % 2) for i in range(3000)], "doc_id long, label int"), per_label=100)
    scores = _scored(docs.where("doc_id >= 3000"), model.score(F.col("text")))
    assert sum((s >= 0.5) == i % 2 for i, s in scores.items()) > 0.93 * len(scores)
    assert 0 < model.thresholds["en"] < 1


def test_poor_text_compresses_differently(make):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(500)]
    rows, truth = [], {}
    for i in range(600):
        words = rng.choices(vocabulary, k=rng.randint(40, 300))
        truth[i] = int(i % 3 > 0)
        rows.append((i, " ".join(words) if truth[i] else " | ".join(w.upper() + "$$" for w in words), "en"))
    docs = make(rows + ODD, "doc_id long, text string, lang string")
    model = quality.fit_quality(docs, make([(i, t) for i, t in truth.items() if i < 450], "doc_id long, label int"))
    scores = _scored(docs, model.score(F.col("text")))
    assert len(scores) == len(rows) + len(ODD) and all(0 <= s <= 1 for s in scores.values())
    held = range(450, 600)
    assert sum((scores[i] >= 0.7) == truth[i] for i in held) > 0.95 * len(held)


def test_poor_endings_of_long_texts_are_learnt(make):
    """Good and poor texts start alike; junk made up for the test follows after 10,000 characters."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(800)]
    text = lambda: " ".join(rng.choices(vocabulary, k=1700))
    junk = ["Win$$CASH##now", "CLICK>>here<<fast", "100%%FREE**pills", "~~SUBSCRIBE~~today"]
    rows = [(i, text() + " " + (text() if i % 2 else " ".join(f"{rng.choice(junk)}{rng.randint(0, 99)}" for _ in range(700))), "en") for i in range(500)]
    docs = make(rows, "doc_id long, text string, lang string")
    sliced = docs.select("doc_id", quality._slices("text", "doc_id").alias("s")).collect()
    assert all(len(r.s) == quality.SLICES_PER_TEXT and all(s in rows[r.doc_id][1] for s in r.s) for r in sliced)
    assert any("$$" in s or "##" in s or "%%" in s for r in sliced if r.doc_id % 2 == 0 for s in r.s)
    model = quality.fit_quality(docs, make([(i, i % 2) for i in range(350)], "doc_id long, label int"))
    assert b"CASH##now" in model.poor or b"SUBSCRIBE~~" in model.poor or b"CLICK>>" in model.poor
    scores = _scored(docs, model.score(F.col("text")))
    assert sum((scores[i] >= 0.7) == i % 2 for i in range(350, 500)) > 140


def test_without_labels(make):
    docs, labels = make(ODD, "doc_id long, text string, lang string"), make([], "doc_id long, label int")
    assert max(_scored(docs, toxicity.fit_toxicity(docs, labels).score(F.col("text"))).values()) < 0.5
    assert set(_scored(docs, quality.fit_quality(docs, labels).score(F.col("text"))).values()) == {0.5}


@pytest.mark.parametrize("label", [None, 0, 1])
def test_no_document_is_dropped_without_labels_of_both_kinds(spark, make, tmp_path, label):
    docs = make([(i, f"text {i} " * 30, "en") for i in range(60)], "doc_id long, text string, lang string")
    rows = [] if label is None else [(i, label) for i in range(60)]
    make(rows, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.drop_poor(spark, docs, str(tmp_path)).count() == 60
