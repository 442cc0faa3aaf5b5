"""Fingerprints of edited texts."""

import hashlib
import random

import numpy as np

from specflow.llm import edits


def _text(rng, n):
    return "".join(rng.choices("abcdefghijklmnop é漢", k=n))


def test_few_edits_stay_alike_and_others_do_not():
    rng = random.Random(1)
    for n in (300, 1500, 6100, 40_000):
        near = []
        for _ in range(12):
            a, b = _text(rng, n), _text(rng, n)
            edited = list(a)
            for at in rng.sample(range(n), 3):
                edited[at] = rng.choice(["", "xy", "z"])
            fa, fe, fb, half = edits.walk([a, "".join(edited), b, a[:n // 2] + b[:n - n // 2]])
            near.append(edits.likeness(fa, fe))
            assert edits.likeness(fa, fb) < 0.3 and 0.35 < edits.likeness(fa, half) < 0.75
        assert sorted(near)[2] > 0.7


def test_walks_equal_a_plain_walk():
    rng = random.Random(2)
    texts = [_text(rng, n) for n in (0, 1, 2, 50, 99, 500, 501, 7000)] + ["a\0b", "\ud800"]
    for text, got in zip(texts, edits.walk(texts)):
        level = edits._level(len(text))
        assert got[0] == level
        for k in range(edits.WALKS):
            codes, at, written = edits._codes(text) if text else [], 0, []
            while at < len(codes):
                written.append(int(codes[at]))
                at += edits.BITS[k, (len(written) - 1) % edits.PERIOD, codes[at]]
            for up in (level, level + 2):
                steps = edits._chosen(up, np.arange(len(written)))
                assert list(edits._samples(got, up)[k]) == [written[s] for s in steps if s < len(written)]


def test_spliced_texts(make):
    rng = random.Random(3)
    texts = [_text(rng, n) for n in (900, 0, 1, 2000, 35, 700)] + [None, "same", "same"]
    ids = rng.sample(range(100), len(texts))
    docs = dict(zip(ids, texts))
    got = edits.spliced_texts(make(list(docs.items()), "doc_id long, text string")).collect()
    order = sorted(docs, reverse=True)
    assert len(got) == len(docs)
    for r in got:
        text, after = docs[r.doc_id] or "", docs[order[(order.index(r.doc_id) + 1) % len(order)]] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        first, second, third = edits.walk([text, edited, after])
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (bytes(r.fingerprint), bytes(r.edited_fingerprint)) == (first, second)
        assert (r.near_edited, r.near_next) == (edits.likeness(first, second), edits.likeness(first, third))


def test_spliced_texts_of_repeated_rows(make):
    rows = [(4, "first text"), (4, "first text"), (None, "no id"), (7, "another")]
    got = edits.spliced_texts(make(rows, "doc_id long, text string")).collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert sorted((r.doc_id or 0, r.n_chars, r.edited_sha256) for r in got) == sorted([
        (7, 7, digest("anotfir")), (4, 10, digest("firstfirst")), (4, 10, digest("firstno id")), (0, 5, digest("no an"))])


def test_groups(make):
    rng = random.Random(4)
    a, b = _text(rng, 3000), _text(rng, 3000)
    rows = [(3, a), (8, a), (5, a[:1000] + "!" + a[1000:]), (1, b), (9, b[:2500] + b[2503:]), (7, None), (6, ""), (2, "short")]
    got = edits.near_duplicates(make(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {3: 3, 8: 3, 5: 3, 1: 1, 9: 1, 7: 6, 6: 6, 2: 2}


def test_groups_equal_a_comparison_of_all_pairs(make, monkeypatch):
    """Made up texts with few frequent letters, so that unrelated ones often agree in some samples."""
    monkeypatch.setattr(edits, "BLOCK", 20)
    rng = random.Random(5)
    texts = ["".join(rng.choices("etaoin shrdlu", range(26, 0, -2), k=rng.choice((5, 9, 14, 60, 95, 110, 180, 400)))) for _ in range(160)]
    texts += ["the same first lines " * 6 + t for t in texts[:25]]
    for text in texts[40:120]:
        at = rng.randrange(len(text))
        texts.append(text[:at] + rng.choice(["", "x", "yz"]) + text[at + 1:])
    prints = edits.walk(texts)
    group = list(range(len(texts)))
    for i, a in enumerate(prints):
        for j in range(i):
            if group[i] != group[j] and edits.likeness(a, prints[j]) >= 0.8:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert 40 < len(set(group)) < len(texts) - 40
    got = edits.near_duplicates(make(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(group))


def test_empty_table(make):
    assert edits.spliced_texts(make([], "doc_id long, text string")).count() == 0
