"""Removal of repeated passages against a plain search over all windows."""

import random

import pytest

from specflow.llm import substrings


def _plain(docs, window):
    first = {}
    words = {i: (t or "").encode().split() for i, t in docs}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k:k + window]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - window + 1):
            if first[tuple(w[k:k + window])] < i:
                gone |= set(range(k, k + window))
        out[i] = (len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    return out


def _docs(seed=1):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeé", k=4)) for _ in range(400)]
    passages = [rng.choices(vocabulary, k=k) for k in (49, 50, 51, 74, 99, 160)]
    texts = []
    for _ in range(80):
        parts = [rng.choices(vocabulary, k=rng.randint(0, 90))]
        for _ in range(rng.randint(0, 3)):
            p = rng.choice(passages)
            parts += [p[rng.randint(0, 2):], rng.choices(vocabulary, k=rng.randint(0, 60))]
        texts.append(" ".join(w for p in parts for w in p))
    # made up odd rows: copies, one word over and over, other white space, no text
    texts += [texts[3], texts[3] + "\n", "a " * 120, "a " * 400, "a\tb\v" * 60, None, "", " " + texts[5], texts[7].replace(" ", "\n")]
    ids = rng.sample(range(10_000), len(texts))
    return list(zip(ids, texts))


def test_equals_a_plain_search(make):
    docs = _docs()
    got = substrings.remove_repeated_passages(make(docs, "doc_id long, text string").repartition(3)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_words) for r in got} == _plain(docs, 50)
    texts = dict(docs)
    for r in got:
        assert r.text == texts[r.doc_id] if not r.n_removed else r.text.split() == r.kept_words.split()


@pytest.mark.parametrize("window", [6, 7])
def test_short_windows_in_small_batches(make, window, monkeypatch):
    docs = _docs(window)
    got = substrings.remove_repeated_passages(make(docs, "doc_id long, text string").repartition(7), window).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_words) for r in got} == _plain(docs, window)


def test_keeps_other_columns_and_rows(make):
    rows = [(None, "x " * 60, 1), (1, "x " * 60, 2), (2, "x " * 60, 3), (2, "x " * 60, 4)]
    got = substrings.remove_repeated_passages(make(rows, "doc_id long, text string, spans int"))
    assert got.columns == ["doc_id", "text", "spans", "n_words", "n_removed", "kept_words"]
    assert sorted((r.spans, r.n_removed) for r in got.collect()) == [(1, 0), (2, 0), (3, 60), (4, 60)]


def test_rows_with_one_id_are_judged_apart(make):
    a, b, c = (" ".join(f"{k}{i}" for i in range(60)) for k in "abc")
    rows = [(1, a), (2, a), (2, b), (2, b), (3, b), (None, a), (-5, c), (9, c)]
    got = substrings.remove_repeated_passages(make(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r.doc_id or 0, r.kept_words, r.n_removed) for r in got) == sorted(
        [(1, a, 0), (2, "", 60), (2, b, 0), (2, b, 0), (3, "", 60), (0, a, 0), (-5, c, 0), (9, "", 60)])


def test_texts_alone_are_cut_without_making_the_other_columns(make):
    left = substrings.remove_repeated_passages(make([(1, "a b"), (2, "a b")], "doc_id long, text string"), 2)
    assert "kept_words" not in left.select("doc_id", "text")._jdf.queryExecution().optimizedPlan().toJSON()
    assert sorted(tuple(r) for r in left.select("doc_id", "text").collect()) == [(1, "a b"), (2, "")]


def test_empty_table(make):
    assert substrings.remove_repeated_passages(make([], "doc_id long, text string")).count() == 0
