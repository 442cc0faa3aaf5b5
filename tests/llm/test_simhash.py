"""SimHash groups against a comparison of all pairs."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from specflow.llm import simhash


def _fingerprint(text, k=4):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints, most):
    ids = sorted(prints)
    root = {i: i for i in ids}
    for i in ids:
        for j in ids:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= most and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {k: low if v == high else v for k, v in root.items()}
    return root


def _texts():
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    texts = []
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.randint(60, 300))
        texts.append(" ".join(words))
        for edits in (0, 1, 2, 5):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(("\n" if edits % 2 else " ").join(copy).upper() if edits == 2 else " ".join(copy))
    # made up odd rows: no text, only white space, fewer words than a shingle, other scripts
    return texts + [None, "", " \t\n", "one", "one two", "ONE two", "ÉTÉ été", "a b c d", "x " * 30_000]


def test_groups_equal_a_comparison_of_all_pairs(make):
    texts = _texts()
    docs = make([(i * 3, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i * 3: _fingerprint(t) for i, t in enumerate(texts)}
    assert {k: r.fingerprint & (1 << 64) - 1 for k, r in got.items()} == prints
    assert {k: r.component_id for k, r in got.items()} == _components(prints, 4)


def test_pairs_at_every_distance_and_crowds(make, monkeypatch):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 30, dtype=np.uint64)
    prints = {int(c) for c in centres}
    for c in centres:
        for flips in (1, 2, 3, 4, 4, 4, 5, 6):
            for bit in rng.choice(64, flips, replace=False):
                c ^= np.uint64(1) << np.uint64(bit)
            prints.add(int(c))
    prints = dict(enumerate(sorted(prints)))
    rows = make([(i, p - (1 << 64) if p >= 1 << 63 else p) for i, p in prints.items()], "node long, fingerprint long")
    want = _components(prints, 4)
    for crowd in (simhash.CROWD, 2):
        monkeypatch.setattr(simhash, "CROWD", crowd)
        links = {(r.a, r.b) for r in simhash.similar_fingerprints(rows).collect()}
        assert all((prints[a] ^ prints[b]).bit_count() <= 4 for a, b in links)
        groups = {r.node: r.component for r in simhash.connected_components(
            rows.sparkSession.createDataFrame(sorted(links), "a long, b long")).collect()}
        assert {i: groups.get(i, i) for i in prints} == want


def test_empty_table(make):
    assert simhash.near_duplicates(make([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_path(make):
    links = make([(i + 1, i) for i in range(40)] + [(100, 101), (101, 101)], "a long, b long")
    got = {r.node: r.component for r in simhash.connected_components(links.where(F.lit(True))).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 101: 100}
