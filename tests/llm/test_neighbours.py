"""Best matches of embeddings against a comparison with all others."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from specflow.llm import neighbours

SCHEMA = "vec_id long, embedding array<double>, score int"


def _rows(dim=6):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, dim)) * 3
    rows = [[float(v) for v in centres[rng.integers(12)] + rng.normal(size=dim) * 0.1] for _ in range(900)]
    rows += [rows[0]] * 200
    # made up odd rows
    rows += [None, [], [0.0] * dim, [-0.0] * dim, [None] + [1.0] * (dim - 1), [float("nan")] * dim, [float("-inf")] + [0.0] * (dim - 1), rows[0][:3], [0.01] * dim]
    return [(int(i), r, 0) for i, r in zip(rng.permutation(3000), rows)]


def _expected(rows, k, every):
    whole = {i: [math.floor(64 * v) for v in r] for i, r, _ in rows if r is not None and None not in r and np.isfinite(r).all()}
    out = set()
    for q in (i for i in whole if i % every == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], x)), i) for i, x in whole.items() if i != q)
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize("group, part", [(neighbours.GROUP, neighbours.SLICE), (10, 100)])
def test_equals_a_comparison_with_all_others(make, group, part, monkeypatch):
    monkeypatch.setattr(neighbours, "GROUP", group)
    monkeypatch.setattr(neighbours, "SLICE", part)
    monkeypatch.setattr(neighbours, "BLOCK", 64)
    rows = _rows()
    rows[-7] = (3000, *rows[-7][1:])  # a zero vector among the queries
    got = neighbours.top_products(make(rows + rows[:50], SCHEMA), F.col("vec_id") % 5 == 0, k=7).collect()
    want = _expected(rows, 7, 5)
    assert {tuple(r) for r in got} == want
    assert len(got) == len(want)


def test_large_numbers_and_few_others(make):
    rows = [(0, [1e30, 1.0], 0), (1, [2e30, 0.0], 0), (2, [-1e300, 0.0], 0)]
    got = neighbours.top_products(make(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert [(r.rank, r.vec_id) for r in sorted(got, key=lambda r: r.rank)] == [(1, 1), (2, 2)]
    assert neighbours.top_products(make(rows[:1], SCHEMA), F.col("vec_id") == 0).count() == 0


def test_empty_table(make):
    assert neighbours.top_products(make([], SCHEMA), F.col("vec_id") == 0).count() == 0
