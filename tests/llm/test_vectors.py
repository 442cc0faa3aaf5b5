"""Links and groups of embeddings against a comparison of all pairs."""

import numpy as np
import pytest

from specflow.llm import vectors


def _rows(dim=12):
    rng = np.random.default_rng(8)
    rows = []
    for _ in range(60):
        centre = rng.normal(size=dim)
        rows.append(centre)
        rows += [centre * rng.choice([1, 3]) + rng.normal(size=dim) * s for s in rng.choice([0, 0.1, 0.3, 0.4], rng.integers(0, 5))]
    rows = [[float(np.float32(v)) for v in r] for r in rows]
    rows += [rows[0]] * 30
    # made up odd rows
    rows += [None, [], [0.0] * dim, [None] + [1.0] * (dim - 1), [float("nan")] * dim, [float("inf")] + [0.0] * (dim - 1), rows[0][:5],
             [v * 1e20 for v in rows[0]], [v * 1e-20 for v in rows[0]]]
    return [(int(i), r) for i, r in zip(rng.permutation(5000), rows)]


def _expected(rows):
    ok = {i: np.array(r, float) / np.linalg.norm(r) for i, r in rows
          if r and None not in r and np.isfinite(r).all() and any(r)}
    near = {i: {j for j in ok if j != i and len(ok[i]) == len(ok[j]) and ok[i] @ ok[j] >= 0.9} for i in ok}
    out = {}
    for i, _ in rows:
        seen, todo = {i}, [i]
        while todo:
            new = near.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        out[i] = (len(near.get(i, ())), min(seen))
    return out


@pytest.mark.parametrize("cell", [vectors.CELL, 20])
def test_equals_a_comparison_of_all_pairs(make, cell, monkeypatch):
    monkeypatch.setattr(vectors, "CELL", cell)
    rows = _rows()
    got = vectors.linked_vectors(make(rows, "vec_id long, embedding array<float>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == _expected(rows)
    assert len(got) == len(rows)


def test_empty_table(make):
    assert vectors.linked_vectors(make([], "vec_id long, embedding array<float>")).count() == 0
