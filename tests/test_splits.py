"""Laws of folds and samples, and the reports of what encoders and arrays leave out."""

import random
from collections import Counter

import duckdb
import pandas as pd
import pytest

from specflow.operators import splits


def _folds(df):
    return {r[0]: r["fold"] for r in df.collect()}


def _greedy(groups, k):
    load, out = [0] * k, {}
    for g, n in sorted(groups.items(), key=lambda x: (-x[1], x[0] is not None, x[0] or "")):
        fold = min(range(k), key=lambda i: (load[i], i))
        load[fold] += n
        out[g] = fold + 1
    return out


def test_dealing_by_size_equals_dealing_one_by_one():
    for seed in range(300):
        rng = random.Random(seed)
        groups = {f"g{i:04d}": rng.choice([1, 1, 2, 3, 7, 50, 400]) for i in range(rng.randint(1, 120))}
        k, want, at = rng.randint(1, 6), None, Counter()
        want, deals = _greedy(groups, k), splits._deals(list(Counter(groups.values()).items()), k)
        for g, n in sorted(groups.items()):
            folds = next((f, at[n] - first) for size, first, until, f in deals if size == n and first <= at[n] < until)
            assert folds[0][folds[1] % len(folds[0])] == want[g], (seed, g)
            at[n] += 1


@pytest.mark.parametrize("hot", [0, 3000])
def test_group_folds(spark, hot):
    rng = random.Random(3)
    brands = [rng.choice([None, "", "a", "B", "é", *[f"b{i}" for i in range(200)]]) for _ in range(2000)] + ["hot"] * hot
    rows = spark.createDataFrame(list(enumerate(brands)), "id long, brand string")
    want = _greedy(Counter(brands), 5)
    assert _folds(splits.group_kfold(rows, "id", "brand")) == {i: want[b] for i, b in enumerate(brands)}
    shuffled = _folds(splits.random_group_kfold(rows, "id", "brand"))
    own = {b: {shuffled[i] for i, c in enumerate(brands) if c == b} for b in set(brands)}
    assert all(len(f) == 1 for f in own.values()) and max(n := Counter(f for s in own.values() for f in s).values()) - min(n) <= 1


def test_row_folds_and_samples(spark):
    labels = {f"s{i:03d}": int(i % 31 == 0) for i in range(311)}
    rows = spark.createDataFrame(list(labels.items()), "id string, target int")
    plain = _folds(splits.kfold(rows, "id"))
    assert sorted(Counter(plain.values()).values()) == [62, 62, 62, 62, 63] and plain == _folds(splits.kfold(rows.repartition(7), "id"))
    assert sum(r.is_valid for r in splits.holdout(rows, "id").collect()) == 78
    strata = splits.stratified_kfold(rows, "id", "target")
    folds = _folds(strata)
    for kind in (0, 1):
        counts = Counter(f for i, f in folds.items() if labels[i] == kind)
        assert max(counts.values()) - min(counts[f] for f in range(1, 6)) <= 1
    kept = splits.undersample(rows, "id", "target", strata).collect()
    for fold in range(1, 6):
        own, outside = [r.id for r in kept if r.fold == fold], [i for i in labels if folds[i] != fold]
        assert set(own) <= set(outside) and len(own) == len(set(own)) and {i for i in outside if labels[i]} <= set(own)
        assert sum(not labels[i] for i in own) == min(int(len(outside) * 0.95), sum(not labels[i] for i in outside))
