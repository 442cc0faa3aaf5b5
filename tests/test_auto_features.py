"""Automatic features against plain numpy, with series longer than a chunk."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from specflow.operators import ordering, stats

SCHEMA = "spectrum_id string, x double, y double"


def _series():
    rng = np.random.default_rng(6)
    out = {f"s{n}": np.round(rng.normal(size=n).cumsum(), 2) for n in (1, 2, 3, 9, 25, 130, 700)}
    return out | {"flat": np.full(40, 3.0), "zero": np.zeros(12), "ties": rng.integers(0, 3, 150).astype(float)}


def _run(flags):
    best = now = 0
    for f in flags:
        now = now + 1 if f else 0
        best = max(best, now)
    return best


def _entropy(labels):
    counts = np.unique(labels, return_counts=True, axis=0)[1]
    return float(-(counts / counts.sum() * np.log(counts / counts.sum())).sum())


def _plain(y):
    """Features from their definitions."""
    n, mean, sd = len(y), y.mean(), y.std()
    energy = (y * y).sum()
    out = {"total": y.sum(), "length": n, "count_above": (y > mean).sum(), "count_below": (y < mean).sum(), "run_above": _run(y > mean),
           "run_below": _run(y < mean), "first_min": y.argmin() / n, "last_max": (n - y[::-1].argmax()) / n,
           "mean_change": (y[-1] - y[0]) / (n - 1) if n > 1 else None, "mean_abs_change": np.abs(np.diff(y)).mean() if n > 1 else None,
           "complexity": math.sqrt((np.diff(y)**2).sum()), "beyond_1": (np.abs(y - mean) > sd).mean()}
    for k in range(11):
        wave = np.fft.rfft(y)
        out[f"fft_re_{k}"] = wave[k].real if k < len(wave) else None
        if k:
            out[f"fft_im_{k}"] = wave[k].imag if k < len(wave) else None
            out[f"acf_{k}"] = ((y[:-k] - mean) * (y[k:] - mean)).sum() / (n - k) / sd**2 if n > k and y.min() < y.max() else None
    for k, part in enumerate(np.array_split(y, 10)):
        out[f"energy_{k}"] = (part**2).sum() / energy if energy else None
    for q in (10, 50, 80):
        out[f"quantile_{q}"] = np.quantile(y, q / 100)
    for s in (1, 3):
        out[f"peaks_{s}"] = sum(all(y[i] > y[j] for j in range(i - s, i + s + 1) if j != i) for i in range(s, n - s))
    out["reversal_2"] = np.mean(y[4:]**2 * y[2:-2] - y[2:-2] * y[:-4]**2) if n > 4 else None
    out["order_entropy"] = _entropy([(a > b, b > c, a > c) for a, b, c in zip(y, y[1:], y[2:])]) if n > 2 else None
    out["sample_entropy"] = _sample_entropy(y)
    return out


def _sample_entropy(y):
    w = np.array([y[i:i + 3] for i in range(len(y) - 2)])
    if not len(w):
        return None
    near = np.abs(w[:, None] - w[None]) <= 0.2 * y.std()
    two, three = (np.triu(near[..., :m].all(axis=2), 1).sum() for m in (2, 3))
    return math.log(two / three) if three else None


def test_series_are_brought_together_in_small_partitions(spark, monkeypatch):
    monkeypatch.setattr(ordering, "TASK_ROWS", 20)
    series = spark.createDataFrame([(f"s{i % 40}", float(i), 0.0) for i in range(400)], SCHEMA).repartition(3)
    sizes = series.groupBy("spectrum_id").agg(F.count("*").alias("n"))
    found = ordering.gathered(series, ["spectrum_id"], sizes)
    places = found.select("spectrum_id", F.spark_partition_id().alias("at"))
    assert places.distinct().count() == 40 and places.count() == 400
    assert found.rdd.getNumPartitions() == 20
    monkeypatch.setattr(ordering, "long_groups", lambda *a, **k: sizes)
    assert ordering.gathered(series, ["spectrum_id"], sizes) is series
