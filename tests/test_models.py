"""Model jobs on rows built here with a planted signal."""

from functools import partial

import numpy as np
import pandas as pd
from specflow.operators.metrics import ranking_metrics
from specflow.plans import  spectra_models


def _rows(spark, n=1200, shift=None, seed=0):
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame({f"f{i}": rng.normal(size=n) for i in range(5)})
    pdf.insert(0, "spectrum_id", [f"s{i:05d}" for i in range(n)])
    half = n // 2
    train, test = pdf.iloc[:half].copy(), pdf.iloc[half:].copy()
    if shift:
        test[shift] = test[shift] + 1.0  # one standard deviation
    return spark.createDataFrame(train), spark.createDataFrame(test)


def test_drift_check_is_blind_to_a_random_split(spark):
    train, test = _rows(spark)
    out = spectra_models.adversarial(spark, train, test, [f"f{i}" for i in range(5)], max_iter=10)[0].toPandas()
    assert abs(out["auc"].iloc[0] - 0.5) < 0.1
    assert sorted(out["rank"]) == list(range(1, 6))


def test_drift_check_finds_a_shifted_column(spark):
    train, test = _rows(spark, shift="f3")
    out = spectra_models.adversarial(spark, train, test, [f"f{i}" for i in range(5)], max_iter=10)[0].toPandas()
    assert out["auc"].iloc[0] >= 0.7
    assert out.sort_values("rank")["feature"].iloc[0] == "f3"


def test_drops_the_drifting_column_only_once(spark):
    train, test = _rows(spark)
    test = test.withColumn("f2", test.f2 + 3.0)
    out = spectra_models.without_drift(spark, train, test, [f"f{i}" for i in range(5)], n_drop=1, max_iter=10).collect()
    assert [r.feature for r in out if r.dropped] == ["f2"] and len(out) == 5
    assert out[0].auc_before >= 0.9 and abs(out[0].auc_after - 0.5) < 0.1
