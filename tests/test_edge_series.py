"""Peaks, moments and arrays on small built series with known answers."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from specflow.operators import  stats
from specflow.operators.ordering import rank_within, running_totals
from specflow.operators.series import ranked, together
from specflow.sources.tables import read_table

SERIES = "spectrum_id string, role string, x double, y double"


def _series(spark, **curves):
    return spark.createDataFrame([(k, "train", float(x), float(y)) for k, ys in curves.items() for x, y in enumerate(ys)], SERIES)


def test_constant_series_have_no_spread(spark):
    flat = _series(spark, **{f"s{i}": [0.1 * i + 0.03] * (5 + 7 * i) for i in range(25)}).repartition(7)
    assert {(r["std"], r["skew"], r["kurt"]) for r in stats.series_moments(flat).collect()} == {(0.0, 0.0, 0.0)}
    for r in stats.series_features_custom(flat).collect():
        assert r.agg_autocorrelation_median_40 == r.agg_autocorrelation_var_40 == 0
    for r in stats.scale_series(flat).collect():
        assert set(r.zscore) == set(r.minmax) == {None}


def test_positions_and_totals_over_many_partitions(spark):
    rng = np.random.default_rng(2)
    rows = [("hot" if i % 3 else f"k{i % 50}", int(v), i) for i, v in enumerate(rng.permutation(3000))]
    df = spark.createDataFrame(rows, "k string, v long, i long").repartition(9)
    expected = {}
    for k in {r[0] for r in rows}:
        own, total = sorted((v, i) for key, v, i in rows if key == k), 0
        for at, (v, i) in enumerate(own):
            total += v
            expected[i] = (at, len(own), total)
    ranked = {r.i: (r.pos, r.n) for r in rank_within(df, ["k"], ["v"], size_col="n").collect()}
    totals = {r.i: (r.pos, r.cum_v) for r in running_totals(df, ["k"], ["v"], ["v"], pos_col="pos").collect()}
    assert ranked == {i: (a, n) for i, (a, n, _) in expected.items()}
    assert totals == {i: (a, t) for i, (a, _, t) in expected.items()}


def test_undeclared_columns_are_kept(spark, tmp_path):
    spark.createDataFrame([("f", 1.0, 2.0, 3)], "spectrum_filename string, wl double, intensity double, gain int").write.parquet(f"{tmp_path}/spec_points.parquet")
    assert read_table(spark, str(tmp_path), "spec_points").columns == ["spectrum_filename", "wl", "intensity", "gain"]


def test_parts_grow_with_the_points(spark, monkeypatch):
    monkeypatch.setattr("specflow.operators.ordering.TASK_ROWS", 50)
    series = _series(spark, **{f"s{i}": range(100) for i in range(20)})
    assert together(series)[0].rdd.getNumPartitions() == 40
    placed = ranked(series).withColumn("part", F.spark_partition_id())
    assert placed.groupBy("spectrum_id").agg(F.countDistinct("part").alias("parts")).where("parts > 1").isEmpty()
    assert placed.select("part").distinct().count() > 8
