"""Operators checked against brute-force answers on small rows built here, including
odd rows (nulls, NaN, a hot key holding a third of the data)."""

import functools
import math
import os
import shutil
import tempfile

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from oracle import compare, duck
from specflow.operators import  stats
from specflow.operators.ordering import place_groups, rank_within, running_totals
from specflow.streaming import jobs


def test_rank_within_handles_a_hot_key_under_any_partitioning(spark):
    rows = [("hot", float(i), float(i % 7)) for i in range(300)]
    rows += [(f"k{i % 40}", float(i), float(-i)) for i in range(600)]
    df = spark.createDataFrame(rows, "key string, x double, y double")
    pdf = pd.DataFrame(rows, columns=["key", "x", "y"])
    pdf["want"] = pdf.sort_values(["key", "x"]).groupby("key").cumcount()
    for parts in (1, 3, 17):
        got = rank_within(df.repartition(parts), ["key"], ["x"], pos_col="pos", size_col="n").toPandas()
        m = got.merge(pdf, on=["key", "x", "y"])
        assert len(m) == len(pdf)
        assert (m["pos"] == m["want"]).all()
        assert (m["n"] == m.groupby("key")["x"].transform("size")).all()


def test_running_totals_match_cumulative_sums(spark):
    rows = [("a" if i % 3 else "b", i, float(i % 5)) for i in range(500)]
    df = spark.createDataFrame(rows, "key string, t int, v double")
    got = running_totals(df.repartition(7), ["key"], ["t"], ["v"]).toPandas().sort_values(["key", "t"])
    pdf = pd.DataFrame(rows, columns=["key", "t", "v"]).sort_values(["key", "t"])
    pdf["cum_v"] = pdf.groupby("key")["v"].cumsum()
    assert all(math.isclose(a, b) for a, b in zip(got["cum_v"], pdf["cum_v"]))


def _shuffles(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange " in line and "BroadcastExchange" not in line]


def test_groups_are_placed_alike_whether_short_or_long(spark):
    rows = [("a" if i % 3 else f"k{i % 9}", i, float(i % 5)) for i in range(300)] + [(None, 1, 1.0)]
    df = spark.createDataFrame(rows, "key string, t int, v double")
    pdf = pd.DataFrame(rows, columns=["key", "t", "v"]).dropna(subset="key").sort_values(["key", "t"], ignore_index=True)
    groups = pdf.groupby("key")
    for most in (1000, 50, 1):  # no long group, one, all
        got = place_groups(df.repartition(7), ["key"], ["t"], size_col="n", sums=["v"], most=most).toPandas()
        got = got.sort_values(["key", "t"], ignore_index=True)
        assert got["t"].tolist() == pdf["t"].tolist()
        assert got["pos"].tolist() == groups.cumcount().tolist()
        assert got["n"].tolist() == groups["t"].transform("size").tolist()
        assert got["cum_v"].tolist() == groups["v"].cumsum().tolist()
    placed = place_groups(df, ["key"], ["t"], size_col="n")
    assert len(_shuffles(placed.groupBy("key").agg(F.max("pos")))) == 1


def test_series_statistics_compute_the_series_once(spark, tmp_path, monkeypatch):
    curves = {"a": [3.0, 1.0, 1.0, 8.0, 3.0, -0.0, 0.0], "b": [2.0, 2.0, 2.0, 2.0], "c": [5.0], "d": [4.0, 9.0], None: [1.0, 2.0],
              "long": [float(i * i % 17) for i in range(40)], "gaps": [None, None, 6.0, 2.0, 6.0], "empty": [None, None]}
    rows = [(k, float(i), y) for k, ys in curves.items() for i, y in enumerate(ys)]
    spark.createDataFrame(rows, "spectrum_id string, x double, y double").repartition(3).write.parquet(str(tmp_path / "points"))
    series = spark.read.parquet(str(tmp_path / "points"))
    short = stats.series_stats(series)
    assert not set(series.inputFiles()) & set(short.inputFiles())  # only the stored copy is read again
    monkeypatch.setattr(stats, "place_groups", functools.partial(place_groups, most=20))
    spread = stats.series_stats(series)
    pdf = pd.DataFrame(rows, columns=["spectrum_id", "x", "y"])
    want = pdf.groupby("spectrum_id")["y"].agg(["max", "min", "std", "mean", "median", "skew", "nunique", pd.Series.kurt])
    for got in (short, spread):
        got = got.toPandas().set_index("spectrum_id")
        assert sorted(got.index) == sorted(want.index)
        assert got["spectrum_nunique"].to_dict() == want["nunique"].to_dict()
        assert got.loc["gaps", "spectrum_median"] == 2.0  # points without a value have a place before the others
        full = want.drop(["gaps", "empty"])
        assert abs(got.loc[full.index].to_numpy(float) - full.to_numpy(float))[full.notna()].max() < 1e-9
        assert (got.loc[full.index].isna().to_numpy() == full.isna().to_numpy()).all()


def test_daily_counts_keep_late_rows(spark, small_dir):
    scratch = tempfile.mkdtemp(prefix="daily-test-")
    try:
        src = os.path.join(scratch, "uploads")
        os.makedirs(src)
        table = pq.read_table(os.path.join(small_dir, "spectrum_files.parquet"))
        half = table.num_rows // 2
        pq.write_table(table.slice(0, half), os.path.join(src, "a.parquet"))
        pq.write_table(table.slice(half), os.path.join(src, "b.parquet"))
        got = jobs.daily_upload_stream(spark, small_dir, out=os.path.join(scratch, "out"), source=src,
                                       max_files_per_trigger=1).toPandas()
        want = duck(small_dir, jobs.DAILY_UPLOADS_SQL)
        assert compare(got, want, ["day"]) == []
    finally:
        shutil.rmtree(scratch)
