"""Feature-table queries: the spectrum feature table, column pruning, importance
rankings and table checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specflow.operators import selection, stats
from specflow.operators.entities import FIT_COLUMNS, distinct_fits, entities
from specflow.operators.series import canonical_series
from specflow.plans.inputs import tables

ID = "spectrum_id"
STAT_COLUMNS = ["spectrum_max", "spectrum_min", "spectrum_std", "spectrum_mean", "spectrum_median",
                "spectrum_skew", "spectrum_nunique", "spectrum_kurt"]
ENTITY_NUMERIC = ["exc_wl", "layout_a", "layout_x", "layout_y", "pos_x"]
BASIC_FEATURES = STAT_COLUMNS + FIT_COLUMNS + ENTITY_NUMERIC


def basic_feature_table(spark: SparkSession, folder: str, roles=("train", "test")) -> DataFrame:
    """One row per entity of the given roles: series_stats, fit parameters and numeric
    entity columns, all as double, plus role and target."""
    pts, tr, te, fits = tables(spark, folder, "spec_points", "spec_train", "spec_test", "fit_params")
    st = stats.series_stats(canonical_series(pts, tr, te))
    ent = entities(tr, te).filter(F.col("role").isin(list(roles)))
    j = ent.join(st, ID, "left").join(distinct_fits(fits).select(ID, *FIT_COLUMNS), ID, "left")
    return j.select(ID, "role", "target", *[F.col(c).cast("double").alias(c) for c in BASIC_FEATURES])


def drop_constant(spark: SparkSession, folder: str) -> DataFrame:
    return selection.constant_columns(basic_feature_table(spark, folder), BASIC_FEATURES)


def drop_duplicate_columns(spark: SparkSession, folder: str) -> DataFrame:
    return selection.duplicate_columns(basic_feature_table(spark, folder), BASIC_FEATURES)


def drop_correlated(spark: SparkSession, folder: str) -> DataFrame:
    return selection.correlated_columns(basic_feature_table(spark, folder), BASIC_FEATURES, threshold=0.995)


def check_feature_tables(spark: SparkSession, folder: str) -> DataFrame:
    lt, le, st, se = tables(spark, folder, "listing_train", "listing_test", "spec_train", "spec_test")
    diff = selection.column_differences([
        ("listings", lt, le, "price", "listing_train", "listing_test"),
        ("spectra", st, se, "target", "spec_train", "spec_test")])
    return spark.createDataFrame(diff, "pair string, column_name string, missing_from string")


def drop_by_importance(spark: SparkSession, folder: str) -> DataFrame:
    t = basic_feature_table(spark, folder, roles=("train",))
    imp = selection.pearson_importance(t, BASIC_FEATURES, "target")
    return selection.keep_by_importance(imp, n_remains=0.1)


def top_features(spark: SparkSession, folder: str) -> DataFrame:
    t = basic_feature_table(spark, folder, roles=("train",)).cache()
    p = selection.top_k(selection.pearson_importance(t, BASIC_FEATURES, "target"), "pearson", 50)
    s = selection.top_k(selection.spearman_importance(t, BASIC_FEATURES, "target", ID), "spearman", 50)
    return p.unionByName(s)


CHECK_FEATURE_TABLES_SQL = """
SELECT 'listings' AS pair, 'train_id' AS column_name, 'listing_test' AS missing_from
UNION ALL SELECT 'listings', 'test_id', 'listing_train'"""
