"""Peak and level-crossing queries over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specflow.operators import peaks as pk
from specflow.operators.entities import distinct_fits
from specflow.plans.inputs import series, tables
from specflow.session import stored

ID = "spectrum_id"


def prepared_series(spark: SparkSession, folder: str) -> DataFrame:
    """Merged, positioned series with extremes, stored once: every peak stage reads it."""
    return stored(pk.prepared(series(spark, folder)), "prepared-series")


def level_crossings(spark: SparkSession, folder: str) -> DataFrame:
    cr = pk.crossings(prepared_series(spark, folder), pk.CROSSING_LEVELS)
    return cr.select(ID, "level", "crossing_no", "x")


def peak_table(spark: SparkSession, folder: str) -> DataFrame:
    prep = prepared_series(spark, folder)
    p = pk.apexes(pk.peak_bounds(pk.crossings(prep, (0.5,))), prep)
    return p.select(ID, "peak_no", "left", "right", "apex_x", "height", "inverse_fw", "inverse_hw")


def peak_widths(spark: SparkSession, folder: str) -> DataFrame:
    prep = prepared_series(spark, folder)
    p = pk.apexes(pk.peak_bounds(pk.crossings(prep, pk.WIDTH_LEVELS)), prep)
    return pk.peak_widths(p, prep.select(ID).distinct(), pk.WIDTH_LEVELS)


def peak_steepness(spark: SparkSession, folder: str) -> DataFrame:
    prep = prepared_series(spark, folder)
    p = pk.apexes(pk.peak_bounds(pk.crossings(prep, (0.4,))), prep)
    return pk.peak_steepness(p, prep, prep.select(ID).distinct(), (1, 3, 5, 10, 15))


def peak_summary(spark: SparkSession, folder: str) -> DataFrame:
    prep = prepared_series(spark, folder)
    cr = pk.crossings(prep, (0.5,))
    p = pk.apexes(pk.peak_bounds(cr), prep)
    return pk.peak_summary(prep, cr, p)


def normalized_peak_features(spark: SparkSession, folder: str) -> DataFrame:
    return pk.normalized_peak_features(prepared_series(spark, folder))


def anchored_peak_features(spark: SparkSession, folder: str) -> DataFrame:
    (fits,) = tables(spark, folder, "fit_params")
    return pk.anchored_peak_features(prepared_series(spark, folder), distinct_fits(fits))
