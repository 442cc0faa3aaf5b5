"""Loading the project's input tables from a folder and deriving the canonical series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from specflow.operators.series import canonical_series
from specflow.sources.tables import read_table, require_tables

ENTITY_COLUMNS = ["spectrum_id", "spectrum_filename", "chip_id", "exc_wl", "layout_a", "layout_x",
                  "layout_y", "pos_x"]


def tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named tables after checking that all of them exist."""
    require_tables(folder, names)
    return [read_table(spark, folder, n) for n in names]


def series(spark: SparkSession, folder: str, roles=("train", "test")) -> DataFrame:
    """Canonical (spectrum_id, role, x, y) of the given roles."""
    pts, tr, te = tables(spark, folder, "spec_points", "spec_train", "spec_test")
    s = canonical_series(pts, tr, te)
    if set(roles) != {"train", "test"}:
        s = s.filter(s.role.isin(list(roles)))
    return s


# Reference SQL (DuckDB dialect, input tables registered as views under their names)
# for the canonical series; the per-query reference SQL texts build on it.
CANONICAL_SERIES_SQL = """
WITH files AS (
  SELECT spectrum_id, spectrum_filename, 'train' AS role FROM spec_train
  UNION ALL
  SELECT spectrum_id, spectrum_filename, 'test' AS role FROM spec_test
  WHERE spectrum_filename NOT IN (SELECT spectrum_filename FROM spec_train)
), pts AS (
  SELECT DISTINCT spectrum_filename, wl, intensity FROM spec_points
  WHERE wl IS NOT NULL AND intensity IS NOT NULL AND NOT isnan(wl) AND NOT isnan(intensity)
), series AS (
  SELECT f.spectrum_id, f.role, p.wl AS x, p.intensity AS y
  FROM pts p JOIN files f USING (spectrum_filename)
)
"""
