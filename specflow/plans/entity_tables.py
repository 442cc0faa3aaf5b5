"""Entity-table queries: fit parameters, stacking, summaries, validation, uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from specflow.operators import entities as ent
from specflow.plans.inputs import tables
from specflow.session import scratch_path


def attach_fit_params(spark: SparkSession, folder: str) -> DataFrame:
    return ent.attach_fit_params(*tables(spark, folder, "spec_train", "spec_test", "fit_params"))


def missing_fit_params(spark: SparkSession, folder: str) -> DataFrame:
    return ent.missing_fit_params(*tables(spark, folder, "spec_train", "spec_test", "fit_params"))


def stack_with_origin(spark: SparkSession, folder: str) -> DataFrame:
    return ent.stack_with_origin(*tables(spark, folder, "spec_train", "spec_test"))


def fit_param_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return ent.fit_param_ratios(*tables(spark, folder, "fit_params"))


def class_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ent.class_summary(*tables(spark, folder, "spec_train", "fit_params"))


def validate_spectra(spark: SparkSession, folder: str) -> DataFrame:
    pts, tr, te = tables(spark, folder, "spec_points", "spec_train", "spec_test")
    return ent.validate_spectra(pts, tr, te)


def upload_status(spark: SparkSession, folder: str) -> DataFrame:
    tr, te, files, pts = tables(spark, folder, "spec_train", "spec_test", "spectrum_files", "spec_points")
    return ent.upload_status(tr, te, files, pts)


def label_encode(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Codes of categories by their rank in training; test values unknown there are written to ``unseen_values``."""
    encoded, unseen = ent.label_encode(*tables(spark, folder, "spec_train", "spec_test"))
    unseen.coalesce(1).write.mode("overwrite").json(f"{store or scratch_path(spark, 'label-encode')}/unseen_values")
    return encoded


def fit_feature_block(spark: SparkSession, folder: str) -> DataFrame:
    return ent.standardise_fit_params(*tables(spark, folder, "spec_train", "spec_test", "fit_params"))


# Reference SQL (DuckDB) for the queries above.
_ENTITIES = """
WITH ent AS (
  SELECT spectrum_id, spectrum_filename, 'train' AS role, chip_id, target FROM spec_train
  UNION ALL
  SELECT spectrum_id, spectrum_filename, 'test' AS role, chip_id, NULL::TINYINT FROM spec_test
), fits AS (SELECT DISTINCT ON (spectrum_id) * FROM fit_params)
"""

ATTACH_FIT_PARAMS_SQL = _ENTITIES + """
SELECT e.spectrum_id, role, chip_id, target, params0, params1, params2, params3, params4, params5, params6, rms, beta
FROM ent e LEFT JOIN fits USING (spectrum_id)"""

MISSING_FIT_PARAMS_SQL = _ENTITIES + """
SELECT DISTINCT spectrum_id, 'no_fit' AS side, role FROM ent
WHERE spectrum_id NOT IN (SELECT spectrum_id FROM fit_params)
UNION ALL
SELECT DISTINCT spectrum_id, 'no_entity', NULL FROM fit_params
WHERE spectrum_id NOT IN (SELECT spectrum_id FROM ent)"""

STACK_WITH_ORIGIN_SQL = """
SELECT spectrum_id, spectrum_filename, chip_id, exc_wl, layout_a, layout_x, layout_y, pos_x, 0 AS is_test FROM spec_train
UNION ALL
SELECT spectrum_id, spectrum_filename, chip_id, exc_wl, layout_a, layout_x, layout_y, pos_x, 1 FROM spec_test"""

FIT_PARAM_RATIOS_SQL = _ENTITIES + """
SELECT spectrum_id, abs(params2 - params5) AS peak_distance, params1 / NULLIF(params4, 0) AS cavity_ratio,
       params1 / NULLIF(params3, 0) AS peak_area_ratio FROM fits"""

CLASS_SUMMARY_SQL = _ENTITIES + """
SELECT target, count(*) AS n, count(*) / sum(count(*)) OVER () AS share, avg(pos_x) AS mean_pos_x,
       avg(params1) AS mean_params1, avg(params3) AS mean_params3
FROM spec_train LEFT JOIN fits USING (spectrum_id) GROUP BY target"""

VALIDATE_SPECTRA_SQL = _ENTITIES + """, per AS (
  SELECT spectrum_filename, count(*) AS n_rows,
         count(*) FILTER (WHERE wl IS NULL OR intensity IS NULL) AS n_null,
         count(*) FILTER (WHERE isnan(intensity)) AS n_nan
  FROM spec_points GROUP BY spectrum_filename
), d AS (
  SELECT spectrum_filename, count(*) AS n_distinct,
         count(*) FILTER (WHERE wl IS NOT NULL AND intensity IS NOT NULL AND NOT isnan(wl)
                          AND NOT isnan(intensity)) AS n_valid
  FROM (SELECT DISTINCT spectrum_filename, wl, intensity FROM spec_points) GROUP BY spectrum_filename
)
SELECT spectrum_id, role, coalesce(n_rows, 0) AS n_rows, coalesce(n_null, 0) AS n_null,
       coalesce(n_nan, 0) AS n_nan, coalesce(n_rows - n_distinct, 0) AS n_repeated,
       coalesce(n_valid, 0) AS n_valid, coalesce(n_rows, 0) = 0 AS missing, coalesce(n_valid, 0) < 511 AS short
FROM ent LEFT JOIN per USING (spectrum_filename) LEFT JOIN d USING (spectrum_filename)"""

UPLOAD_STATUS_SQL = _ENTITIES + """, log AS (SELECT DISTINCT * FROM spectrum_files),
per AS (
  SELECT spectrum_filename, count(*) AS n, count(*) FILTER (WHERE checksum_ok) AS ok_uploads,
         max(uploaded_at) FILTER (WHERE checksum_ok) AS last_ok_upload
  FROM log GROUP BY spectrum_filename
), hp AS (SELECT DISTINCT spectrum_filename, true AS has_points FROM spec_points)
SELECT spectrum_id, coalesce(ok_uploads, 0) AS ok_uploads, last_ok_upload,
       coalesce(has_points, false) AS has_points,
       CASE WHEN n IS NULL THEN 'no_upload' WHEN coalesce(ok_uploads, 0) = 0 THEN 'corrupt'
            WHEN has_points IS NULL THEN 'no_data' ELSE 'ok' END AS status
FROM ent LEFT JOIN per USING (spectrum_filename) LEFT JOIN hp USING (spectrum_filename)"""

LABEL_ENCODE_SQL = _ENTITIES + """, e AS (
  SELECT spectrum_id, 'train' AS role, chip_id, exc_wl, layout_a FROM spec_train
  UNION ALL SELECT spectrum_id, 'test', chip_id, exc_wl, layout_a FROM spec_test
), c1 AS (SELECT chip_id, (row_number() OVER (ORDER BY chip_id) - 1)::INT AS code
          FROM (SELECT DISTINCT chip_id FROM spec_train WHERE chip_id IS NOT NULL)),
c2 AS (SELECT exc_wl, (row_number() OVER (ORDER BY exc_wl) - 1)::INT AS code
       FROM (SELECT DISTINCT exc_wl FROM spec_train WHERE exc_wl IS NOT NULL)),
c3 AS (SELECT layout_a, (row_number() OVER (ORDER BY layout_a) - 1)::INT AS code
       FROM (SELECT DISTINCT layout_a FROM spec_train WHERE layout_a IS NOT NULL))
SELECT spectrum_id, role, c1.code AS chip_id_code, c2.code AS exc_wl_code, c3.code AS layout_a_code
FROM e LEFT JOIN c1 USING (chip_id) LEFT JOIN c2 USING (exc_wl) LEFT JOIN c3 USING (layout_a)"""

FIT_FEATURE_BLOCK_SQL = _ENTITIES + """, rows AS (
  SELECT e.spectrum_id, e.role, params1, params3, params4, params6 FROM ent e LEFT JOIN fits USING (spectrum_id)
), s AS (
  SELECT avg(params1) m1, stddev_samp(params1) s1, avg(params3) m3, stddev_samp(params3) s3,
         avg(params4) m4, stddev_samp(params4) s4, avg(params6) m6, stddev_samp(params6) s6
  FROM rows WHERE role = 'train'
)
SELECT spectrum_id, role, (params1 - m1) / NULLIF(s1, 0) AS params1_z, (params3 - m3) / NULLIF(s3, 0) AS params3_z,
       (params4 - m4) / NULLIF(s4, 0) AS params4_z, (params6 - m6) / NULLIF(s6, 0) AS params6_z
FROM rows, s"""
