"""Per-spectrum feature queries over a folder of input tables.

Each function takes (spark, folder) and returns a DataFrame keyed by spectrum_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from specflow.operators import entities as ent
from specflow.operators import stats
from specflow.operators.series import ranked
from specflow.operators.series_apply import apply_per_series, trapezoid_rule
from specflow.plans.inputs import CANONICAL_SERIES_SQL as _S
from specflow.plans.inputs import series, tables


def series_stats(spark: SparkSession, folder: str) -> DataFrame:
    return stats.series_stats(series(spark, folder))


def series_moments(spark: SparkSession, folder: str) -> DataFrame:
    return stats.series_moments(series(spark, folder))


def inverse_max(spark: SparkSession, folder: str) -> DataFrame:
    return stats.inverse_max(series(spark, folder))


def clipped_max(spark: SparkSession, folder: str) -> DataFrame:
    return stats.clipped_max(series(spark, folder))


def max_distances(spark: SparkSession, folder: str) -> DataFrame:
    return stats.max_distances(series(spark, folder))


def max_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return stats.max_ratios(series(spark, folder))


def series_features_minimal(spark: SparkSession, folder: str) -> DataFrame:
    return stats.series_features_minimal(series(spark, folder))


def series_features_custom(spark: SparkSession, folder: str) -> DataFrame:
    return stats.series_features_custom(series(spark, folder))


def windowed_mean_max(spark: SparkSession, folder: str) -> DataFrame:
    return stats.windowed_mean_max(series(spark, folder))


def series_integral(spark: SparkSession, folder: str) -> DataFrame:
    return stats.series_integral(series(spark, folder))


def intensity_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return stats.intensity_quantiles_approx(series(spark, folder))


def scale_series(spark: SparkSession, folder: str) -> DataFrame:
    return stats.scale_series(series(spark, folder))


def histogram_by_role(spark: SparkSession, folder: str) -> DataFrame:
    return ent.histogram_by_role(series(spark, folder))


def histogram_by_class(spark: SparkSession, folder: str) -> DataFrame:
    (train,) = tables(spark, folder, "spec_train")
    return ent.histogram_by_class(series(spark, folder, roles=("train",)), train)


def fitted_curve(spark: SparkSession, folder: str) -> DataFrame:
    (fits,) = tables(spark, folder, "fit_params")
    return ent.fitted_curve(series(spark, folder), fits)


def nearest_sample(spark: SparkSession, folder: str) -> DataFrame:
    (fits,) = tables(spark, folder, "fit_params")
    return ent.nearest_sample(ranked(series(spark, folder)), fits)


def subset_series(spark: SparkSession, folder: str) -> DataFrame:
    (train,) = tables(spark, folder, "spec_train")
    return ent.subset_series(series(spark, folder), train, n=500)


def series_labels(spark: SparkSession, folder: str) -> DataFrame:
    (train,) = tables(spark, folder, "spec_train")
    return ent.series_labels(series(spark, folder, roles=("train",)), train)


# Reference SQL (DuckDB) for the queries above, as independent statements of their results.

_MOMENTS = """, m AS (
  SELECT spectrum_id, count(*)::DOUBLE AS n, max(y) AS mx, min(y) AS mn, avg(y) AS mean,
         stddev_samp(y) AS sd, var_pop(y) AS vp, median(y) AS med, count(DISTINCT y) AS nun,
         CASE WHEN count(*) < 3 THEN NULL WHEN var_pop(y) = 0 THEN 0 ELSE skewness(y) END AS skew,
         CASE WHEN count(*) < 4 THEN NULL WHEN var_pop(y) = 0 THEN 0 ELSE kurtosis(y) END AS kurt,
         sum(y) AS sm
  FROM series GROUP BY spectrum_id)
"""

SERIES_STATS_SQL = _S + _MOMENTS + """
SELECT spectrum_id, mx AS spectrum_max, mn AS spectrum_min, CASE WHEN n >= 2 THEN sd END AS spectrum_std,
       mean AS spectrum_mean, med AS spectrum_median, skew AS spectrum_skew, nun AS spectrum_nunique,
       kurt AS spectrum_kurt
FROM m"""

SERIES_MOMENTS_SQL = _S + _MOMENTS + """
SELECT spectrum_id, CASE WHEN n >= 2 THEN sd END AS std, skew, kurt FROM m"""

INVERSE_MAX_SQL = _S + """
SELECT spectrum_id, 2000.0 / NULLIF(max(y), 0) AS spectrum_inverse_max FROM series GROUP BY spectrum_id"""

CLIPPED_MAX_SQL = _S + """
SELECT spectrum_id, least(max(y), 10000.0) AS max_threshed FROM series GROUP BY spectrum_id"""

MAX_DISTANCES_SQL = _S + _MOMENTS + """
SELECT spectrum_id, mx - mn AS max_min, mx - mean AS max_mean, mx - med AS max_median FROM m"""

MAX_RATIOS_SQL = _S + _MOMENTS + """
SELECT spectrum_id, mx / NULLIF(mean, 0) AS max_over_mean, mx / NULLIF(med, 0) AS max_over_median,
       abs(skew) AS abs_skew FROM m"""

SERIES_FEATURES_MINIMAL_SQL = _S + _MOMENTS + """
SELECT spectrum_id, sm AS value__sum_values, med AS value__median, mean AS value__mean, n AS value__length,
       sqrt(vp) AS value__standard_deviation, vp AS value__variance, mx AS value__maximum,
       mn AS value__minimum FROM m"""

WINDOWED_MEAN_MAX_SQL = _S + """, w AS (
  SELECT spectrum_id,
    CASE WHEN count(*) OVER w3 = 3 THEN avg(y) OVER w3 END AS m3,
    CASE WHEN count(*) OVER w5 = 5 THEN avg(y) OVER w5 END AS m5,
    CASE WHEN count(*) OVER w7 = 7 THEN avg(y) OVER w7 END AS m7,
    CASE WHEN count(*) OVER w10 = 10 THEN avg(y) OVER w10 END AS m10,
    CASE WHEN count(*) OVER w15 = 15 THEN avg(y) OVER w15 END AS m15
  FROM series
  WINDOW w3 AS (PARTITION BY spectrum_id ORDER BY x, y ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
         w5 AS (PARTITION BY spectrum_id ORDER BY x, y ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w7 AS (PARTITION BY spectrum_id ORDER BY x, y ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
         w10 AS (PARTITION BY spectrum_id ORDER BY x, y ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
         w15 AS (PARTITION BY spectrum_id ORDER BY x, y ROWS BETWEEN 14 PRECEDING AND CURRENT ROW))
SELECT spectrum_id, max(m3) AS windowed_mean_max_ws_3, max(m5) AS windowed_mean_max_ws_5,
       max(m7) AS windowed_mean_max_ws_7, max(m10) AS windowed_mean_max_ws_10, max(m15) AS windowed_mean_max_ws_15
FROM w GROUP BY spectrum_id"""

SERIES_INTEGRAL_SQL = _S + """, mx AS (
  SELECT spectrum_id, x, avg(y) AS y FROM series GROUP BY spectrum_id, x
), r AS (
  SELECT spectrum_id, x, y, row_number() OVER (PARTITION BY spectrum_id ORDER BY x) - 1 AS pos,
         count(*) OVER (PARTITION BY spectrum_id) AS n,
         lead(x, 1) OVER (PARTITION BY spectrum_id ORDER BY x) AS x1,
         lead(y, 1) OVER (PARTITION BY spectrum_id ORDER BY x) AS y1,
         lead(x, 2) OVER (PARTITION BY spectrum_id ORDER BY x) AS x2,
         lead(y, 2) OVER (PARTITION BY spectrum_id ORDER BY x) AS y2
  FROM mx
), p AS (
  SELECT *, x1 - x AS h0, x2 - x1 AS h1 FROM r
), q AS (
  SELECT spectrum_id, pos, n,
    CASE WHEN pos + 2 < n THEN (h0 + h1) / 6 * (y * (2 - h1 / h0) + y1 * (h0 + h1) * (h0 + h1) / (h0 * h1)
                                                + y2 * (2 - h0 / h1)) END AS panel,
    CASE WHEN pos + 1 < n THEN h0 * (y + y1) / 2 END AS trap
  FROM p
), a AS (
  SELECT spectrum_id, any_value(n) AS n,
    sum(CASE WHEN pos % 2 = 0 THEN panel END) AS s_even, sum(CASE WHEN pos % 2 = 1 THEN panel END) AS s_odd,
    sum(trap) AS trapezoid, sum(CASE WHEN pos = 0 THEN trap END) AS t_first,
    sum(CASE WHEN pos = n - 2 THEN trap END) AS t_last
  FROM q GROUP BY spectrum_id
)
SELECT spectrum_id,
  CASE WHEN n = 1 THEN 0.0 WHEN n = 2 THEN trapezoid WHEN n % 2 = 1 THEN s_even
       ELSE 0.5 * (coalesce(s_even, 0) + t_last + t_first + coalesce(s_odd, 0)) END AS simpson,
  coalesce(trapezoid, 0.0) AS trapezoid
FROM a"""

HISTOGRAM_BY_ROLE_SQL = _S + """, v AS (
  SELECT spectrum_id, role, max(y) AS v FROM series GROUP BY spectrum_id, role
), e AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
b AS (
  SELECT role, CASE WHEN hi = lo THEN 1 ELSE least(floor((v - lo) / ((hi - lo) / 20))::INT + 1, 20) END AS bin
  FROM v, e
), grid AS (
  SELECT role, bin, lo + (bin - 1) * (hi - lo) / 20 AS lower,
         CASE WHEN bin = 20 THEN hi ELSE lo + bin * (hi - lo) / 20 END AS upper
  FROM (VALUES ('train'), ('test')) r(role), range(1, 21) t(bin), e
)
SELECT g.role, g.bin::INT AS bin, g.lower, g.upper, count(b.bin) AS count
FROM grid g LEFT JOIN b ON g.role = b.role AND g.bin = b.bin
GROUP BY g.role, g.bin, g.lower, g.upper"""

HISTOGRAM_BY_CLASS_SQL = _S + """, v AS (
  SELECT s.spectrum_id, t.target, max(y) AS v FROM series s JOIN spec_train t USING (spectrum_id)
  WHERE s.role = 'train' GROUP BY s.spectrum_id, t.target
), e AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
b AS (
  SELECT target, CASE WHEN hi = lo THEN 1 ELSE least(floor((v - lo) / ((hi - lo) / 20))::INT + 1, 20) END AS bin
  FROM v, e
), tot AS (SELECT target, count(*) AS c FROM v GROUP BY target),
grid AS (
  SELECT tot.target, bin, lo + (bin - 1) * (hi - lo) / 20 AS lower,
         CASE WHEN bin = 20 THEN hi ELSE lo + bin * (hi - lo) / 20 END AS upper, c
  FROM tot, range(1, 21) t(bin), e
)
SELECT g.target, g.bin::INT AS bin, g.lower, g.upper, count(b.bin) / any_value(g.c) AS share
FROM grid g LEFT JOIN b ON g.target = b.target AND g.bin = b.bin
GROUP BY g.target, g.bin, g.lower, g.upper"""

FITTED_CURVE_SQL = _S + """, f AS (
  SELECT DISTINCT ON (spectrum_id) * FROM fit_params
), j AS (
  SELECT s.spectrum_id, s.x, s.y,
    params1 / (pi() * params3 * (1 + ((s.x - params2) / params3) ^ 2))
    + params4 / (pi() * params6 * (1 + ((s.x - params5) / params6) ^ 2)) AS fx
  FROM series s JOIN f USING (spectrum_id)
  WHERE params1 IS NOT NULL AND params2 IS NOT NULL AND params3 IS NOT NULL AND params4 IS NOT NULL
    AND params5 IS NOT NULL AND params6 IS NOT NULL
)
SELECT spectrum_id, x, y, fx * max(y) OVER w / NULLIF(max(fx) OVER w, 0) AS fitted
FROM j WINDOW w AS (PARTITION BY spectrum_id)"""

NEAREST_SAMPLE_SQL = _S + """, r AS (
  SELECT *, row_number() OVER (PARTITION BY spectrum_id ORDER BY x, y) - 1 AS pos FROM series
), f AS (SELECT DISTINCT ON (spectrum_id) spectrum_id, params2 AS anchor FROM fit_params),
c AS (
  SELECT r.spectrum_id, anchor, x, y, pos::INT AS index, abs(x - anchor) AS distance,
         row_number() OVER (PARTITION BY r.spectrum_id ORDER BY abs(x - anchor), x, y) AS k
  FROM r JOIN f USING (spectrum_id) WHERE anchor IS NOT NULL
)
SELECT spectrum_id, anchor, x, y, index, distance FROM c WHERE k = 1"""

SUBSET_SERIES_SQL = _S + """, ids AS (
  SELECT DISTINCT spectrum_id FROM series WHERE spectrum_id IN (SELECT spectrum_id FROM spec_train)
  ORDER BY spectrum_id LIMIT 500
)
SELECT spectrum_id, x, y FROM series WHERE spectrum_id IN (SELECT spectrum_id FROM ids)"""

SERIES_LABELS_SQL = _S + """
SELECT t.spectrum_id, t.target, count(s.y) AS n_points, avg(s.y) AS mean_y
FROM spec_train t LEFT JOIN (SELECT * FROM series WHERE role = 'train') s USING (spectrum_id)
GROUP BY t.spectrum_id, t.target"""

SERIES_FEATURES_CUSTOM_SQL = _S + """, r AS (
  SELECT spectrum_id, y, row_number() OVER (PARTITION BY spectrum_id ORDER BY x, y) - 1 AS pos FROM series
), m AS (
  SELECT spectrum_id, sum(y * y) AS abs_energy, avg(y) AS mu, var_pop(y) AS v, count(*) AS n
  FROM series GROUP BY spectrum_id
), lags AS (
  SELECT a.spectrum_id, l.lag, sum((a.y - m.mu) * (b.y - m.mu)) / ((m.n - l.lag) * m.v) AS ac
  FROM r a JOIN m USING (spectrum_id), range(1, 41) l(lag), r b
  WHERE b.spectrum_id = a.spectrum_id AND b.pos = a.pos + l.lag AND m.v > 0
  GROUP BY a.spectrum_id, l.lag, m.n, m.v
)
SELECT m.spectrum_id, m.abs_energy,
  CASE WHEN m.v = 0 OR m.n = 1 THEN 0.0 ELSE (SELECT median(ac) FROM lags WHERE lags.spectrum_id = m.spectrum_id) END
    AS agg_autocorrelation_median_40,
  CASE WHEN m.v = 0 OR m.n = 1 THEN 0.0 ELSE (SELECT var_pop(ac) FROM lags WHERE lags.spectrum_id = m.spectrum_id) END
    AS agg_autocorrelation_var_40
FROM m"""


def series_apply(spark: SparkSession, folder: str) -> DataFrame:
    """A user rule applied to every spectrum in bounded chunks: here the trapezoid
    area under intensity over wavelength (points in (x, y) order), one value per series."""
    return apply_per_series(series(spark, folder), trapezoid_rule, "value double", halo=1,
                            combine={"value": "sum"})


SERIES_APPLY_SQL = _S + """, r AS (
  SELECT spectrum_id, x, y, lead(x) OVER w AS x1, lead(y) OVER w AS y1
  FROM series WINDOW w AS (PARTITION BY spectrum_id ORDER BY x, y)
)
SELECT spectrum_id, coalesce(sum((x1 - x) * (y + y1) / 2), 0.0) AS value FROM r GROUP BY spectrum_id"""
