"""Entity-level operators: fit parameters, entity tables, class summaries,
histograms, fitted curves, anchors, data validation and upload status."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from specflow.operators.ordering import rank_within
from specflow.operators.series import entity_files, together, valid_point

ID = "spectrum_id"
FIT_COLUMNS = ["params0", "params1", "params2", "params3", "params4", "params5", "params6", "rms", "beta"]


def distinct_fits(fit_params: DataFrame) -> DataFrame:
    """fit_params with repeated deliveries of one spectrum's row counted once."""
    return fit_params.dropDuplicates([ID])


def entities(train: DataFrame, test: DataFrame) -> DataFrame:
    """Train and test entity rows with a role column; test target is null."""
    tr = train.withColumn("role", F.lit("train"))
    te = test.withColumn("role", F.lit("test")).withColumn("target", F.lit(None).cast("tinyint"))
    return tr.unionByName(te)


def attach_fit_params(train: DataFrame, test: DataFrame, fit_params: DataFrame) -> DataFrame:
    """Left join of each entity to its (deduplicated) fit parameters."""
    ent = entities(train, test).select(ID, "role", "chip_id", "target")
    return ent.join(distinct_fits(fit_params).select(ID, *FIT_COLUMNS), ID, "left")


def missing_fit_params(train: DataFrame, test: DataFrame, fit_params: DataFrame) -> DataFrame:
    """Entities without a fit row (side no_fit) and fit rows naming no entity (no_entity)."""
    ent = entities(train, test).select(ID, "role").dropDuplicates([ID])
    fits = fit_params.select(ID).distinct()
    no_fit = ent.join(fits, ID, "left_anti").select(ID, F.lit("no_fit").alias("side"), "role")
    no_ent = fits.join(ent, ID, "left_anti").select(ID, F.lit("no_entity").alias("side"),
                                                    F.lit(None).cast("string").alias("role"))
    return no_fit.unionByName(no_ent)


def stack_with_origin(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union of train (is_test 0) and test (is_test 1) over their shared columns."""
    shared = [c for c in train.columns if c in set(test.columns)]
    return (train.select(*shared, F.lit(0).alias("is_test"))
            .unionByName(test.select(*shared, F.lit(1).alias("is_test"))))


def fit_param_ratios(fit_params: DataFrame) -> DataFrame:
    """peak_distance = |params2 - params5|, cavity_ratio = params1 / params4,
    peak_area_ratio = params1 / params3; nulls and zero divisors give null."""
    f = distinct_fits(fit_params)
    return f.select(ID, F.abs(F.col("params2") - F.col("params5")).alias("peak_distance"),
                    F.try_divide("params1", "params4").alias("cavity_ratio"),
                    F.try_divide("params1", "params3").alias("peak_area_ratio"))


def class_summary(train: DataFrame, fit_params: DataFrame) -> DataFrame:
    """Per target: count, share of all spectra and means of pos_x, params1, params3."""
    j = train.join(distinct_fits(fit_params).select(ID, "params1", "params3"), ID, "left")
    per = j.groupBy("target").agg(F.count(F.lit(1)).alias("n"), F.avg("pos_x").alias("mean_pos_x"),
                                  F.avg("params1").alias("mean_params1"), F.avg("params3").alias("mean_params3"))
    total = F.sum("n").over(Window.partitionBy())  # one row per class value: tiny
    return per.select("target", "n", (F.col("n") / total).alias("share"), "mean_pos_x", "mean_params1", "mean_params3")


def _bins(values: DataFrame, group: str, bins: int, edges: DataFrame) -> DataFrame:
    """Equal-width bin counts of ``v`` per group on shared edges (lo, hi)."""
    w = (F.col("hi") - F.col("lo")) / bins
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("v") - F.col("lo")) / w).cast("int") + 1, F.lit(bins)))
    counted = values.crossJoin(F.broadcast(edges)).withColumn("bin", b).groupBy(group, "bin").agg(
        F.count(F.lit(1)).alias("count"))
    return counted


def _frame(groups: DataFrame, group: str, bins: int, edges: DataFrame) -> DataFrame:
    spark = groups.sparkSession
    grid = groups.crossJoin(spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")))
    w = (F.col("hi") - F.col("lo")) / bins
    return grid.crossJoin(F.broadcast(edges)).select(
        group, "bin", (F.col("lo") + (F.col("bin") - 1) * w).alias("lower"),
        F.when(F.col("bin") == bins, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * w).alias("upper"))


def histogram_by_group(values: DataFrame, group: str, groups: DataFrame, bins: int = 20) -> DataFrame:
    """Counts of per-entity values ``v`` in ``bins`` equal-width bins on edges shared
    by all groups. ``groups`` lists every group value to report (empty bins give 0).

    The edge table and the group-by-bin grid are a single row and groups x bins rows,
    bounded by the parameters, so broadcasting them is safe.
    """
    edges = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    counts = _bins(values, group, bins, edges)
    frame = _frame(groups, group, bins, edges)
    return (frame.join(counts, [group, "bin"], "left")
            .select(group, "bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def histogram_by_role(series: DataFrame, bins: int = 20) -> DataFrame:
    v = series.groupBy(ID, "role").agg(F.max("y").alias("v"))
    spark = series.sparkSession
    roles = spark.createDataFrame([("train",), ("test",)], "role string")
    return histogram_by_group(v, "role", roles, bins)


def histogram_by_class(series: DataFrame, train: DataFrame, bins: int = 20) -> DataFrame:
    v = (series.filter(F.col("role") == "train").groupBy(ID).agg(F.max("y").alias("v"))
         .join(train.select(ID, "target"), ID))
    classes = v.select("target").distinct()
    h = histogram_by_group(v, "target", classes, bins)
    tot = v.groupBy("target").agg(F.count(F.lit(1)).alias("_tot"))
    return h.join(tot, "target").select("target", "bin", "lower", "upper",
                                       (F.col("count") / F.col("_tot")).alias("share"))


def lorentz(x, c, g):
    """Cauchy density 1 / (pi g (1 + ((x - c) / g)^2))."""
    u = F.try_divide(x - c, g)
    return F.try_divide(F.lit(1.0), F.lit(math.pi) * g * (F.lit(1.0) + u * u))


def fitted_curve(series: DataFrame, fit_params: DataFrame) -> DataFrame:
    """Two-Lorentzian fit evaluated at each measured x, rescaled to the measured maximum."""
    f = distinct_fits(fit_params).select(ID, "params1", "params2", "params3", "params4", "params5", "params6")
    usable = f.dropna()
    j = together(series.select(ID, "x", "y"))[0].join(usable, ID)
    fx = (F.col("params1") * lorentz(F.col("x"), F.col("params2"), F.col("params3"))
          + F.col("params4") * lorentz(F.col("x"), F.col("params5"), F.col("params6")))
    j = j.withColumn("_f", fx)
    mx = j.groupBy(ID).agg(F.max("y").alias("_my"), F.max("_f").alias("_mf"))
    return (j.join(mx, ID)
            .select(ID, "x", "y", F.try_divide(F.col("_f") * F.col("_my"), F.col("_mf")).alias("fitted")))


def nearest_sample(ranked_series: DataFrame, fit_params: DataFrame) -> DataFrame:
    """The point nearest each spectrum's anchor (params2), ties to smaller x then y.

    ``ranked_series`` carries the 0-based position ``pos``. The pick is a grouped
    min_by, which aggregates partially on the map side.
    """
    a = distinct_fits(fit_params).select(ID, F.col("params2").alias("anchor")).filter(F.col("anchor").isNotNull())
    j = ranked_series.join(a, ID).withColumn("distance", F.abs(F.col("x") - F.col("anchor")))
    best = j.groupBy(ID).agg(F.min_by(F.struct("anchor", "x", "y", "pos", "distance"),
                                      F.struct("distance", "x", "y")).alias("_b"))
    return best.select(ID, "_b.anchor", "_b.x", "_b.y", F.col("_b.pos").cast("int").alias("index"), "_b.distance")


def subset_series(series: DataFrame, train: DataFrame, n: int = 500) -> DataFrame:
    """All points of the ``n`` smallest train spectrum ids that have a valid point.

    The id pick is a top-n over distinct ids (a bounded sort), then a semi join.
    """
    ids = series.select(ID).distinct().join(train.select(ID), ID, "left_semi").orderBy(ID).limit(n)
    return series.join(ids, ID, "left_semi").select(ID, "x", "y")


def series_labels(series: DataFrame, train: DataFrame) -> DataFrame:
    """One row per train spectrum with target, point count and mean y."""
    agg = series.groupBy(ID).agg(F.count(F.lit(1)).alias("n_points"), F.avg("y").alias("mean_y"))
    return (train.select(ID, "target").join(agg, ID, "left")
            .select(ID, "target", F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"), "mean_y"))


def validate_spectra(points: DataFrame, train: DataFrame, test: DataFrame) -> DataFrame:
    """Per entity: raw, null, NaN, repeated and valid point counts, missing and short flags.

    One grouped pass over the raw points per file (distinct rows via a second small
    aggregation keyed by (file, wl, intensity)), then a left join from the entities.
    """
    per_row = points.groupBy("spectrum_filename", "wl", "intensity").agg(F.count(F.lit(1)).alias("_c"))
    null = F.col("wl").isNull() | F.col("intensity").isNull()
    per_file = per_row.groupBy("spectrum_filename").agg(
        F.sum("_c").alias("n_rows"),
        F.sum(F.when(null, F.col("_c")).otherwise(0)).alias("n_null"),
        F.sum(F.when(F.isnan("intensity"), F.col("_c")).otherwise(0)).alias("n_nan"),
        (F.sum("_c") - F.count(F.lit(1))).alias("n_repeated"),
        F.sum(F.when(valid_point(), 1).otherwise(0)).alias("n_valid"))
    ent = entities(train, test).select(ID, "role", "spectrum_filename")
    j = ent.join(per_file, "spectrum_filename", "left")
    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)

    out = j.select(ID, "role", z("n_rows"), z("n_null"), z("n_nan"), z("n_repeated"), z("n_valid"))
    return out.withColumn("missing", F.col("n_rows") == 0).withColumn("short", F.col("n_valid") < 511)


def upload_status(train: DataFrame, test: DataFrame, files: DataFrame, points: DataFrame) -> DataFrame:
    """Per entity: intact uploads, last intact upload, presence of points and a status."""
    log = files.dropDuplicates()
    per = log.groupBy("spectrum_filename").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.when(F.col("checksum_ok"), 1).otherwise(0)).alias("ok_uploads"),
        F.max(F.when(F.col("checksum_ok"), F.col("uploaded_at"))).alias("last_ok_upload"))
    has = points.select("spectrum_filename").distinct().withColumn("has_points", F.lit(True))
    ent = entities(train, test).select(ID, "spectrum_filename")
    j = ent.join(per, "spectrum_filename", "left").join(has, "spectrum_filename", "left")
    ok = F.coalesce("ok_uploads", F.lit(0)).cast("long")
    hp = F.coalesce("has_points", F.lit(False))
    status = (F.when(F.col("_rows").isNull(), F.lit("no_upload"))
              .when(ok == 0, F.lit("corrupt"))
              .when(~hp, F.lit("no_data"))
              .otherwise(F.lit("ok")))
    return j.select(ID, ok.alias("ok_uploads"), "last_ok_upload", hp.alias("has_points"), status.alias("status"))


def label_encode(train: DataFrame, test: DataFrame, columns=("chip_id", "exc_wl", "layout_a")):
    """Per column, codes 0..k-1 for the sorted distinct train values in their own type.

    Returns (encoded, unseen): the encoded entity rows and a report of test values
    absent from train per column.
    """
    ent = entities(train, test).select(ID, "role", *columns)
    out = ent
    unseen = None
    for c in columns:
        vals = train.select(c).filter(F.col(c).isNotNull()).distinct()
        codes = rank_within(vals, [], [c], pos_col="_code").select(c, F.col("_code").cast("int").alias(f"{c}_code"))
        out = out.join(codes, c, "left")
        miss = (test.select(c).filter(F.col(c).isNotNull()).distinct().join(vals, c, "left_anti")
                .select(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")))
        unseen = miss if unseen is None else unseen.unionByName(miss)
    return out.select(ID, "role", *[f"{c}_code" for c in columns]), unseen


def standardise_fit_params(train: DataFrame, test: DataFrame, fit_params: DataFrame,
                           columns=("params1", "params3", "params4", "params6")) -> DataFrame:
    """z-scores of fit parameters with mean and sample std fitted on train rows only."""
    from specflow.operators.transformers import StandardiseColumns

    rows = entities(train, test).select(ID, "role").join(
        distinct_fits(fit_params).select(ID, *columns), ID, "left")
    model = StandardiseColumns(inputCols=list(columns)).fit(rows.filter(F.col("role") == "train"))
    return model.transform(rows).select(ID, "role", *[f"{c}_z" for c in columns])
