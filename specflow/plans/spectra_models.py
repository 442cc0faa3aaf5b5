"""Spectrum feature table, cross-validated boosted classifiers, drift detection and
the end-to-end feature-model job.

The job builds the canonical series once and stores it, derives per-spectrum
feature blocks from it, joins them on the key with the fit parameters and the
numeric entity columns, and saves the feature table per role. Everything after
that (pruning, drift check, five fold models, scoring) reads the saved table, so
the point log is scanned once per run and each stage starts from a short lineage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specflow.operators import metrics, peaks, selection, splits, stats, training
from specflow.operators.entities import FIT_COLUMNS, distinct_fits, entities, fit_param_ratios
from specflow.operators.series import canonical_series
from specflow.plans.inputs import tables
from specflow.session import scratch_path, stored
from specflow.sources import feature_store

ID = "spectrum_id"
ENTITY_NUMERIC = ["exc_wl", "layout_a", "layout_x", "layout_y", "pos_x"]
STEEPNESS_SPANS = (1, 3, 5, 10, 15)
FOLDS = (1, 2, 3, 4, 5)
#: Most leaves of a tree, and share of rows and of columns drawn in training, that are compared.
SETTINGS = ((80, 0.8), (80, 0.7), (31, 0.8), (31, 0.7))


def level_name(level: float) -> str:
    """0.33 -> '0p33': column names carry no dots."""
    return f"{level:g}".replace(".", "p")


def widen(long: DataFrame, by: str, values, columns, name) -> DataFrame:
    """One row per spectrum from a (spectrum, by, columns...) table; a hand-written
    pivot with explicit values and dot-free names, in one aggregation."""
    aggs = [F.max(F.when(F.col(by) == v, F.col(c))).alias(f"{c}_{name(v)}") for v in values for c in columns]
    return long.groupBy(ID).agg(*aggs)


def spectrum_blocks(series: DataFrame, fits: DataFrame) -> list[DataFrame]:
    """Feature blocks keyed by spectrum_id: max distances, moments, peak widths per
    level, peak steepness per span, fit ratios and the fit parameters."""
    prep = stored(peaks.prepared(series), "prepared-series")
    spectra = prep.select(ID).distinct()
    cr = peaks.crossings(prep, peaks.CROSSING_LEVELS)
    found = stored(peaks.apexes(peaks.peak_bounds(cr), prep), "peaks")
    wp = found.filter(F.col("level").isin(list(peaks.WIDTH_LEVELS)))
    widths = peaks.peak_widths(wp, spectra, peaks.WIDTH_LEVELS)
    steep = peaks.peak_steepness(found.filter(F.col("level") == 0.4), prep, spectra, STEEPNESS_SPANS)
    return [
        stats.max_distances(series),
        stats.series_moments(series),
        widen(widths, "level", peaks.WIDTH_LEVELS,
              ["max_inverse_fw", "highest_peak_inverse_fw", "max_inverse_hw", "highest_peak_inverse_hw"], level_name),
        widen(steep, "span", STEEPNESS_SPANS, ["max_steepness", "highest_peak_steepness"], lambda s: f"span{s}"),
        fit_param_ratios(fits),
        distinct_fits(fits).select(ID, *FIT_COLUMNS),
    ]


@dataclass
class FeatureTable:
    """Saved feature table: train and test rows with role, target and the feature columns."""

    train: DataFrame
    test: DataFrame
    features: list
    dropped: list
    store: str


def build_feature_table(spark: SparkSession, folder: str, store: str, prune: bool = True) -> FeatureTable:
    pts, tr, te, fits = tables(spark, folder, "spec_points", "spec_train", "spec_test", "fit_params")
    canonical_series(pts, tr, te).write.mode("overwrite").parquet(f"{store}/series")
    series = spark.read.parquet(f"{store}/series")
    ent = entities(tr, te).select(ID, "role", "target", *[F.col(c).cast("double").alias(c) for c in ENTITY_NUMERIC])
    table = feature_store.combine_blocks(ent, spectrum_blocks(series, fits))
    feats = [c for c in table.columns if c not in (ID, "role", "target")]
    table = table.select(ID, "role", "target", *[F.col(c).cast("double").alias(c) for c in feats])
    feature_store.save_block(table, store, "features")
    train = spark.read.parquet(feature_store.block_path(store, "features", "train"))
    test = spark.read.parquet(feature_store.block_path(store, "features", "test")).drop("target")
    selection.assert_same_columns([("spectra", train.drop("target"), test, "target", "train", "test")])
    dropped = []
    if prune:
        both = train.drop("target").withColumn("role", F.lit("train")).unionByName(test.withColumn("role", F.lit("test")))
        dropped = [r["column_name"] for r in selection.constant_columns(both, feats).collect()]
        left = [c for c in feats if c not in dropped]
        dropped += [r["column_name"] for r in selection.duplicate_columns(both, left).collect()]
    keep = [c for c in feats if c not in dropped]
    return FeatureTable(train.select(ID, "target", *keep), test.select(ID, *keep), keep, dropped, store)


@dataclass
class CvResult:
    models: dict
    oof: DataFrame
    fold_metrics: DataFrame
    importance: DataFrame
    features: list


def stored_folds(train: DataFrame, key: str, label: str, path: str) -> DataFrame:
    """Stratified folds written once to the run folder, so every stage sees the same table."""
    splits.stratified_kfold(train, key, label, k=5, seed=1213).write.mode("overwrite").parquet(path)
    return train.sparkSession.read.parquet(path)


def cross_validate(spark: SparkSession, train: DataFrame, features, label: str = "target",
                   key: str = ID, folds: DataFrame | None = None, model_name: str = "gbt",
                   max_iter: int = 100, estimator: Estimator | None = None) -> CvResult:
    """Stratified five-fold boosted classifier: fold models, OOF scores, metrics and importances."""
    if folds is None:
        folds = stored_folds(train, key, label, scratch_path(spark, f"folds-{model_name}"))
    base = train.join(folds.select(key, "fold"), key).withColumn("_label", F.col(label).cast("double"))
    data = training.assemble(base, features, keep=[key, "fold", "_label"]).withColumnRenamed("_label", "label").cache()
    models = training.fit_folds(data, estimator or training.gbt_classifier(max_iter=max_iter), FOLDS)
    oof = training.oof_scores(data, models, key).join(data.select(key, "label"), key).cache()
    per_fold = metrics.ranking_metrics(oof, groups=["fold"])
    pooled = metrics.ranking_metrics(oof).select(F.lit(None).cast("int").alias("fold"), "*")
    fold_metrics = per_fold.unionByName(pooled).withColumn("model", F.lit(model_name))
    imp = training.mean_importance(spark, models, features, model_name)
    return CvResult(models, oof.select(key, "fold", "score"), fold_metrics, imp, list(features))


def adversarial(spark: SparkSession, train: DataFrame, test: DataFrame, features, key: str = ID,
                max_iter: int = 30) -> tuple[DataFrame, DataFrame]:
    """Drift check: (importance table with the pooled OOF AUC on every row, fold metrics).

    Train rows are labelled 0 and test rows 1; a classifier that separates them well
    (AUC far above 0.5) signals drift, and its importances point at the drifting columns.
    """
    both = (train.select(key, *features).withColumn("is_test", F.lit(0))
            .unionByName(test.select(key, *features).withColumn("is_test", F.lit(1))))
    cv = cross_validate(spark, both, features, label="is_test", key=key, model_name="adversarial", max_iter=max_iter)
    auc = cv.fold_metrics.filter(F.col("fold").isNull()).select("auc")
    out = cv.importance.crossJoin(F.broadcast(auc))  # auc: one row
    return out.select("feature", "importance", "rank", "auc"), cv.fold_metrics


def without_drift(spark: SparkSession, train: DataFrame, test: DataFrame, features, n_drop: int = 3, key: str = ID,
                  max_iter: int = 30) -> DataFrame:
    """Drop the ``n_drop`` features that most give away the role of a row, and check again.

    One row per feature: its importance in the first drift check, whether it is dropped (ties
    in descending order of name), and the pooled AUC of the checks before and after.
    """
    first, _ = adversarial(spark, train, test, features, key, max_iter)
    rows = sorted(first.collect(), key=lambda r: (r.importance, r.feature), reverse=True)  # one row per feature column
    if absent := [r.feature for r in rows if r.feature not in train.columns or r.feature not in test.columns]:
        raise selection.FeatureTableMismatch(f"features missing from train or test: {', '.join(absent)}")
    dropped = [r.feature for r in rows[:n_drop]]
    left = [f for f in features if f not in dropped]
    after = adversarial(spark, train, test, left, key, max_iter)[0].first().auc if left else 0.5
    return spark.createDataFrame([(r.feature, r.importance, r.feature in dropped, r.auc, after) for r in rows],
                                 "feature string, importance double, dropped boolean, auc_before double, auc_after double")


def run_report(fold_metrics: DataFrame, importance: DataFrame) -> DataFrame:
    """(section, model, fold, name, value): metrics per fold (null fold = pooled) and
    importances in descending order (fold holds the rank)."""
    m = fold_metrics.select(F.lit("metric").alias("section"), "model", "fold",
                            F.explode(F.array(
                                F.struct(F.lit("auc").alias("name"), F.col("auc").alias("value")),
                                F.struct(F.lit("average_precision").alias("name"),
                                         F.col("average_precision").alias("value")))).alias("_m"))
    m = m.select("section", "model", "fold", "_m.name", "_m.value")
    i = importance.select(F.lit("importance").alias("section"), "model", F.col("rank").alias("fold"),
                          F.col("feature").alias("name"), F.col("importance").alias("value"))
    return m.unionByName(i)


def write_report(report: DataFrame, path: str) -> DataFrame:
    report.coalesce(1).orderBy("section", "model", "fold", "name").write.mode("overwrite").json(path)
    return report.sparkSession.read.schema(report.schema).json(path)


def score_test(test: DataFrame, models: dict[int, Model], features, key: str = ID) -> DataFrame:
    data = training.assemble(test, features, keep=[key])
    return training.fold_mean_scores(data, models, key)


# ---------------------------------------------------------------------------
# queries


def cv_gbt_classifier(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Out-of-fold scores of five stratified boosted classifiers; the fold models and
    the per-fold metrics are saved under the run folder."""
    store = store or scratch_path(spark, "cv-gbt")
    ft = build_feature_table(spark, folder, store)
    cv = cross_validate(spark, ft.train, ft.features)
    training.save_models(cv.models, f"{store}/models")
    cv.fold_metrics.write.mode("overwrite").parquet(f"{store}/fold_metrics")
    return cv.oof


def mean_importance(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Gain importance of every feature column averaged over the five fold models."""
    store = store or scratch_path(spark, "importance")
    ft = build_feature_table(spark, folder, store)
    imp = cross_validate(spark, ft.train, ft.features).importance
    return imp.select("feature", "importance", "rank")


def adversarial_validation(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Drift between train and test spectra: per feature importance and rank, plus the pooled AUC."""
    store = store or scratch_path(spark, "adversarial")
    ft = build_feature_table(spark, folder, store)
    out, fold_metrics = adversarial(spark, ft.train, ft.test, ft.features)
    imp = out.select("feature", "importance", "rank", F.lit("adversarial").alias("model"))
    write_report(run_report(fold_metrics, imp), f"{store}/report")
    return out


def drop_drifting_features(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Drop the three features that drift most between train and test spectra, and save the tables without them."""
    store = store or scratch_path(spark, "drifting")
    ft = build_feature_table(spark, folder, store)
    out = stored(without_drift(spark, ft.train, ft.test, ft.features), "drift")
    dropped = [r.feature for r in out.where("dropped").collect()]
    for role, table in (("train", ft.train), ("test", ft.test)):
        table.drop(*dropped).write.mode("overwrite").parquet(f"{store}/without_drift/role={role}")
    return out


def tune_spectra_model_job(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Compare ``SETTINGS`` of the boosted classifier on the same folds by average precision.

    Trees grow by depth, so the greatest depth stands for the most leaves it allows. The run folder
    receives the metrics per fold of all settings and the fold models of the best.
    """
    store = store or scratch_path(spark, "tuning")
    ft = build_feature_table(spark, folder, store)
    folds = stored_folds(ft.train, ID, "target", f"{store}/folds")
    found = []
    for leaves, share in SETTINGS:
        estimator = training.gbt_classifier(max_depth=leaves.bit_length() - 1, subsample=share).setFeatureSubsetStrategy(str(share))
        cv = cross_validate(spark, ft.train, ft.features, folds=folds, model_name=f"{leaves}-{share}", estimator=estimator)
        cv.fold_metrics.write.mode("append").parquet(f"{store}/fold_metrics")
        pooled = cv.fold_metrics.where("fold IS NULL").first()
        found.append((leaves, share, pooled.average_precision, pooled.auc, cv.models))
    found.sort(key=lambda s: (-(s[2] or 0.0), s[0], s[1]))
    training.save_models(found[0][-1], f"{store}/models")
    return spark.createDataFrame([(*s[:4], rank) for rank, s in enumerate(found, 1)],
                                 "max_leaves int, sample_share double, average_precision double, auc double, rank int")


def spectra_feature_model_job(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Features, pruning, drift check, five-fold boosted classifiers and test scores.

    Writes under the run folder: feature blocks per role, fold models, the run report
    (per-fold and pooled AUC and average precision, mean importances, drift AUC) and
    the predictions file (one float per test spectrum). Returns the test scores.
    """
    store = store or scratch_path(spark, "spectra-job")
    ft = build_feature_table(spark, folder, store)
    _av, av_metrics = adversarial(spark, ft.train, ft.test, ft.features)
    cv = cross_validate(spark, ft.train, ft.features)
    training.save_models(cv.models, f"{store}/models")
    imp = cv.importance.withColumn("model", F.lit("gbt"))
    write_report(run_report(cv.fold_metrics.unionByName(av_metrics), imp), f"{store}/report")
    scores = score_test(ft.test, cv.models, ft.features).select(ID, F.col("score").cast("float").alias("score"))
    scores.write.mode("overwrite").option("header", "true").csv(f"{store}/predictions")
    return spark.read.schema("spectrum_id string, score float").option("header", "true").csv(f"{store}/predictions")


def feature_reduction_retrain_job(spark: SparkSession, folder: str, store: str | None = None,
                                  keep_share: float = 0.1) -> DataFrame:
    """Train on all features, keep the top share by mean gain importance, retrain and
    score the test spectra with the reduced model.

    Returns (stage, spectrum_id, score): stage 'full' and 'reduced' test scores, so the
    effect of the reduction can be compared; the report holds both runs' metrics.
    """
    store = store or scratch_path(spark, "reduction-job")
    ft = build_feature_table(spark, folder, store)
    full = cross_validate(spark, ft.train, ft.features, model_name="full")
    kept = selection.keep_by_importance(full.importance.select("feature", "importance"), n_remains=keep_share)
    ranked = kept.orderBy(F.col("importance").desc(), "feature").collect()  # one row per feature column
    top = [r["feature"] for r in ranked if r["kept"]] or [ranked[0]["feature"]]
    reduced = cross_validate(spark, ft.train, top, model_name="reduced")
    imp = (full.importance.withColumn("model", F.lit("full"))
           .unionByName(reduced.importance.withColumn("model", F.lit("reduced"))))
    write_report(run_report(full.fold_metrics.unionByName(reduced.fold_metrics), imp), f"{store}/report")
    s_full = score_test(ft.test, full.models, ft.features).select(F.lit("full").alias("stage"), ID, "score")
    s_red = score_test(ft.test, reduced.models, top).select(F.lit("reduced").alias("stage"), ID, "score")
    return s_full.unionByName(s_red)


def write_run_report(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The run report of the feature-model job, written as JSON and read back:
    (section, model, fold, name, value)."""
    store = store or scratch_path(spark, "run-report")
    ft = build_feature_table(spark, folder, store)
    cv = cross_validate(spark, ft.train, ft.features)
    imp = cv.importance.withColumn("model", F.lit("gbt"))
    return write_report(run_report(cv.fold_metrics, imp), f"{store}/report")
