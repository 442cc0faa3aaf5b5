"""Ranking and loss metrics computed as distributed aggregations.

Tied scores are collapsed first (one row per group and distinct score); running
class counts over the ordered scores use the blocked running-sum helper, so the
pooled metric of a whole table is not computed in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specflow.operators.ordering import running_totals


def _collapsed(df: DataFrame, groups, label: str, score: str) -> DataFrame:
    return df.groupBy(*groups, score).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("_pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("long").alias("_neg"))


def ranking_metrics(df: DataFrame, label: str = "label", score: str = "score", groups=()) -> DataFrame:
    """Per group: n, positives, ROC AUC (ties count half) and average precision
    (step-wise, by descending distinct score). Null where a class is absent."""
    groups = list(groups)
    c = _collapsed(df, groups, label, score)
    asc = running_totals(c, groups, [score], ["_neg"], inclusive=False)  # negatives strictly below
    desc = running_totals(c.withColumn("_ns", -F.col(score)).withColumn("_cnt", F.col("_pos") + F.col("_neg")),
                          groups, ["_ns"], ["_pos", "_cnt"], inclusive=True)
    auc_part = asc.groupBy(*groups).agg(
        F.sum(F.col("_pos") * (F.col("cum__neg") + F.col("_neg") / 2.0)).alias("_auc_num"),
        F.sum("_pos").alias("positives"), F.sum("_neg").alias("_negs"))
    ap_part = desc.groupBy(*groups).agg(
        F.sum(F.col("_pos") * F.col("cum__pos") / F.col("cum__cnt")).alias("_ap_num"))
    j = auc_part.join(ap_part, groups) if groups else auc_part.crossJoin(ap_part)
    p, n = F.col("positives"), F.col("_negs")
    return j.select(*groups, (p + n).cast("long").alias("n"), p.cast("long").alias("positives"),
                    F.when((p > 0) & (n > 0), F.col("_auc_num") / (p * n)).alias("auc"),
                    F.when(p > 0, F.col("_ap_num") / p).alias("average_precision"))


def classification_loss(df: DataFrame, label: str = "label", prob: str = "p",
                        alpha: float = 1.0, gamma: float = 2.0) -> DataFrame:
    """Mean cross-entropy b (logs floored at -100) and focal alpha (1 - e^-b)^gamma b."""
    t, p = F.col(label).cast("double"), F.col(prob)
    # ln of a non-positive value is null in Spark; greatest() then yields the floor
    b = -(t * F.greatest(F.ln(p), F.lit(-100.0)) + (1 - t) * F.greatest(F.ln(1 - p), F.lit(-100.0)))
    rows = df.select(b.alias("b"))
    focal = F.lit(alpha) * F.pow(1 - F.exp(-F.col("b")), F.lit(gamma)) * F.col("b")
    return rows.agg(F.count(F.lit(1)).alias("n"), F.avg("b").alias("cross_entropy"), F.avg(focal).alias("focal"))


def regression_errors(df: DataFrame, label: str, pred: str) -> DataFrame:
    """n, RMSE and RMSE of log(1 + value)."""
    e = F.col(label) - F.col(pred)
    le = F.log1p(F.col(label)) - F.log1p(F.col(pred))
    return df.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(e * e)).alias("rmse"), F.sqrt(F.avg(le * le)).alias("rmsle"))


def confusion_matrix(df: DataFrame, label: str, pred: str) -> DataFrame:
    """Counts of every (label, predicted) pair in {0,1}^2 with shares per true class."""
    spark = df.sparkSession
    grid = spark.createDataFrame([(t, p) for t in (0, 1) for p in (0, 1)], "target tinyint, predicted int")
    counts = df.groupBy(F.col(label).cast("tinyint").alias("target"), F.col(pred).cast("int").alias("predicted")).agg(
        F.count(F.lit(1)).alias("count"))
    j = grid.join(counts, ["target", "predicted"], "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("long"))
    tot = j.groupBy("target").agg(F.sum("count").alias("_t"))
    return j.join(tot, "target").select("target", "predicted", "count",
                                        F.when(F.col("_t") > 0, F.col("count") / F.col("_t")).alias("share"))
