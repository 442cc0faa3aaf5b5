"""Reproducible fold assignment and sampling.

Every random choice is a keyed hash of (seed, purpose, key), so results never depend
on partitioning or input order. Balanced folds come from the distributed position
of each row in hash order, never from a window over a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from specflow.functions.keyed import keyed_int52
from specflow.operators.ordering import rank_within


def _hash_col(seed, purpose, key: str):
    return keyed_int52(F.lit(str(seed)), F.lit(purpose), F.col(key).cast("string"))


def kfold(df: DataFrame, key: str, k: int = 5, seed: int = 42, shuffle: bool = True) -> DataFrame:
    """(key, fold) with fold sizes differing by at most one."""
    order = ["_h", key] if shuffle else [key]
    h = df.select(key).withColumn("_h", _hash_col(seed, "kfold", key))
    r = rank_within(h, [], order, pos_col="_p")
    return r.select(key, (F.pmod(F.col("_p"), F.lit(k)) + 1).cast("int").alias("fold"))


def holdout(df: DataFrame, key: str, test_size: float = 0.25, seed: int = 42) -> DataFrame:
    """(key, is_valid) with exactly ceil(test_size * n) validation rows."""
    h = df.select(key).withColumn("_h", _hash_col(seed, "holdout", key))
    r = rank_within(h, [], ["_h", key], pos_col="_p", size_col="_n")
    return r.select(key, (F.col("_p") < F.ceil(F.col("_n") * F.lit(test_size))).alias("is_valid"))


def stratified_kfold(df: DataFrame, key: str, label: str, k: int = 5, seed: int = 1213) -> DataFrame:
    """(key, label, fold): within each label value fold counts differ by at most one.

    Each class is dealt round-robin in hash order, starting where the previous class
    stopped, so the overall fold sizes stay balanced as well.
    """
    h = df.select(key, label).withColumn("_h", _hash_col(seed, "stratified", key))
    r = rank_within(h, [label], ["_h", key], pos_col="_p", size_col="_n")
    sizes = r.select(label, "_n").distinct()  # one row per class
    start = sizes.withColumn("_start", F.coalesce(
        F.sum("_n").over(Window.orderBy(label).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    r = r.join(F.broadcast(start.select(label, "_start")), label)  # one row per class value
    return r.select(key, label, (F.pmod(F.col("_p") + F.col("_start"), F.lit(k)) + 1).cast("int").alias("fold"))


def _deals(sizes: list[tuple[int, int]], k: int) -> list[tuple]:
    """Deal ``(size, groups)``, largest first, each group to the lightest fold (ties to the lower one).

    Groups of one size go round the lightest folds in a fixed order until these have caught up with the
    next one. One ``(size, first, until, folds)`` per such stretch says it all, however many groups there are.
    """
    load, out = [0] * k, []
    for size, groups in sorted(sizes, reverse=True):
        at = 0
        while at < groups:
            order = sorted(range(k), key=lambda i: (load[i], i))
            low = [i for i in order if load[i] < load[order[0]] + size]
            rounds = max(1, -(-(load[order[len(low)]] - load[low[-1]]) // size)) if len(low) < k else groups
            dealt = min(groups - at, rounds * len(low))
            out.append((size, at, at + dealt, [i + 1 for i in low]))
            for place, i in enumerate(low):
                load[i] += size * (dealt // len(low) + (place < dealt % len(low)))
            at += dealt
    return out


def group_kfold(df: DataFrame, key: str, group: str, k: int = 5) -> DataFrame:
    """(key, fold): groups by size descending (ties by value, null first) each go to the
    fold with the fewest rows so far (ties to the lower fold).

    Only the number of groups of each size reaches the driver. Groups are ranked among those of
    their size and find their fold by that place.
    """
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_size"))
    placed = rank_within(sizes, ["_size"], [group], pos_col="_p")
    counts = [tuple(r) for r in placed.groupBy("_size").count().collect()]
    deals = df.sparkSession.createDataFrame(_deals(counts, k), "_size long, _first long, _until long, _folds array<int>")
    folds = placed.join(deals, "_size").where((F.col("_p") >= F.col("_first")) & (F.col("_p") < F.col("_until"))).select(
        F.col(group).alias("_g"), F.get("_folds", ((F.col("_p") - F.col("_first")) % F.size("_folds")).cast("int")).alias("fold"))
    return df.join(folds, df[group].eqNullSafe(folds["_g"])).select(key, "fold")


def random_group_kfold(df: DataFrame, key: str, group: str, k: int = 5, seed: int = 42) -> DataFrame:
    """(key, fold): distinct groups shuffled by keyed hash and dealt round-robin, so
    group counts per fold differ by at most one."""
    g = df.select(group).distinct()
    gtext = F.when(F.col(group).isNull(), F.lit("null:")).otherwise(F.concat(F.lit("v:"), F.col(group).cast("string")))
    g = g.withColumn("_h", keyed_int52(F.lit(str(seed)), F.lit("group"), gtext)).withColumn("_t", gtext)
    r = rank_within(g, [], ["_h", "_t"], pos_col="_p")
    folds = r.select(F.col(group).alias("_g"), (F.pmod(F.col("_p"), F.lit(k)) + 1).cast("int").alias("fold"))
    return df.join(folds, df[group].eqNullSafe(folds["_g"])).select(key, "fold")


def undersample(df: DataFrame, key: str, label: str, folds: DataFrame, k: int = 5,
                ratio: float = 0.05, seed: int = 42) -> DataFrame:
    """Per fold f, the training part (rows not in f): all positives plus
    q_f = min(floor(n_f (1 - ratio)), negatives) negatives chosen by keyed hash."""
    d = df.select(key, label).join(folds.select(key, F.col("fold").alias("_own")), key)
    d = d.withColumn("fold", F.explode(F.filter(F.sequence(F.lit(1), F.lit(k)), lambda f: f != F.col("_own"))))
    part = d.groupBy("fold").agg(F.count(F.lit(1)).alias("_nf"),
                                 F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).alias("_neg"))
    quota = part.select("fold", F.least(F.floor(F.col("_nf") * F.lit(1 - ratio)), F.col("_neg")).alias("_q"))
    neg = d.filter(F.col(label) == 0).withColumn(
        "_h", keyed_int52(F.lit(str(seed)), F.lit("undersample"), F.col("fold").cast("string"), F.col(key)))
    neg = rank_within(neg, ["fold"], ["_h", key], pos_col="_p")
    neg = neg.join(F.broadcast(quota), "fold").filter(F.col("_p") < F.col("_q"))  # quota: one row per fold
    pos = d.filter(F.col(label) != 0)
    return (pos.select("fold", key, label).unionByName(neg.select("fold", key, label))
            .select(F.col("fold").cast("int").alias("fold"), key, label))
