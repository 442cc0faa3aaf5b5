"""Per-series summary features over the canonical series table (spectrum_id, x, y).

Algebraic statistics (count, sums, extremes, central moments) are single grouped
aggregations with map-side partial aggregation, so a hot series costs no more than
any other. Order statistics (median) and neighbourhood features (windows of
consecutive points, Simpson panels, autocorrelation) use distributed positions and
bounded chunks with halos instead of a window over a whole series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from specflow.operators.ordering import place_groups, with_halo
from specflow.operators.series import merged_x, ranked
from specflow.session import stored

CHUNK = 4096  # positions per chunk for neighbourhood windows
ID = "spectrum_id"


def _skew(n, g1):
    return F.when(n < 3, F.lit(None).cast("double")).otherwise(
        F.coalesce(g1, F.lit(0.0)) * F.sqrt(n * (n - 1)) / (n - 2))


def _kurt(n, g2):
    return F.when(n < 4, F.lit(None).cast("double")).otherwise(
        ((n + 1) * F.coalesce(g2, F.lit(0.0)) + 6) * (n - 1) / ((n - 2) * (n - 3)))


def moment_aggregates(series: DataFrame, y: str = "y") -> DataFrame:
    """Per spectrum: n, sum, mean, max, min, sample and population spread, skew, kurt.

    Spark's ``skewness``/``kurtosis`` are population values (and null for constant
    input); they are corrected to the bias-corrected sample estimators and a
    constant series gets 0.
    """
    n = F.count(F.lit(1)).cast("double")
    agg = series.groupBy(ID).agg(
        n.alias("n"), F.sum(y).alias("sum"), F.avg(y).alias("mean"), F.max(y).alias("max"),
        F.min(y).alias("min"), F.stddev_samp(y).alias("std_samp"), F.var_pop(y).alias("var_pop"),
        F.skewness(y).alias("_g1"), F.kurtosis(y).alias("_g2"))
    nn = F.col("n")
    const = F.col("min") == F.col("max")  # exact, unlike a variance merged from partial results
    return (agg.withColumn("skew", F.when(const & (nn >= 3), F.lit(0.0)).otherwise(_skew(nn, F.col("_g1"))))
            .withColumn("kurt", F.when(const & (nn >= 4), F.lit(0.0)).otherwise(_kurt(nn, F.col("_g2"))))
            .withColumn("std_samp", F.when(nn >= 2, F.when(const, F.lit(0.0)).otherwise(F.col("std_samp"))))
            .withColumn("var_pop", F.when(const, F.lit(0.0)).otherwise(F.col("var_pop")))
            .drop("_g1", "_g2"))


def series_median(series: DataFrame, y: str = "y", out: str = "median", sizes: DataFrame | None = None,
                  distinct: str | None = None) -> DataFrame:
    """Exact per-spectrum median (mean of the two middle values for an even count).

    Values are positioned by (y, x) with the distributed rank, so no series is ever
    gathered into one task or one aggregation buffer. With the points ``n`` of each
    spectrum in ``sizes``, ``series`` is taken as stored already and not counted again.
    ``distinct``, when given, receives the number of different values.
    """
    rows = stored(series.select(ID, "x", y), "series") if sizes is None else series
    r = place_groups(rows, [ID], [y, "x"], pos_col="_p", size_col="_n", sizes=sizes, new_col="_new" if distinct else None)
    lo = F.floor((F.col("_n") - 1) / 2)
    hi = F.floor(F.col("_n") / 2)
    middle = (F.col("_p") == lo) | (F.col("_p") == hi)
    if distinct:  # only the values of long series are gathered to tell them apart
        values = F.count_if(F.col("_new") & F.col(y).isNotNull()) + F.countDistinct(F.when(F.col("_new").isNull(), F.col(y)))
        return r.groupBy(ID).agg(F.avg(F.when(middle, F.col(y))).alias(out), values.alias(distinct))
    return r.filter(middle).groupBy(ID).agg(F.avg(y).alias(out))


def series_stats(series: DataFrame, prefix: str = "spectrum") -> DataFrame:
    """max, min, sample std, mean, median, skew, distinct count and kurtosis of y.

    The series is computed once and stored; the counts among its moments serve the median.
    """
    rows = stored(series.select(ID, "x", "y").dropna(subset=[ID]), "series")
    m = stored(moment_aggregates(rows), "series-moments")
    j = m.join(series_median(rows, sizes=m, distinct="nunique"), ID)
    return j.select(ID, *[F.col(c).alias(f"{prefix}_{name}") for c, name in [
        ("max", "max"), ("min", "min"), ("std_samp", "std"), ("mean", "mean"), ("median", "median"),
        ("skew", "skew"), ("nunique", "nunique"), ("kurt", "kurt")]])


def series_moments(series: DataFrame) -> DataFrame:
    """Sample std, bias-corrected skewness and excess kurtosis."""
    m = moment_aggregates(series)
    return m.select(ID, F.col("std_samp").alias("std"), "skew", "kurt")


def inverse_max(series: DataFrame, numerator: float = 2000.0) -> DataFrame:
    return series.groupBy(ID).agg(F.try_divide(F.lit(float(numerator)), F.max("y")).alias("spectrum_inverse_max"))


def clipped_max(series: DataFrame, threshold: float = 10000.0) -> DataFrame:
    return series.groupBy(ID).agg(F.least(F.max("y"), F.lit(float(threshold))).alias("max_threshed"))


def max_distances(series: DataFrame) -> DataFrame:
    """max - min, max - mean and max - median."""
    m = series.groupBy(ID).agg(F.max("y").alias("mx"), F.min("y").alias("mn"), F.avg("y").alias("mean"))
    med = series_median(series)
    return m.join(med, ID).select(
        ID, (F.col("mx") - F.col("mn")).alias("max_min"), (F.col("mx") - F.col("mean")).alias("max_mean"),
        (F.col("mx") - F.col("median")).alias("max_median"))


def max_ratios(series: DataFrame) -> DataFrame:
    """max / mean, max / median and |skew|."""
    m = moment_aggregates(series)
    med = series_median(series)
    return m.join(med, ID).select(
        ID, F.try_divide(F.col("max"), F.col("mean")).alias("max_over_mean"),
        F.try_divide(F.col("max"), F.col("median")).alias("max_over_median"),
        F.abs("skew").alias("abs_skew"))


def series_features_minimal(series: DataFrame) -> DataFrame:
    """sum, median, mean, length, population std and variance, max and min."""
    m = moment_aggregates(series)
    med = series_median(series)
    return m.join(med, ID).select(
        ID, F.col("sum").alias("value__sum_values"), F.col("median").alias("value__median"),
        F.col("mean").alias("value__mean"), F.col("n").alias("value__length"),
        F.sqrt("var_pop").alias("value__standard_deviation"), F.col("var_pop").alias("value__variance"),
        F.col("max").alias("value__maximum"), F.col("min").alias("value__minimum"))


def windowed_mean_max(series: DataFrame, sizes=(3, 5, 7, 10, 15)) -> DataFrame:
    """Largest mean of y over full runs of k consecutive points (x order), per k.

    Each position reads its k-1 predecessors inside a bounded chunk that carries a
    halo of the previous chunk's last rows; null when the series is shorter than k.
    """
    kmax = max(sizes)
    r = ranked(series)
    h = with_halo(r.select(ID, "pos", "y"), "pos", CHUNK, before=kmax - 1)
    w = Window.partitionBy(ID, "_chunk").orderBy("pos")
    cols = []
    for k in sizes:
        frame = w.rowsBetween(1 - k, 0)
        full = (F.count("y").over(frame) == k) & ~F.col("_halo")
        cols.append(F.when(full, F.avg("y").over(frame)).alias(f"_m{k}"))
    win = h.select(ID, *cols)
    # every series gets a row; a short one has nulls
    ids = series.select(ID).distinct()
    agg = win.groupBy(ID).agg(*[F.max(f"_m{k}").alias(f"windowed_mean_max_ws_{k}") for k in sizes])
    return ids.join(agg, ID, "left")


def series_integral(series: DataFrame) -> DataFrame:
    """Area under y(x): Simpson's rule on the uneven grid and the plain trapezoid sum.

    Equal x are merged by mean y first. Odd n sums panels (0,1,2), (2,3,4), ...; even n
    averages (Simpson on the first n-1 points + last trapezoid) and (first trapezoid +
    Simpson on the last n-1 points); n = 2 is the trapezoid and n = 1 gives 0.
    """
    r = ranked(merged_x(series), order=("x",))
    h = with_halo(r.select(ID, "pos", "n", "x", "y"), "pos", CHUNK, after=2)
    w = Window.partitionBy(ID, "_chunk").orderBy("pos")
    x1, y1 = F.lead("x", 1).over(w), F.lead("y", 1).over(w)
    x2, y2 = F.lead("x", 2).over(w), F.lead("y", 2).over(w)
    p = h.select(ID, "pos", "n", "_halo", "x", "y", x1.alias("x1"), y1.alias("y1"), x2.alias("x2"), y2.alias("y2"))
    p = p.filter(~F.col("_halo"))
    h0 = F.col("x1") - F.col("x")
    h1 = F.col("x2") - F.col("x1")
    panel = (h0 + h1) / 6 * (F.col("y") * (2 - h1 / h0) + F.col("y1") * (h0 + h1) * (h0 + h1) / (h0 * h1)
                             + F.col("y2") * (2 - h0 / h1))
    trap = h0 * (F.col("y") + F.col("y1")) / 2
    pos, n = F.col("pos"), F.col("n")
    p = (p.withColumn("panel", F.when(pos + 2 < n, panel))
         .withColumn("trap", F.when(pos + 1 < n, trap)))
    agg = p.groupBy(ID).agg(
        F.first("n").alias("n"),
        F.sum(F.when(pos % 2 == 0, F.col("panel"))).alias("s_even"),
        F.sum(F.when(pos % 2 == 1, F.col("panel"))).alias("s_odd"),
        F.sum("trap").alias("trapezoid"),
        F.sum(F.when(pos == 0, F.col("trap"))).alias("t_first"),
        F.sum(F.when(pos == n - 2, F.col("trap"))).alias("t_last"))
    n = F.col("n")
    simpson = (F.when(n == 1, F.lit(0.0))
               .when(n == 2, F.col("trapezoid"))
               .when(n % 2 == 1, F.col("s_even"))
               .otherwise(0.5 * (F.coalesce(F.col("s_even"), F.lit(0.0)) + F.col("t_last")
                                 + F.col("t_first") + F.coalesce(F.col("s_odd"), F.lit(0.0)))))
    return agg.select(ID, simpson.alias("simpson"), F.coalesce(F.col("trapezoid"), F.lit(0.0)).alias("trapezoid"))


def series_features_custom(series: DataFrame, max_lag: int = 40) -> DataFrame:
    """abs_energy and the median and population variance of autocorrelations over lags
    1..min(max_lag, n-1) in x order."""
    m = series.groupBy(ID).agg(F.sum(F.col("y") * F.col("y")).alias("abs_energy"),
                               F.avg("y").alias("_m"), F.var_pop("y").alias("_v"),
                               (F.min("y") == F.max("y")).alias("_flat"))
    r = ranked(series).join(m.select(ID, "_m"), ID)
    h = with_halo(r.select(ID, "pos", "n", "y", "_m"), "pos", CHUNK, after=max_lag)
    w = Window.partitionBy(ID, "_chunk").orderBy("pos")
    dev = F.col("y") - F.col("_m")
    # lead products per row, summed per lag; halo rows only provide neighbours
    rows = h.select(ID, "_halo", "n", *[(dev * (F.lead("y", lag).over(w) - F.col("_m"))).alias(f"_p{lag}")
                                         for lag in range(1, max_lag + 1)]).filter(~F.col("_halo"))
    sums = rows.groupBy(ID).agg(F.first("n").alias("n"), *[F.sum(f"_p{lag}").alias(f"_s{lag}")
                                                           for lag in range(1, max_lag + 1)])
    j = sums.join(m, ID)
    n, v = F.col("n"), F.col("_v")
    acs = F.array(*[F.when(F.lit(lag) <= n - 1, F.try_divide(F.col(f"_s{lag}"), (n - lag) * v)) for lag in range(1, max_lag + 1)])
    j = j.withColumn("_ac", F.array_sort(F.filter(acs, lambda a: a.isNotNull())))
    k = F.size("_ac")
    med = F.when(k % 2 == 1, F.element_at("_ac", ((k + 1) / 2).cast("int"))).otherwise(
        (F.element_at("_ac", (k / 2).cast("int")) + F.element_at("_ac", (k / 2 + 1).cast("int"))) / 2)
    mean = F.aggregate("_ac", F.lit(0.0), lambda a, b: a + b) / k
    var = F.aggregate("_ac", F.lit(0.0), lambda a, b: a + b * b) / k - mean * mean
    degenerate = F.col("_flat") | (v == 0) | (n <= 1) | (k == 0)
    return j.select(ID, "abs_energy",
                    F.when(degenerate, F.lit(0.0)).otherwise(med).alias("agg_autocorrelation_median_40"),
                    F.when(degenerate, F.lit(0.0)).otherwise(F.greatest(var, F.lit(0.0))).alias("agg_autocorrelation_var_40"))


def intensity_quantiles_approx(series: DataFrame, probabilities=(0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
                               accuracy: int = 10000) -> DataFrame:
    """Approximate per-spectrum quantiles from mergeable quantile sketches (rank error
    about n / accuracy), one row per spectrum and probability."""
    ps = [float(p) for p in probabilities]
    q = series.groupBy(ID).agg(F.percentile_approx("y", F.array(*[F.lit(p) for p in ps]), accuracy).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("probability"), F.col("_q").alias("value"))
    return (q.select(ID, F.explode(pairs).alias("_z"))
            .select(ID, F.col("_z.probability").alias("probability"), F.col("_z.value").alias("value")))


def scale_series(series: DataFrame) -> DataFrame:
    """Per-spectrum z-score (population std) and min-max arrays in x order, one element per point.

    The scaling runs in long form; only the final arrays gather a series into one row,
    which this output format requires.
    """
    st = series.groupBy(ID).agg(F.avg("y").alias("_mean"), F.stddev_pop("y").alias("_sd"),
                                F.min("y").alias("_mn"), F.max("y").alias("_mx"))
    r = ranked(series).join(st, ID)
    z = F.when(F.col("_mx") > F.col("_mn"), (F.col("y") - F.col("_mean")) / F.col("_sd"))
    mm = F.when(F.col("_mx") > F.col("_mn"), (F.col("y") - F.col("_mn")) / (F.col("_mx") - F.col("_mn")))
    long = r.select(ID, "pos", z.alias("z"), mm.alias("mm"))
    arr = long.groupBy(ID).agg(F.array_sort(F.collect_list(F.struct("pos", "z", "mm"))).alias("_a"))
    return arr.select(ID, F.transform("_a", lambda s: s["z"]).alias("zscore"),
                      F.transform("_a", lambda s: s["mm"]).alias("minmax"))
