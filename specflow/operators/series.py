"""The canonical long series table: one row per kept point of each spectrum.

A point survives when wl and intensity are non-null and not NaN; identical raw rows
count once; a file belongs to the spectrum whose train or test entity row names it
(a file named by both tables belongs to the train entity). Everything else is
quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specflow.operators.ordering import gathered, place_groups
from specflow.session import stored

SERIES_COLUMNS = ["spectrum_id", "role", "x", "y"]


def entity_files(train: DataFrame, test: DataFrame) -> DataFrame:
    """(spectrum_id, spectrum_filename, role); a file named by both tables is train's."""
    tr = train.select("spectrum_id", "spectrum_filename", F.lit("train").alias("role"))
    te = (test.select("spectrum_id", "spectrum_filename", F.lit("test").alias("role"))
          .join(train.select("spectrum_filename").distinct(), "spectrum_filename", "left_anti")
          .select("spectrum_id", "spectrum_filename", "role"))
    return tr.unionByName(te)


def valid_point(wl="wl", intensity="intensity"):
    w, i = F.col(wl), F.col(intensity)
    return w.isNotNull() & i.isNotNull() & ~F.isnan(w) & ~F.isnan(i)


def canonical_series(points: DataFrame, train: DataFrame, test: DataFrame) -> DataFrame:
    """(spectrum_id, role, x, y): distinct valid points joined to their entity.

    Dedup is a hash aggregate on (file, wl, intensity), so a hot file spreads over
    all reducers; the entity lookup is broadcast when its measured size is small
    (adaptive execution) and otherwise a skew-split sort-merge join.
    """
    pts = (points.select("spectrum_filename", "wl", "intensity").filter(valid_point())
           .distinct())
    files = entity_files(train, test)
    return (pts.join(files, "spectrum_filename")
            .select("spectrum_id", "role", F.col("wl").alias("x"), F.col("intensity").alias("y")))


def quarantine(points: DataFrame, train: DataFrame, test: DataFrame) -> DataFrame:
    """Raw rows that the canonical table drops, with a reason per row."""
    known = entity_files(train, test).select("spectrum_filename").distinct().withColumn("_known", F.lit(True))
    tagged = points.join(known, "spectrum_filename", "left")
    reason = (F.when(F.col("wl").isNull() | F.col("intensity").isNull(), F.lit("null_value"))
              .when(F.isnan("wl") | F.isnan("intensity"), F.lit("nan_value"))
              .when(F.col("_known").isNull(), F.lit("unknown_file")))
    return (tagged.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("spectrum_filename", "wl", "intensity", "reason"))


def merged_x(series: DataFrame) -> DataFrame:
    """Series with equal x merged by mean y, so x is unique within a spectrum."""
    return series.groupBy("spectrum_id", "x").agg(F.avg("y").alias("y"))


def ranked(series: DataFrame, order=("x", "y"), pos_col: str = "pos", size_col: str = "n") -> DataFrame:
    """Add the 0-based position in x order (ties by y) and the series length."""
    rows, sizes = together(series)
    return place_groups(rows, ["spectrum_id"], list(order), pos_col=pos_col, size_col=size_col, sizes=sizes)


def together(series: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The series stored and gathered by spectrum, in as many parts as its points need, and the points ``n`` of each."""
    rows = stored(series, "series")
    sizes = stored(rows.groupBy("spectrum_id").agg(F.count("*").alias("n")), "series-sizes")
    return gathered(rows, ["spectrum_id"], sizes), sizes
