"""User-supplied per-series rules, applied in bounded pieces.

A rule is a pandas function over consecutive points of one series. Rather than
handing it a whole series (one series may hold a large share of all points), the
series is cut into chunks of consecutive positions; each chunk carries ``halo``
neighbouring points on each side (flagged, so the rule can use them as context
without emitting them). The rule returns rows for its chunk; a ``combine`` map then
reduces the chunk rows per series with built-in aggregates (sum, min, max, ...), or
the chunk rows are returned as they are when the rule emits several rows per series.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specflow.operators.ordering import with_halo
from specflow.operators.series import ranked

ID = "spectrum_id"
CHUNK = 4096
AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max, "count": F.count, "mean": F.avg}


def apply_per_series(series: DataFrame, rule, schema: str, halo: int = 0, chunk: int = CHUNK,
                     combine: dict | None = None) -> DataFrame:
    """Run ``rule(points) -> pandas.DataFrame`` on every chunk of every series.

    ``points`` holds columns x, y, pos (0-based position in x order) and halo (True for
    context rows from neighbouring chunks), sorted by pos. ``schema`` is the DDL of the
    rule's output columns (the key is added). With ``combine`` ({column: aggregate}),
    the chunk rows are reduced to one row per series.
    """
    r = ranked(series)
    pieces = with_halo(r.select(ID, "pos", "n", "x", "y"), "pos", chunk, before=halo, after=halo, size_col="n")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pts = pdf.sort_values("pos").rename(columns={"_halo": "halo"})[["x", "y", "pos", "halo"]].reset_index(drop=True)
        out = rule(pts)
        out.insert(0, ID, pdf[ID].iloc[0])
        return out

    applied = pieces.groupBy(ID, "_chunk").applyInPandas(run, f"{ID} string, {schema}")
    if not combine:
        return applied
    return applied.groupBy(ID).agg(*[AGGREGATES[how](F.col(c)).alias(c) for c, how in combine.items()])


def trapezoid_rule(points: pd.DataFrame) -> pd.DataFrame:
    """Area of the panels that start in this chunk (the halo supplies the next point)."""
    x, y = points["x"].to_numpy(), points["y"].to_numpy()
    starts = ~points["halo"].to_numpy()[:-1]
    panels = (x[1:] - x[:-1]) * (y[1:] + y[:-1]) / 2.0
    return pd.DataFrame({"value": [float(np.sum(panels[starts]))]})


def local_maxima_rule(points: pd.DataFrame) -> pd.DataFrame:
    """Points strictly above both neighbours (several rows per series)."""
    y = points["y"].to_numpy()
    own = ~points["halo"].to_numpy()
    inner = np.zeros(len(y), dtype=bool)
    if len(y) >= 3:
        inner[1:-1] = (y[1:-1] > y[:-2]) & (y[1:-1] > y[2:])
    keep = inner & own
    return pd.DataFrame({"x": points["x"].to_numpy()[keep], "y": y[keep]})
