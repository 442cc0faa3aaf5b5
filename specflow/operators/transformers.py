"""Feature transformers fitted on training rows only, as pyspark.ml estimators.

``fit`` reads one summary row (a handful of statistics per column), so fitting is a
single distributed aggregation; ``transform`` is pure column arithmetic.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasInputCols, Param, Params, TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class _StandardiseParams(HasInputCols):
    suffix = Param(Params._dummy(), "suffix", "suffix of the output columns", typeConverter=TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(suffix="_z")


class StandardiseColumns(Estimator, _StandardiseParams):
    """z = (value - mean) / sample std per column; nulls stay null, a zero or
    undefined std gives null."""

    @keyword_only
    def __init__(self, *, inputCols=None, suffix="_z"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "StandardiseModel":
        cols = self.getInputCols()
        row = dataset.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                          *[F.stddev_samp(c).alias(f"s_{c}") for c in cols]).first()
        stats = {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}
        m = StandardiseModel(stats=stats)
        m._set(inputCols=cols, suffix=self.getOrDefault(self.suffix))
        return m


class StandardiseModel(Model, _StandardiseParams):
    def __init__(self, stats: dict | None = None):
        super().__init__()
        self.stats = stats or {}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        suffix = self.getOrDefault(self.suffix)
        out = []
        for c in self.getInputCols():
            mean, sd = self.stats[c]
            if mean is None or sd is None or sd == 0:
                out.append(F.lit(None).cast("double").alias(c + suffix))
            else:
                out.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(c + suffix))
        return dataset.select("*", *out)
