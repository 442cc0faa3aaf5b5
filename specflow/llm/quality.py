"""Text quality from compression: two zstandard dictionaries and a calibrated difference.

One dictionary is trained on well-made labelled text and one on poor text. A text that
compresses better with the first reads like good text. The normalised difference of the
two compressed sizes, with the compression ratios that it stands on, goes through a
logistic calibration into a score from 0 to 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specflow.llm.sampling import labelled_sample

DICTIONARY_BYTES = 112_640
SLICE = 1024  # characters of a training slice; dictionaries learn from short samples
SLICES_PER_TEXT = 4


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries, the calibration's weights and the mean and scale of its inputs."""

    good: bytes
    poor: bytes
    weights: np.ndarray
    centre: np.ndarray
    scale: np.ndarray

    @property
    def calibrated(self) -> bool:
        """Whether there were labels of both kinds to learn from; if not, every text scores 0.5."""
        return bool(self.weights.any())

    def score(self, text: Column) -> Column:
        """Score of each whole text, 0 to 1; a null text counts as empty."""
        model = self

        @F.pandas_udf("double")
        def quality(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series(model.predict(_sizes(texts, model.good, model.poor)))

        return quality(text)

    def predict(self, sizes: np.ndarray) -> np.ndarray:
        terms = (_terms(sizes) - self.centre) / self.scale
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + terms @ self.weights[1:], -30, 30)))


@cache
def _compressors(good: bytes, poor: bytes) -> list[zstandard.ZstdCompressor]:
    plain = {"level": 3, "write_content_size": False, "write_checksum": False, "write_dict_id": False}
    return [zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d) if d else None, **plain)
            for d in (good, poor)]


def _sizes(texts, good: bytes, poor: bytes) -> np.ndarray:
    """Per text: its bytes and its compressed bytes with either dictionary."""
    first, second = _compressors(good, poor)
    rows = [(len(b), len(first.compress(b)), len(second.compress(b)))
            for b in ((t or "").encode("utf-8", "replace") for t in texts)]
    return np.array(rows, dtype=float).reshape(-1, 3)


def _terms(sizes: np.ndarray) -> np.ndarray:
    """The normalised difference, the ratios behind it, and their products."""
    n, good, poor = sizes.T
    base = np.stack([(good - poor) / (np.maximum(good, poor) + 1), (good - poor) / np.sqrt(n + 1),
                     good / (n + 1), poor / (n + 1), np.log1p(n) / 10, np.minimum(1, 20 / (n + 1))], axis=1)
    i, j = np.triu_indices(base.shape[1])
    return np.hstack([base, base[:, i] * base[:, j]])


def _slices(text: str, key: str) -> Column:
    """Slices from all over a text: one at a hashed place in each of ``SLICES_PER_TEXT`` equal parts, or all of a short text."""
    n = F.ceil(F.length(text) / SLICE)
    starts = [F.floor(n * i / SLICES_PER_TEXT) for i in range(SLICES_PER_TEXT + 1)]
    places = F.array(*[F.when(b > a, a + F.pmod(F.xxhash64(F.lit(i), key), F.greatest(b - a, F.lit(1)))) for i, (a, b) in enumerate(zip(starts, starts[1:]))])
    return F.transform(F.filter(places, lambda p: p.isNotNull()), lambda p: F.substring(F.col(text), (p * SLICE + 1).cast("int"), F.lit(SLICE)))


def _dictionary(texts: list[list[str]]) -> bytes:
    """A trained dictionary, or none where there is too little text to train one."""
    slices = [s.encode("utf-8", "replace") for own in texts for s in own if s]
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, slices)) // 4), slices).as_bytes()
    except zstandard.ZstdError:
        return b""


def _calibrate(terms: np.ndarray, good: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression by Newton steps."""
    x = np.c_[np.ones(len(terms)), terms]
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (p - good) + ridge * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_quality(docs: DataFrame, labels: DataFrame, dictionary_texts: int = 2000,
                calibration_texts: int = 5000) -> QualityModel:
    """Fit on ``docs(doc_id, text)`` and ``labels(doc_id, label)``, 1 for good text.

    Of at most ``dictionary_texts`` texts of each label some slices, drawn from their whole
    length, come to the driver to train the dictionaries. At most ``calibration_texts`` others of each label
    are compressed whole on the executors, and only their sizes come back. Without usable
    labels every text scores 0.5.
    """
    sample = labelled_sample(docs, labels, dictionary_texts + calibration_texts)
    # every (1 + calibration/dictionary)-th text trains a dictionary, the others calibrate
    share = dictionary_texts / (dictionary_texts + calibration_texts)
    draw = F.pmod(F.xxhash64(F.lit("dictionary"), "doc_id"), F.lit(10_000)) < int(share * 10_000)
    texts = (sample.where(draw).select("label", _slices("text", "doc_id").alias("slices"))
             .toPandas())
    good, poor = (_dictionary(list(texts.slices[texts.label == k])) for k in (1, 0))

    @F.pandas_udf("array<double>")
    def sizes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for t in batches:
            yield pd.Series(list(_sizes(t, good, poor)))

    held = sample.where(~draw).select("label", sizes("text").alias("sizes")).toPandas()
    if held.label.nunique() < 2:
        width = _terms(np.ones((1, 3))).shape[1]
        return QualityModel(good, poor, np.zeros(width + 1), np.zeros(width), np.ones(width))
    terms = _terms(np.stack(held["sizes"].to_list()))
    centre, scale = terms.mean(axis=0), terms.std(axis=0) + 1e-9
    return QualityModel(good, poor, _calibrate((terms - centre) / scale, held.label.to_numpy(float)), centre, scale)
