"""Toxicity by a small convolutional network over hashed word embeddings.

Words are lower-cased, freed of punctuation around them and hashed twice; the sum of two
table rows is a word's vector, so two words share it only if both hashes collide. Filters
over one, two and three words are followed by a maximum over the whole text and a
logistic layer. A first network is trained in numpy on a bounded share of the labelled texts.
All labelled texts then refine it: every partition trains a copy, and the changes are averaged.
A decision threshold is calibrated per language; the score itself never sees the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specflow.llm.sampling import labelled_texts, least_hashed
from specflow.llm.tables import release_memory, stored

ROWS, DIM, FILTERS, WIDTHS = 1 << 16, 8, 8, (1, 2, 3)
EDGE = ".,;:!?\"'()[]{}<>*#$%&|…«»„“”’‘-"
BLOCK = 100_000  # words convolved at a time
KNOWN_WORDS = 200_000  # word hashes that a worker keeps
BATCH = 64  # texts of a training step
PART = 20_000  # texts that refine one copy of the network


class _Codes(dict):
    """Word -> two table rows in one integer; 0 stands for padding."""

    def __missing__(self, word: str) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        h = xxhash.xxh64_intdigest(word.lower().strip(EDGE).encode("utf-8", "replace"), seed=7)
        code = self[word] = ((h >> 40) % (ROWS - 1) + 1) << 16 | (h & 0xFFFFFF) % (ROWS - 1) + 1
        return code


_codes = _Codes()


def word_codes(text: str | None) -> np.ndarray:
    """Hash codes of a text's words."""
    words = (text or "").split()
    return np.fromiter(map(_codes.__getitem__, words), np.int64, len(words))


@dataclass
class ToxicityModel:
    """Parameters of the network, and the decision threshold of each language."""

    tables: np.ndarray  # (2, ROWS, DIM)
    filters: list[np.ndarray]  # per width (width, DIM, FILTERS)
    bias: np.ndarray  # (widths * FILTERS)
    out: np.ndarray  # (widths * FILTERS + 1), the last is the intercept
    thresholds: dict[str, float] = field(default_factory=dict)
    threshold: float = 0.5  # for languages without enough labelled texts

    def score(self, text: Column) -> Column:
        """Score of each whole text, 0 to 1; a null text counts as empty."""
        model = self

        @F.pandas_udf("double")
        def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series(model.predict([word_codes(t) for t in texts]))
            release_memory()

        return toxicity(text)

    def rejects(self, score: Column, lang: Column) -> Column:
        """True where a score reaches the threshold of the text's language."""
        limit = F.lit(self.threshold)
        for name, value in sorted(self.thresholds.items()):
            limit = F.when(lang == name, F.lit(value)).otherwise(limit)
        return score >= limit

    def predict(self, texts: list[np.ndarray]) -> np.ndarray:
        """Scores of coded texts. Long texts are read in overlapping blocks."""
        pooled = np.zeros((len(texts), len(self.bias)), np.float32)
        group: list[tuple[int, np.ndarray]] = []
        size = 0
        for i, codes in enumerate(texts):
            for at in range(0, max(1, len(codes)), BLOCK):
                group.append((i, codes[at:at + BLOCK + WIDTHS[-1] - 1]))
                size += len(group[-1][1])
                if size >= BLOCK:
                    self._pool_into(pooled, group)
                    group, size = [], 0
        if group:
            self._pool_into(pooled, group)
        return _sigmoid(pooled @ self.out[:-1] + self.out[-1]).astype(float)

    def _pool_into(self, pooled: np.ndarray, group: list[tuple[int, np.ndarray]]) -> None:
        codes, starts = _joined([c for _, c in group])
        x = _vectors(self.tables, codes)
        best = np.vstack([np.maximum.reduceat(_responses(x, f), starts, axis=1) for f in self.filters])
        np.maximum.at(pooled, [i for i, _ in group], np.maximum(best.T + self.bias, 0))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All codes behind one another, each text followed by padding, and where each starts."""
    pad = np.zeros(WIDTHS[-1], np.int64)
    parts = [p for t in texts for p in (t, pad)]
    lengths = np.array([len(t) + len(pad) for t in texts])
    return np.concatenate(parts), np.cumsum(lengths) - lengths


def _vectors(tables: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return np.take(tables[0], codes >> 16, axis=0) + np.take(tables[1], codes & 0xFFFF, axis=0)


def _responses(x: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    """Response of each filter to every window that starts at a word, one row per filter;
    windows past the end see zeros."""
    out = kernel[0].T @ x.T
    for k in range(1, len(kernel)):
        out[:, :-k] += kernel[k].T @ x[k:].T
    return out


def train(texts: list[np.ndarray], toxic: np.ndarray, passes: int = 12, batch: int = BATCH, rate: float = 0.02,
          least_steps: int = 600, dropped_words: float = 0.3, seed: int = 1) -> ToxicityModel:
    """Train with Adam on coded texts; both labels weigh the same in the loss.

    Every step hides a share of the words, so that a text is not learnt by one rare word.
    """
    passes = max(passes, -(-least_steps * batch // max(1, len(texts))))
    rng = np.random.default_rng(seed)
    tables = rng.normal(0, 0.1, (2, ROWS, DIM)).astype(np.float32)
    tables[:, 0] = 0
    params = {"tables": tables, "bias": np.zeros(len(WIDTHS) * FILTERS, np.float32),
              "out": rng.normal(0, 0.3, len(WIDTHS) * FILTERS + 1).astype(np.float32)}
    params |= {f"filter{w}": rng.normal(0, 0.5 / w, (w, DIM, FILTERS)).astype(np.float32) for w in WIDTHS}
    params["out"][-1] = 0
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in params.items()}
    weight, step = _weights(toxic, toxic.mean()), 0
    for _ in range(passes):
        for rows in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // batch)):
            step += 1
            _learn(params, moments, [texts[i] for i in rows], toxic[rows], weight[rows], rate, step, dropped_words, rng)
    return _model(params)


def _weights(toxic: np.ndarray, share: float) -> np.ndarray:
    """Weights that give both labels the same part of the loss when ``share`` of the texts is toxic."""
    return np.where(toxic == 1, 0.5 / max(1e-9, share), 0.5 / max(1e-9, 1 - share))


def _learn(params: dict, moments: dict, texts: list[np.ndarray], toxic, weight, rate: float, step: int, dropped_words: float, rng) -> None:
    """One training step on a few texts."""
    seen = [t * (rng.random(len(t)) >= dropped_words) for t in texts]
    grads, touched = _gradients(params, seen, toxic, weight)
    for name, g in grads.items():
        _adam(params[name], moments[name], g, rate, step, touched if name == "tables" else None)


def _params(model: ToxicityModel) -> dict[str, np.ndarray]:
    return {"tables": model.tables, "bias": model.bias, "out": model.out} | {f"filter{w}": f for w, f in zip(WIDTHS, model.filters)}


def _model(params: dict[str, np.ndarray]) -> ToxicityModel:
    return ToxicityModel(params["tables"], [params[f"filter{w}"] for w in WIDTHS], params["bias"], params["out"])


def refine(model: ToxicityModel, rows: DataFrame, count: int, share: float, rate: float = 0.015,
           least_steps: int = 150, dropped_words: float = 0.3) -> ToxicityModel:
    """Train on all ``count`` rows of ``rows(doc_id, label, codes)``, ``share`` of them toxic.

    Copies of the network read a part of the rows each. A table row changes by the mean over the
    copies that met its words, everything else by the mean over all copies. One pass is enough
    unless the parts are small.
    """
    copies = -(-count // PART)
    for i in range(max(1, -(-least_steps * BATCH * copies // count))):
        model = _refined(model, rows, copies, share, rate, dropped_words, seed=i)
    return model


def _refined(model: ToxicityModel, rows: DataFrame, copies: int, share: float, rate: float, dropped_words: float, seed: int) -> ToxicityModel:
    """The network after one pass over ``rows``, trained in ``copies`` copies."""
    start = _params(model)

    def train_copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        params = {k: v.copy() for k, v in start.items()}
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in params.items()}
        rng, step = np.random.default_rng(seed), 0
        for b in batches:
            toxic = b.label.to_numpy(float)
            for at in range(0, len(b), BATCH):
                step += 1
                texts = [np.frombuffer(c, np.uint32).astype(np.int64) for c in b.codes.iloc[at:at + BATCH]]
                own = toxic[at:at + BATCH]
                _learn(params, moments, texts, own, _weights(own, share), rate, step, dropped_words, rng)
        if step:
            change = {k: params[k] - start[k] for k in start}
            met = change["tables"].any(axis=2).astype(np.float32)
            yield pd.DataFrame({"change": [np.concatenate([[1], met.ravel(), *[c.ravel() for c in change.values()]]).astype(np.float32).tobytes()]})

    order = F.xxhash64("doc_id", "codes")
    parts = rows.repartition(copies, order).sortWithinPartitions(order).select("label", "codes")
    total = parts.mapInPandas(train_copy, "change binary").rdd.map(lambda r: np.frombuffer(r.change, np.float32)).treeReduce(np.add)
    trained, met, total = total[0], total[1:1 + 2 * ROWS].reshape(2, ROWS, 1), total[1 + 2 * ROWS:]
    after = {}
    for name, v in start.items():
        change, total = total[:v.size].reshape(v.shape), total[v.size:]
        after[name] = v + change / (np.maximum(met, 1) if name == "tables" else trained)
    return _model(after)


def _adam(param, moments, grad, rate, step, rows) -> None:
    """One update; ``rows`` names the table rows that ``grad`` is about."""
    views = [(param, *moments, grad)] if rows is None else [
        (param[t], moments[0][t], moments[1][t], (rows[t], grad[t])) for t in range(2)]
    for p, m, v, g in views:
        at, g = (slice(None), g) if rows is None else g
        m[at] = 0.9 * m[at] + 0.1 * g
        v[at] = 0.99 * v[at] + 0.01 * g * g
        p[at] -= rate * (m[at] / (1 - 0.9**step)) / (np.sqrt(v[at] / (1 - 0.99**step)) + 1e-6)


def _gradients(params: dict, texts: list[np.ndarray], toxic: np.ndarray, weight: np.ndarray):
    """Gradients of the weighted cross-entropy. Only the window that won a maximum gets any."""
    codes, starts = _joined(texts)
    x = _vectors(params["tables"], codes)
    ends = np.append(starts[1:], len(codes))
    winners = []  # (width, position of the best window per text and filter)
    pooled = []
    for w in WIDTHS:
        response = _responses(x, params[f"filter{w}"])
        at = np.stack([a + response[:, a:b].argmax(axis=1) for a, b in zip(starts, ends)])
        winners.append(at)
        pooled.append(response[np.arange(FILTERS), at])
    before = np.hstack(pooled) + params["bias"]
    active = np.maximum(before, 0)
    error = (weight * (_sigmoid(active @ params["out"][:-1] + params["out"][-1]) - toxic) / len(texts)).astype(np.float32)
    grads = {"out": np.append(active.T @ error, error.sum()).astype(np.float32) + 1e-4 * params["out"]}
    back = np.outer(error, params["out"][:-1]) * (before > 0)
    grads["bias"] = back.sum(axis=0)
    dx_at, dx = [], []
    for i, w in enumerate(WIDTHS):
        g, at, kernel = back[:, i * FILTERS:(i + 1) * FILTERS], winners[i], params[f"filter{w}"]
        dk = np.zeros_like(kernel)
        for k in range(w):
            pos = np.minimum(at + k, len(codes) - 1)
            dk[k] = np.einsum("tf,tfd->df", g, x[pos])
            dx_at.append(pos.ravel())
            dx.append((g[:, :, None] * kernel[k].T[None]).reshape(-1, DIM))
        grads[f"filter{w}"] = dk
    pos, d = np.concatenate(dx_at), np.concatenate(dx)
    keep = codes[pos] != 0
    pos, d = pos[keep], d[keep]
    touched, table_grads = [], []
    for rows in (codes[pos] >> 16, codes[pos] & 0xFFFF):
        unique, inverse = np.unique(rows, return_inverse=True)
        total = np.zeros((len(unique), DIM), np.float32)
        np.add.at(total, inverse, d)
        touched.append(unique)
        table_grads.append(total)
    grads["tables"] = table_grads
    return grads, touched


def _best_threshold(score: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """The middle of the gap at which the mean of both labels' hit rates is highest, from the
    numbers of toxic and clean texts at each score."""
    order = np.argsort(-score)
    s, gain = score[order], np.cumsum(toxic[order]) / toxic.sum() - np.cumsum(clean[order]) / clean.sum()
    i = int(np.argmax(gain))
    return float((s[i] + (s[i + 1] if i + 1 < len(s) else 0)) / 2)


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 4000, calibration_share: float = 0.25,
                 least_per_language: int = 20) -> ToxicityModel:
    """Fit on ``docs(doc_id, text, lang)`` and ``labels(doc_id, label)``, 1 for toxic text.

    Every labelled text is hashed on the executors and takes part: a quarter of them sets the
    thresholds, the others the weights. Training starts with at most ``per_label`` texts of each
    label in the driver; where there are more, all of them refine the network on the executors.
    A language with fewer than ``least_per_language`` texts of either label in the quarter uses 0.5.
    With a single label, or none, every text scores 0 and none is rejected.
    """
    @F.pandas_udf("binary")
    def codes(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: word_codes(t).astype(np.uint32).tobytes())

    held = F.pmod(F.xxhash64(F.lit("thresholds"), "doc_id"), F.lit(10_000)) < int(calibration_share * 10_000)
    rows = stored(labelled_texts(docs, labels).select("doc_id", "lang", "label", held.alias("held"), codes("text").alias("codes")), "labelled-codes")
    counts = {r.label: r["count"] for r in rows.where("NOT held").groupBy("label").count().collect()}
    if len(counts) < 2:
        model = ToxicityModel(np.zeros((2, ROWS, DIM), np.float32), [np.zeros((w, DIM, FILTERS), np.float32) for w in WIDTHS],
                              np.zeros(len(WIDTHS) * FILTERS, np.float32), np.zeros(len(WIDTHS) * FILTERS + 1, np.float32))
        model.out[-1] = -30
        return model
    learnt = rows.where("NOT held").select("doc_id", "label", "codes")
    first = least_hashed(learnt, per_label).select("doc_id", "label", "codes").toPandas().sort_values(["doc_id", "codes"], ignore_index=True)
    model = train([np.frombuffer(b, np.uint32).astype(np.int64) for b in first.codes], first.label.to_numpy(float))
    if max(counts.values()) > per_label:
        model = refine(model, learnt, sum(counts.values()), counts[1] / sum(counts.values()))
    _set_thresholds(model, rows.where("held AND lang IS NOT NULL"), least_per_language)
    return model


def _set_thresholds(model: ToxicityModel, rows: DataFrame, least: int) -> None:
    """Thresholds of the languages with at least ``least`` texts of either label in ``rows(lang, label, codes)``."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for codes in batches:
            yield pd.Series(model.predict([np.frombuffer(c, np.uint32).astype(np.int64) for c in codes]))

    toxic = F.col("label") == 1
    scored = rows.select("lang", "label", F.round(score("codes"), 4).alias("score")).groupBy("lang", "score").agg(
        F.count_if(toxic).alias("toxic"), F.count_if(~toxic).alias("clean")).toPandas()  # at most 10,001 scores a language
    for name, own in scored.groupby("lang"):
        if min(own.toxic.sum(), own.clean.sum()) >= least:
            model.thresholds[name] = _best_threshold(own.score.to_numpy(), own.toxic.to_numpy(), own.clean.to_numpy())
