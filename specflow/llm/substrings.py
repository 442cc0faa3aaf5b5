"""Removal of long word passages that an earlier document already holds.

A repeated passage of ``window`` words holds at least one whole reference block of half
that length, wherever it starts. So every document is cut into non-overlapping blocks,
which are indexed by hash, and every rolling window of a block's length probes that index.
The words around a hit are then compared as whole windows, which extends the hit to the
maximal exact repeat: a word goes if a window over it also starts in a document with a
smaller id.

Both searches send hashes packed in arrays, one row per batch of texts and bucket of
hashes. Repeats within a batch are settled there, and only one representative of each
hash is sent on, so a passage shared by very many documents stays small in its bucket.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specflow.llm.tables import attach_by_key, free_name, named_rows, partitions_for, release_memory, stored

BATCH_WORDS = 500_000  # words hashed at a time; longer documents are taken alone
BUCKET_BYTES = 8 << 20  # text bytes whose hashes meet in one bucket
KNOWN_WORDS = 200_000  # word hashes that a worker keeps
SLICE = 500  # texts read or cut at a time
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
INVERSE = pow(BASE, -1, 1 << 64)


class _Hashes(dict):
    """Word -> 64-bit hash."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _Hashes()


def split_words(text: str | None) -> list[bytes]:
    """Words of a text: runs without ASCII white space, unchanged, as UTF-8."""
    return (text or "").encode("utf-8", "replace").split()


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a hash over all bits (the finaliser of SplitMix64)."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(max(0, n - 1), base, np.uint64)]))[:n]


def rolling_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on, from running sums modulo 2^64."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(BASE, len(words)), dtype=np.uint64)])
    return _mixed((sums[length:] - sums[:n]) * _powers(INVERSE, n))


class _Batch:
    """Hashes of the words of several documents behind one another."""

    def __init__(self, ids: list[int], texts: list[list[bytes]]):
        self.ids, self.sizes = np.array(ids, np.int64), np.array([len(t) for t in texts])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.words = np.fromiter((_hashes[w] for t in texts for w in t), np.uint64, int(self.sizes.sum()))
        self.doc = np.repeat(np.arange(len(ids)), self.sizes)
        self.at = np.arange(len(self.words)) - self.starts[self.doc]

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of all windows inside one document, and their hashes."""
        hashes = rolling_hashes(self.words, length)
        inside = np.flatnonzero(self.at[:len(hashes)] + length <= self.sizes[self.doc[:len(hashes)]])
        return inside, hashes[inside]


def _batches(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Batch, list]]:
    """Documents with an id, in groups of about BATCH_WORDS; the list holds their third columns."""
    ids, texts, extra, words = [], [], [], 0
    for row in (row for b in rows for at in range(0, b.num_rows, SLICE) for row in zip(*(c.to_pylist() for c in b.slice(at, SLICE).columns))):
        i, text, *more = row
        if i is None:
            continue
        ids.append(i), texts.append(split_words(text)), extra.append(more)
        words += len(texts[-1])
        if words >= BATCH_WORDS:
            full = _Batch(ids, texts), extra
            ids, texts, extra, words = [], [], [], 0  # the words themselves go before their hashes are searched
            yield full
            del full
    if ids:
        last = _Batch(ids, texts), extra
        del texts
        yield last
    _hashes.clear()  # the worker goes on to tasks that need the memory
    release_memory()


def _packed(*columns: np.ndarray) -> bytes:
    """Columns with the bytes of equal weight side by side, which Spark's shuffle compresses well."""
    return b"".join(np.ascontiguousarray(c).view(np.uint8).reshape(len(c), -1).T.tobytes() for c in columns)


def _unpacked(block: bytes, types: tuple) -> list[np.ndarray]:
    sizes = [np.dtype(t).itemsize for t in types]
    n, at, out = len(block) // sum(sizes), 0, []
    for t, size in zip(types, sizes):
        out.append(np.frombuffer(block, np.uint8, n * size, at).reshape(size, n).T.copy().view(t).ravel())
        at += n * size
    return out


def _runs(doc: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions, ascending in each document, as runs: document, first and last position."""
    new = np.flatnonzero((doc[1:] != doc[:-1]) | (at[1:] - at[:-1] > 1)) + 1
    first, last = np.append(0, new), np.append(new, len(at)) - 1
    return doc[first], at[first].astype(np.int32), at[last].astype(np.int32)


def _by_group(doc: np.ndarray, at: np.ndarray, groups: int) -> Iterator[tuple[int, bytes]]:
    """Runs of the given positions, one block for each group of documents."""
    if len(doc):
        group = (_mixed(doc.astype(np.uint64)) % np.uint64(groups)).astype(np.int64)
        order = np.lexsort((at, doc, group))
        group, doc, at = group[order], doc[order], at[order]
        for own in np.split(np.arange(len(doc)), np.flatnonzero(np.diff(group)) + 1):
            yield int(group[own[0]]), _packed(*_runs(doc[own], at[own]))


def _covered(spans: bytes | None, size: int, before: int, after: int) -> np.ndarray:
    """Which of ``size`` positions lie in a span, each widened at both ends."""
    edge = np.zeros(size + 1, np.int64)
    if spans:
        first, last = np.frombuffer(spans, np.int32).reshape(-1, 2).T
        np.add.at(edge, np.clip(first - before, 0, size), 1)
        np.add.at(edge, np.clip(last + after + 1, 0, size), -1)
    return np.cumsum(edge[:-1]) > 0


ENTRY = (np.uint32, np.uint32, np.int64, np.int32)  # two parts of a hash, doc_id, position (and a flag)
RUN = (np.int64, np.int32, np.int32)  # doc_id, first and last position
FOUND = "part int, block binary"  # runs of a group of documents
SENT = "bucket int, part int, block binary"  # without a part, the block has entries to compare


def _send(hashes: np.ndarray, doc: np.ndarray, at: np.ndarray, buckets: int, wide: bool) -> Iterator[tuple]:
    """Rows for the buckets of the given hashes. Narrow entries leave out half of the hash."""
    bucket = (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    order = np.argsort(hashes, kind="stable")  # the bucket is the highest part of the hash
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    low, high = (hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32), (hashes >> np.uint64(32)).astype(np.uint32)
    for k in np.flatnonzero(np.diff(cuts)):
        own = order[cuts[k]:cuts[k + 1]]
        yield int(k), None, _packed(*([high[own]] if wide else []), low[own], doc[own], at[own].astype(np.int32))


def _settle(batch: _Batch, at: np.ndarray, buckets: int) -> Iterator[tuple]:
    """Rows for what a batch has already found."""
    for part, block in _by_group(batch.ids[batch.doc[at]], batch.at[at], buckets):
        yield part, part, block


def _rows(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for r in rows:
        held.append(r)
        size += len(r[2])
        if size > 8 << 20:
            yield _arrow(held)
            held, size = [], 0
    if held:
        yield _arrow(held)


def _arrow(held: list[tuple]) -> pa.RecordBatch:
    types = (pa.int32(), pa.int32(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], ["bucket", "part", "block"])


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows of a partition sorted by their first column, gathered by it: key and list of the others."""
    key, held = None, []
    for b in batches:
        for k, *row in zip(*(c.to_pylist() for c in b.columns)):
            if k != key:
                if held:
                    yield key, held
                key, held = k, []
            held.append(row)
    if held:
        yield key, held


def _meet(sent: DataFrame, buckets: int, choose: Callable, name: str) -> DataFrame:
    """Bring the rows of each bucket together; ``choose`` returns doc_id and position of the hits.

    The result is stored: one row per document with hits, ``(doc_id, spans)``.
    """

    def receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _keyed(batches):
            out = [(part, block) for part, block in rows if part is not None]
            if open_ := [block for part, block in rows if part is None]:
                out += _by_group(*choose(open_), buckets)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in out], pa.int32()), pa.array([r[1] for r in out], pa.binary())],
                                                 ["part", "block"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _keyed(batches):
            doc, first, last = (np.concatenate(c) for c in zip(*(_unpacked(block, RUN) for block, in rows)))
            order = np.lexsort((first, doc))
            doc, span = doc[order], np.stack([first[order], last[order]], axis=1)
            cuts = np.flatnonzero(np.append(True, doc[1:] != doc[:-1]))
            yield pa.RecordBatch.from_arrays([pa.array(doc[cuts]), pa.array([_joined(x) for x in np.split(span, cuts[1:])], pa.binary())],
                                             ["doc_id", "spans"])

    found = sent.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(receive, FOUND)
    return stored(found.repartition(buckets, "part").sortWithinPartitions("part").mapInArrow(merge, "doc_id long, spans binary"), name)


def _joined(spans: np.ndarray) -> bytes:
    """Spans in ascending order, with those that touch made one."""
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.flatnonzero(spans[1:, 0] > reach[:-1] + 1) + 1
    return np.stack([spans[np.append(0, new), 0], reach[np.append(new, len(spans)) - 1]], axis=1).astype(np.int32).tobytes()


def anchor_hits(docs: DataFrame, length: int, buckets: int) -> DataFrame:
    """Places where a block of ``length`` words may recur in another document: ``(doc_id, spans)``.

    Blocks start at multiples of ``length``; hits are reported for rolling windows equal to
    a block of another document, and for that block.
    """
    flag = np.int32(-1 << 31)  # marks, in the position, the start of a block

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch, _ in _batches(batches):
                at, hashes = batch.windows(length)
                order = np.argsort(hashes, kind="stable")  # equal hashes by document and position
                first = np.flatnonzero(np.append(True, hashes[order][1:] != hashes[order][:-1])) if len(order) else order
                last = np.append(first[1:], len(order)) - 1
                doc, is_block = batch.doc[at], batch.at[at] % length == 0
                shared = np.repeat(doc[order[first]] != doc[order[last]], last - first + 1) if len(order) else order > 0
                yield from _settle(batch, np.sort(at[order[shared]]), buckets)
                # one window stands for its equals; a single document sends all its places
                alone = ~shared
                alone[first] = True
                blocks = np.repeat(np.logical_or.reduceat(is_block[order], first), last - first + 1)[alone] if len(order) else alone
                sent = order[alone]
                yield from _send(hashes[sent], batch.ids[doc[sent]], np.where(blocks, flag, 0) | batch.at[at[sent]].astype(np.int32), buckets, False)

        return _rows(rows())

    def choose(held: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        indexed = np.zeros(1 << 24, bool)  # first look-up by 24 bits, which leaves few probes
        for low, _, at in (_unpacked(block, ENTRY[1:]) for block in held):
            indexed[low[at < 0] >> 8] = True
        near = [[c[may] for c in (low, doc, at)] for low, doc, at in (_unpacked(block, ENTRY[1:]) for block in held)
                if len(may := np.flatnonzero(indexed[low >> 8]))]
        if not near:
            return np.zeros(0, np.int64), np.zeros(0, np.int32)
        low, doc, at = (np.concatenate(c) for c in zip(*near))
        order = np.lexsort((doc, low))
        low, doc, at = low[order], doc[order], at[order]
        first = np.flatnonzero(np.append(True, low[1:] != low[:-1]))
        last = np.append(first[1:], len(low)) - 1
        hit = np.repeat((doc[first] != doc[last]) & np.logical_or.reduceat(at < 0, first), last - first + 1)
        return doc[hit], at[hit] & np.int32(0x7FFFFFFF)

    return _meet(docs.select("doc_id", "text").mapInArrow(probe, SENT), buckets, choose, "passage-anchors")


def earlier_windows(docs: DataFrame, hits: DataFrame, window: int, length: int, buckets: int, shared_bits: int = 0) -> DataFrame:
    """Starts of windows near a hit whose words also start in a document with a smaller id, the lowest ``shared_bits`` left aside."""

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch, extra in _batches(batches):
                near = np.concatenate([_covered(spans, n, window - length, 0) for (spans,), n in zip(extra, batch.sizes)])
                at, hashes = batch.windows(window)
                at, hashes = at[near[at]], hashes[near[at]]
                if not len(at):
                    continue
                order = np.lexsort((batch.ids[batch.doc[at]], hashes))
                first = np.append(True, hashes[order][1:] != hashes[order][:-1])
                doc = batch.ids[batch.doc[at[order]]]
                smallest = doc[np.maximum.accumulate(np.where(first, np.arange(len(doc)), 0))]
                later = doc >> shared_bits > smallest >> shared_bits
                yield from _settle(batch, np.sort(at[order[later]]), buckets)
                sent = order[~later]
                yield from _send(hashes[sent], batch.ids[batch.doc[at[sent]]], batch.at[at[sent]], buckets, True)

        return _rows(rows())

    def choose(held: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        high, low, doc, at = (np.concatenate(c) for c in zip(*(_unpacked(block, ENTRY) for block in held)))
        value = high.astype(np.uint64) << np.uint64(32) | low
        order = np.lexsort((doc, value))
        value, doc, at = value[order], doc[order], at[order]
        first = np.append(True, value[1:] != value[:-1])
        later = doc >> shared_bits > doc[np.maximum.accumulate(np.where(first, np.arange(len(doc)), 0))] >> shared_bits
        return doc[later], at[later]

    near = attach_by_key(docs.select("doc_id", "text"), hits, "doc_id", F.length("spans") + 24, "inner").select("doc_id", "text", "spans")
    return _meet(near.mapInArrow(probe, SENT), buckets, choose, "repeated-passages")


def repeated_passages(docs: DataFrame, window: int = 50, shared_bits: int = 0) -> DataFrame:
    """``(doc_id, spans)`` for documents with words to remove: int32 pairs of the first and
    last start of windows that an earlier document holds too. ``docs(doc_id long, text)`` needs
    unique ids. Ids that differ only in their lowest ``shared_bits`` are not earlier than each other."""
    length = window // 2
    buckets = partitions_for(docs, F.octet_length("text"), BUCKET_BYTES)
    return earlier_windows(docs, anchor_hits(docs, length, buckets), window, length, buckets, shared_bits)


def _with_own_ids(docs: DataFrame) -> tuple[DataFrame, str, int]:
    """The rows, their column of unique ids in the order of doc_id, and how many of its lowest bits
    tell rows with an equal doc_id apart. Rows without a doc_id have no id there either."""
    rows, row = named_rows(docs)
    if row == "doc_id":
        return rows, row, 0
    first, own = free_name(rows, "first_row"), free_name(rows, "own_id")
    groups = stored(rows.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min(row).alias(first), F.count("*").alias("n")), "shared-ids")
    bits = ((groups.agg(F.max("n")).first()[0] or 1) - 1).bit_length()
    rows = attach_by_key(rows, groups.drop("n"), "doc_id", F.lit(24))
    return rows.withColumn(own, F.shiftleft(first, bits) + F.col(row) - F.col(first)).drop(row, first), own, bits


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """All columns of ``docs`` and rows, with ``text`` freed of repeated passages, and behind
    them ``n_words``, ``n_removed`` and ``kept_words``, the words left joined by one space.

    The white space of a text stays as it is except around what was cut, where one space
    takes its place. A text without repeats is returned unchanged. Null texts stay null and
    have no words. Rows without a doc_id keep their text. Rows with an equal doc_id are documents
    of their own that take nothing from each other. Windows are judged on the input.
    """
    left, counts, extra = (free_name(docs, name) for name in ("_left", "_counts", "spans"))

    @F.pandas_udf("string")
    def text_left(rows: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        return _in_slices(rows, lambda t, s: _text_left(t, s, window), pd.Series)

    @F.pandas_udf("n_words long, n_removed long, kept_words string")
    def words_left(rows: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        return _in_slices(rows, lambda t, s: _words_left(t, s, window), partial(pd.DataFrame, columns=["n_words", "n_removed", "kept_words"]))

    rows, own, bits = _with_own_ids(docs)
    spans = repeated_passages(rows.select(F.col(own).alias("doc_id"), "text"), window, bits).withColumnsRenamed({"doc_id": own, "spans": extra})
    # two functions, so that a reader of the texts alone does not make and move every text twice
    out = attach_by_key(rows, spans, own, F.length(extra) + 24).withColumns({left: text_left("text", extra), counts: words_left("text", extra)})
    kept = [F.col(left).alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns
            if c not in ("n_words", "n_removed", "kept_words")]
    return out.select(*kept, f"{counts}.n_words", f"{counts}.n_removed", f"{counts}.kept_words")


def _in_slices(rows: Iterator[tuple[pd.Series, pd.Series]], cut: Callable, gather: Callable) -> Iterator:
    """Results of ``cut(text, spans)`` for a few rows at a time, so that few texts are held twice."""
    for texts, spans in rows:
        for at in range(0, len(texts), SLICE):
            yield gather([cut(t, s) for t, s in zip(texts.iloc[at:at + SLICE], spans.iloc[at:at + SLICE])])
    release_memory()


def _text_left(text: str | None, spans, window: int) -> str | None:
    if spans is None or text is None:
        return text
    raw, out, last = text.encode("utf-8", "replace"), [], None
    for m, cut in zip(WORD.finditer(raw), _covered(spans, len(raw.split()), 0, window - 1)):
        if not cut:
            out.append(b" " if last is None and out else raw[last:m.start()] if last is not None else b"")
            out.append(m[0])
        last = None if cut else m.end()
    return b"".join(out).decode()


def _words_left(text: str | None, spans, window: int) -> tuple[int, int, str]:
    words = split_words(text)
    gone = _covered(spans, len(words), 0, window - 1)
    return len(words), int(gone.sum()), b" ".join(w for w, g in zip(words, gone) if not g).decode()
