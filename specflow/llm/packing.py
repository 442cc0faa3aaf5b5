"""Packing of tokenised documents into training sequences with few gaps.

Documents longer than a sequence are cut into full pieces and a rest; shorter ones stay
whole. Pieces are spread over partitions, each of which packs its own by best-fit
decreasing. Dual feasible functions give a lower bound on the sequences that a partition's
lengths need. A partition that meets its bound is certified and keeps its layout. In the
others, the sequences with gaps are dissolved, and their documents are exchanged between
partitions and packed anew, in fewer partitions each time.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from specflow.llm.tables import release_memory, stored

KNOWN_WORDS, KNOWN_STEMS = 300_000, 500_000  # words whose ids a worker keeps
PIECES = 100_000  # pieces packed together in one partition
LATIN = "̀"  # characters before this one have the same lower case in Python and in the tokenizer
NOT_SPACE = "\x1c\x1d\x1e\x1f"  # Python splits at these, the tokenizer doesn't


class WordTokenizer:
    """Ids of a tokenizer that never joins characters over white space, with a memory of words.

    Gives exactly the ids of encoding whole texts without special tokens.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
        self.full = Tokenizer.from_file(path)
        self.words = Tokenizer(self.full.model)  # for words in lower case without punctuation
        self.words.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.known: dict[str, bytes] = {}
        self.stems: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian uint32."""
        split = [() if t is None or any(c in t for c in NOT_SPACE) else t.split() for t in texts]
        self._learn(set().union(*split))
        found = self.known.__getitem__
        return [b"".join(map(found, words)) if words or not t else self._ids(self.full, [t])[0]
                for t, words in zip(texts, split)]

    @staticmethod
    def _ids(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of new words. Letters with full stops or commas behind them are
        looked up as letters in lower case, which many words share."""
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
            self.stems = self.stems if len(self.stems) < KNOWN_STEMS else {}
        new = list(words.difference(self.known))
        low = "\n".join(new).lower().split("\n") if new else []
        stems = [w.rstrip(".,") for w in low]
        plain = [w.isalpha() for w in stems]
        if new and max(map(max, new)) >= LATIN:
            plain = [p and max(w) < LATIN for p, w in zip(plain, new)]
        marks = {w[len(s):] for w, s in compress(zip(low, stems), plain)}
        other = [w for w, p in zip(new, plain) if not p] + list(marks.difference(self.known, [""]))
        self.known.update(zip(other, self._ids(self.full, other)))
        fresh = list(set(compress(stems, plain)).difference(self.stems))
        self.stems.update(zip(fresh, self._ids(self.words, fresh)))
        known = {m: self.known[m] if m else b"" for m in marks}
        self.known.update((w, self.stems[s] + known[l[len(s):]]) for w, l, s in compress(zip(new, low, stems), plain))


@cache
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def tokenised_pieces(docs: DataFrame, tokenizer: str, size: int = 2048, end: int = 0) -> DataFrame:
    """``(doc_id, piece int, start, length, ids_crc32)`` of every document's ids and an ``end`` id.

    Only a document longer than ``size`` has more than one piece. ``ids_crc32`` is the
    checksum of the piece's ids as little-endian uint32. A null text has the end id alone.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = np.array([end], "<u4").tobytes()
        for b in batches:
            ids, texts = b.column(0), b.column(1)
            for at in range(0, len(ids), 1000):
                rows = [(i, k, a, min(size, len(code) // 4 - a), zlib.crc32(code[4 * a:4 * (a + size)]))
                        for i, code in zip(ids[at:at + 1000].to_pylist(),
                                           (c + tail for c in _tokenizer(tokenizer).encode(texts[at:at + 1000].to_pylist())))
                        for k, a in enumerate(range(0, len(code) // 4, size))]
                types = (ids.type, pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
        release_memory()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def least_sequences(counts: np.ndarray) -> int:
    """A lower bound on the sequences for ``counts[n]`` pieces of each length ``n``; the largest
    length fills a sequence.

    The bound is the largest of several dual feasible functions, which map lengths so that
    whatever fits into a sequence still does: the length itself; lengths with the small ones
    dropped and the large ones rounded up to a whole sequence; and lengths rounded to a k-th
    part of it.
    """
    size = len(counts) - 1
    n = np.arange(size + 1)
    amount = counts * n
    below = np.cumsum(amount)
    small = np.arange(1, size // 2 + 1)
    large = counts.sum() - np.cumsum(counts)[size - small]  # longer than size - small
    best = max(-(-int(below[-1]) // size), int(np.max(large - (-(below[size - small] - below[small - 1]) // size), initial=0)))
    for k in range(1, 40):
        whole = (k + 1) * n % size == 0
        value = np.where(whole, n * k, (k + 1) * n // size * size)  # in parts of k * size
        best = max(best, -(-int((counts * value).sum()) // (k * size)))
    return best


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Best-fit decreasing: the sequence and offset of each piece, and the number of sequences."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[list[int]] = [[] for _ in range(size + 1)]  # open sequences by the room they have
    open_, used = 0, 0  # bit r of open_: some sequence has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fits = open_ >> n
        if fits:
            r = n + (fits & -fits).bit_length() - 1
            s = room[r].pop()
            if not room[r]:
                open_ ^= 1 << r
        else:
            r, s, used = size, used, used + 1
        sequence[i], offset[i] = s, size - r
        if r > n:
            room[r - n].append(s)
            open_ |= 1 << r - n
    return sequence, offset, used


def _pack_partition(lengths: np.ndarray, size: int, last: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence, offset, and whether the place is kept, for the pieces of one partition."""
    sequence, offset, used = best_fit(lengths, size)
    if last or used <= least_sequences(np.bincount(lengths, minlength=size + 1)):
        return sequence, offset, np.ones(len(lengths), bool)
    filled = np.bincount(sequence, lengths, used)
    return sequence, offset, (filled == size)[sequence]


def pack(pieces: DataFrame, size: int = 2048, rounds: int = 4) -> DataFrame:
    """Columns of ``pieces`` (with a ``length`` up to ``size``) with ``sequence_id`` and ``offset``.

    The pieces of a sequence stand behind one another from offset 0. Later rounds have a
    quarter of the partitions of the one before; the last round, and one with a single
    partition, keeps all places. Every round writes its layout to the shared folder.
    """
    waiting, done = pieces, []
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long, placed boolean"
    count = waiting.count()
    partitions = max(1, -(-count // PIECES))
    for r in range(rounds):
        last = partitions == 1 or r == rounds - 1

        def place(batches: Iterator[pd.DataFrame], r: int = r, last: bool = last) -> Iterator[pd.DataFrame]:
            from pyspark import TaskContext

            rows = [b for b in batches if len(b)]
            if rows:
                rows = pd.concat(rows, ignore_index=True)
                sequence, offset, placed = _pack_partition(rows.length.to_numpy(), size, last)
                first = (r << 24 | TaskContext.get().partitionId()) << 32
                yield rows.assign(sequence_id=first + sequence, offset=offset, placed=placed)

        keys = [F.lit(r), *(F.col(f"`{c}`") for c in pieces.columns)]
        layout = stored(waiting.repartition(partitions, F.xxhash64(*keys)).mapInPandas(place, schema), "sequences")
        done.append(layout.where("placed").drop("placed"))
        waiting = layout.where("NOT placed").drop("placed", "sequence_id", "offset")
        if last or not (count := waiting.count()):
            break
        partitions = max(1, min(-(-count // PIECES), partitions // 4))
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048, end: int = 0) -> DataFrame:
    """Tokenise ``docs(doc_id, text)`` and lay the pieces out in sequences of ``size`` ids.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset. Repeated
    doc_ids are packed like other rows; further columns are ignored.
    """
    return pack(stored(tokenised_pieces(docs, tokenizer, size, end), "pieces"), size)
