"""SentencePiece ids of whole corpora by suffix-array matching, and texts from ids.

The new words of a batch are joined and their suffixes sorted. Every piece of the
vocabulary is looked up there by binary search, which gives all places where it occurs. Such
a place is an edge from the piece's start to its end. Edges are sorted by where they end
and relaxed in that order: a piece is the last one of a word's encoding up to some point if
the encoding up to its start ends in a piece that it can stand next to. For a byte-pair
model exactly one edge does, so the ids equal those of merging pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from specflow.llm.tables import release_memory

SPACE = "▁"
BREAK = 0xFF  # between words; no UTF-8 text has this byte
NEVER = 1 << 40
MEMO = 1 << 22  # pairs of pieces whose fit is remembered
KNOWN_WORDS = 400_000  # words whose ids a worker keeps
MATCHED_WORDS = 50_000  # words that are joined and matched at once


class PieceModel:
    """A byte-pair SentencePiece model, prepared for matching."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size, self.bytes = model.get_piece_size(), _piece_bytes(path)
        self.first_byte = next((i for i in range(self.size) if model.is_byte(i)), None)
        special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) for i in range(self.size)]
        self.ids = {model.id_to_piece(i): i for i in range(self.size) if not special[i]}
        self.unknown = model.unk_id()
        self.space, self.runs = self.ids[SPACE], {len(p): i for p, i in self.ids.items() if not p.strip(SPACE)}
        self.rank = np.full(self.size, -1, np.int64)  # order of merging; -1 for single characters
        self.parts = np.zeros((self.size, 2), np.int64)  # the two pieces that a piece is merged from last
        merges = {}
        for piece, i in self.ids.items():
            if len(piece) > 1:
                self.rank[i] = round(-model.get_score(i))
                for k in range(1, len(piece)):
                    if (a := self.ids.get(piece[:k])) is not None and (b := self.ids.get(piece[k:])) is not None:
                        merges[a * self.size + b] = self.rank[i]
        self.pair_keys = np.array(sorted(merges), np.int64)
        self.pair_ranks = np.array([merges[k] for k in self.pair_keys.tolist()], np.int64)
        for piece, i in self.ids.items():
            if len(piece) > 1:
                self.parts[i] = self._last_merge(piece, merges)
        self.matched = sorted(i for p, i in self.ids.items() if SPACE not in p[1:])
        self.lengths = np.array([len(b) for b in self.bytes])
        self.memo_key, self.memo_fits = np.full(MEMO, -1, np.int64), np.zeros(MEMO, bool)
        self.words: dict[str, bytes] = {}

    def _last_merge(self, piece: str, merges: dict) -> tuple[int, int]:
        parts = [self.ids.get(c, -1) for c in piece]
        while len(parts) > 2:
            ranks = [merges.get(a * self.size + b, NEVER) for a, b in zip(parts, parts[1:])]
            k = ranks.index(min(ranks))
            if ranks[k] == NEVER:
                break
            text = self.bytes[parts[k]] + self.bytes[parts[k + 1]]
            parts[k:k + 2] = [self.ids[text.decode().replace(" ", SPACE)]]
        return parts[0], parts[-1]

    def fits(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether pieces can stand side by side in an encoding. -1 is an unknown character."""
        key = a * self.size + b
        slot = key * 0x9E3779B1 >> 7 & MEMO - 1
        out = self.memo_fits[slot]
        new = np.flatnonzero((self.memo_key[slot] != key) & (a >= 0) & (b >= 0))
        if len(new):
            unique, back = np.unique(key[new], return_inverse=True)
            fit = self._stay_apart(unique // self.size, unique % self.size)
            out[new] = fit[back]
            self.memo_key[slot[new]], self.memo_fits[slot[new]] = key[new], out[new]
            # two new pairs can share a slot: the last key stays, with its own value
            clash = new[self.memo_key[slot[new]] == key[new]]
            self.memo_fits[slot[clash]] = out[clash]
        out[(a < 0) | (b < 0)] = True
        return out

    def _stay_apart(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Go back through the merges that made two neighbours, latest first. They stay apart
        unless, at some time, what then lay on both sides of the border would have merged."""
        apart, limit = np.ones(len(x), bool), np.full(len(x), 2 * NEVER)
        left = np.arange(len(x))
        while len(left):
            key = x[left] * self.size + y[left]
            at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            merged = np.where(self.pair_keys[at] == key, self.pair_ranks[at], NEVER)
            crossed = (2 * merged < limit[left]) & (merged < NEVER)
            apart[left[crossed]] = False
            left = left[~crossed & ((self.rank[x[left]] >= 0) | (self.rank[y[left]] >= 0))]
            back = self.rank[x[left]] > self.rank[y[left]]  # of equal merges, the left one comes first
            i, j = left[back], left[~back]
            limit[i], limit[j] = 2 * self.rank[x[i]], 2 * self.rank[y[j]] + 1
            x[i], y[j] = self.parts[x[i], 1], self.parts[y[j], 0]
        return apart

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of whole texts; none for a null or empty one."""
        if len(self.words) > KNOWN_WORDS:
            self.words.clear()
        split = [t.replace(SPACE, " ").split(" ") if t else [] for t in texts]
        new = sorted(set().union(*split).difference(self.words))
        for k in range(0, len(new), MATCHED_WORDS):
            some = new[k:k + MATCHED_WORDS]
            self.words.update(zip(some, self._match(some)))
        out = []
        for words in split:
            ids = np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32)
            out.append(self._join_spaces(ids) if "" in words else ids)
        return out

    def _join_spaces(self, ids: np.ndarray) -> np.ndarray:
        """Merge spaces that stand alone side by side, from the left and as many as a piece has."""
        edge = np.diff(np.concatenate([[0], ids == self.space, [0]]))
        out, last = [], 0
        for a, b in zip(np.flatnonzero(edge > 0), np.flatnonzero(edge < 0)):
            out.append(ids[last:a])
            while a < b:
                n = max(k for k in self.runs if k <= b - a)
                out.append(np.array([self.runs[n]], np.int32))
                a += n
            last = b
        return np.concatenate([*out, ids[last:]])

    def _edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and piece of every occurrence of every piece in the joined words."""
        starts = np.flatnonzero((text & 0xC0 != 0x80) & (text != BREAK))
        longest = int(self.lengths[self.matched].max())
        padded = np.concatenate([text, np.full(longest + 8, BREAK, np.uint8)])
        eight = np.zeros(len(text) + longest, np.uint64)  # the eight bytes from each position on
        for k in range(8):
            eight = eight << np.uint64(8) | padded[k:k + len(eight)]
        pieces = np.array(self.matched)
        key = eight[starts]
        order = np.argsort(key)
        # suffixes that start like a piece of more than eight bytes are sorted to the full depth
        heads = np.unique(np.array([int.from_bytes(self.bytes[i][:8]) for i in pieces[self.lengths[pieces] > 8]], np.uint64))
        deep = np.concatenate([np.zeros(0, np.int64), *map(np.arange, *(np.searchsorted(key[order], heads, side) for side in ("left", "right")))])
        keys = [eight[np.minimum(starts[order[deep]] + k, len(eight) - 1)] for k in range(0, longest, 8)]
        order[deep] = order[deep][np.lexsort(keys[::-1])]
        low, high = np.zeros(len(pieces), np.int64), np.full(len(pieces), len(order))
        for k in range(-(-longest // 8)):
            at = np.flatnonzero(self.lengths[pieces] > 8 * k)
            parts = [self.bytes[i][8 * k:8 * k + 8] for i in pieces[at]]
            key = eight[starts[order] + 8 * k]
            first = np.array([int.from_bytes(p.ljust(8, b"\0")) for p in parts], np.uint64)
            last = np.array([int.from_bytes(p.ljust(8, b"\xff")) for p in parts], np.uint64)
            low[at], high[at] = _bisect(key, first, low[at], high[at], False), _bisect(key, last, low[at], high[at], True)
        n = high - low
        index = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
        return starts[order[index]], np.repeat(pieces, n)

    def _match(self, words: list[str]) -> list[bytes]:
        """Ids of words with a space before each, as int32."""
        if not words:
            return []
        coded = [b" " + w.encode("utf-8", "replace") for w in words]
        text = np.frombuffer(b"\xff".join(coded) + b"\xff", np.uint8)
        sizes = np.array([len(c) for c in coded])
        begins = np.cumsum(sizes + 1) - sizes - 1
        start, piece = self._edges(text)
        lead = np.flatnonzero((text & 0xC0 != 0x80) & (text != BREAK))
        width = np.diff(np.append(lead, len(text)))
        width -= text[np.minimum(lead + width - 1, len(text) - 1)] == BREAK  # the last character of a word
        single = np.zeros(len(text), bool)
        single[start[self.rank[piece] < 0]] = True
        other = ~single[lead]
        start, end = np.append(start, lead[other]), np.append(start + self.lengths[piece], lead[other] + width[other])
        piece = np.append(piece, np.full(other.sum(), -1))
        begin = np.repeat(begins, sizes + 1)
        reach = end - begin[start]
        order = np.argsort(reach.astype(np.uint16) if reach.max() < 1 << 16 else reach, kind="stable")
        start, end, piece, reach = start[order], end[order], piece[order], reach[order]
        last, since = np.full(len(text) + 1, -2), np.zeros(len(text) + 1, np.int64)  # last piece up to a position, and its start
        for own in np.split(np.arange(len(reach)), np.flatnonzero(np.diff(reach)) + 1):
            a, p = start[own], piece[own]
            good = a == begin[a]
            inner = np.flatnonzero(~good)
            before = last[a[inner]]
            good[inner] = (before > -2) & self.fits(np.maximum(before, -1), p[inner])
            last[end[own[good]]], since[end[own[good]]] = p[good], a[good]
        return self._trace(text, begins, begins + sizes, last, since)

    def _trace(self, text, begins, at, last, since) -> list[bytes]:
        """Follow the relaxed edges from the end of each word to its start."""
        word, found = np.arange(len(begins)), []
        while len(word):
            found.append((word, at, since[at], last[at]))
            at = since[at]
            inside = at > begins[word]
            word, at = word[inside], at[inside]
        word, end, start, piece = (np.concatenate(c) for c in zip(*found))
        order = np.argsort(start, kind="stable")
        word, end, start, piece = word[order], end[order], start[order], piece[order]
        n = np.where((piece < 0) & (self.first_byte is not None), end - start, 1)  # unknown characters are written as bytes
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(start, n)
        ids, word = np.repeat(piece, n), np.repeat(word, n)
        ids = np.where(ids >= 0, ids, self.unknown if self.first_byte is None else text[at].astype(np.int64) + (self.first_byte or 0)).astype(np.int32)
        cuts = np.searchsorted(word, np.arange(len(begins) + 1)) * 4
        raw = ids.tobytes()
        return [raw[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]


def _bisect(keys: np.ndarray, value: np.ndarray, low: np.ndarray, high: np.ndarray, right: bool) -> np.ndarray:
    """Binary search of each value between its own bounds, in which ``keys`` ascend."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        key = keys[np.minimum(middle, len(keys) - 1)]
        up = open_ & (key <= value if right else key < value)
        low, high = np.where(up, middle + 1, low), np.where(open_ & ~up, middle, high)
    return low


@cache
def _piece_bytes(path: str) -> list[bytes]:
    """What each piece stands for in a text: nothing for control pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = range(model.get_piece_size())
    first = next((i for i in pieces if model.is_byte(i)), 0)
    return [bytes([i - first]) if model.is_byte(i) else b"" if model.is_control(i) or model.is_unknown(i)
            else model.id_to_piece(i).replace(SPACE, " ").encode() for i in pieces]


def text_of(ids: np.ndarray, path: str) -> str:
    """Text of ids, without the space that encoding puts in front."""
    return b"".join(map(_piece_bytes(path).__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")


@cache
def _model(path: str) -> PieceModel:
    return PieceModel(path)


def encode(docs: DataFrame, model: str) -> DataFrame:
    """``(doc_id, ids array<int>)`` for every row of ``docs(doc_id, text)``, as the model's own
    library encodes the whole text. A null text has no ids. Further columns are ignored."""
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for k in range(0, b.num_rows, 1000):
                ids = _model(model).encode(b.column(1)[k:k + 1000].to_pylist())
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([b.column(0)[k:k + 1000], lists], ["doc_id", "ids"])
        release_memory()

    return docs.select("doc_id", "text").mapInArrow(match, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode(ids: Column, model: str) -> Column:
    """Text of an array of ids."""
    @F.pandas_udf(T.StringType())
    def text(rows: pd.Series) -> pd.Series:
        return rows.map(lambda ids: text_of(ids, model))

    return text(ids)
