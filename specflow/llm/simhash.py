"""Near-duplicate texts by SimHash fingerprints, compared around the words of a covering code.

A fingerprint has 64 bits, one for every bit that more than half of a text's shingle
hashes set. Two texts are linked when their fingerprints differ in few bits. To find the
links without comparing all pairs, the bits are cut into three blocks. In at least one of
them, a linked pair differs in no more than a third of the allowed bits. Every block has
anchors: the words of a perfect Hamming code on 15 of its bits, each combined with every
value of the block's other bits. Each value lies within one bit (the covering radius) of an
anchor, its home. A fingerprint is copied to all anchors within the radius plus the bits
that may differ, so each linked pair meets at the home of either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specflow.llm.components import connected_components
from specflow.llm.tables import release_memory, stored

BLOCKS = ((0, 21), (21, 21), (42, 22))  # first bit and number of bits
CODE_BITS = 15
RADIUS = 1
MOST_BITS = 5  # with three blocks, one of them differs in at most one bit up to here
HASHES = 200_000  # shingle hashes whose bits are counted at a time
PAIRS = 2_000_000  # pairs compared at a time
CROWD = 2_000  # fingerprints at an anchor from which links are searched group by group


def _bits_set(texts, shingle: int) -> np.ndarray:
    """Fingerprints of whole texts. Long texts are counted in parts."""
    ones, total = np.zeros((len(texts), 64), np.int64), np.zeros(len(texts), np.int64)
    held: list[list[int]] = []
    owners: list[int] = []

    def count() -> None:
        if held:
            flat = np.array([h for part in held for h in part], dtype="<u8")
            sizes = np.array([len(part) for part in held])
            bits = np.unpackbits(flat.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            np.add.at(ones, owners, np.add.reduceat(bits, np.cumsum(sizes) - sizes, axis=0, dtype=np.int32))
            np.add.at(total, owners, sizes)
            held.clear(), owners.clear()

    waiting = 0
    for i, text in enumerate(texts):
        words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: only A-Z and ASCII white space
        if not words:
            continue
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        first = np.concatenate([[0], ends[:-1] + 1])
        last = ends[min(shingle, len(words)) - 1:]
        spans = list(zip(first[:len(last)].tolist(), last.tolist()))
        for at in range(0, len(spans), HASHES):
            held.append([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans[at:at + HASHES]])
            owners.append(i)
            waiting += len(held[-1])
            if waiting >= HASHES:
                count()
                waiting = 0
    count()
    return np.packbits(2 * ones > total[:, None], axis=1, bitorder="little").view("<u8").ravel()


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``(doc_id, fingerprint long)`` of every text: words in ASCII lower case, all their
    shingles counted with repeats. A text with fewer words is one shingle; without words
    (or null) the fingerprint is 0."""

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(_bits_set(texts.to_list(), shingle).view(np.int64))
        release_memory()

    return docs.select("doc_id", simhash("text").alias("fingerprint"))


def _code_words() -> tuple[np.ndarray, np.ndarray]:
    """For each 15-bit value: the nearest code word, and up to seven words two bits away (else -1).

    The code's words are those whose set positions, counted from 1, cancel out in exclusive or.
    """
    values = np.arange(1 << CODE_BITS)
    syndrome = np.zeros_like(values)
    for bit in range(CODE_BITS):
        syndrome ^= np.where(values >> bit & 1, bit + 1, 0)
    nearest = np.where(syndrome > 0, values ^ (1 << np.maximum(syndrome - 1, 0)), values)
    further = np.full((len(values), 7), -1)
    for s in range(1, CODE_BITS + 1):
        own = np.flatnonzero(syndrome == s)
        pairs = [(a, a ^ s) for a in range(1, CODE_BITS + 1) if a < a ^ s]  # both flips give syndrome s
        further[own] = np.stack([own ^ (1 << a - 1) ^ (1 << b - 1) for a, b in pairs], axis=1)
    return nearest, further


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, anchor, is home)`` for every anchor within the radius plus one bit, in each block."""
    nearest, further = _code_words()
    rows, keys, homes = [], [], []
    index = np.arange(len(prints))

    def add(at: np.ndarray, block: int, word: np.ndarray, rest: np.ndarray, home: bool) -> None:
        rows.append(at)
        keys.append(block << 32 | rest.astype(np.int64) << CODE_BITS | word)
        homes.append(np.full(len(at), home))

    for block, (low, size) in enumerate(BLOCKS):
        value = (prints >> np.uint64(low) & np.uint64((1 << size) - 1)).astype(np.int64)
        word, rest, plain = value & (1 << CODE_BITS) - 1, value >> CODE_BITS, size - CODE_BITS
        near, is_word = nearest[word], nearest[word] == word
        add(index, block, near, rest, True)
        for k in range(7):
            at = np.flatnonzero(further[word, k] >= 0)
            add(at, block, further[word[at], k], rest[at], False)
        for i in range(plain):
            add(index, block, near, rest ^ 1 << i, False)
            for j in range(i):
                at = np.flatnonzero(is_word)
                add(at, block, word[at], rest[at] ^ (1 << i | 1 << j), False)
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(homes)


def _links_within(prints: np.ndarray, home: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links at one crowded anchor that join the same groups as all links between homes and the rest.

    Groups grow from one member by comparing its newest members with those not yet reached,
    so a tight group is passed once instead of pair by pair.
    """
    left, found_a, found_b = np.arange(len(prints)), [], []
    while len(left):
        new, left = left[:1], left[1:]
        while len(new) and len(left):
            reached = np.zeros(len(left), bool)
            step = max(1, PAIRS // len(left))
            for part in (new[i:i + step] for i in range(0, len(new), step)):
                open_ = np.flatnonzero(~reached)
                near = np.bitwise_count(prints[part][:, None] ^ prints[left[open_]][None]) <= most
                near &= home[part][:, None] | home[left[open_]][None]
                hit = near.any(axis=0)
                found_a.append(part[near[:, hit].argmax(axis=0)])
                found_b.append(left[open_[hit]])
                reached[open_[hit]] = True
            new, left = left[reached], left[~reached]
    return np.concatenate(found_a or [left]), np.concatenate(found_b or [left])


def _links(anchor: np.ndarray, prints: np.ndarray, node: np.ndarray, home: np.ndarray, most: int):
    """Links between fingerprints that share an anchor; the arrays hold whole anchors."""
    order = np.lexsort((~home, anchor))
    anchor, prints, node, home = anchor[order], prints[order], node[order], home[order]
    starts = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])) if len(anchor) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(starts, len(anchor)))
    homes = np.add.reduceat(home, starts, dtype=np.int64) if len(starts) else sizes
    crowded = (sizes >= CROWD) & (homes > 0)
    for a, n in zip(starts[crowded], sizes[crowded]):
        i, j = _links_within(prints[a:a + n], home[a:a + n], most)
        yield node[a + i], node[a + j]
    # each home fingerprint against all that follow it at its anchor, the homes stand first
    left = np.flatnonzero(home & ~np.repeat(crowded, sizes))
    follow = np.repeat(starts + sizes, sizes)[left] - left - 1 if len(left) else left
    cuts = np.searchsorted(np.cumsum(follow), np.arange(PAIRS, follow.sum() + PAIRS, PAIRS)) + 1
    for part in np.split(np.arange(len(left)), np.minimum(cuts, len(left))):
        n = follow[part]
        i = np.repeat(left[part], n)
        j = i + 1 + np.arange(len(i)) - np.repeat(np.cumsum(n) - n, n)
        near = np.bitwise_count(prints[i] ^ prints[j]) <= most
        yield node[i[near]], node[j[near]]


def similar_fingerprints(prints: DataFrame, most_bits: int = 4) -> DataFrame:
    """Links ``(a, b)`` between nodes whose fingerprints differ in at most ``most_bits`` bits.

    ``prints(node long, fingerprint long)`` holds each fingerprint once. The links join all
    fingerprints that are near to each other, directly or over others; in a crowd around one
    anchor, a link that closes a circle is left out.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"at most {MOST_BITS} differing bits can be found with {len(BLOCKS)} blocks")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            node, value = (np.asarray(b.column(c)) for c in (0, 1))
            for at in range(0, len(node), 20_000):
                row, anchor, home = anchors(value[at:at + 20_000].view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(node[at + row]), pa.array(value[at + row]),
                                                  pa.array(home)], ["anchor", "node", "fingerprint", "home"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []  # rows of the last anchor, whose others may be in the next batch

        def links(columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            anchor, node, value, home = columns
            for a, b in _links(anchor, value.view(np.uint64), node, home, most_bits):
                if len(a):
                    both = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0)
                    yield pa.RecordBatch.from_arrays([pa.array(both[:, 0].copy()), pa.array(both[:, 1].copy())], ["a", "b"])

        for b in batches:
            new = [b.column(i).to_numpy(zero_copy_only=False) for i in range(4)]
            if held:
                new = [np.concatenate(x) for x in zip(held, new)]
            cut = int(np.searchsorted(new[0], new[0][-1])) if len(new[0]) else 0
            yield from links([x[:cut] for x in new])
            held = [x[cut:] for x in new]
        if held:
            yield from links(held)

    met = prints.select("node", "fingerprint").mapInArrow(spread, "anchor long, node long, fingerprint long, home boolean")
    n = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return met.repartition(n, "anchor").sortWithinPartitions("anchor").mapInArrow(meet, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, most_bits: int = 4) -> DataFrame:
    """Groups of near-duplicate texts: ``(doc_id, fingerprint long, component_id)``.

    ``docs(doc_id, text)`` may have other columns, which are ignored. ``component_id`` is the
    smallest doc_id that can be reached over links, the document's own if it has none. Equal
    fingerprints are reduced to their smallest doc_id before anything is compared, so large
    groups of copies cost no more than one text. Rows with a repeated doc_id stay; a null
    doc_id gets a null component unless its fingerprint has other documents.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    groups = connected_components(similar_fingerprints(nodes.where("node IS NOT NULL"), most_bits))
    labels = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")
