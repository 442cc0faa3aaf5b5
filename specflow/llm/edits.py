"""Fingerprints under which texts a few edits apart stay alike.

A text is read by random walks that all texts share: at step ``j`` the current character is
written, and a random bit for ``j`` and that character says whether the walk moves on. After
an edit the walks of two texts soon meet again, so edit distance becomes Hamming distance
(Chakraborty, Goldenberg and Koucký, 2016). Now and then they take long to meet, so there are
two walks, and two texts are as alike as the better one says. The fingerprint samples the written characters
evenly over the whole text. Steps are grouped in blocks of a power of two, with one sampled
step per block, chosen so that the samples of larger blocks are among those of smaller ones.
Fingerprints of texts of different lengths can so be compared on the coarser of the two.

Near-duplicates are found by pairs of bands of a few sampled characters each. Two alike
fingerprints cannot differ in so many bands that no pair is left, so no link is missed, and
unrelated texts seldom share a pair. All texts with a pair in common are compared on their
whole fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from specflow.llm.components import connected_components
from specflow.llm.tables import attach_by_key, named_rows, stored
from specflow.operators.ordering import rank_within

SAMPLES = 192  # samples aimed at for long texts; short ones have one for every step
PERIOD = 8192  # steps after which the random bits repeat
WALKS = 2
BITS = np.random.default_rng(2016).integers(0, 2, (WALKS, PERIOD, 256), dtype=np.int64)
BITS[:, :, 0] = 0  # code 0 ends a text; no walk leaves it
CHUNK = 16_000_000  # characters walked together
BLOCK = 1000  # texts with a pair of bands in common that one task takes from either of two blocks


def _codes(text: str) -> np.ndarray:
    """A code from 1 to 255 for every character."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return ((points * np.uint32(2654435761) >> np.uint32(16)) % np.uint32(255) + np.uint32(1)).astype(np.uint8)


def _chosen(level: int, block: np.ndarray) -> np.ndarray:
    """Sampled step of blocks of ``2 ** level`` steps: that of one of the two halves."""
    step = block.astype(np.int64)
    for k in range(level, 0, -1):
        step = 2 * step + ((step * 0x9E3779B1 + k * 0x85EBCA77) >> 13 & 1)
    return step


def _level(chars: int) -> int:
    """Block size, as a power of two, at which a text has up to about SAMPLES samples."""
    return max(0, -(-2 * chars // SAMPLES) - 1).bit_length()


def walk(texts: list[str]) -> list[bytes]:
    """Fingerprints: the level, the number of the first walk's samples in two bytes, then one
    byte for every sample of the first and of the second walk."""
    out: list[bytes] = [b"\0\0\0"] * len(texts)
    order = sorted((i for i, t in enumerate(texts) if t), key=lambda i: -len(texts[i]))
    while order:
        group, size = [], 0
        while order and (not group or size + len(texts[order[0]]) <= CHUNK):
            group.append(order.pop(0))
            size += len(texts[group[-1]])
        end = np.zeros(1, np.uint8)
        codes = np.concatenate([part for i in group for part in (_codes(texts[i]), end)])
        walks = [_walk([texts[i] for i in group], codes, bits) for bits in BITS]
        for i, first, second in zip(group, *walks):
            out[i] = bytes([_level(len(texts[i]))]) + len(first).to_bytes(2) + first + second
    return out


def _walk(texts: list[str], codes: np.ndarray, bits: np.ndarray) -> Iterator[bytes]:
    """Samples of one walk over each of some texts, sorted by falling length. All advance together."""
    lengths = np.array([len(t) + 1 for t in texts])
    at = np.cumsum(lengths) - lengths
    levels = np.array([_level(len(t)) for t in texts])
    slices = {int(k): (int(np.searchsorted(-levels, -k)), int(np.searchsorted(-levels, -k, "right"))) for k in np.unique(levels)}
    written: dict[int, list[np.ndarray]] = {k: [] for k in slices}
    due = {k: int(_chosen(k, np.zeros(1))[0]) for k in slices}
    active, step = len(texts), 0
    while active:
        now = codes[at[:active]]
        for k, j in due.items():
            if j == step:
                a, b = slices[k]
                row = np.zeros(b - a, np.uint8)
                row[:max(0, active - a)] = now[a:b]
                written[k].append(row)
                due[k] = int(_chosen(k, np.array([len(written[k])]))[0]) if active > a else -1
        at[:active] += bits[step % PERIOD][now]
        step += 1
        if not step % 32:  # the shortest texts end first, more or less
            open_ = np.flatnonzero(codes[at[:active]])
            active = int(open_[-1]) + 1 if len(open_) else 0
    for k, (a, b) in sorted(slices.items(), reverse=True):
        table = np.array(written[k]).reshape(-1, b - a).T
        for row in table:
            yield row[:np.count_nonzero(row)].tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """Share of equal samples, 0 to 1, on the coarser of two fingerprints. 1 for equal ones."""
    if a == b:
        return 1.0
    level = max(a[0], b[0])
    return max(float(np.count_nonzero(x[:len(y)] == y[:len(x)]) / max(len(x), len(y), 1))
               for x, y in zip(_samples(a, level), _samples(b, level)))


def _samples(fingerprint: bytes, level: int) -> list[np.ndarray]:
    """Samples of either walk at the given level, not below the fingerprint's own. At a higher
    level, those of the blocks that hold its sampled steps."""
    own, cut = fingerprint[0], 3 + int.from_bytes(fingerprint[1:3])
    walks = [np.frombuffer(part, np.uint8) for part in (fingerprint[3:cut], fingerprint[cut:])]
    if own == level:
        return walks
    out = []
    for samples in walks:
        block = _chosen(level, np.arange(-(-len(samples) // (1 << level - own)))) >> own
        out.append(samples[block[block < len(samples)]])
    return out


@F.pandas_udf(T.BinaryType())
def fingerprint(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Fingerprint of each whole text; a null text counts as empty."""
    for t in texts:
        yield pd.Series(walk([x or "" for x in t]), dtype=object)


@F.pandas_udf(T.DoubleType())
def alike(a: pd.Series, b: pd.Series) -> pd.Series:
    """Likeness of two fingerprints, 0 to 1."""
    return pd.Series([likeness(x, y) for x, y in zip(a, b)], dtype=float)


def band_keys(fingerprint: bytes, least: float) -> list[int]:
    """Hashes of pairs of bands, at least one of which two fingerprints share that are ``least`` alike.

    Samples are cut into bands, and bands into groups. If every group had more than its share
    of differing samples, the fingerprints would differ too much. So one group has no more, and
    its bands outnumber them by two. A last, incomplete group counts with the group before it.
    Samples too few for a group may have only one equal band, so there each band is a key too.
    """
    differ = max(1 - least, 0.05)
    width = int(0.8 / differ + 1e-9)  # 4 samples for 0.8
    if not width:
        raise ValueError("texts less than 0.2 alike cannot be told from others")
    size = int(1 / (1 - width * differ) + 1e-9) + 1  # bands in a group, 6 for 0.8
    out = []
    for level in (fingerprint[0], fingerprint[0] + 1):  # alike texts are at most one level apart
        for w, samples in enumerate(_samples(fingerprint, level)):
            bands = [samples[i:i + width].tobytes() for i in range(0, len(samples), width)]
            groups = [range(i, min(i + size, len(bands))) for i in range(0, len(bands), size)]
            found = [pair for g in groups for pair in combinations(g, 2)]
            if len(samples) % (width * size) and len(groups) > 1:
                found += product(*groups[-2:])
            if len(samples) < width * size:
                found += [(i, i) for i in range(len(bands))]
            out += [xxhash.xxh64_intdigest(b"%d %d %d %d " % (level, w, i, j) + bands[i] + bands[j]) - (1 << 63) for i, j in found]
    return out


def links_among(fingerprints: list[bytes], least: float) -> list[tuple[int, int]]:
    """Links that join the same groups as all pairs at least ``least`` alike.

    Groups grow from one member by comparing each new member with those not yet reached.
    """
    own = np.array([f[0] for f in fingerprints])
    tables = {}  # per level and walk: samples filled up with 0, and their number
    for level in np.unique(own):
        at = np.flatnonzero(own <= level)
        for w, rows in enumerate(zip(*(_samples(fingerprints[i], int(level)) for i in at))):
            sizes = np.zeros(len(own), np.int64)
            sizes[at] = [len(r) for r in rows]
            table = np.zeros((len(own), max(1, sizes.max())), np.uint8)
            for i, r in zip(at, rows):
                table[i, :len(r)] = r
            tables[int(level), w] = table, sizes
    left, links = np.arange(1, len(own)), []
    new = [0]
    while len(left):
        if not new:
            new, left = [int(left[0])], left[1:]
            continue
        a = new.pop()
        near = np.zeros(len(left), bool)
        for (level, _), (table, sizes) in tables.items():
            at = np.flatnonzero(np.maximum(own[left], own[a]) == level)
            b = left[at]
            equal = np.count_nonzero(table[b, :sizes[a]] == table[a, :sizes[a]], axis=1)
            near[at] |= equal / np.maximum(np.maximum(sizes[b], sizes[a]), 1) >= least
        links += [(a, int(b)) for b in left[near]]
        new += left[near].tolist()
        left = left[~near]
    return links


def near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``(doc_id, component_id)``: groups of texts a few edits apart, named by their smallest doc_id.

    Equal fingerprints count as one text. Texts are linked if their whole fingerprints are at
    least ``least`` alike; groups follow the links. Null and empty texts form one group.

    Texts that share several keys are compared once if no other text has only some of these.
    Many texts with one key are cut into blocks, and any two blocks meet in a task.
    """
    @F.pandas_udf(T.ArrayType(T.LongType()))
    def keys(fingerprints: pd.Series) -> pd.Series:
        return fingerprints.map(lambda f: band_keys(f, least))

    def links(group: pd.DataFrame) -> pd.DataFrame:
        node = group["node"].to_numpy()
        found = np.array(links_among(group["fingerprint"].to_list(), least), np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": node[found[:, 0]], "b": node[found[:, 1]]})

    prints = stored(docs.select("doc_id", fingerprint("text").alias("fingerprint")), "edit-fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node IS NOT NULL"), "distinct-edit-fingerprints")
    banded = stored(nodes.select("node", F.explode(keys("fingerprint")).alias("band")), "edit-bands")
    members = [F.bit_xor(F.xxhash64(F.lit(k), "node")).alias(f"members_{k}") for k in (1, 2)]
    shared = banded.groupBy("band").agg(F.count("*").alias("n"), *members).where("n > 1")
    shared = stored(shared.groupBy("n", "members_1", "members_2").agg(F.min("band").alias("band")).select("band", "n"), "shared-edit-bands")
    blocks = F.ceil(F.col("n") / BLOCK)
    met = banded.join(shared, "band").select("node", "band", blocks.alias("blocks"), F.pmod(F.xxhash64("node"), blocks).alias("own"))
    met = met.select("node", "band", "blocks", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    met = met.where("own <> other OR blocks = 1").select("node", "band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    kind = nodes.schema["node"].dataType.simpleString()
    pairs = met.join(nodes, "node").groupBy("band", "low", "high").applyInPandas(links, f"a {kind}, b {kind}")
    groups = connected_components(pairs)
    labels = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(labels, "fingerprint", "left").select("doc_id", "component_id")


def spliced_texts(docs: DataFrame) -> DataFrame:
    """Fingerprints of texts, of a heavily edited form of each, and how alike they are.

    The edited form of a text has its last half replaced by as many characters from the
    start of the next document (by falling doc_id; the first follows the last), or by all of
    a shorter one. Columns: doc_id, n_chars, fingerprint, edited_sha256, edited_fingerprint,
    near_edited, near_next. Rows of ``docs(doc_id long, text)`` that share an id follow one another
    in any order; those without one come last.

    Only the half of a text that stays and the part that its neighbour takes are shuffled.
    """
    rows, row = named_rows(docs.select("doc_id", "text"))
    if row != "doc_id":
        ids = rows.select(F.col("doc_id").alias("shared_id"), F.col(row).alias("doc_id"))
        edited = _spliced(rows.select(F.col(row).alias("doc_id"), "text"))
        return edited.join(ids, "doc_id").select(F.col("shared_id").alias("doc_id"), *edited.columns[1:])
    return _spliced(rows)


def _spliced(docs: DataFrame) -> DataFrame:
    """``spliced_texts`` for unique ids."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    prints = stored(texts.select("doc_id", F.length("text").cast("long").alias("n_chars"), fingerprint("text").alias("fingerprint")), "edit-fingerprints")
    ranked = stored(rank_within(prints.select("doc_id", "n_chars", (-F.col("doc_id")).alias("down")), [], ["down"], pos_col="at", size_col="n"), "ranked-documents")
    follower = ranked.select(F.pmod(F.col("at") - 1, F.col("n")).alias("at"), F.col("doc_id").alias("next_id"))
    pairs = stored(ranked.join(follower, "at").select(F.col("doc_id").alias("for_id"), F.floor(F.col("n_chars") / 2).cast("int").alias("taken"),
                                                      F.col("next_id").alias("doc_id")), "next-documents")
    size = F.length("text")
    kept = texts.select("doc_id", F.expr("substring(text, 1, length(text) - int(floor(length(text) / 2)))").alias("kept"))
    given = attach_by_key(texts, pairs, "doc_id", F.lit(40), "inner").select(
        F.col("for_id").alias("doc_id"), F.col("doc_id").alias("next_id"), F.when(size > 0, F.expr("substring(text, 1, taken)")).otherwise("").alias("given"))
    whole = F.concat("kept", "given")
    edited = stored(kept.join(given, "doc_id").select("doc_id", "next_id", F.sha2(whole, 256).alias("edited_sha256"),
                                                      fingerprint(whole).alias("edited_fingerprint")), "edited-texts")
    after = prints.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    return edited.join(prints, "doc_id").join(after, "next_id").select(
        "doc_id", "n_chars", "fingerprint", "edited_sha256", "edited_fingerprint",
        alike("fingerprint", "edited_fingerprint").alias("near_edited"), alike("fingerprint", "next_fingerprint").alias("near_next"))
