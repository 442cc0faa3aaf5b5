"""The prefix trie of conversations: which openings they share, and what sharing them saves.

A node stands for one sequence of first turns. Conversations are range-partitioned by their
whole path of turns, so all that start alike lie next to each other. A node can reach into
a second partition only if its path leads up to a splitter, a conversation at which one
partition ends and the next begins. The trie of the splitters' paths, the skeleton, is
therefore all that partitions have in common: each finishes every other node alone and sends
partial counts of the skeleton's nodes, which are then added up.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specflow.llm.tables import partitions_for, stored

KEY = 16  # bytes that stand for a turn in a path
SHARD_TURNS = 200_000  # turns aimed at per partition
SPLITTER_BYTES = 32 << 20  # of all splitters' paths together, which every task holds
IDS = 500  # conversation ids in a piece of a long list

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
PART = f"{NODE}, skeleton binary, parent binary, place long, last_bytes long, ends string"


def _paths(turns: DataFrame, others: DataFrame | None) -> DataFrame:
    """``(conv_id, path, sizes)``: a digest per turn, end to end, and the bytes of every text."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    key = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * KEY)
    turn = F.struct("turn", key.alias("key"), F.octet_length(text).cast("long").alias("size"))
    own = F.filter(F.array_sort(F.collect_list("step")), lambda s: s["key"].isNotNull())
    steps = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("step"))
    if others is not None:
        steps = steps.unionByName(others.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).alias("step")))
    return steps.groupBy("conv_id").agg(own.alias("own")).select(
        "conv_id", F.unhex(F.array_join(F.transform("own", lambda s: s["key"]), "")).alias("path"), F.transform("own", lambda s: s["size"]).alias("sizes"))


def _shared(a: bytes, b: bytes) -> int:
    """How many first turns two paths have in common."""
    most, n = min(len(a), len(b)), 0
    while n < most and a[n:n + KEY] == b[n:n + KEY]:
        n += KEY
    return n // KEY


def _prefixes(path: bytes, depth: int) -> list[bytes]:
    """Digests of the path's prefixes from no turn to ``depth`` turns."""
    running, out = hashlib.blake2b(digest_size=KEY), []
    for d in range(depth + 1):
        out.append(running.copy().digest())
        running.update(path[d * KEY:(d + 1) * KEY])
    return out


def _add_up(nodes: dict[str, list]) -> None:
    """Carry counts from children to parents; parents stand before their children."""
    parent, leaves, saved = nodes["up"], nodes["n_leaves"], nodes["saved_tokens"]
    convs, least, children = nodes["n_convs"], nodes["conv_id"], nodes["n_children"]
    for k in range(len(parent) - 1, -1, -1):
        if not nodes["open"][k]:
            leaves[k] += not children[k]
            saved[k] += (convs[k] - 1) * nodes["last_bytes"][k]
        p = parent[k]
        if p < 0:
            continue
        convs[p] += convs[k]
        least[p] = min(least[p], least[k])
        if not nodes["open"][k]:
            children[p] += 1
            leaves[p] += leaves[k]
            saved[p] += saved[k]


def _shard_nodes(shard: int, rows: list[tuple], left: bytes, right: bytes) -> Iterator[pd.DataFrame]:
    """Finished nodes of sorted ``rows`` (path, conv_id, sizes), and their share in the skeleton's."""
    names = ["up", "depth", "open", "conv_id", "last_bytes", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    nodes: dict[str, list] = {n: [] for n in names}
    ends: list[list] = []
    chain: list[int] = []  # the nodes from the root to the last conversation's end
    before, keys = b"", []
    for path, conv, sizes in rows:
        known = _shared(before, path) if chain else -1
        common = max(_shared(path, left), _shared(path, right))
        del chain[known + 1:]
        for d in range(known + 1, len(sizes) + 1):
            # a new node starts with the conversation that brings it; others only lower its id
            for n, v in zip(names, (chain[-1] if chain else -1, d, d <= common, conv, sizes[d - 1] if d else 0, 0, 0, 0, 0)):
                nodes[n].append(v)
            chain.append(len(ends))
            ends.append([])
        if common > known:
            digests = _prefixes(path, common)
            keys += [digests[d] for d in range(known + 1, common + 1)]
        end = chain[-1]
        ends[end].append(conv)
        nodes["n_convs"][end] += 1
        nodes["conv_id"][end] = min(nodes["conv_id"][end], conv)
        before = path
    _add_up(nodes)
    digest, place = iter(keys), shard << 32
    skeleton = [next(digest) if o else None for o in nodes["open"]]
    above = [(None, None) if p < 0 else (skeleton[p], None if nodes["open"][p] else nodes["conv_id"][p]) for p in nodes["up"]]
    yield _frame(PART, skeleton=skeleton, parent=[a[0] for a in above], parent_conv_id=[a[1] for a in above],
                 ends_sha256=[None if o else _digest(e) for o, e in zip(nodes["open"], ends)], place=[place + k for k in range(len(ends))], **nodes)
    pieces = [(skeleton[k], place + i, _listed(own[i:i + IDS])) for k, own in enumerate(ends) if nodes["open"][k] for i in range(0, len(own), IDS)]
    if pieces:
        yield _frame(PART, **dict(zip(("skeleton", "place", "ends"), zip(*pieces))))


def _listed(ids: list[int]) -> str:
    return ",".join(map(str, ids))


def _digest(ids: list[int]) -> str:
    return hashlib.sha256(_listed(ids).encode()).hexdigest()


def _frame(schema: str, **columns) -> pd.DataFrame:
    """A table of ``schema`` in which columns that aren't given are null."""
    rows = len(next(iter(columns.values())))
    fields = [c.split() for c in schema.split(", ")]
    return pd.DataFrame({name: pd.array(list(columns.get(name, [None] * rows)), "Int64" if kind == "long" else object) for name, kind in fields})


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each skeleton node's list of ids, read piece by piece."""
    node, running = None, None
    for batch in batches:
        done = []
        for key, piece in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if key != node:
                if running:
                    done.append((node, running.hexdigest()))
                node, running = key, hashlib.sha256(piece.encode())
            else:
                running.update(b"," + piece.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], ["skeleton", "ends_sha256"])
    if running:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([running.hexdigest()])], ["skeleton", "ends_sha256"])


def _finish_skeleton(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Carry the summed counts up the skeleton, whose nodes come with parents first."""
    found = [f for f in frames if len(f)]
    if not found:
        return
    rows = pd.concat(found, ignore_index=True)
    nodes = {c: rows[c].astype(int).tolist() for c in ("depth", "conv_id", "last_bytes", "n_convs", "n_children", "n_leaves", "saved_tokens")}
    chain: list[int] = []
    up = []
    for k, d in enumerate(nodes["depth"]):
        del chain[d:]
        up.append(chain[-1] if chain else -1)
        chain.append(k)
    convs, least = nodes["n_convs"], nodes["conv_id"]
    for k in range(len(up) - 1, -1, -1):
        nodes["n_leaves"][k] += not nodes["n_children"][k]
        nodes["saved_tokens"][k] += (convs[k] - 1) * nodes["last_bytes"][k]
        if (p := up[k]) >= 0:
            nodes["n_children"][p] += 1
            nodes["n_leaves"][p] += nodes["n_leaves"][k]
            nodes["saved_tokens"][p] += nodes["saved_tokens"][k]
    yield _frame(f"{NODE}, skeleton binary", **nodes, parent_conv_id=[least[p] if p >= 0 else None for p in up],
                 skeleton=rows["skeleton"], ends_sha256=rows["ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns of ``turns(conv_id, turn, role, text)``.

    ``conv_id`` is the smallest conversation that starts with the node's ``depth`` turns (role
    and text), ``parent_conv_id`` that of the node one turn shorter; the root has no turn and no
    parent. ``n_convs`` counts the conversations, ``n_children`` the different next turns,
    ``n_leaves`` the ends in the node's subtree. ``saved_tokens`` adds up over the subtree how
    many bytes of text need no second reading when shared turns are read once.
    ``ends_sha256`` is the SHA-256 of the ascending ids of conversations that end here.

    Turns come in the order of ``turn``, null first, and those with an equal number in a fixed
    order. A null role or text counts as empty; rows without conv_id belong to no
    conversation. ``conversations(conv_id)`` may name further ones that have no turn. Without any
    conversation there is no node. A conversation's path (24 bytes a turn, no text) must fit a task.
    """
    spark = turns.sparkSession
    paths = stored(_paths(turns, conversations), "conversation-paths")
    shards = partitions_for(paths, F.size("sizes") + 1, SHARD_TURNS)
    short = paths.select("path", "conv_id").where(F.length("path") <= SPLITTER_BYTES // shards)
    sample = sorted((bytes(r.path), r.conv_id) for r in short.orderBy(F.xxhash64("conv_id"), "conv_id").limit(8 * shards).collect())
    splitters = [sample[k * len(sample) // shards] for k in range(1, shards)] if sample else []
    shards = len(splitters) + 1
    shared = spark.sparkContext.broadcast(splitters)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            own = [bisect_right(shared.value, row) for row in zip(b.column(1).to_pylist(), b.column(0).to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(own, pa.int32()), *b.columns], ["shard", *b.schema.names])

    def finish(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shards: dict[int, list] = {}
        for f in frames:
            for shard, *row in zip(f["shard"].tolist(), f["path"], f["conv_id"].tolist(), f["sizes"]):
                shards.setdefault(shard, []).append(tuple(row))
        for shard, rows in shards.items():
            left = shared.value[shard - 1][0] if shard else b""
            right = shared.value[shard][0] if shard < len(shared.value) else b""
            yield from _shard_nodes(shard, sorted(rows), left, right)

    dealt = paths.select("conv_id", "path", "sizes").mapInArrow(deal, "shard int, conv_id long, path binary, sizes array<long>")
    found = stored(dealt.repartitionById(shards, "shard").mapInPandas(finish, PART), "trie-nodes")
    parts = found.where("skeleton IS NOT NULL AND depth IS NOT NULL").groupBy("skeleton").agg(
        F.min("place").alias("place"), *[F.max(c).alias(c) for c in ("depth", "last_bytes")], F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    pieces = found.where("ends IS NOT NULL").select("skeleton", "ends", "place").repartition("skeleton").sortWithinPartitions("skeleton", "place")
    ends = pieces.select("skeleton", "ends").mapInArrow(_digest_ends, "skeleton binary, ends_sha256 string")
    none = F.lit(hashlib.sha256(b"").hexdigest())
    ordered = parts.join(ends, "skeleton", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", none)).repartition(1).sortWithinPartitions("place")
    skeleton = stored(ordered.mapInPandas(_finish_skeleton, f"{NODE}, skeleton binary"), "trie-skeleton")
    columns = [c.split()[0] for c in NODE.split(", ")]
    above = F.broadcast(skeleton.select(F.col("skeleton").alias("parent"), F.col("conv_id").alias("above")))  # bounded by SPLITTER_BYTES
    own = found.where("skeleton IS NULL").join(above, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return own.select(columns).unionByName(skeleton.select(columns))
