"""Exact similarity join of embeddings by cosine, with pivots and the triangle inequality.

Angles between vectors are a metric. Every vector belongs to the cell of its nearest pivot,
its home. It is also copied to each other cell that may hold a partner: the cell's radius
and the distance to its pivot bound the angle to anything in it. Each cell then compares its
own vectors with all that came, independently of the others, so every link of a vector is
counted at its home and none twice.

In data without clusters the bounds exclude little, and the join costs what comparing all
vectors in blocks costs. It stays exact then.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specflow.llm.components import connected_components
from specflow.llm.tables import stored

CELL = 4000  # vectors aimed at per cell; larger cells are compared in several parts
PIVOTS = 1024  # pivots at most, so that all tasks can hold them
BLOCK = 1024  # visitors compared at a time
SLACK = 1e-6  # for rounding of angles


def _unit(rows: list, width: int) -> np.ndarray:
    """Vectors of length one in double precision, shorter ones filled with zeros. Scaling by
    the largest component first keeps the squares of very large and small numbers finite."""
    x = np.zeros((len(rows), width))
    for i, r in enumerate(rows):
        x[i, :len(r)] = r
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _angles(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(x @ pivots.T, -1, 1))


def _usable(vector: str):
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.col(vector).isNotNull() & finite & F.exists(vector, lambda v: v != 0)


def _compare(homes: dict, node: np.ndarray, weight: np.ndarray, size: np.ndarray, x: np.ndarray, least: float):
    """Count the partners of the home vectors among some visitors; links that join the same groups."""
    near = homes["single"] @ x.astype(np.float32).T >= least - 1e-4
    i, j = np.nonzero(near)
    exact = np.einsum("ij,ij->i", homes["x"][i], x[j]) >= least
    keep = exact & (homes["size"][i] == size[j]) & (homes["node"][i] != node[j])
    i, j = i[keep], j[keep]
    np.add.at(homes["links"], i, weight[j])
    first = np.full(len(node), len(homes["node"]))
    np.minimum.at(first, j, i)
    met = np.unique(j)
    pairs = np.unique(i * len(homes["node"]) + first[j])
    other, star = np.divmod(pairs, max(1, len(homes["node"])))
    return (np.concatenate([node[met], homes["node"][other]]), np.concatenate([homes["node"][first[met]], homes["node"][star]]))


def linked_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """``(vec_id, n_links, component_id)`` of every row of ``vectors(vec_id, embedding)``.

    Two vectors are linked when their cosine in double precision is at least ``least``, which
    must lie above 0. ``n_links`` counts the other vectors linked directly, ``component_id`` is
    the smallest vec_id reachable. Vectors that are null, empty, zero or hold null or
    non-finite numbers link with nothing, nor do vectors of different lengths. Equal vectors
    are compared once and counted as often as they occur.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    same = stored(rows.where(_usable("embedding")).groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")),
                  "distinct-vectors")
    count, width = same.agg(F.count("*"), F.max(F.size("embedding"))).first()
    wanted = max(1, min(PIVOTS, -(-count // CELL)))
    pivots = _unit([r[0] for r in same.orderBy(F.xxhash64("node"), "node").limit(wanted).select("embedding").collect()], width) if count else np.zeros((1, 1))
    limit = float(np.arccos(least)) + SLACK

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            angle = _angles(_unit(b.column(0).to_pylist(), width), pivots)
            home = angle.argmin(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(home.astype(np.int32)), pa.array(angle[np.arange(len(home)), home])], ["cell", "angle"])

    reach, held = np.full(len(pivots), -np.inf), np.zeros(len(pivots), np.int64)  # one row per pivot
    for cell, angle, n in same.select("embedding").mapInArrow(nearest, "cell int, angle double").groupBy("cell").agg(F.max("angle"), F.count("*")).collect():
        reach[cell], held[cell] = angle, n
    parts = np.maximum(1, -(-held // (2 * CELL)))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = np.cumsum(parts) - parts
        for b in batches:
            node, copies = b.column(1).to_numpy(), b.column(2).to_numpy()
            raw = b.column(0).to_pylist()
            x, size = _unit(raw, width), np.array([len(r) for r in raw], np.int32)
            angle = _angles(x, pivots)
            home = angle.argmin(axis=1)
            own = angle[np.arange(len(home)), home]
            i, cell = np.nonzero((angle <= reach + limit) & (angle - own[:, None] <= 2 * limit))
            n = parts[cell]  # a visitor goes to every part of a cell
            i, cell, part = np.repeat(i, n), np.repeat(cell, n), np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            at_home = (home[i] == cell) & (node[i] % parts[cell] == part)
            for k in range(0, len(i), 20_000):
                s = slice(k, k + 20_000)
                block = x[i[s]].view(np.uint8).reshape(-1)
                width_bytes = 8 * width
                vector = pa.FixedSizeBinaryArray.from_buffers(pa.binary(width_bytes), len(i[s]), [None, pa.py_buffer(block.tobytes())]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array((first[cell[s]] + part[s]).astype(np.int32)), pa.array(~at_home[s]), pa.array(node[i[s]]),
                                                  pa.array(copies[i[s]]), pa.array(size[i[s]]), vector], ["part", "visits", "node", "copies", "size", "vector"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        homes: dict = {}

        def result(node, links, linked) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(node, pa.int64()), pa.array(links, pa.int64()), pa.array(linked, pa.int64())], ["node", "links", "linked"])

        def close() -> Iterator[pa.RecordBatch]:
            """Compare the home vectors of a part with each other and report them."""
            if homes:
                if not homes["ready"]:
                    yield from ready()
                yield result(homes["node"], homes["links"], [None] * len(homes["node"]))

        def ready() -> Iterator[pa.RecordBatch]:
            for k in ("node", "copies", "size", "x"):
                homes[k] = np.concatenate(homes[k])
            homes.update(ready=True, single=homes["x"].astype(np.float32), links=np.zeros(len(homes["node"]), np.int64))
            yield from visit(*(homes[k] for k in ("node", "copies", "size", "x")))

        def visit(node, copies, size, x) -> Iterator[pa.RecordBatch]:
            for k in range(0, len(node), BLOCK):
                s = slice(k, k + BLOCK)
                a, b = _compare(homes, node[s], copies[s], size[s], x[s], least)
                a, b = a[a != b], b[a != b]
                if len(a):
                    yield result(a, np.zeros(len(a), np.int64), b)

        part = None
        for b in batches:
            key, visits, node, copies, size = (b.column(k).to_numpy(zero_copy_only=False) for k in range(5))
            x = np.frombuffer(b"".join(b.column(5).to_pylist())).reshape(-1, width) if len(key) else np.zeros((0, width))
            cuts = np.flatnonzero(np.diff(key * 2 + visits)) + 1
            for own in np.split(np.arange(len(key)), cuts):
                if not len(own):
                    continue
                if key[own[0]] != part:
                    yield from close()
                    part, homes = key[own[0]], {}
                if not visits[own[0]]:
                    homes.setdefault("ready", False)
                    for k, v in (("node", node), ("copies", copies), ("size", size), ("x", x)):
                        homes.setdefault(k, []).append(v[own])
                elif homes:  # a part without vectors of its own has nothing to find
                    if not homes["ready"]:
                        yield from ready()
                    yield from visit(node[own], copies[own], size[own], x[own])
        yield from close()

    sent = same.mapInArrow(spread, "part int, visits boolean, node long, copies long, size int, vector binary")
    met = sent.repartition(max(int(parts.sum()), 1), "part").sortWithinPartitions("part", "visits")
    found = stored(met.mapInArrow(join, "node long, links long, linked long"), "vector-links")
    links = found.where("linked IS NULL").select("node", "links")
    groups = connected_components(found.where("linked IS NOT NULL").select(F.col("node").alias("a"), F.col("linked").alias("b")))
    nodes = same.join(links, "node").join(groups, "node", "left").select(
        "embedding", (F.col("links") + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    usable = F.when(_usable("embedding"), F.col("embedding"))  # the others keep a null, which equals nothing
    return (rows.select("vec_id", usable.alias("embedding")).join(nodes, "embedding", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")))
