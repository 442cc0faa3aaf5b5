"""Exact top-k search by inner product as a Voronoi join.

The highest inner product is the shortest distance once every vector is lifted onto a sphere:
a candidate x of length |x| gets the coordinate sqrt(M^2 - |x|^2), M being the greatest length,
and a query is stretched to length M. Pivots then cut queries and candidates into cells. Per
cell a summary keeps its radius and its candidates nearest to the pivot. By the triangle
inequality these bound how far the k-th neighbour of any query of a cell can lie, and only
candidates within that bound are sent to the cell's queries, which are solved there.

In data without clusters the bound excludes little, and the join costs what comparing every query
with every candidate in blocks costs. It stays exact then.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from specflow.llm.tables import stored

GROUP = 2048  # queries that a task compares at once
SLICE = 65_536  # candidates aimed at per task
PIVOTS = 1024  # pivots at most, so that all tasks can hold them
BLOCK = 1024  # candidates compared at a time
SLACK = 1e-6  # for rounding of distances on the sphere of radius one


def _usable() -> Column:
    return F.col("embedding").isNotNull() & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))


def _steps(v: Column, steps: int) -> Column:
    """Whole number of steps in ``v``; from 2^53 on a double has no fraction, and 1e150 is the most whose products are finite."""
    scaled = F.greatest(F.least(v * float(steps), F.lit(1e150)), F.lit(-1e150))
    return F.when(F.abs(scaled) < 2.0**53, F.floor(scaled).cast("double")).otherwise(scaled)


def _dense(rows: list, width: int) -> np.ndarray:
    x = np.zeros((len(rows), width))
    for i, r in enumerate(rows):
        x[i, :len(r)] = r
    return x


def _lifted(x: np.ndarray, longest: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of vectors on the sphere of radius one: as candidates, and as queries."""
    scaled = x / longest
    length = np.linalg.norm(scaled, axis=1, keepdims=True)
    up = np.sqrt(np.clip(1 - length**2, 0, None))
    return np.hstack([scaled, up]), np.hstack([scaled / np.where(length, length, 1), np.zeros_like(up)])


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.clip(2 - 2 * (x @ pivots.T), 0, None))


def _counted(n: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each number of ``n``, one after the other."""
    return np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)


class _Best:
    """The ``k`` highest scores of some queries so far; candidates must come by ascending id."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, k: int):
        self.ids, self.x, self.k = ids, x, k
        self.score, self.found = np.full((len(ids), k), -np.inf), np.full((len(ids), k), -1, np.int64)

    def meet(self, ids: np.ndarray, x: np.ndarray) -> None:
        score = (self.x @ x.T).astype(np.float64)
        score[self.ids[:, None] == ids] = -np.inf
        least = self.score[:, -1:]
        better = score > least  # an equal score loses to the smaller ids before it
        if len(ids) > self.k and np.isneginf(least).any():
            better &= score >= np.partition(score, -self.k, axis=1)[:, -self.k, None]
        i, j = np.nonzero(better)
        if not len(i):
            return
        rows = np.unique(i)
        query = np.concatenate([np.repeat(rows, self.k), i])
        value = np.concatenate([self.score[rows].ravel(), score[i, j]])
        other = np.concatenate([self.found[rows].ravel(), ids[j]])
        order = np.lexsort((other, -value, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        order, query, place = order[place < self.k], query[place < self.k], place[place < self.k]
        self.score[query, place], self.found[query, place] = value[order], other[order]

    def rows(self) -> pa.RecordBatch:
        i, j = np.nonzero(np.isfinite(self.score))
        score = np.clip(self.score[i, j], -2.0**63, np.nextafter(2.0**63, 0)).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(self.ids[i]), pa.array(self.found[i, j]), pa.array(score)], ["query_id", "vec_id", "score"])


def _solve(batches: Iterator[pa.RecordBatch], dtype, width: int, k: int) -> Iterator[pa.RecordBatch]:
    """Best candidates per query and task; a task's queries come before its candidates."""
    task, queries, best = None, [], None
    for b in batches:
        tasks, candidate, ids = (b.column(c).to_numpy(zero_copy_only=False) for c in range(3))
        x = np.frombuffer(b"".join(b.column(3).to_pylist()), dtype).reshape(len(ids), width)
        for own in np.split(np.arange(len(ids)), np.flatnonzero(np.diff(tasks * 2 + candidate)) + 1):
            if not len(own):
                continue
            if tasks[own[0]] != task:
                if best:
                    yield best.rows()
                task, queries, best = tasks[own[0]], [], None
            if not candidate[own[0]]:
                queries.append((ids[own], x[own]))
                continue
            if best is None and queries:
                best = _Best(*(np.concatenate(part) for part in zip(*queries)), k)
            for at in range(0, len(own) if best else 0, BLOCK):
                best.meet(ids[own[at:at + BLOCK]], x[own[at:at + BLOCK]])
    if best:
        yield best.rows()


def top_products(vectors: DataFrame, asked: Column, k: int = 20, steps: int = 64) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best matches of every row of
    ``vectors(vec_id, embedding)`` for which ``asked`` (a condition on vec_id) holds.

    Components become whole numbers, floor(``steps`` * x). The score is the inner product of two
    such vectors, exact below 2^53 and rounded above. Every other id is a candidate; equal scores
    rank the smaller vec_id first, and a query with fewer than ``k`` others gets them all. Null
    vectors and those holding null or non-finite numbers take no part. A shorter vector counts as
    filled up with zeros. An id that comes more than once takes part with the smallest of its vectors.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(_usable() & F.col("vec_id").isNotNull())
    rows = rows.select("vec_id", F.transform("embedding", lambda v: _steps(v, steps)).alias("embedding")).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, v: a + v * v))
    rows = stored(rows.select("vec_id", "embedding", asked.alias("asked"), length.alias("length"))
                  .withColumn("seeks", F.col("asked") & (F.col("length") > 0)), "whole-vectors")
    queries, width, longest = rows.agg(F.count_if("seeks"), F.max(F.size("embedding")), F.max("length")).first()
    width, longest = max(width or 0, 1), max(longest or 0.0, 1.0)
    dtype = np.float32 if longest**2 < 2**24 else np.float64  # in which all sums are exact
    wanted = min(PIVOTS, -(-queries // GROUP)) or 1
    drawn = [r[0] for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(wanted).select("embedding").collect()]
    pivots = np.unique(_lifted(_dense(drawn or [[]], width), longest)[0], axis=0)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        far = np.full((2, len(pivots)), -np.inf)  # candidates, queries
        held, near = np.zeros((2, len(pivots)), np.int64), np.full((len(pivots), k + 1), np.inf)
        for b in batches:
            ask = b.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for kind, x in enumerate(_lifted(_dense(b.column(0).to_pylist(), width), longest)):
                distance = _distances(x[ask] if kind else x, pivots)
                home, own = distance.argmin(axis=1), distance.min(axis=1)
                np.maximum.at(far[kind], home, own)
                held[kind] += np.bincount(home, minlength=len(pivots))
                for cell in np.unique(home) if not kind else ():
                    near[cell] = np.sort(np.concatenate([near[cell], own[home == cell]]))[:k + 1]
        cells = np.flatnonzero(held[0] + held[1])
        yield pa.RecordBatch.from_arrays([pa.array(cells), *(pa.array(a[cells]) for a in (*far, *held)), pa.array(near[cells].tolist(), pa.list_(pa.float64()))],
                                         ["cell", "far", "far_asked", "held", "asked", "near"])

    summary = rows.select("embedding", "seeks").mapInArrow(
        summarise, "cell long, far double, far_asked double, held long, asked long, near array<double>")
    far, held, near = np.full((2, len(pivots)), -np.inf), np.zeros((2, len(pivots)), np.int64), np.full((len(pivots), k + 1), np.inf)
    nearest = F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, k + 1)
    for cell, *values in summary.groupBy("cell").agg(F.max("far"), F.max("far_asked"), F.sum("held"), F.sum("asked"), nearest).collect():
        far[:, cell], held[:, cell], near[cell] = values[:2], values[2:4], values[4]
    between = _distances(pivots, pivots)
    nearby = np.array([np.partition((d[:, None] + near).ravel(), k)[k] for d in between])
    bound = np.where(held[1], nearby + 2 * np.maximum(far[1], 0) + SLACK, -np.inf)  # of a candidate's distance to the group's pivot
    parts = -(-held[1] // GROUP)
    at_least = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // max(1, int(parts.sum())))
    slices = np.maximum(-(-((between - far[0] <= bound[:, None]) @ held[0]) // SLICE), at_least)
    first = np.cumsum(parts * slices) - parts * slices  # tasks of a group: each part of its queries with each slice of candidates

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, seeks = b.column(0).to_numpy(), b.column(2).to_numpy(zero_copy_only=False).astype(bool)
            x = _dense(b.column(1).to_pylist(), width)
            places, directions = _lifted(x, longest)
            home = _distances(directions, pivots).argmin(axis=1)
            asking = np.flatnonzero(seeks)
            i = np.repeat(asking, slices[home[asking]])
            query_task = first[home[i]] + (ids[i] // 7919 % parts[home[i]]) * slices[home[i]] + _counted(slices[home[asking]])
            j, group = np.nonzero(_distances(places, pivots) <= bound)
            copies = parts[group]
            part, j, group = _counted(copies), np.repeat(j, copies), np.repeat(group, copies)
            task = first[group] + part * slices[group] + ids[j] % slices[group]
            who, tasks = np.concatenate([i, j]), np.concatenate([query_task, task])
            for at in range(0, len(who), 20_000):
                own = slice(at, at + 20_000)
                packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(width * dtype().itemsize), len(who[own]), [None, pa.py_buffer(x[who[own]].astype(dtype).tobytes())])
                yield pa.RecordBatch.from_arrays([pa.array(tasks[own].astype(np.int32)), pa.array(np.arange(len(who))[own] >= len(i)), pa.array(ids[who[own]]),
                                                  packed.cast(pa.binary())], ["task", "candidate", "vec_id", "vector"])

    sent = rows.select("vec_id", "embedding", "seeks").mapInArrow(send, "task int, candidate boolean, vec_id long, vector binary")
    met = sent.repartitionById(max(1, int((parts * slices).sum())), "task").sortWithinPartitions("task", "candidate", "vec_id")
    found = met.mapInArrow(lambda batches: _solve(batches, dtype, width, k), "query_id long, vec_id long, score long")
    smallest = F.broadcast(rows.select("vec_id").orderBy("vec_id").limit(k + 1))  # a zero vector scores 0 with all
    zero = rows.where("asked AND length = 0").select(F.col("vec_id").alias("query_id")).join(smallest, F.col("query_id") != F.col("vec_id"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.unionByName(zero.withColumn("score", F.lit(0).cast("long"))).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
