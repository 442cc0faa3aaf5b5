"""Distributed positions and running totals within key groups.

A plain ``row_number().over(Window.partitionBy(key).orderBy(...))`` sends every row
of a key to one task, which breaks down when one key (a calibration file, a binary
label, a whole table) holds a large share of the data. Here Spark range-partitions the
rows by key and order, so a hot key is spread over many partitions. The sorted rows are
written once with their place in the partition as a column. Positions and totals both
come from that stored copy and agree however often either is computed, for example
after a lost executor.

Where most groups are short, as series are, ``place_groups`` sorts each of them in one task and
leaves only the long ones to the range partitions. The short ones need a single shuffle, and
what follows by the same key needs none.

The (key, order) columns must form a total order (unique within a key, no nulls)
so positions are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from specflow.session import stored

LONG = 1 << 20  # a group with more rows is spread over tasks
TASK_ROWS = 1 << 17  # rows of short groups that one task sorts

_PART, _ROW, _FIRST, _BEFORE, _COUNT = "_rank_part", "_rank_row", "_rank_first", "_rank_before", "_rank_count"


def _placed(df: DataFrame, sort_cols) -> DataFrame:
    """The rows stored in sorted partitions, with partition and place as columns."""
    if not sort_cols:
        raise ValueError("positions need at least one column to sort by")
    ranged = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    rows = stored(ranged.withColumn(_ROW, F.monotonically_increasing_id()), "ordered")
    return rows.withColumn(_PART, F.shiftright(_ROW, 33).cast("int"))


def _before(keys):
    return Window.partitionBy(*keys).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)


def rank_within(df: DataFrame, keys, order, pos_col: str = "pos", size_col: str | None = None) -> DataFrame:
    """Add the 0-based position of each row within its key group in ``order``.

    ``size_col``, when given, receives the group size. ``keys`` may be empty for a
    global position over the whole table.
    """
    keys, order = list(keys), list(order)
    rows = _placed(df, keys + order)
    parts = rows.groupBy(_PART, *keys).agg(F.min(_ROW).alias(_FIRST), F.count("*").alias(_COUNT))
    parts = parts.withColumn(_BEFORE, F.coalesce(F.sum(_COUNT).over(_before(keys)), F.lit(0)))
    if size_col:
        parts = parts.withColumn(size_col, F.sum(_COUNT).over(Window.partitionBy(*keys)))
    out = rows.join(parts.drop(_COUNT), [_PART, *keys])
    return (out.withColumn(pos_col, F.col(_BEFORE) + F.col(_ROW) - F.col(_FIRST))
            .drop(_PART, _ROW, _FIRST, _BEFORE))


def running_totals(df: DataFrame, keys, order, sums, pos_col: str | None = None,
                   inclusive: bool = True) -> DataFrame:
    """Add running sums of ``sums`` (list of column names) within key groups in ``order``.

    Output columns are ``cum_<name>``; inclusive of the current row by default.
    """
    keys, order, sums = list(keys), list(order), list(sums)
    rows = _placed(df, keys + order)
    parts = rows.groupBy(_PART, *keys).agg(F.min(_ROW).alias(_FIRST), F.count("*").alias(_COUNT),
                                           *[F.sum(c).alias(f"_n_{c}") for c in sums])
    parts = parts.select(_PART, *keys, _FIRST, F.coalesce(F.sum(_COUNT).over(_before(keys)), F.lit(0)).alias(_BEFORE),
                         *[F.coalesce(F.sum(f"_n_{c}").over(_before(keys)), F.lit(0)).alias(f"_o_{c}") for c in sums])
    frame = (Window.partitionBy(_PART, *keys).orderBy(_ROW)
             .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    out = rows.select("*", *[F.coalesce(F.sum(c).over(frame), F.lit(0)).alias(f"_l_{c}") for c in sums])
    out = out.join(parts, [_PART, *keys])
    for c in sums:
        out = out.withColumn(f"cum_{c}", F.col(f"_o_{c}") + F.col(f"_l_{c}")).drop(f"_o_{c}", f"_l_{c}")
    if pos_col:
        out = out.withColumn(pos_col, F.col(_BEFORE) + F.col(_ROW) - F.col(_FIRST))
    return out.drop(_PART, _ROW, _FIRST, _BEFORE)


def long_groups(sizes: DataFrame, keys, size_col: str = "n", most: int = LONG) -> DataFrame | None:
    """The keys of ``sizes``, a row per group, whose ``size_col`` is over ``most``; None if there are none."""
    found = sizes.where(F.col(size_col) > most).select(*keys)
    return None if found.isEmpty() else found


def gathered(df: DataFrame, keys, sizes: DataFrame, size_col: str = "n") -> DataFrame:
    """``df`` with every group in one partition, or as it is where some group is long.

    What follows by the same keys then needs no further shuffle, and a query that reads the
    result several times shuffles it once. Partitions are small enough to be sorted in memory.
    ``sizes(keys..., n)`` has the rows of each group.
    """
    if long_groups(sizes, keys, size_col) is not None:
        return df
    rows = sizes.agg(F.sum(size_col)).first()[0] or 0
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, -(-int(rows) // TASK_ROWS)), *keys)


def place_groups(df: DataFrame, keys, order, pos_col: str = "pos", size_col: str | None = None, sums=(),
                 sizes: DataFrame | None = None, most: int = LONG, new_col: str | None = None) -> DataFrame:
    """Positions, group sizes and inclusive running sums like ``rank_within`` and ``running_totals``.

    ``df`` is read twice and should be stored. ``sizes(keys..., n)`` saves counting its groups.
    Groups of more than ``most`` rows are spread over tasks. ``new_col``, when given, tells whether the
    row is the first with its value of the first ``order`` column; it is null in the groups spread over tasks.
    """
    keys, order, sums = list(keys), list(order), list(sums)
    df = df.dropna(subset=keys)
    long = long_groups(df.groupBy(*keys).agg(F.count("*").alias("n")) if sizes is None else sizes, keys, most=most)
    short = df if long is None else df.join(long, keys, "left_anti")
    own, so_far = Window.partitionBy(*keys), Window.partitionBy(*keys).orderBy(*order)
    out = short.withColumns({pos_col: (F.row_number().over(so_far) - 1).cast("long")} | {
        f"cum_{c}": F.coalesce(F.sum(c).over(so_far.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)) for c in sums})
    if size_col:
        out = out.withColumn(size_col, F.count("*").over(own))
    if new_col:
        out = out.withColumn(new_col, F.coalesce(F.lag(order[0]).over(so_far) != F.col(order[0]), F.lit(True)))
    if long is None:
        return out
    rest = df.join(long, keys, "left_semi")
    if sums:
        rest = running_totals(rest, keys, order, sums, pos_col=None if size_col else pos_col)
    if size_col or not sums:
        rest = rank_within(rest, keys, order, pos_col=pos_col, size_col=size_col)
    return out.unionByName(rest.withColumn(new_col, F.lit(None).cast("boolean")) if new_col else rest)


def with_halo(ranked: DataFrame, pos_col: str, chunk: int, before: int = 0, after: int = 0,
              size_col: str | None = None) -> DataFrame:
    """Assign rows to chunks of ``chunk`` consecutive positions, copying the ``before``
    rows that precede each chunk and the ``after`` rows that follow it into it as halo.

    Windows ordered by position and partitioned by (key, ``_chunk``) then see every
    neighbour they need while each task holds at most ``chunk + before + after`` rows
    per key. Rows with ``_halo`` true are context only and must not be emitted. With the
    group sizes in ``size_col``, no chunk past the end of a group appears that has only halo.
    """
    if before > chunk or after > chunk:
        raise ValueError("halo wider than a chunk")
    c = F.floor(F.col(pos_col) / chunk).cast("long")
    off = F.pmod(F.col(pos_col), F.lit(chunk))
    more = (c + 1) * chunk < F.col(size_col) if size_col else F.lit(True)
    opts = [F.struct(c.alias("_chunk"), F.lit(False).alias("_halo"))]
    if before:
        opts.append(F.when((off >= chunk - before) & more, F.struct((c + 1).alias("_chunk"), F.lit(True).alias("_halo"))))
    if after:
        opts.append(F.when((off < after) & (c > 0), F.struct((c - 1).alias("_chunk"), F.lit(True).alias("_halo"))))
    return (ranked.withColumn("_copies", F.filter(F.array(*opts), lambda s: s.isNotNull()))
            .withColumn("_copy", F.explode("_copies"))
            .select("*", "_copy._chunk", "_copy._halo").drop("_copies", "_copy"))
