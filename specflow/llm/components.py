"""Connected components of a large graph by alternating star contractions.

Every round replaces links by links to the smallest known neighbour, so that each
component ends as a star around its smallest node (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014). Rounds are few, about the logarithm of the
longest path, and work only with aggregates and joins: no component meets in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specflow.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``links(a, b)`` with comparable ids -> ``(node, component)``, the smallest id reachable.

    Nodes without a link, links to oneself and links with a null end give no row. The
    links of each round are written to the shared checkpoint folder, which ends their lineage.
    """
    pairs = (links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
             .distinct())
    pairs, state = stored(pairs, "links"), None
    while (now := _digest(pairs)) != state and now[0]:
        pairs, state = stored(_to_smallest_below(_to_smallest_around(pairs)), "links"), now
    return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component"))


def _digest(pairs: DataFrame) -> tuple:
    """Count and order-free hash of the links: equal for two rounds once nothing moves."""
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def _to_smallest_around(pairs: DataFrame) -> DataFrame:
    """Link each larger neighbour of a node to the smallest of the node and its neighbours."""
    both = pairs.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
        pairs.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("lo"))
    return (both.join(smallest, "u").where("v > u").select(F.col("v").alias("hi"), "lo").distinct())


def _to_smallest_below(pairs: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of these."""
    smallest = pairs.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = (pairs.join(smallest, "hi").where("lo <> least")
             .select(F.col("lo").alias("hi"), F.col("least").alias("lo")))
    return moved.union(smallest.select("hi", F.col("least").alias("lo"))).distinct()
