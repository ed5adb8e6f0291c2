"""Connected components of an undirected graph by alternating star contractions.

Each round links every node's larger neighbours, then its smaller ones, to the smallest
neighbour, until every edge points at the smallest node of its component. Rounds grow
with the logarithm of the component's size, and no node's neighbours are gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantcast.llm.storage import stored


def _linked_to_smallest(pairs: DataFrame) -> DataFrame:
    """``pairs`` (node, other) with the smallest of each node and its others as ``low``."""
    low = pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
    return pairs.join(low, "node")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    linked = _linked_to_smallest(both).where("other > node")
    return linked.select(F.col("other").alias("high"), "low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    linked = _linked_to_smallest(edges.select(F.col("high").alias("node"), F.col("low").alias("other")))
    moved = linked.select(F.col("other").alias("high"), "low")
    kept = linked.select(F.col("node").alias("high"), "low")
    return moved.unionByName(kept).where("high != low").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """node, component: each node of ``edges`` (high > low) but the smallest of its own.

    The component is its smallest node. An empty input gives an empty result.
    """

    def state(e: DataFrame):
        mark = F.xxhash64("high", "low").cast("decimal(38,0)")
        return e.agg(F.count("*"), F.sum(mark)).first()

    edges = stored(edges.select("high", "low").distinct(), "edges")
    before = state(edges)
    while before[0]:
        edges = stored(_small_star(_large_star(edges)), "edges")
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
