"""Connected components of a graph of links, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.lineage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``), where a component is its least node.

    Each round hangs the larger neighbours of a node on its least neighbour,
    then the smaller ones, until only stars around the least nodes remain.  The
    rounds grow with the logarithm of a component's width.  Nothing is gathered
    per node, so a node with very many links is a join key like any other.
    """
    edges = saved(links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct())
    state = None
    while True:
        both = edges.union(edges.select("to", "node"))
        least = both.groupBy("node").agg(F.min(F.least("node", "to")).alias("least"))
        hung = both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        below = hung.groupBy("node").agg(F.min("to").alias("least"))
        paired = hung.join(below, "node")
        edges = saved(
            paired.where("to != least").select(F.col("to").alias("node"), F.col("least").alias("to"))
            .union(below.select("node", "least")).distinct()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    ends = edges.groupBy("node").agg(F.min("to").alias("component"))
    return ends.union(ends.select("component", "component").distinct())
