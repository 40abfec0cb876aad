"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from panelcast.llm.store import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and loops do not matter.
    Returns one row (node, root) for each node that is not its own root.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its
    smallest neighbour, then its smaller ones too.  Long chains halve with each round, and no step
    brings the neighbours of one node together in a task: minima are partial aggregates.
    """
    edges = written(_downward(links), "links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _downward(_to_smallest(both).where("b > a").select("b", F.least("a", "low").alias("a")))
        low = _to_smallest(edges)
        edges = written(_downward(low.select("b", F.col("low").alias("a")).union(low.select("a", "low"))), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node ``a`` to the smaller ``b``."""
    x, y = (F.col(c) for c in links.columns)
    return links.where(x != y).select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct()


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Every edge with the smallest ``b`` of its ``a``."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("low")), "a")
