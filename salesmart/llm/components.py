"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.shared import saved


def _larger_to_least(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its least neighbour (or itself)."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _smaller_to_least(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of these."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """The least node that each linked node can reach.

    ``links`` has two comparable columns ``a`` and ``b``; direction, repeats and links of a node to
    itself do not matter. Returns ``a`` and ``root`` for every node except the roots themselves.

    Each round turns the graph into flatter stars with groupings and joins, and needs about
    log(n) rounds; no node's links are gathered in one place.
    """
    links = saved(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        links = saved(_smaller_to_least(_larger_to_least(links)), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return links.select("a", F.col("b").alias("root"))
        state = now
