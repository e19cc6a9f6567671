"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b), two longs each.

    The component is the smallest node that can be reached. Links are turned
    into stars around the smallest node by two alternating steps, which takes
    about log(n) rounds even for long chains; each round is a few shuffles of
    links and ends in a checkpoint. Neighbours are never gathered into one
    row: the smallest neighbour is an aggregate that combines before the
    shuffle, and is joined back. No links give no rows.
    """
    checkpoint_root(links.sparkSession)

    def smallest(rows: DataFrame) -> DataFrame:
        """Each link (u, v) with low: the smallest of u and its neighbours."""
        low = rows.groupBy("u").agg(F.min("v").alias("low"))
        return rows.join(low, "u").withColumn("low", F.least("u", "low"))

    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .distinct().checkpoint())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        before = state
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        outer = smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        inner = smallest(outer)
        edges = (inner.where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .union(inner.select("u", "low")).distinct().checkpoint())
