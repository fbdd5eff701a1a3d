"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (``a``, ``b``) with the smallest node it is connected to.

    Returns ``node`` and ``label``; labels themselves and nodes without an edge
    to another node are left out. Alternates two steps until nothing changes:
    every node hands its larger neighbours, then its smaller ones, to the
    smallest of them. Each step is a grouped minimum and a join, so no node's
    neighbours are ever gathered in one place, and the number of rounds grows
    with the logarithm of the graph's size.
    """
    lowest = lambda pairs: pairs.groupBy("a").agg(F.min("b").alias("low"))
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(edges, "components"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
        before = state
        both = edges.union(edges.select("b", "a"))
        low = lowest(both).withColumn("low", F.least("a", "low"))
        larger = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = lowest(larger)
        smaller = larger.join(low, "a")
        joined = smaller.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(joined.union(low.select("a", F.col("low").alias("b"))).distinct(), "components")
