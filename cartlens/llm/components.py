"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Every node of ``links`` (long columns ``a``, ``b``) with the smallest node it reaches.

    Returns ``node, component``.  Works by alternating star contraction: each
    node hands its neighbours to the smallest one among them until only stars
    are left, which takes about log(n) steps whatever the shape of the graph.
    Links with a null end and links of a node to itself are ignored.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a <> b and a is not null and b is not null").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            break
        before = state
        both = edges.union(edges.select("b", "a"))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = (both.join(nearest, "a").where("b > a")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        edges = saved(larger.join(lowest, "a").where("b <> low")
                      .select(F.col("b").alias("a"), F.col("low").alias("b"))
                      .union(lowest).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
