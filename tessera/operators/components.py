"""Connected components of an undirected graph given as an edge table.

Uses the large-star / small-star algorithm of Kiveris, Lattanzi, Mirrokni,
Rastogi and Vassilvitskii ("Connected Components in MapReduce and Beyond",
SoCC 2014): alternating two local rewrites, each a group-by and a join, until
every component is a star around its smallest node. It needs O(log² n) rounds
and never gathers a component into one task: the per-node minimum is a partial
aggregate, and joins of high-degree nodes are split by adaptive skew handling.
Each round's edges are checkpointed, so lineage stays short and a lost
executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.runtime import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionByName(
        edges.select(F.col("v").alias("u"), F.col("u").alias("v"))
    )
    mins = both.groupBy("u").agg(F.min("v").alias("m"))
    mins = mins.select("u", F.least("u", "m").alias("m"))
    return (
        both.join(mins, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    mins = oriented.groupBy("u").agg(F.min("v").alias("m"))
    to_min = oriented.join(mins, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    self_to_min = mins.select("u", F.col("m").alias("v"))
    return to_min.unionByName(self_to_min).where(F.col("u") != F.col("v")).distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every edge joins a node to the smallest node of its component.

    Edges lead from greater to smaller nodes, so that holds once no node that has an
    edge downwards has any other edge.
    """
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("down")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("down"))
    )
    degrees = ends.groupBy("node").agg(F.sum("down").alias("down"), F.count("*").alias("n"))
    return degrees.where("down > 0 and n > 1").limit(1).count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node that has an edge.

    ``edges`` has comparable columns ``u`` and ``v`` (any orderable type,
    structs included); self loops and repeats are ignored. ``component`` is
    the smallest node of the node's component.
    """
    current = materialize(
        edges.where(F.col("u") != F.col("v"))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
    )
    while not _settled(current):
        current = materialize(_small_star(_large_star(current)))
    stars = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    centers = stars.select(F.col("component").alias("node"), "component").distinct()
    return stars.unionByName(centers)
