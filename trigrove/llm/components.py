"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigrove.session import materialize


def _lowest(pairs: DataFrame) -> DataFrame:
    """(node, low): the lowest of each node and its neighbours in ``pairs`` (node, other).

    Written, so that a join with it shuffles both sides and can be split at a hub.
    """
    return materialize(pairs.groupBy("node").agg(F.min("other").alias("low"))
                       .select("node", F.least("node", "low").alias("low")), "lowest")


def components(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (a, b) the lowest node that it is connected to: (node, component).

    Alternates two steps that hang nodes under lower ones: first each node's
    higher neighbours, then its lower ones, under the lowest neighbour. The
    links end as stars around the lowest nodes. No neighbourhood is ever
    gathered, so a node with very many links is no obstacle.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
                        .distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        higher = both.where("other > node").join(_lowest(both), "node")
        edges = materialize(higher.select(F.col("other").alias("node"), F.col("low").alias("other")).distinct(), "links")
        low = _lowest(edges)
        hung = edges.join(low, "node").select(F.col("other").alias("node"), F.col("low").alias("other"))
        edges = materialize(hung.unionByName(low.select("node", F.col("low").alias("other")))
                            .where("node <> other").distinct(), "links")
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            break
    stars = edges.select("node", F.col("other").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
