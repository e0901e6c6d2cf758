"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewcast.session import cut_lineage


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every linked node but the roots.

    ``links`` has the integer columns ``a`` and ``b``.  Each round points every node's larger
    neighbours, then the node and its smaller neighbours, at the smallest of them, until only
    stars around the roots are left; the rounds grow with the logarithm of the component size.
    Neighbour lists are never gathered: each round is an aggregation and a join.
    """
    # Every link is kept once, from the larger node to the smaller one.
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links = cut_lineage(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        links = cut_lineage(
            small.select("a", F.col("low").alias("b"))
            .unionByName(small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")))
            .distinct()
        )
        # Stars: no target is a source, and no node hangs on two roots.
        inner = links.join(links.select(F.col("a").alias("b")).distinct(), "b", "left_semi")
        shared = links.groupBy("a").count().where("count > 1")
        if inner.isEmpty() and shared.isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
