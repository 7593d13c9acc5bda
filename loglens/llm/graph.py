"""Connected components of links between rows, without gathering them in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link: columns ``node`` and ``component``, its smallest node.

    ``links`` has the columns ``a`` and ``b``; direction, repeats and links of a
    node with itself don't matter, and links with a null end are left out.
    Two steps alternate: every node tells its larger neighbours about the
    smallest node near it, then its smaller ones.  Links only ever move towards
    smaller nodes, and the rounds grow with the logarithm of the longest chain.
    Each round is written to the checkpoint folder, so a lost executor costs
    one round at most.
    """
    ends = [F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")]
    edges = links.where("a <> b").select(*ends).distinct().checkpoint()
    while True:
        # Stars: each node has one link, and no node that others point at points further.
        lowest = edges.groupBy("node").agg(F.min("near").alias("low"), F.count("*").alias("n"))
        further = edges.select(F.col("near").alias("node")).distinct().join(lowest, "node", "left_semi")
        if lowest.where("n > 1").isEmpty() and further.isEmpty():
            return edges.select("node", F.col("near").alias("component")).union(edges.select("near", "near").distinct())
        both = edges.union(edges.select("near", "node"))
        smallest = both.groupBy("node").agg(F.min("near").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = both.where("near > node").join(smallest, "node").select(F.col("near").alias("node"), F.col("low").alias("near"))
        larger = larger.distinct()
        lowest = larger.groupBy("node").agg(F.min("near").alias("low"))
        joined = larger.join(lowest, "node")
        smaller = joined.where("near <> low").select(F.col("near").alias("node"), F.col("low").alias("near"))
        edges = smaller.union(lowest.select("node", F.col("low").alias("near"))).distinct().checkpoint()
