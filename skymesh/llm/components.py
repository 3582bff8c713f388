"""Connected components of an edge table, by distributed star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``; the root is its component's least node.

    Large-star and small-star steps alternate: every larger neighbour of a node
    is linked to the least node known nearby, until each component is one star.
    The number of rounds grows with the logarithm of the longest chain.  Each
    round is checkpointed, so that a lost executor repeats one round at most.
    An edge with a NULL end, or from a node to itself, links nothing.
    """
    pairs = (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a > b").distinct().checkpoint())
    state = None
    while True:
        seen = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                pairs.select("b", "b").distinct())
        state = seen
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").where("b > m").select(F.col("b").alias("a"), "m")
                 .union(least.select("a", "m")))
        pairs = small.select("a", F.col("m").alias("b")).distinct().checkpoint()
