"""Connected components of a graph given as a table of links, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.session import materialize


def _with_least(links: DataFrame) -> DataFrame:
    """Every link (a, b) with the smallest end next to ``a``; ``a`` itself may be it."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a").withColumn("least", F.least("a", "least"))


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a and b); the root is the component's smallest node.

    Alternates two steps until nothing changes: each node's larger neighbours,
    then its smaller ones and itself, are tied to its smallest neighbour. Paths
    shorten by half a round or faster, and there are never more links than at
    the start. Each round is written to the shared folder, so a lost executor
    repeats one round at most. No links give no rows.
    """
    links = materialize(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select(F.col("b"), F.col("b"))).distinct()
        state = found
        both = links.union(links.select("b", "a"))
        large = (_with_least(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .filter("a <> b").distinct())
        small = _with_least(large)
        links = materialize(small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                            .union(small.select("a", "least")).filter("a <> b").distinct())
