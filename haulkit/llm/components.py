"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulkit.llm.storage import keep


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of ``edges`` (a, b); the smallest node names a component.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest node it knows.  Both
    keep the components and lead to one star around each smallest node.  Each
    step is a grouped minimum and a join, which neither gathers neighbours nor
    depends on the length of the longest path by more than its logarithm.
    Null ends are ignored; self-links name a component of one node.
    """
    known = edges.select("a", "b").dropna()
    nodes = known.select(F.col("a").alias("node")).unionByName(known.select(F.col("b").alias("node"))).distinct()
    links = keep(known.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), "links")
    mark = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .filter("a != b").distinct())
        lows = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lows, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b"))
                                              .alias("a"), F.col("low").alias("b")).filter("a != b").distinct())
        links = keep(small, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark or not now[0]:
            break
        mark = now
    return nodes.join(links.select(F.col("a").alias("node"), F.col("b").alias("low")), "node", "left").select(
        "node", F.coalesce("low", "node").alias("component"))
