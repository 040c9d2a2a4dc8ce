"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmark.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node`` and ``root``.

    ``links`` has bigint columns ``a`` and ``b``; loops and repeated links are ignored.
    Each round points every node's larger neighbours, then its smaller ones, to the
    smallest neighbour, until all links of a component lead to its root.  Rounds grow
    with the logarithm of the nodes, and a hub's links are spread by adaptive joins.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = stored(large.filter("a != b").distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(small.unionByName(lowest.select("a", F.col("low").alias("b"))).filter("a != b").distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
