"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import saved


def _reduced(links: DataFrame) -> DataFrame:
    """Distinct links (a, b) with a > b."""
    return (links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def components(links: DataFrame) -> DataFrame:
    """The smallest node (``root``) that each node of ``links`` (a, b) is connected to.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then every node links its smaller
    neighbours to the smallest.  Each step is an aggregation and a join, never
    a gathered component, and the rounds grow with the logarithm of a
    component's width.  Nodes without links to others are absent.
    """
    links, before = saved(_reduced(links), "links"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        large = _reduced(both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        large = saved(large, "links")
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                      .unionByName(low.select("a", F.col("low").alias("b"))))
        links = saved(_reduced(small), "links")
