"""Connected components of a link table, by joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.shared import cut


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the undirected links ``a, b`` except each component's smallest node.

    The smallest node names its component. Each pass hangs the larger
    neighbours of every node under its smallest neighbour, then the smaller
    ones, until only stars remain. The number of passes grows with the
    logarithm of the longest chain. Links of a node to itself are ignored.
    """
    edges = cut(links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct())
    before = None
    while True:
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
            edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        edges = cut(large.join(least, "hi")
                    .select(F.explode(F.array(F.struct("hi", F.col("m").alias("lo")),
                                              F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))).alias("e"))
                    .select("e.*").where("hi <> lo").distinct())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if now == before:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
        before = now
