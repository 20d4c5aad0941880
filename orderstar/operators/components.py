"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def component_of(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, of every linked node.

    ``links`` has two bigint columns, ``a`` and ``b``.  Each pass hangs the larger
    neighbours of a node, then its smaller ones, under its smallest neighbour, so
    the passes grow with the logarithm of the longest chain.  Every pass is
    checkpointed to the shared folder; only its row count and a checksum reach
    the driver.
    """
    def lowest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("node").agg(F.min("to").alias("low"))

    edges = (links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
             .distinct().checkpoint())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        low = lowest(both).select("node", F.least("node", "low").alias("low"))
        larger = (both.join(low, "node").where("to > node")
                  .select(F.col("to").alias("node"), F.col("low").alias("to")).distinct())
        joined = larger.join(lowest(larger), "node")
        edges = (joined.select("node", F.col("low").alias("to"))
                 .unionByName(joined.select(F.col("to").alias("node"), F.col("low").alias("to")))
                 .where("node != to").distinct().checkpoint())
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()
        if state == before:
            break
        before = state
    heads = edges.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return edges.select("node", F.col("to").alias("component")).unionByName(heads)
