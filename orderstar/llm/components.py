"""Connected components of a link table, by repeated star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.llm.storage import written


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every linked node.

    ``links`` has two bigint columns, ``a`` and ``b``.  Each pass points the
    neighbours of a node at its smallest neighbour, first the larger ones, then
    the smaller ones.  Passes use grouped minima and joins only, so a node with
    very many links is combined before the shuffle and split by adaptive joins.
    The number of passes grows with the logarithm of the longest chain.
    """
    stars = written(links.where("a != b").select(F.greatest("a", "b").alias("node"),
                                                 F.least("a", "b").alias("root")).distinct(), folder, "links-0")
    seen, step = None, 0
    while True:
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        low = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = (both.join(low, "node").where("root > node")
                 .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        step += 1
        stars = written(large.join(low, "node")
                        .select(F.explode(F.array(F.struct("node", F.col("low").alias("root")),
                                                  F.struct(F.col("root").alias("node"), F.col("low").alias("root")))))
                        .select("col.*").where("node != root").distinct(), folder, f"links-{step}")
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == seen:
            break
        seen = now
    roots = stars.select(F.col("root").alias("node"), F.col("root").alias("component")).distinct()
    return stars.select("node", F.col("root").alias("component")).unionByName(roots)
