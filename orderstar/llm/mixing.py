"""Mixing sources to target weights by hash thresholds.

Every document has a fixed hash.  A source gives each of its documents a number
of whole copies, and one more to those whose hash lies below a threshold.  The
threshold comes from sums of words by source and hash bucket: a running sum
finds the bucket in which the target is reached, and only that bucket is split
further.  Nothing is sorted and nothing grows with a source except the sums'
inputs, which are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderstar.llm.columns import word_count

BUCKET_BITS, LEVELS = 12, 4
MOST_COPIES = 3


def document_hash(id_col: str, text_col: str) -> Column:
    """48 bits that place a document for good; only equal rows share a place."""
    return F.shiftrightunsigned(F.xxhash64(id_col, text_col), 64 - BUCKET_BITS * LEVELS)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    the total size.  No target passes ``MOST_COPIES`` times its source's size;
    the excess goes to the others by weight.  With one row per source, windows
    over all of them are small.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    each = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
            .withColumn("most", F.col("source_size") * float(MOST_COPIES))
            .withColumn("full_at", F.col("most") / F.col("weight")))
    # With a common level, a source gets level * weight.  Those that fill up first are set aside in turn;
    # from the right number of them on, the level only falls.
    rising = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    so_far = rising.rowsBetween(Window.unboundedPreceding, -1)
    to_come = rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    levels = each.withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(so_far), F.lit(0.0)))
                             / F.sum("weight").over(to_come))
    return (levels.withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
            .select("source", "source_size", F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target")))


def mixing_plan(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """One row per source: its target, ``copies`` for all documents and the ``edge`` of those that get one more.

    ``sizes`` has ``source``, ``size`` and ``place`` (from ``document_hash``) of
    every document.  Documents right on the edge are in if that is nearer to the
    target.
    """
    plan = source_targets(sizes, weights).withColumn(
        "copies", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long"))
    edges = plan.select("source", (F.col("target") - F.col("copies") * F.col("source_size")).alias("need"), F.lit(0).cast("long").alias("edge"))
    running = Window.partitionBy("source").orderBy("bucket")
    for level in range(LEVELS):
        left = BUCKET_BITS * (LEVELS - level)
        inside = sizes.alias("s").join(edges.alias("e"), F.expr("s.source <=> e.source")).where(
            F.shiftright("s.place", left) == F.col("e.edge"))
        sums = (inside.groupBy(F.col("s.source").alias("source"), "e.edge", "e.need",
                               F.shiftright("s.place", left - BUCKET_BITS).alias("bucket")).agg(F.sum("s.size").alias("size"))
                .withColumn("before", F.sum("size").over(running) - F.col("size")))
        edges = (sums.where(F.col("before") + F.col("size") > F.col("need")).groupBy("source")
                 .agg(F.min_by(F.struct((F.col("need") - F.col("before")).alias("need"), F.col("bucket").alias("edge"),
                                        F.col("size").alias("edge_size")), "bucket").alias("at"))
                 .select("source", "at.*"))
    return (plan.alias("p").join(edges.alias("e"), F.expr("p.source <=> e.source"), "left")
            .select("p.*", F.coalesce(F.col("edge") + (2 * F.col("need") >= F.col("edge_size")).cast("long"), F.lit(0)).alias("edge")))


def with_copies(docs: DataFrame, plan: DataFrame, source: str, place: str) -> DataFrame:
    """``docs`` with the ``plan`` of their source and ``times``, the copies the mix takes of each document."""
    return (docs.join(plan.withColumnRenamed("source", "plan_source"), F.col(source).eqNullSafe(F.col("plan_source")))
            .drop("plan_source").withColumn("times", F.col("copies") + (F.col(place) < F.col("edge")).cast("long")))


def document_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``id``, ``source``, ``size`` in words and ``place`` of every document (a null text has size 0)."""
    return docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                       document_hash(id_col, text_col).alias("place"))
