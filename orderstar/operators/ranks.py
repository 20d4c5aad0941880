"""Ranks within few large groups, counted without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def smaller_values(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Distinct values of each group with ``smaller`` (rows below the value) and ``group_rows``.

    Equal values are counted first, then dealt over the tasks by range.  Each
    range adds up on its own and starts from the total of the ranges before it.
    The ranges are fixed by a checkpoint, so a repeated task finds the same ones.
    Group columns must not be NULL.
    """
    counts = df.groupBy(*group, value).agg(F.count("*").alias("_rows"))
    ranged = counts.repartitionByRange(*group, value).withColumn("_range", F.spark_partition_id()).checkpoint()
    whole = Window.partitionBy(*group)

    def earlier(count: str, window):
        return F.coalesce(F.sum(count).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per range and group, so always small.
    ranges = (ranged.groupBy(*group, "_range").agg(F.sum("_rows").alias("_total"))
              .select(*group, "_range", earlier("_total", whole.orderBy("_range")).alias("_before"), F.sum("_total").over(whole).alias("group_rows")))
    within = earlier("_rows", Window.partitionBy(*group, "_range").orderBy(value))
    return (ranged.withColumn("_within", within).join(F.broadcast(ranges), [*group, "_range"])
            .select(*group, value, (F.col("_before") + F.col("_within")).alias("smaller"), "group_rows"))
