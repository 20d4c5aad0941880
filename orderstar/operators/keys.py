"""Surrogate keys and member digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33


def member_hash(*cols: Column | str) -> Column:
    """Text digest of an ordered list of attributes.

    The attributes are written as a JSON array, so the position of a NULL is
    part of the digest: ('a', NULL) and (NULL, 'a') differ.  SHA-256 makes an
    accidental match of two members negligible.
    """
    parts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    return F.sha2(F.to_json(F.array(*parts)), 256)


def max_key(df: DataFrame | None, key: str) -> int:
    """Largest existing key, 0 for a missing or empty table (one scalar)."""
    if df is None:
        return 0
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def assign_keys(df: DataFrame, key: str, start: int = 1) -> DataFrame:
    """Number the rows of ``df`` densely from ``start`` into column ``key``.

    The rows are first checkpointed to the shared checkpoint folder, so
    partition contents are fixed; then each row gets its partition's offset
    (from per-partition counts: one row per partition, so the offsets table
    is bounded by the partition count and always broadcast) plus its
    position inside the partition.  No step gathers the rows in one task, and
    a retried task reproduces the same keys.
    """
    stable = df.checkpoint(eager=True).withColumn("_mid", F.monotonically_increasing_id())
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    counts = stable.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(
            Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    row_in_part = F.col("_mid") - F.shiftleft(F.col("_p"), _ROW_BITS)
    return (stable.withColumn("_p", part)
            .join(F.broadcast(offsets.select("_p", "_off")), "_p")
            .withColumn(key, (F.lit(start) + F.col("_off") + row_in_part).cast("bigint"))
            .drop("_mid", "_p", "_off"))


def new_members(candidates: DataFrame, existing_hashes: DataFrame | None) -> DataFrame:
    """Candidates whose ``hash_key`` the dimension does not hold yet."""
    if existing_hashes is None:
        return candidates
    return candidates.join(existing_hashes.select("hash_key"), "hash_key", "left_anti")
