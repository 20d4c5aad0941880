"""Newest-delivery selection.

A redelivered file replaces what an older file said.  Per group key (an order
date, or an order), every row carrying the newest version survives; rows of
older versions drop, and ties all survive.  The newest version per key is an
aggregate, so a hot key (a sale day with a large share of the rows) is
combined map-side instead of landing in one window task, and the big side is
never shuffled when the per-key maxima are small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.operators.broadcast import checked_broadcast


def newest_versions(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """One row per key with the largest version, key columns renamed ``_k<i>``."""
    return (df.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)])
              .agg(F.max(version).alias("_newest")))


def latest_delivery(df: DataFrame, keys: Sequence[str] = ("order_dt",),
                    version: str = "file_modified") -> DataFrame:
    """Keep every row whose ``version`` is the newest of its key group.

    NULL keys form one group.  The filter on ``df`` must be applied before
    calling, because it decides which rows compete.
    """
    newest = checked_broadcast(newest_versions(df, keys, version))
    cond = [df[k].eqNullSafe(newest[f"_k{i}"]) for i, k in enumerate(keys)]
    cond.append(df[version] == newest["_newest"])
    return df.join(newest, cond, "left_semi")
