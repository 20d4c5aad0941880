"""Text helpers: product keys, brands, customer-name folding."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRODUCT_PARTS = ["brand", "model", "color", "memory", "hdd"]


def key_part(key: Column, position: int, sep: str = "/") -> Column:
    """Part ``position`` (1-based) of ``key`` split at ``sep``, untrimmed; NULL if absent."""
    return F.get(F.split(key, _regex_literal(sep)), position - 1)


def split_product_key(key: Column) -> dict[str, Column]:
    """Brand, model, color, memory and storage of a ``brand/model/color/memory/hdd`` key."""
    return {name: key_part(key, i + 1) for i, name in enumerate(PRODUCT_PARTS)}


def brand(key: Column) -> Column:
    """Text before the first '/', the whole key when it has none."""
    return F.substring_index(key, "/", 1)


def key_parts_count(key: Column) -> Column:
    return F.size(F.split(key, "/", -1))


def fill_unknown(c: Column, token: str = "NA") -> Column:
    """A missing code reported as ``token``."""
    return F.coalesce(c, F.lit(token))


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in ".^$*+?()[]{}|\\" else ch for ch in sep)


def _fold_udf():
    # Built in a closure so executors receive the function itself and need
    # nothing beyond the standard library to run it.
    def fold(value):
        if not isinstance(value, str):
            return value
        return " ".join(unicodedata.normalize("NFC", value).lower().split())

    def fold_batch(s: pd.Series) -> pd.Series:
        return s.map(fold)

    return F.pandas_udf(fold_batch, T.StringType())


def fold_name(name: Column) -> Column:
    """NFC form, lower case, trimmed, inner white space runs reduced to one space.

    Spark has no Unicode normalization function, so this one step runs as an
    Arrow-batched pandas function.
    """
    return _fold_udf()(name)
