"""Strict text-to-type parsing.

Every parser returns a pair ``(value, bad)``: the typed value, and a boolean
column that is true when a non-NULL input failed to parse or did not fit its
type.  A record with any bad field is malformed, and a file holding a
malformed record loads nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text the landed CSV feeds use for a missing value.
NULL_TOKENS = ("", "null", "NULL")

WHOLE_PATTERN = r"^[+-]?[0-9]+$"
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def null_tokens(c: Column, tokens=NULL_TOKENS) -> Column:
    """NULL for the exact missing-value tokens; everything else kept byte for byte."""
    return F.when(~c.isin(*tokens), c)


def _pair(raw: Column, value: Column) -> tuple[Column, Column]:
    return value, raw.isNotNull() & value.isNull()


def parse_whole(raw: Column) -> tuple[Column, Column]:
    """A whole number written with digits only (optional sign), as bigint."""
    return _pair(raw, F.when(raw.rlike(WHOLE_PATTERN), raw.try_cast("bigint")))


def parse_rounded_whole(raw: Column) -> tuple[Column, Column]:
    """Any decimal number, rounded half away from zero to a bigint."""
    value = F.when(raw.rlike(NUMBER_PATTERN),
                   raw.try_cast("decimal(38,0)").try_cast("bigint"))
    return _pair(raw, value)


def parse_rounded_decimal(raw: Column, precision: int, scale: int) -> tuple[Column, Column]:
    """A number rounded half away from zero to a whole value, typed decimal(p, s)."""
    value = F.when(raw.rlike(NUMBER_PATTERN),
                   raw.try_cast("decimal(38,0)").try_cast(f"decimal({precision},{scale})"))
    return _pair(raw, value)


def parse_decimal(raw: Column, precision: int, scale: int) -> tuple[Column, Column]:
    """A decimal number rounded half away from zero to ``scale`` places."""
    value = F.when(raw.rlike(NUMBER_PATTERN), raw.try_cast(f"decimal({precision},{scale})"))
    return _pair(raw, value)


def parse_date(raw: Column) -> tuple[Column, Column]:
    """An existing calendar date written yyyy-MM-dd."""
    # The pattern lets a last line break pass, and a cast would trim it.
    value = F.when((F.length(raw) == 10) & raw.rlike(DATE_PATTERN), raw.try_cast("date"))
    return _pair(raw, value)


def fit_decimal(value: Column, precision: int, scale: int) -> tuple[Column, Column]:
    """A typed number narrowed to decimal(precision, scale); bad when it does not fit."""
    return _pair(value, value.try_cast(f"decimal({precision},{scale})"))


def round_whole_fit(value: Column, precision: int, scale: int) -> tuple[Column, Column]:
    """A typed amount rounded to a whole number, then narrowed to decimal(p, s)."""
    rounded = F.round(value, 0).try_cast(f"decimal({precision},{scale})")
    return _pair(value, rounded)


def first_failure(checks: list[tuple[str, Column, Column]]) -> tuple[Column, Column]:
    """Name and raw text of the first failing field, in the order given.

    ``checks`` holds ``(field_name, bad, raw_text)`` triples.
    """
    # One expression for both, so that every check is made and compiled once.
    failure = F.coalesce(*[F.when(bad, F.struct(F.lit(n).alias("name"), r.cast("string").alias("raw"))) for n, bad, r in checks])
    return failure["name"], failure["raw"]
