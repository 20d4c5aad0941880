"""Word columns made of built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderstar.llm.texts import WORD_BREAKS

_SPACES = " \t\n\r\x0b\x0c"


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for null and wordless texts."""
    inner = F.btrim(text, F.lit(_SPACES))
    return F.when(F.length(inner) > 0, F.split(inner, WORD_BREAKS)).otherwise(F.array().cast("array<string>"))


def word_count(text: Column) -> Column:
    """The number of words of a text (0 for null)."""
    inner = F.btrim(text, F.lit(_SPACES))
    return F.when(F.length(inner) > 0, F.size(F.split(inner, WORD_BREAKS))).otherwise(0).cast("long")


def unit_interval(value: Column) -> Column:
    """A 64-bit hash as a number from 0 to 1, so that any share of all rows can be drawn, however small."""
    return value.cast("double") / 2.0**64 + 0.5


def ngram_hashes(hashes: Column, n: int) -> Column:
    """A hash per window of n word hashes; fewer words are one window, none are none."""
    def windows(own: Column) -> Column:
        rolling = F.transform(F.sequence(F.lit(0), F.size(own) - n), lambda i: F.xxhash64(*[F.get(own, i + k) for k in range(n)]))
        return (F.when(F.size(own) >= n, rolling).when(F.size(own) > 0, F.array(F.xxhash64(own)))
                .otherwise(F.array().cast("array<bigint>")))
    # As the variable of an outer function the array is computed once, not once per window.
    return F.flatten(F.transform(F.array(hashes), windows))
