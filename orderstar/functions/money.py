"""Currency conversion in exact decimal arithmetic."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def default_rate(rate: Column, default: Decimal | None = Decimal(1)) -> Column:
    """The rate, or ``default`` when it is missing (``None`` keeps it missing).

    The default stays a decimal so the converted amounts keep exact types.
    """
    rate = rate.cast("decimal(15,7)")
    if default is None:
        return rate
    return F.coalesce(rate, F.lit(default).cast("decimal(15,7)"))


def exact_change(later: str, earlier: str) -> Column:
    """The difference of two dollar totals as decimal(38,8).

    With all 38 digits on both sides Spark would make room for a carry by
    rounding the last decimal place away.
    """
    return (F.col(later).cast("decimal(37,8)") - F.col(earlier).cast("decimal(37,8)")).cast("decimal(38,8)")


def to_usd(amount: Column, rate: Column) -> Column:
    """``amount / rate`` rounded half away from zero to 8 places, as decimal(23,8).

    ``amount`` is a decimal(10,2) and ``rate`` a decimal(15,7), so the quotient
    scaled by 10^8 is A * 10^13 / R, with A and R their unscaled values.  Typed
    as decimal(23,0) and decimal(15,0), Spark keeps 15 places of it.  A fraction
    with a divisor below 10^15 that is less than a half stays less than a half
    at 15 places, so the second rounding decides the last place exactly.
    Division by a zero rate raises under ANSI mode.
    """
    numer = (amount * F.lit(Decimal(10 ** 15))).cast("decimal(23,0)")
    quotient = numer / (rate * F.lit(Decimal(10 ** 7))).cast("decimal(15,0)")
    return (F.round(quotient, 0).cast("decimal(23,0)") * F.lit(Decimal("0.00000001"))).cast("decimal(23,8)")
