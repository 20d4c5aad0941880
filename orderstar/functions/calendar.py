"""Calendar attributes of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def day_of_week(d: Column) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(d)


def day_type(d: Column) -> Column:
    """'Weekend' for Saturday and Sunday, else 'Weekday'."""
    return F.when(F.weekday(d) >= 5, F.lit("Weekend")).otherwise(F.lit("Weekday"))


def date_parts(d: Column) -> dict[str, Column]:
    """The calendar dimension's attributes of ``d``."""
    return {
        "order_year": F.year(d),
        "order_month": F.month(d),
        "order_quarter": F.quarter(d),
        "order_day": F.dayofmonth(d),
        "order_dayofweek": day_of_week(d),
        "order_dayname": F.date_format(d, "EEEE"),
        "order_dayofmonth": F.dayofmonth(d),
        "order_weekday": day_type(d),
    }


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier``'s month to ``later``'s month."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")
