"""Demand forecasts for restocking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERIOD_DAYS = 28
SHARE_DAYS, LEVEL_DAYS = 13 * PERIOD_DAYS, 2 * PERIOD_DAYS
PEAK = 5


def forecast_product_demand(sales: DataFrame) -> DataFrame:
    """Units of each phone model that each country will sell in the next four weeks.

    The forecast is what the country sold a day in the past 8 weeks, times the
    model's share of its units in the past 52: totals follow the season quickly,
    and shares of rarely sold models need a long look back.  Sale events, days with
    over five times the units of the country's median day, count for the shares but
    not for the daily total, because they do not repeat every four weeks.  ``backtest_units`` forecasts the
    last four weeks from the sales before them, to be held against ``actual_units``.
    """
    # One row per model and day: as long as the catalogue and the calendar, however many orders there are.
    daily = (sales.groupBy("country", "mobile_key", "order_dt")
             .agg(F.coalesce(F.sum("order_quantity"), F.lit(0)).alias("units")).checkpoint())
    last = F.lit(daily.agg(F.max("order_dt")).first()[0]).cast("date")
    days = daily.groupBy("country", "order_dt").agg(F.sum("units").alias("day_units"))
    own, weights = Window.partitionBy("country"), []
    for name, skipped in (("backtest", PERIOD_DAYS), ("next", 0)):
        age = F.datediff(last, "order_dt") - skipped
        learned = age.between(0, SHARE_DAYS - 1)
        median = F.percentile(F.when(learned, F.col("day_units")), F.lit(0.5)).over(own)
        peak, recent = F.col("day_units") > PEAK * median, age.between(0, LEVEL_DAYS - 1)
        level = F.sum(F.when(recent & ~peak, F.col("day_units"))).over(own) / (LEVEL_DAYS - F.count_if(recent & peak).over(own))
        weight = F.try_divide(PERIOD_DAYS * level, F.sum(F.when(learned, F.col("day_units"))).over(own))
        weights.append(F.coalesce(F.when(learned, weight), F.lit(0.0)).alias(name))
    weighted = daily.join(F.broadcast(days.select("country", "order_dt", *weights)), ["country", "order_dt"])
    tested = F.datediff(last, "order_dt") < PERIOD_DAYS
    return weighted.groupBy("country", "mobile_key").agg(
        F.sum(F.when(tested, F.col("units")).otherwise(0)).alias("actual_units"),
        *[F.greatest(F.sum(F.col("units") * F.col(n)), F.lit(0.0)).alias(f"{n}_units") for n in ("backtest", "next")])
