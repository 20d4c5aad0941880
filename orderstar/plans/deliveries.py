"""What late and repeated deliveries did to sales: returned phones and books that changed after their close."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions.calendar import month_start
from orderstar.functions.money import default_rate, exact_change, to_usd
from orderstar.plans.curate import DELIVERED, OWN_RATE_SQL, own_rate, sold, sold_days, usd_sql, with_curated_sales
from orderstar.sources.feeds import ParsedFeed

RETURNED = "Returned"
CLOSES_AFTER_DAYS = 5


def _dollars(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,8)")


def returns_by_product(records: DataFrame, rates: DataFrame) -> DataFrame:
    """Arrived and returned orders per country and phone model.

    ``records`` are those of all loadable files.  An order counts once, as its
    newest record tells; it has arrived if delivered or returned.
    """
    told = F.struct("mobile_key", "shipping_status", "final_order_amount", "order_dt")
    orders = (records.where("order_id IS NOT NULL").groupBy("country", "order_id")
              .agg(F.max_by(told, F.struct("file_modified", "file_name", "file_row")).alias("order")).select("country", "order.*")
              .where(F.col("shipping_status").isin(DELIVERED, RETURNED)))
    back = F.col("shipping_status") == RETURNED
    usd = to_usd(F.col("final_order_amount"), default_rate(own_rate()))
    return (orders.join(rates, orders["order_dt"] == rates["exchange_date"], "left").groupBy("country", "mobile_key")
            .agg(F.count("*").alias("arrived_orders"), F.count_if(back).alias("returned_orders"), _dollars(F.when(back, usd)).alias("returned_usd"))
            .select("country", "mobile_key", "arrived_orders", "returned_orders",
                    (F.col("returned_orders").cast("double") / F.col("arrived_orders")).alias("return_rate"), "returned_usd"))


def revenue_at_month_close(feeds: dict[str, ParsedFeed], rates: DataFrame) -> DataFrame:
    """Orders and US-dollar revenue per country and month, when its books closed and today.

    Books close some days after the month's end and hold each date's newest
    delivery until then.  Every feed is read once, for one summary row per file
    and date, and the rows of both states are picked from the summaries.
    """
    days = []
    for country, feed in feeds.items():
        priced = feed.records.withColumn("country", F.lit(country)).join(rates, F.col("order_dt") == F.col("exchange_date"), "left")
        usd = F.when(sold(), to_usd(F.col("final_order_amount"), default_rate(own_rate())))
        days.append(sold_days(priced, F.sum(usd).alias("usd")).where("order_dt IS NOT NULL").withColumn("country", F.lit(country)))
    month, modified = month_start(F.col("order_dt")), F.col("file_modified")
    in_time = F.when(modified < F.date_add(F.add_months(month, 1), CLOSES_AFTER_DAYS), modified)
    same_date = Window.partitionBy("country", "order_dt")
    states = (reduce(DataFrame.unionByName, days)
              .withColumn("current", modified == F.max(modified).over(same_date))
              .withColumn("closed", F.coalesce(in_time == F.max(in_time).over(same_date), F.lit(False))))
    return (states.groupBy("country", month.alias("order_month"))
            .agg(*[F.sum(F.when(F.col(s), F.col("sold")).otherwise(0)).alias(f"{s}_orders") for s in ("closed", "current")],
                 *[_dollars(F.when(F.col(s), F.col("usd"))).alias(f"{s}_usd") for s in ("closed", "current")])
            .withColumn("change_usd", exact_change("current_usd", "closed_usd")))


# ---------------------------------------------------------------- DuckDB statements

_PRICED = usd_sql("final_order_amount", f"coalesce({OWN_RATE_SQL}, 1)")

RETURNS_BY_PRODUCT_SQL = with_curated_sales(f"""
, o AS (SELECT * FROM well_formed WHERE order_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY country, order_id ORDER BY file_modified DESC, file_name DESC, file_row DESC) = 1)
SELECT country, mobile_key, count(*) AS arrived_orders, count(*) FILTER (WHERE shipping_status = 'Returned') AS returned_orders,
       CAST(returned_orders AS DOUBLE) / arrived_orders AS return_rate,
       CAST(coalesce(sum({_PRICED}) FILTER (WHERE shipping_status = 'Returned'), 0) AS DECIMAL(38,8)) AS returned_usd
FROM o LEFT JOIN daily_fx_rates r ON r.exchange_date = o.order_dt
WHERE shipping_status IN ('Delivered', 'Returned') GROUP BY ALL""")

REVENUE_AT_MONTH_CLOSE_SQL = with_curated_sales(f"""
, dated AS (SELECT p.*, CAST(date_trunc('month', order_dt) AS DATE) AS order_month, {_PRICED} AS usd
            FROM paid p LEFT JOIN daily_fx_rates r ON r.exchange_date = p.order_dt WHERE order_dt IS NOT NULL)
, closed AS (SELECT * FROM dated WHERE file_modified < order_month + INTERVAL 1 MONTH + INTERVAL 5 DAY
             QUALIFY file_modified = max(file_modified) OVER (PARTITION BY country, order_dt))
, current_ AS (SELECT * FROM dated QUALIFY file_modified = max(file_modified) OVER (PARTITION BY country, order_dt))
, both_ AS (SELECT country, order_month, usd, 1 AS c, 0 AS t FROM closed UNION ALL SELECT country, order_month, usd, 0, 1 FROM current_)
SELECT country, order_month, CAST(sum(c) AS BIGINT) AS closed_orders, CAST(sum(t) AS BIGINT) AS current_orders,
       CAST(coalesce(sum(usd) FILTER (WHERE c = 1), 0) AS DECIMAL(38,8)) AS closed_usd,
       CAST(coalesce(sum(usd) FILTER (WHERE t = 1), 0) AS DECIMAL(38,8)) AS current_usd, current_usd - closed_usd AS change_usd
FROM both_ GROUP BY ALL""")
