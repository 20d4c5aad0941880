"""Exchange-rate reports: daily moves, gaps against sales, unconverted orders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions.calendar import month_start
from orderstar.functions.money import default_rate, exact_change, to_usd
from orderstar.operators.broadcast import checked_broadcast
from orderstar.plans.curate import OWN_RATE_SQL, usd_sql, with_curated_sales
from orderstar.schemas import FEEDS

MOVING_CURRENCIES = ["usd2eu", "usd2can", "usd2uk", "usd2inr", "usd2jp"]


def fx_rate_moves(rates: DataFrame) -> DataFrame:
    """Day-over-day change of each currency against the previous rate row."""
    frames = []
    # One row per rate date: the rate table does not grow with the order
    # volume, so a single ordered window over it is small.
    w = Window.orderBy("exchange_date")
    for cur in MOVING_CURRENCIES:
        frames.append(rates.select(F.lit(cur).alias("currency"), "exchange_date",
                                   F.col(cur).alias("rate"),
                                   F.lag(cur).over(w).alias("prev_rate")))
    moves = reduce(DataFrame.unionByName, frames)
    return (moves.filter(F.col("rate").isNotNull() & F.col("prev_rate").isNotNull())
            .withColumn("pct_change", F.col("rate").cast("double") / F.col("prev_rate").cast("double") - 1))


def fx_rate_gaps(curated: DataFrame, rates: DataFrame) -> DataFrame:
    """Dates in exactly one of: order dates, rate dates."""
    orders = (curated.filter(F.col("order_dt").isNotNull())
              .groupBy(F.col("order_dt").alias("gap_date")).agg(F.count(F.lit(1)).alias("order_count")))
    rate_days = rates.select(F.col("exchange_date").alias("gap_date"), F.lit(True).alias("_has_rate"))
    both = orders.join(rate_days, "gap_date", "full")
    side = F.when(F.col("_has_rate").isNull(), "no_rate").when(F.col("order_count").isNull(), "no_orders")
    return (both.withColumn("side", side).filter(F.col("side").isNotNull())
            .select("gap_date", "side", F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count")))


def orders_without_rate(curated: DataFrame, rates: DataFrame) -> DataFrame:
    """Curated rows converted at the fallback rate of 1, per country and date."""
    rate_of = F.col("usd2inr")
    for spec in FEEDS.values():
        rate_of = F.when(F.col("country") == spec.country, F.col(spec.rate_column)).otherwise(rate_of)
    day = checked_broadcast(rates.select("exchange_date", "usd2inr", "usd2usd", "usd2eu"))
    joined = curated.join(day, curated["order_dt"] == day["exchange_date"], "left")
    missing = joined.filter(rate_of.isNull())
    return (missing.groupBy("country", "order_dt")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("local_total_order_amt").cast("decimal(20,2)").alias("local_total")))


def fx_restatement_impact(sales: DataFrame, rate_records: DataFrame) -> DataFrame:
    """US-dollar revenue at each date's first published rate against today's, per country and month.

    ``rate_records`` are all records of well-formed rate files.
    """
    currencies = [spec.rate_column for spec in FEEDS.values()]
    first = (rate_records.where("exchange_date IS NOT NULL").groupBy("exchange_date")
             .agg(F.min_by(F.struct(*currencies), F.struct("file_modified", "file_name")).alias("first")))
    published = reduce(F.coalesce, [F.when(F.col("country") == spec.country, F.col("first")[spec.rate_column])
                                    for spec in FEEDS.values()])
    # One row per calendar date, so the rates are always small enough to broadcast.
    priced = (sales.join(F.broadcast(first), sales["order_dt"] == first["exchange_date"], "left")
              .withColumn("first_rate", default_rate(published)))

    def total(amount) -> F.Column:
        return F.sum(amount).cast("decimal(38,8)")
    return (priced.groupBy("country", month_start(F.col("order_dt")).alias("order_month"))
            .agg(total(to_usd(F.col("local_total_order_amt"), F.col("first_rate"))).alias("first_usd"),
                 total("us_total_order_amt").alias("current_usd"),
                 F.count_if(F.col("first_rate") != F.col("exchange_rate")).alias("restated_orders"))
            .select("country", "order_month", "first_usd", "current_usd",
                    exact_change("current_usd", "first_usd").alias("change_usd"), "restated_orders"))


def known_rates(rates: DataFrame) -> DataFrame:
    """Per country and calendar day the latest rate known by then, with the date (``known_on``) it comes from.

    Runs from each country's first rate to its last one, whose row also serves every later day.
    """
    own = reduce(DataFrame.unionByName, [
        rates.select(F.lit(spec.country).alias("country"), F.col("exchange_date").alias("known_on"), F.col(spec.rate_column).alias("rate"))
        for spec in FEEDS.values()]).where("rate IS NOT NULL")
    following = F.lead("known_on").over(Window.partitionBy("country").orderBy("known_on"))
    spans = own.withColumn("until", F.coalesce(F.date_sub(following, 1), F.col("known_on")))
    return spans.select("country", F.explode(F.sequence("known_on", "until")).alias("day"), "known_on", "rate")


def revenue_at_last_known_rate(sales: DataFrame, rates: DataFrame) -> DataFrame:
    """US-dollar revenue as reported and with missing rates replaced by the latest earlier one, per country and month."""
    known = checked_broadcast(known_rates(rates))
    # One date per country: days after the last rate look that one up.
    last = {r.country: r.day for r in known.groupBy("country").agg(F.max("day").alias("day")).collect()}
    last_day = reduce(F.coalesce, [F.when(F.col("country") == c, F.lit(day)) for c, day in last.items()], F.lit(None).cast("date"))
    dated = sales.withColumn("day", F.least("order_dt", last_day))
    priced = dated.join(known, ["country", "day"], "left").withColumn("stale", F.coalesce(F.col("known_on") != F.col("order_dt"), F.lit(False)))
    amount = F.when(F.col("stale"), to_usd(F.col("local_total_order_amt"), F.col("rate"))).otherwise(F.col("us_total_order_amt"))

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,8)")
    return (priced.groupBy("country", month_start(F.col("order_dt")).alias("order_month"))
            .agg(F.count_if("stale").alias("corrected_orders"), total(F.col("us_total_order_amt")).alias("reported_usd"),
                 total(amount).alias("corrected_usd"))
            .withColumn("overstated_usd", exact_change("reported_usd", "corrected_usd")))


# ---------------------------------------------------------------- DuckDB statements

REVENUE_AT_LAST_KNOWN_RATE_SQL = with_curated_sales(f"""
, known AS (SELECT country, exchange_date, {OWN_RATE_SQL} AS rate
            FROM daily_fx_rates CROSS JOIN (VALUES ('IN'), ('US'), ('FR')) c(country) WHERE rate IS NOT NULL)
, priced AS (SELECT s.country, s.order_dt, s.us_total_order_amt, k.exchange_date < s.order_dt AS stale,
                    CASE WHEN stale THEN {usd_sql("s.local_total_order_amt", "k.rate")} ELSE s.us_total_order_amt END AS corrected
             FROM sales s ASOF LEFT JOIN known k ON k.country = s.country AND s.order_dt >= k.exchange_date)
SELECT country, CAST(date_trunc('month', order_dt) AS DATE) AS order_month, count(*) FILTER (WHERE stale) AS corrected_orders,
       CAST(coalesce(sum(us_total_order_amt), 0) AS DECIMAL(38,8)) AS reported_usd,
       CAST(coalesce(sum(corrected), 0) AS DECIMAL(38,8)) AS corrected_usd, reported_usd - corrected_usd AS overstated_usd
FROM priced GROUP BY ALL""")

FX_RATE_GAPS_SQL = with_curated_sales("""
, o AS (SELECT order_dt AS gap_date, count(*) AS order_count FROM curated_sales
        WHERE order_dt IS NOT NULL GROUP BY ALL)
SELECT coalesce(o.gap_date, r.exchange_date) AS gap_date,
       CASE WHEN r.exchange_date IS NULL THEN 'no_rate' ELSE 'no_orders' END AS side,
       CAST(coalesce(o.order_count, 0) AS BIGINT) AS order_count
FROM o FULL JOIN daily_fx_rates r ON r.exchange_date = o.gap_date
WHERE o.gap_date IS NULL OR r.exchange_date IS NULL""")

ORDERS_WITHOUT_RATE_SQL = with_curated_sales("""
SELECT c.country, c.order_dt, count(*) AS orders, CAST(sum(c.local_total_order_amt) AS DECIMAL(20,2)) AS local_total
FROM curated_sales c LEFT JOIN daily_fx_rates r ON r.exchange_date = c.order_dt
WHERE (CASE c.country WHEN 'IN' THEN r.usd2inr WHEN 'US' THEN r.usd2usd ELSE r.usd2eu END) IS NULL
GROUP BY ALL""")

DAILY_FX_RATES_SQL = with_curated_sales("SELECT * FROM daily_fx_rates")

FX_RATE_MOVES_SQL = with_curated_sales("""
, l AS (SELECT exchange_date, usd2eu, usd2can, usd2uk, usd2inr, usd2jp,
               lag(usd2eu) OVER w AS p_eu, lag(usd2can) OVER w AS p_can, lag(usd2uk) OVER w AS p_uk,
               lag(usd2inr) OVER w AS p_inr, lag(usd2jp) OVER w AS p_jp
        FROM daily_fx_rates WINDOW w AS (ORDER BY exchange_date))
, u AS (
  SELECT 'usd2eu' AS currency, exchange_date, usd2eu AS rate, p_eu AS prev_rate FROM l UNION ALL
  SELECT 'usd2can', exchange_date, usd2can, p_can FROM l UNION ALL
  SELECT 'usd2uk', exchange_date, usd2uk, p_uk FROM l UNION ALL
  SELECT 'usd2inr', exchange_date, usd2inr, p_inr FROM l UNION ALL
  SELECT 'usd2jp', exchange_date, usd2jp, p_jp FROM l)
SELECT *, CAST(rate AS DOUBLE) / CAST(prev_rate AS DOUBLE) - 1 AS pct_change
FROM u WHERE rate IS NOT NULL AND prev_rate IS NOT NULL""")
