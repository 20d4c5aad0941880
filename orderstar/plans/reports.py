"""Revenue and customer reports over the sales rows.

Every report takes ``sales``: curated rows that carry an order date, one row
per order line, repeated rows counting again.  Reports aggregate first and
only then rank or window, so a window never has to hold more than one row per
(country, day) or per (customer, month); a hot key is combined map-side by
the partial aggregation.  Revenue sums stay exact decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions.calendar import day_type, month_start, months_between_starts
from orderstar.functions.text import brand, fill_unknown, key_part
from orderstar.plans.curate import with_curated_sales

REVENUE = "decimal(38,8)"
CUSTOMER = ["customer_name", "contact_no", "shipping_address"]


def usd_revenue(col: str = "us_total_order_amt") -> F.Column:
    return F.sum(col).cast(REVENUE)


def _orders():
    return F.count(F.lit(1)).alias("orders")


def _units():
    return F.coalesce(F.sum("order_quantity"), F.lit(0)).cast("bigint").alias("units")


def _ratio(num, den) -> F.Column:
    """num / den as a double, NULL when den is NULL or 0."""
    return F.when(den.isNotNull() & (den != 0), num.cast("double") / den.cast("double"))


def revenue_by_country_year_brand(sales: DataFrame) -> DataFrame:
    """Orders and USD revenue per country, calendar year and phone brand."""
    return (sales.groupBy("country", F.year("order_dt").alias("order_year"),
                          brand(F.col("mobile_key")).alias("brand"))
            .agg(_orders(), usd_revenue().alias("usd_revenue")))


def monthly_revenue_by_country(sales: DataFrame) -> DataFrame:
    return (sales.groupBy("country", month_start(F.col("order_dt")).alias("order_month"))
            .agg(_orders(), _units(), usd_revenue().alias("usd_revenue"),
                 usd_revenue("usd_tax_amt").alias("usd_tax")))


def daily_revenue_by_region(sales: DataFrame) -> DataFrame:
    return (sales.groupBy("region", "order_dt")
            .agg(_orders(), usd_revenue().alias("usd_revenue")))


def memory_tier_sales(sales: DataFrame) -> DataFrame:
    """Units and revenue per memory size (fourth part of the product key)."""
    return (sales.groupBy("country", key_part(F.col("mobile_key"), 4).alias("memory"))
            .agg(_units(), usd_revenue().alias("usd_revenue")))


def _mean_amount():
    # Orders without an amount do not count; a group of such orders has no mean.
    priced = F.count("us_total_order_amt")
    return F.when(priced > 0, F.sum("us_total_order_amt").cast("double") / priced)


def average_order_value_by_country_month(sales: DataFrame) -> DataFrame:
    return (sales.groupBy("country", month_start(F.col("order_dt")).alias("order_month"))
            .agg(_orders(),
                 _mean_amount().alias("avg_order_usd"),
                 F.max("us_total_order_amt").alias("max_order_usd")))


def promo_code_performance(sales: DataFrame) -> DataFrame:
    out = (sales.groupBy("country", fill_unknown(F.col("promotion_code")).alias("promo_code"))
           .agg(_orders(), _units(), usd_revenue().alias("usd_revenue")))
    return out.withColumn("avg_order_usd", _ratio(F.col("usd_revenue"), F.col("orders")))


def payment_mix_by_country(sales: DataFrame) -> DataFrame:
    per = (sales.groupBy("country", "payment_method")
           .agg(_orders(), usd_revenue().alias("usd_revenue")))
    total = F.sum("orders").over(Window.partitionBy("country"))
    return per.withColumn("order_share", _ratio(F.col("orders"), total))


def sales_by_payment_provider(sales: DataFrame) -> DataFrame:
    """Orders and revenue per payment provider; orders without one are a group of their own."""
    return sales.groupBy("country", "payment_provider").agg(_orders(), usd_revenue().alias("usd_revenue"))


def weekday_weekend_revenue(sales: DataFrame) -> DataFrame:
    out = (sales.groupBy("country", day_type(F.col("order_dt")).alias("day_type"))
           .agg(_orders(), usd_revenue().alias("usd_revenue"),
                F.countDistinct("order_dt").alias("selling_days")))
    return out.withColumn("usd_per_day", _ratio(F.col("usd_revenue"), F.col("selling_days")))


def _daily(sales: DataFrame) -> DataFrame:
    return sales.groupBy("country", "order_dt").agg(usd_revenue().alias("usd_revenue"))


def cumulative_revenue_ytd(sales: DataFrame) -> DataFrame:
    """Each selling day's revenue and the running total since 1 January."""
    w = (Window.partitionBy("country", F.year("order_dt")).orderBy("order_dt")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return _daily(sales).withColumn("ytd_revenue", F.sum("usd_revenue").over(w).cast(REVENUE))


def revenue_vs_trailing_average(sales: DataFrame, days: int = 28) -> DataFrame:
    """Each selling day against the mean daily revenue of the ``days`` before it.

    Days without sales count as 0; the mean is NULL while the window reaches
    back before the country's first sale.
    """
    daily = _daily(sales).withColumn("_day", F.unix_date("order_dt"))
    by_country = Window.partitionBy("country")
    trailing = by_country.orderBy("_day").rangeBetween(-days, -1)
    first_day = F.min("_day").over(by_country)
    window_sum = F.coalesce(F.sum("usd_revenue").over(trailing), F.lit(0))
    avg = F.when(F.col("_day") - days >= first_day, window_sum.cast("double") / days)
    return (daily.withColumn("trailing_avg", avg)
            .withColumn("ratio", _ratio(F.col("usd_revenue"), F.col("trailing_avg")))
            .drop("_day"))


def quarterly_revenue_growth(sales: DataFrame) -> DataFrame:
    q = (sales.groupBy("country", F.year("order_dt").alias("order_year"),
                       F.quarter("order_dt").alias("order_quarter"))
         .agg(usd_revenue().alias("usd_revenue"))
         .withColumn("_q", F.col("order_year") * 4 + F.col("order_quarter") - 1))
    w = Window.partitionBy("country").orderBy("_q")
    prev = F.when(F.lag("_q").over(w) == F.col("_q") - 1, F.lag("usd_revenue").over(w))
    return (q.withColumn("prev_revenue", prev.cast(REVENUE))
            .withColumn("growth", F.when(F.col("prev_revenue").isNotNull(),
                                         _ratio(F.col("usd_revenue"), F.col("prev_revenue")) - 1))
            .drop("_q"))


def brand_share_by_country_month(sales: DataFrame) -> DataFrame:
    per = (sales.groupBy("country", month_start(F.col("order_dt")).alias("order_month"),
                         brand(F.col("mobile_key")).alias("brand"))
           .agg(usd_revenue().alias("usd_revenue")))
    total = F.sum("usd_revenue").over(Window.partitionBy("country", "order_month"))
    return per.withColumn("revenue_share", _ratio(F.col("usd_revenue"), total))


def revenue_rollup(sales: DataFrame) -> DataFrame:
    """Country/year/brand revenue with subtotals per country-year, country and overall."""
    levels = F.when(F.grouping_id() == 0, 0).when(F.grouping_id() == 1, 1) \
        .when(F.grouping_id() == 3, 2).otherwise(3)
    return (sales.select("country", F.year("order_dt").alias("order_year"),
                         brand(F.col("mobile_key")).alias("brand"), "us_total_order_amt")
            .rollup("country", "order_year", "brand")
            .agg(levels.alias("grouping_level"), _orders(), usd_revenue().alias("usd_revenue"))
            .select("country", "order_year", "brand", F.col("grouping_level").cast("int"),
                    "orders", "usd_revenue"))


def order_date_bounds(sales: DataFrame) -> DataFrame:
    """First and last sale date and selling days per country, and over all."""
    per = sales.groupBy("country").agg(
        F.min("order_dt").alias("first_order_dt"), F.max("order_dt").alias("last_order_dt"),
        F.countDistinct("order_dt").alias("selling_days"))
    overall = sales.agg(
        F.min("order_dt").alias("first_order_dt"), F.max("order_dt").alias("last_order_dt"),
        F.countDistinct("order_dt").alias("selling_days")) \
        .filter(F.col("first_order_dt").isNotNull()) \
        .select(F.lit("ALL").alias("country"), "*")
    return per.unionByName(overall)


def top_products_by_revenue(sales: DataFrame, k: int = 10) -> DataFrame:
    per = (sales.groupBy("country", "mobile_key")
           .agg(_orders(), usd_revenue().alias("usd_revenue")))
    w = Window.partitionBy("country").orderBy(F.desc("usd_revenue"), F.asc_nulls_first("mobile_key"))
    return (per.withColumn("product_rank", F.row_number().over(w))
            .filter(F.col("product_rank") <= k)
            .select("country", "product_rank", "mobile_key", "orders", "usd_revenue"))


def top_customers_by_revenue(sales: DataFrame, k: int = 10) -> DataFrame:
    per = (sales.groupBy("country", *CUSTOMER)
           .agg(_orders(), usd_revenue().alias("usd_revenue")))
    w = Window.partitionBy("country").orderBy(
        F.desc("usd_revenue"), *[F.asc_nulls_first(c) for c in CUSTOMER])
    return (per.withColumn("customer_rank", F.row_number().over(w))
            .filter(F.col("customer_rank") <= k)
            .select("country", "customer_rank", *CUSTOMER, "orders", "usd_revenue"))


def customer_lifetime_summary(sales: DataFrame) -> DataFrame:
    return (sales.groupBy("country", *CUSTOMER)
            .agg(F.min("order_dt").alias("first_order_dt"), F.max("order_dt").alias("last_order_dt"),
                 F.countDistinct("order_id").alias("orders"), _units(),
                 usd_revenue().alias("usd_revenue")))


def customer_repeat_purchase(sales: DataFrame) -> DataFrame:
    per = sales.groupBy("country", *CUSTOMER).agg(F.countDistinct("order_id").alias("n"))
    out = per.groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("n") >= 2, 1)).alias("repeat_customers"))
    return out.withColumn("repeat_share", _ratio(F.col("repeat_customers"), F.col("customers")))


def _customer_months(sales: DataFrame) -> DataFrame:
    """One row per (customer, month) with its revenue and the customer's first month.

    Pre-aggregating to months bounds the window at one row per month, however
    many orders a single customer places.
    """
    cm = (sales.groupBy("country", *CUSTOMER, month_start(F.col("order_dt")).alias("order_month"))
          .agg(usd_revenue().alias("usd_revenue")))
    first = F.min("order_month").over(Window.partitionBy("country", *CUSTOMER))
    return cm.withColumn("cohort_month", first)


def customer_first_order_cohorts(sales: DataFrame) -> DataFrame:
    cm = _customer_months(sales)
    return (cm.groupBy("country", "cohort_month",
                       months_between_starts(F.col("order_month"), F.col("cohort_month")).alias("months_since"))
            .agg(F.count(F.lit(1)).alias("active_customers"),
                 F.sum("usd_revenue").cast(REVENUE).alias("usd_revenue")))


def new_vs_returning_revenue(sales: DataFrame) -> DataFrame:
    cm = _customer_months(sales)
    kind = F.when(F.col("order_month") == F.col("cohort_month"), "new").otherwise("returning")
    return (cm.groupBy("country", "order_month", kind.alias("customer_type"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("usd_revenue").cast(REVENUE).alias("usd_revenue")))


def tax_rate_by_country_month(sales: DataFrame) -> DataFrame:
    out = (sales.groupBy("country", month_start(F.col("order_dt")).alias("order_month"))
           .agg(F.sum("local_total_order_amt").cast("decimal(38,2)").alias("local_amount"),
                F.sum("local_tax_amt").cast("decimal(38,2)").alias("local_tax")))
    return out.withColumn("tax_rate", _ratio(F.col("local_tax"), F.col("local_amount")))


def promo_discount_depth(sales: DataFrame) -> DataFrame:
    """Mean discount per code: 1 - amount charged / (quantity x unit price)."""
    # As decimals, because two large whole numbers outgrow 64 bits.
    listed = F.col("order_quantity").cast("decimal(19,0)") * F.col("local_unit_price").cast("decimal(19,0)")
    usable = sales.filter(listed.isNotNull() & (listed > 0)
                          & F.col("local_total_order_amt").isNotNull())
    discount = 1 - F.col("local_total_order_amt").cast("double") / listed.cast("double")
    return (usable.groupBy("country", fill_unknown(F.col("promotion_code")).alias("promo_code"))
            .agg(F.count(F.lit(1)).alias("rows_used"), F.avg(discount).alias("avg_discount")))


# ---------------------------------------------------------------- DuckDB statements
# The same reports stated in DuckDB over the landed tables, used to test the
# Spark jobs.  ``sales`` is the curated rows that carry an order date.



_REV = "CAST(sum(us_total_order_amt) AS DECIMAL(38,8))"
_CUST = "customer_name, contact_no, shipping_address"

REVENUE_BY_COUNTRY_YEAR_BRAND_SQL = with_curated_sales(f"""
SELECT country, CAST(year(order_dt) AS INTEGER) AS order_year, split_part(mobile_key, '/', 1) AS brand,
       count(*) AS orders, {_REV} AS usd_revenue
FROM sales GROUP BY ALL""")

MONTHLY_REVENUE_BY_COUNTRY_SQL = with_curated_sales(f"""
SELECT country, CAST(date_trunc('month', order_dt) AS DATE) AS order_month, count(*) AS orders,
       CAST(coalesce(sum(order_quantity), 0) AS BIGINT) AS units, {_REV} AS usd_revenue,
       CAST(sum(usd_tax_amt) AS DECIMAL(38,8)) AS usd_tax
FROM sales GROUP BY ALL""")

DAILY_REVENUE_BY_REGION_SQL = with_curated_sales(f"""
SELECT region, order_dt, count(*) AS orders, {_REV} AS usd_revenue FROM sales GROUP BY ALL""")

SALES_BY_PAYMENT_PROVIDER_SQL = with_curated_sales(f"""
SELECT country, payment_provider, count(*) AS orders, {_REV} AS usd_revenue FROM sales GROUP BY ALL""")

MEMORY_TIER_SALES_SQL = with_curated_sales(f"""
SELECT country,
       CASE WHEN len(string_split(mobile_key, '/')) >= 4 THEN string_split(mobile_key, '/')[4] END AS memory,
       CAST(coalesce(sum(order_quantity), 0) AS BIGINT) AS units, {_REV} AS usd_revenue
FROM sales GROUP BY ALL""")

CUSTOMER_REPEAT_PURCHASE_SQL = with_curated_sales(f"""
, per AS (SELECT country, {_CUST}, count(DISTINCT order_id) AS n FROM sales GROUP BY ALL)
SELECT country, count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS repeat_share
FROM per GROUP BY country""")

_CUSTOMER_MONTHS = f"""
, cm AS (SELECT country, {_CUST}, CAST(date_trunc('month', order_dt) AS DATE) AS order_month,
                sum(us_total_order_amt) AS rev FROM sales GROUP BY ALL)
, cmf AS (SELECT *, min(order_month) OVER (PARTITION BY country, {_CUST}) AS cohort_month FROM cm)"""

CUSTOMER_FIRST_ORDER_COHORTS_SQL = with_curated_sales(_CUSTOMER_MONTHS + """
SELECT country, cohort_month, CAST(date_diff('month', cohort_month, order_month) AS INTEGER) AS months_since,
       count(*) AS active_customers, CAST(sum(rev) AS DECIMAL(38,8)) AS usd_revenue
FROM cmf GROUP BY ALL""")

NEW_VS_RETURNING_REVENUE_SQL = with_curated_sales(_CUSTOMER_MONTHS + """
SELECT country, order_month, CASE WHEN order_month = cohort_month THEN 'new' ELSE 'returning' END AS customer_type,
       count(*) AS customers, CAST(sum(rev) AS DECIMAL(38,8)) AS usd_revenue
FROM cmf GROUP BY ALL""")

REVENUE_VS_TRAILING_AVERAGE_SQL = with_curated_sales("""
, d AS (SELECT country, order_dt, sum(us_total_order_amt) AS rev FROM sales GROUP BY ALL)
, f AS (SELECT country, min(order_dt) AS fd FROM d GROUP BY country)
, t AS (
  SELECT d.country, d.order_dt, d.rev,
         CASE WHEN d.order_dt - 28 >= f.fd THEN
           CAST((SELECT coalesce(sum(e.rev), 0) FROM d e
                 WHERE e.country = d.country AND e.order_dt >= d.order_dt - 28 AND e.order_dt < d.order_dt)
                AS DOUBLE) / 28 END AS trailing_avg
  FROM d JOIN f USING (country))
SELECT country, order_dt, CAST(rev AS DECIMAL(38,8)) AS usd_revenue, trailing_avg,
       CASE WHEN trailing_avg IS NOT NULL AND trailing_avg <> 0 THEN CAST(rev AS DOUBLE) / trailing_avg END AS ratio
FROM t""")

CUMULATIVE_REVENUE_YTD_SQL = with_curated_sales("""
, d AS (SELECT country, order_dt, sum(us_total_order_amt) AS rev FROM sales GROUP BY ALL)
SELECT country, order_dt, CAST(rev AS DECIMAL(38,8)) AS usd_revenue,
       CAST(sum(rev) OVER (PARTITION BY country, year(order_dt) ORDER BY order_dt) AS DECIMAL(38,8)) AS ytd_revenue
FROM d""")

REVENUE_ROLLUP_SQL = with_curated_sales(f"""
SELECT country, CAST(year(order_dt) AS INTEGER) AS order_year, split_part(mobile_key, '/', 1) AS brand,
       CAST(CASE GROUPING(country, year(order_dt), split_part(mobile_key, '/', 1))
            WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS grouping_level,
       count(*) AS orders, {_REV} AS usd_revenue
FROM sales GROUP BY ROLLUP (country, year(order_dt), split_part(mobile_key, '/', 1))""")

AVERAGE_ORDER_VALUE_BY_COUNTRY_MONTH_SQL = with_curated_sales("""
SELECT country, CAST(date_trunc('month', order_dt) AS DATE) AS order_month, count(*) AS orders,
       CAST(sum(us_total_order_amt) AS DOUBLE) / nullif(count(us_total_order_amt), 0) AS avg_order_usd,
       max(us_total_order_amt) AS max_order_usd
FROM sales GROUP BY ALL""")

TOP_PRODUCTS_BY_REVENUE_SQL = with_curated_sales(f"""
, per AS (SELECT country, mobile_key, count(*) AS orders, {_REV} AS usd_revenue FROM sales GROUP BY ALL)
SELECT country, CAST(product_rank AS INTEGER) AS product_rank, mobile_key, orders, usd_revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY usd_revenue DESC, mobile_key ASC NULLS FIRST)
         AS product_rank FROM per)
WHERE product_rank <= 10""")

TOP_CUSTOMERS_BY_REVENUE_SQL = with_curated_sales(f"""
, per AS (SELECT country, {_CUST}, count(*) AS orders, {_REV} AS usd_revenue FROM sales GROUP BY ALL)
SELECT country, CAST(customer_rank AS INTEGER) AS customer_rank, {_CUST}, orders, usd_revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY usd_revenue DESC,
         customer_name ASC NULLS FIRST, contact_no ASC NULLS FIRST, shipping_address ASC NULLS FIRST)
         AS customer_rank FROM per)
WHERE customer_rank <= 10""")

PROMO_CODE_PERFORMANCE_SQL = with_curated_sales(f"""
SELECT country, coalesce(promotion_code, 'NA') AS promo_code, count(*) AS orders,
       CAST(coalesce(sum(order_quantity), 0) AS BIGINT) AS units, {_REV} AS usd_revenue,
       CAST(sum(us_total_order_amt) AS DOUBLE) / nullif(count(us_total_order_amt), 0) AS avg_order_usd
FROM sales GROUP BY ALL""")

PAYMENT_MIX_BY_COUNTRY_SQL = with_curated_sales(f"""
, per AS (SELECT country, payment_method, count(*) AS orders, {_REV} AS usd_revenue FROM sales GROUP BY ALL)
SELECT *, CAST(orders AS DOUBLE) / sum(orders) OVER (PARTITION BY country) AS order_share FROM per""")

WEEKDAY_WEEKEND_REVENUE_SQL = with_curated_sales(f"""
SELECT country, CASE WHEN isodow(order_dt) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       count(*) AS orders, {_REV} AS usd_revenue, count(DISTINCT order_dt) AS selling_days,
       CAST(sum(us_total_order_amt) AS DOUBLE) / count(DISTINCT order_dt) AS usd_per_day
FROM sales GROUP BY ALL""")

QUARTERLY_REVENUE_GROWTH_SQL = with_curated_sales(f"""
, q AS (SELECT country, CAST(year(order_dt) AS INTEGER) AS order_year, CAST(quarter(order_dt) AS INTEGER) AS order_quarter,
               {_REV} AS usd_revenue FROM sales GROUP BY ALL)
SELECT a.country, a.order_year, a.order_quarter, a.usd_revenue, b.usd_revenue AS prev_revenue,
       CASE WHEN b.usd_revenue IS NOT NULL AND b.usd_revenue <> 0
            THEN CAST(a.usd_revenue AS DOUBLE) / CAST(b.usd_revenue AS DOUBLE) - 1 END AS growth
FROM q a LEFT JOIN q b ON a.country = b.country
  AND b.order_year * 4 + b.order_quarter = a.order_year * 4 + a.order_quarter - 1""")

BRAND_SHARE_BY_COUNTRY_MONTH_SQL = with_curated_sales(f"""
, per AS (SELECT country, CAST(date_trunc('month', order_dt) AS DATE) AS order_month,
                 split_part(mobile_key, '/', 1) AS brand, {_REV} AS usd_revenue FROM sales GROUP BY ALL)
SELECT *, CASE WHEN sum(usd_revenue) OVER w <> 0
               THEN CAST(usd_revenue AS DOUBLE) / CAST(sum(usd_revenue) OVER w AS DOUBLE) END AS revenue_share
FROM per WINDOW w AS (PARTITION BY country, order_month)""")

ORDER_DATE_BOUNDS_SQL = with_curated_sales("""
SELECT country, min(order_dt) AS first_order_dt, max(order_dt) AS last_order_dt,
       count(DISTINCT order_dt) AS selling_days FROM sales GROUP BY country
UNION ALL
SELECT 'ALL', min(order_dt), max(order_dt), count(DISTINCT order_dt) FROM sales HAVING count(*) > 0""")

CUSTOMER_LIFETIME_SUMMARY_SQL = with_curated_sales(f"""
SELECT country, {_CUST}, min(order_dt) AS first_order_dt, max(order_dt) AS last_order_dt,
       count(DISTINCT order_id) AS orders, CAST(coalesce(sum(order_quantity), 0) AS BIGINT) AS units,
       {_REV} AS usd_revenue
FROM sales GROUP BY ALL""")

TAX_RATE_BY_COUNTRY_MONTH_SQL = with_curated_sales("""
, m AS (SELECT country, CAST(date_trunc('month', order_dt) AS DATE) AS order_month,
               CAST(sum(local_total_order_amt) AS DECIMAL(38,2)) AS local_amount,
               CAST(sum(local_tax_amt) AS DECIMAL(38,2)) AS local_tax FROM sales GROUP BY ALL)
SELECT *, CASE WHEN local_amount <> 0 THEN CAST(local_tax AS DOUBLE) / CAST(local_amount AS DOUBLE) END AS tax_rate
FROM m""")

PROMO_DISCOUNT_DEPTH_SQL = with_curated_sales("""
SELECT country, coalesce(promotion_code, 'NA') AS promo_code, count(*) AS rows_used,
       avg(1 - CAST(local_total_order_amt AS DOUBLE) / CAST(order_quantity * local_unit_price AS DOUBLE)) AS avg_discount
FROM sales
WHERE order_quantity * local_unit_price > 0 AND local_total_order_amt IS NOT NULL
GROUP BY ALL""")


# ---------------------------------------------------------------- estimates

def approx_distinct_customers(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct customers per country and month from a HyperLogLog++ sketch.

    A customer is written as a JSON array of its three attributes, so NULL
    positions are kept apart; ``rsd`` 0.01 keeps the estimate well inside 5%.
    """
    customer = F.to_json(F.array(*[F.col(c) for c in CUSTOMER]))
    return (sales.groupBy("country", month_start(F.col("order_dt")).alias("order_month"))
            .agg(F.approx_count_distinct(customer, rsd).cast("double").alias("customers_estimate")))


def approx_order_value_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile order values per country (rank error 1/accuracy)."""
    q = F.percentile_approx(F.col("us_total_order_amt").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (sales.filter(F.col("us_total_order_amt").isNotNull())
            .groupBy("country").agg(q.alias("q"))
            .select("country", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_top_products(sales: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Phone models holding at least ``min_share`` of a country's orders.

    Shares come from a partial aggregation per (country, model), which is
    exact and still combines map-side, so no sketch error is added.
    """
    per = sales.groupBy("country", "mobile_key").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("country"))
    return (per.withColumn("share_estimate", F.col("n") / total)
            .filter(F.col("mobile_key").isNotNull() & (F.col("share_estimate") >= min_share))
            .select("country", "mobile_key", "share_estimate"))
