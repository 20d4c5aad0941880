"""Customer analyses: brand switching, address changes, identities behind members.

All take curated rows.  They aggregate to one row per customer and day, address
or member before any window or join, so a customer with very many orders is
combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions.text import brand, fold_name
from orderstar.operators.components import component_of
from orderstar.operators.keys import assign_keys
from orderstar.operators.ranks import smaller_values
from orderstar.plans.curate import with_curated_sales

MEMBER = ["country", "customer_name", "contact_no", "shipping_address"]


def brand_switching(sales: DataFrame) -> DataFrame:
    """How often customers of one brand buy each brand on their next buying date."""
    days = (sales.where("mobile_key IS NOT NULL").groupBy(*MEMBER, "order_dt")
            .agg(F.collect_set(brand(F.col("mobile_key"))).alias("brands")))
    following = F.lead("brands").over(Window.partitionBy(*MEMBER).orderBy("order_dt"))
    pairs = (days.select("country", "brands", following.alias("following")).where("following IS NOT NULL")
             .select("country", "following", F.explode("brands").alias("from_brand"))
             .select("country", "from_brand", F.explode("following").alias("to_brand")))
    counted = pairs.groupBy("country", "from_brand", "to_brand").agg(F.count("*").alias("switches"))
    leaving = F.sum("switches").over(Window.partitionBy("country", "from_brand"))
    return counted.withColumn("switch_share", F.col("switches").cast("double") / leaving)


def customer_address_changes(sales: DataFrame) -> DataFrame:
    """Addresses of the customers (name and contact) who used more than one."""
    used = (sales.where("customer_name IS NOT NULL AND contact_no IS NOT NULL AND shipping_address IS NOT NULL")
            .groupBy(*MEMBER).agg(F.min("order_dt").alias("first_order_dt"), F.max("order_dt").alias("last_order_dt"),
                                  F.count("*").alias("orders")))
    addresses = F.count("*").over(Window.partitionBy("country", "customer_name", "contact_no"))
    return used.withColumn("addresses", addresses).where("addresses > 1").drop("addresses")


def resolve_customer_identities(curated: DataFrame) -> DataFrame:
    """One row per customer member with the person behind it.

    Members of a country belong to one person when their folded names agree and
    they share a contact or an address, directly or through other members.
    """
    members = assign_keys(curated.groupBy(*MEMBER).agg(F.count("*").alias("orders")), "member")
    named = members.withColumn("folded", fold_name(F.col("customer_name"))).where("folded IS NOT NULL")
    shared = [named.where(F.col(c).isNotNull()).select("member", "country", "folded", F.lit(c).alias("kind"), F.col(c).alias("value"))
              for c in ("contact_no", "shipping_address")]
    traits = shared[0].unionByName(shared[1]).checkpoint()
    trait = ["country", "folded", "kind", "value"]
    first = traits.groupBy(*trait).agg(F.min("member").alias("first"), F.count("*").alias("n")).where("n > 1")
    links = traits.join(first, trait).select(F.col("member").alias("a"), F.col("first").alias("b"))
    found = (members.join(component_of(links).withColumnRenamed("node", "member"), "member", "left")
             .withColumn("person_id", F.coalesce("component", "member")))
    persons = found.groupBy("person_id").agg(F.count("*").alias("person_members"), F.sum("orders").alias("person_orders"))
    return found.join(persons, "person_id").select(*MEMBER, "person_id", "person_members", "person_orders")


def customer_rfm_segments(lifetime: DataFrame) -> DataFrame:
    """Scores from 1 to 5 for how recently, how often and for how much each customer bought.

    ``lifetime`` has one row per customer.  A score tells in which fifth of the
    country's customers the value begins, so equal values share it.  The few
    values at which scores rise are found first and then compared with every row.
    """
    values = {"recency_score": F.datediff("last_order_dt", F.lit("1970-01-01").cast("date")), "frequency_score": F.col("orders"),
              "monetary_score": F.coalesce("usd_revenue", F.lit(0))}
    scored = lifetime.select(*MEMBER, *[v.cast("decimal(38,8)").alias(name) for name, v in values.items()])
    long = scored.select("country", F.explode(F.create_map(*[x for name in values for x in (F.lit(name), F.col(name))])).alias("score", "value"))
    score = F.expr("5 * smaller div group_rows + 1")
    steps = (smaller_values(long, ["country", "score"], "value").withColumn("reached", score)
             .groupBy("country").agg(*[F.min(F.when((F.col("score") == name) & (F.col("reached") >= s), F.col("value"))).alias(f"{name}_{s}")
                                       for name in values for s in range(2, 6)]))

    def steps_reached(name: str):
        return sum(F.coalesce((F.col(name) >= F.col(f"{name}_{s}")).cast("int"), F.lit(0)) for s in range(2, 6)) + 1
    return scored.join(F.broadcast(steps), "country").select(*MEMBER, *[steps_reached(name).cast("int").alias(name) for name in values])


# ---------------------------------------------------------------- DuckDB statements

CUSTOMER_RFM_SEGMENTS_SQL = with_curated_sales("""
, l AS (SELECT country, customer_name, contact_no, shipping_address, max(order_dt) AS r, count(DISTINCT order_id) AS f,
               coalesce(sum(us_total_order_amt), 0) AS m FROM sales GROUP BY ALL)
SELECT country, customer_name, contact_no, shipping_address,
       CAST(1 + 5 * (rank() OVER (PARTITION BY country ORDER BY r) - 1) // count(*) OVER (PARTITION BY country) AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (PARTITION BY country ORDER BY f) - 1) // count(*) OVER (PARTITION BY country) AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (PARTITION BY country ORDER BY m) - 1) // count(*) OVER (PARTITION BY country) AS INTEGER) AS monetary_score
FROM l""")

BRAND_SWITCHING_SQL = with_curated_sales("""
, d AS (SELECT DISTINCT country, customer_name, contact_no, shipping_address, order_dt,
               split_part(mobile_key, '/', 1) AS brand FROM sales WHERE mobile_key IS NOT NULL)
, n AS (SELECT *, min(order_dt) OVER (PARTITION BY country, customer_name, contact_no, shipping_address ORDER BY order_dt
                                      RANGE BETWEEN INTERVAL 1 DAY FOLLOWING AND UNBOUNDED FOLLOWING) AS next_dt FROM d)
, p AS (SELECT n.country, n.brand AS from_brand, d.brand AS to_brand, count(*) AS switches
        FROM n JOIN d ON d.country = n.country AND d.order_dt = n.next_dt
         AND d.customer_name IS NOT DISTINCT FROM n.customer_name AND d.contact_no IS NOT DISTINCT FROM n.contact_no
         AND d.shipping_address IS NOT DISTINCT FROM n.shipping_address
        GROUP BY ALL)
SELECT *, CAST(switches AS DOUBLE) / sum(switches) OVER (PARTITION BY country, from_brand) AS switch_share FROM p""")

CUSTOMER_ADDRESS_CHANGES_SQL = with_curated_sales("""
, a AS (SELECT country, customer_name, contact_no, shipping_address, min(order_dt) AS first_order_dt,
               max(order_dt) AS last_order_dt, count(*) AS orders
        FROM sales WHERE customer_name IS NOT NULL AND contact_no IS NOT NULL AND shipping_address IS NOT NULL GROUP BY ALL)
SELECT * FROM a QUALIFY count(*) OVER (PARTITION BY country, customer_name, contact_no) > 1""")
