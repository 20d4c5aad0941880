"""Erasure of inactive customers' personal data from a warehouse.

Sales stay: they pass to an anonymous member of the same country and region,
whose name, contact and address are NULL.  The result is a new warehouse without
the erased values.  Older snapshots in the old one still hold them, so its owner
deletes that folder once the new one is in use.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.operators.keys import member_hash
from orderstar.plans import ingest
from orderstar.plans.dimensions import DIMENSIONS, new_dimension_rows
from orderstar.schemas import FEEDS, RATE_TABLE
from orderstar.session import side_by_side
from orderstar.warehouse import LAYERS, LOAD_TABLES, Warehouse

PERSONAL = ["customer_name", "contact_no", "shipping_address"]
INACTIVE_DAYS = 365
CUSTOMERS = DIMENSIONS["customer_dim"]


def active_members(wh: Warehouse) -> DataFrame:
    """The customers with a record, of any status, in the year up to the newest order date."""
    seen = reduce(DataFrame.unionByName, [
        ingest.read_source(wh, spec.source_table).groupBy(*PERSONAL).agg(F.max("order_dt").alias("last_dt"))
        .select(F.lit(spec.country).alias("country"), F.lit(spec.region).alias("region"), *PERSONAL, "last_dt")
        for spec in FEEDS.values()]).checkpoint()
    newest = F.lit(seen.agg(F.max("last_dt")).first()[0]).cast("date")
    return seen.where(F.datediff(newest, "last_dt") < INACTIVE_DAYS).withColumn("hash_key", member_hash(*CUSTOMERS.identity)).drop("last_dt")


def _cleared(rows: DataFrame, country: str, active: DataFrame) -> DataFrame:
    """The rows with the personal values of all but active customers set to NULL."""
    # Sorting by a number first is quicker than by three texts.
    own = active.where(F.col("country") == country).select(F.xxhash64(*PERSONAL).alias("_hash"), *[F.col(c).alias(f"_{c}") for c in PERSONAL])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PERSONAL])
    found = rows.join(own, (F.xxhash64(*PERSONAL) == F.col("_hash")) & same, "left")
    return found.select(*[F.when(F.col("_hash").isNotNull(), F.col(c)).alias(c) if c in PERSONAL else F.col(c) for c in rows.columns])


def erase_inactive_customers(wh: Warehouse, clean: Warehouse) -> DataFrame:
    """Write ``wh`` to the empty warehouse ``clean`` without inactive customers; its customer dimension with ``orders``.

    Active members and those that are anonymous already keep their keys, so
    erasing again changes nothing.  Quarantined records that could not be taken
    apart may name anyone and lose their text.
    """
    active = active_members(wh).checkpoint()

    def clear(country: str) -> None:
        spec = FEEDS[country]
        ingest.write_earlier_loads(clean, _cleared(ingest.committed_rows(wh, spec.source_table), country, active), spec.source_table)
        clean.write_snapshot(_cleared(wh.read(spec.curated_table), country, active), spec.curated_table)

    side_by_side(clear, FEEDS)
    ingest.write_earlier_loads(clean, ingest.committed_rows(wh, RATE_TABLE), RATE_TABLE)

    members, fact = wh.read("customer_dim"), wh.read("sales_fact")
    nameless = reduce(lambda a, b: a & b, [F.col(c).isNull() for c in PERSONAL])
    erased = members.where(~nameless).join(active, "hash_key", "left_anti").select(CUSTOMERS.key, "country", "region").checkpoint()
    orphaned = (fact.select(F.col("customer_id_fk").alias(CUSTOMERS.key)).distinct().join(erased, CUSTOMERS.key).select("country", "region").distinct()
                .select("country", "region", *[F.lit(None).cast("string").alias(c) for c in PERSONAL]))
    staying = members.join(erased, CUSTOMERS.key, "left_anti").select(*members.columns)
    kept = clean.write_snapshot(staying.unionByName(new_dimension_rows(orphaned, CUSTOMERS, members)), "customer_dim")

    # Members that differ only in their key can exist; the smallest takes the sales.
    anonymous = kept.where(nameless).groupBy("country", "region").agg(F.min(CUSTOMERS.key).alias("_anonymous"))
    heirs = erased.join(F.broadcast(anonymous), ["country", "region"]).select(F.col(CUSTOMERS.key).alias("customer_id_fk"), "_anonymous")
    moved = fact.join(heirs, "customer_id_fk", "left").withColumn("customer_id_fk", F.coalesce("_anonymous", "customer_id_fk"))
    moved = clean.write_snapshot(moved.select(*fact.columns), "sales_fact")

    for name in (n for n, layer in LAYERS.items() if layer == "consumption" and n not in ("customer_dim", "sales_fact")):
        clean.write_snapshot(wh.read(name), name)
    audits = {name: rows for name in LOAD_TABLES if (rows := wh.read(name)) is not None}
    if "quarantine" in audits:
        whole = F.col("field") == "_record"
        audits["quarantine"] = audits["quarantine"].withColumn("raw_value", F.when(~whole, F.col("raw_value")))
    clean.add_load(max(wh.committed(), default=0), audits)
    wh.spark.range(1).write.parquet(clean.path("seeded"))
    orders = moved.groupBy(F.col("customer_id_fk").alias(CUSTOMERS.key)).agg(F.count("*").alias("orders"))
    return kept.join(orders, CUSTOMERS.key, "left").select(CUSTOMERS.key, *CUSTOMERS.attributes, "is_active", F.coalesce("orders", F.lit(0)).alias("orders"))


# ---------------------------------------------------------------- DuckDB statement

# Goes after the curated sales; ``NOT DISTINCT`` joins treat NULLs as equal.
CUSTOMERS_AFTER_ERASURE = """
, located AS (SELECT *, CASE country WHEN 'IN' THEN 'APAC' WHEN 'US' THEN 'NA' ELSE 'EU' END AS region FROM well_formed)
, active AS (SELECT DISTINCT customer_name, contact_no, shipping_address, country, region, true AS stays FROM located
             WHERE order_dt > (SELECT max(order_dt) FROM located) - 365)
, members AS (SELECT customer_name, contact_no, shipping_address, country, region, 0 AS n FROM customer_dim
              UNION ALL SELECT customer_name, contact_no, shipping_address, country, region, CAST(order_dt IS NOT NULL AS INTEGER) FROM curated_sales)
, judged AS (SELECT m.*, coalesce(a.stays, false) AS stays FROM members m LEFT JOIN active a
             ON a.country = m.country AND a.region = m.region AND a.customer_name IS NOT DISTINCT FROM m.customer_name
            AND a.contact_no IS NOT DISTINCT FROM m.contact_no AND a.shipping_address IS NOT DISTINCT FROM m.shipping_address)
SELECT CASE WHEN stays THEN customer_name END AS customer_name, CASE WHEN stays THEN contact_no END AS contact_no,
       CASE WHEN stays THEN shipping_address END AS shipping_address, country, region, 'Y' AS is_active, CAST(sum(n) AS BIGINT) AS orders
FROM judged WHERE stays OR n > 0 OR coalesce(customer_name, contact_no, shipping_address) IS NULL GROUP BY ALL"""
