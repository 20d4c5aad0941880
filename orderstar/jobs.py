"""Runnable jobs over a folder of landed tables.

Each function takes a session and the folder holding the landed Parquet
tables (``in_order_feed``, ``us_order_feed``, ``fr_order_feed``,
``fx_rates``, ``load_ledger``, ``product_dim``, ``customer_dim``) and
returns a DataFrame.  Jobs that write tables do so in a fresh warehouse
folder under the session's shared checkpoint folder and return what they
wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.plans import audits, curate as cur, customers, deliveries, demand, erasure, fact as fct, ingest, rates as rt, reports as rep
from orderstar.plans.dimensions import day_counter
from orderstar.plans.star import (
    SEEDED_DIMENSIONS, bootstrap, build_star_schema as _build_star, curated_snapshots, described_fact, extend_dimension, finish_star,
    landed_tables, landing_to_star as _landing_to_star, run_ingest, seed_dimensions, star_tables,
)
from orderstar.operators.keys import member_hash
from orderstar.functions.text import fold_name
from orderstar.schemas import FEEDS, RATE_TABLE
from orderstar.session import new_run_dir
from orderstar.sources.feeds import load_feed, load_rates, read_table
from orderstar.warehouse import Warehouse


# ------------------------------------------------------------------ shared inputs

def curated_sales(spark: SparkSession, root: str) -> DataFrame:
    """Curated rows of all three countries."""
    return cur.curated_sales(spark, root)


def _sales(spark: SparkSession, root: str) -> DataFrame:
    return cur.sales(cur.curated_sales(spark, root))


def _feeds(spark: SparkSession, root: str):
    return {c: load_feed(spark, root, c) for c in FEEDS}


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "load_ledger")


# ------------------------------------------------------------------ curation

def curate_in_sales(spark, root):
    return _write_curated(spark, root, "IN")


def curate_us_sales(spark, root):
    return _write_curated(spark, root, "US")


def curate_fr_sales(spark, root):
    return _write_curated(spark, root, "FR")


def _write_curated(spark, root, country):
    """Replace the country's curated snapshot and return it."""
    wh = Warehouse(spark, new_run_dir(spark, "curate"))
    return wh.write_snapshot(cur.curate_country(spark, root, country), FEEDS[country].curated_table)


def daily_fx_rates(spark, root):
    return cur.load_daily_rates(spark, root)


def curated_sales_union(spark, root):
    return cur.curated_sales(spark, root)


def latest_delivery_per_order(spark, root):
    return audits.latest_delivery_per_order(audits.tagged(_feeds(spark, root)))


# ------------------------------------------------------------------ reports

def revenue_by_country_year_brand(spark, root):
    return rep.revenue_by_country_year_brand(_sales(spark, root))


def monthly_revenue_by_country(spark, root):
    return rep.monthly_revenue_by_country(_sales(spark, root))


def daily_revenue_by_region(spark, root):
    return rep.daily_revenue_by_region(_sales(spark, root))


def memory_tier_sales(spark, root):
    return rep.memory_tier_sales(_sales(spark, root))


def customer_repeat_purchase(spark, root):
    return rep.customer_repeat_purchase(_sales(spark, root))


def customer_first_order_cohorts(spark, root):
    return rep.customer_first_order_cohorts(_sales(spark, root))


def revenue_vs_trailing_average(spark, root):
    return rep.revenue_vs_trailing_average(_sales(spark, root))


def cumulative_revenue_ytd(spark, root):
    return rep.cumulative_revenue_ytd(_sales(spark, root))


def revenue_rollup(spark, root):
    return rep.revenue_rollup(_sales(spark, root))


def average_order_value_by_country_month(spark, root):
    return rep.average_order_value_by_country_month(_sales(spark, root))


def top_products_by_revenue(spark, root):
    return rep.top_products_by_revenue(_sales(spark, root))


def top_customers_by_revenue(spark, root):
    return rep.top_customers_by_revenue(_sales(spark, root))


def promo_code_performance(spark, root):
    return rep.promo_code_performance(_sales(spark, root))


def payment_mix_by_country(spark, root):
    return rep.payment_mix_by_country(_sales(spark, root))


def sales_by_payment_provider(spark, root):
    return rep.sales_by_payment_provider(_sales(spark, root))


def brand_switching(spark, root):
    return customers.brand_switching(_sales(spark, root))


def customer_address_changes(spark, root):
    return customers.customer_address_changes(_sales(spark, root))


def resolve_customer_identities(spark, root):
    return customers.resolve_customer_identities(cur.curated_sales(spark, root))


def customer_rfm_segments(spark, root):
    return customers.customer_rfm_segments(customer_lifetime_summary(spark, root))


def forecast_product_demand(spark, root):
    return demand.forecast_product_demand(_sales(spark, root))


def returns_by_product(spark, root):
    return deliveries.returns_by_product(audits.tagged(_feeds(spark, root)), cur.load_daily_rates(spark, root))


def revenue_at_month_close(spark, root):
    return deliveries.revenue_at_month_close(_feeds(spark, root), cur.load_daily_rates(spark, root))


def revenue_at_last_known_rate(spark, root):
    return rt.revenue_at_last_known_rate(_sales(spark, root), cur.load_daily_rates(spark, root))


def fx_restatement_impact(spark, root):
    return rt.fx_restatement_impact(_sales(spark, root), load_rates(spark, root).well_formed)


def order_change_history(spark, root):
    return audits.order_change_history(audits.tagged(_feeds(spark, root)))


def weekday_weekend_revenue(spark, root):
    return rep.weekday_weekend_revenue(_sales(spark, root))


def quarterly_revenue_growth(spark, root):
    return rep.quarterly_revenue_growth(_sales(spark, root))


def brand_share_by_country_month(spark, root):
    return rep.brand_share_by_country_month(_sales(spark, root))


def order_date_bounds(spark, root):
    return rep.order_date_bounds(_sales(spark, root))


def customer_lifetime_summary(spark, root):
    return rep.customer_lifetime_summary(_sales(spark, root))


def new_vs_returning_revenue(spark, root):
    return rep.new_vs_returning_revenue(_sales(spark, root))


def tax_rate_by_country_month(spark, root):
    return rep.tax_rate_by_country_month(_sales(spark, root))


def promo_discount_depth(spark, root):
    return rep.promo_discount_depth(_sales(spark, root))


def calendar_day_counter(spark, root):
    """Days from the first to the last order date, numbered continuously from 1."""
    return day_counter(_sales(spark, root))


def customer_member_digest(spark, root):
    members = (cur.curated_sales(spark, root)
               .select("country", "region", "customer_name", "contact_no", "shipping_address")
               .distinct())
    return members.withColumn("member_digest", member_hash(
        "country", "region", "customer_name", "contact_no", "shipping_address"))


def customer_name_variants(spark, root):
    rows = cur.curated_sales(spark, root).filter(
        F.col("contact_no").isNotNull() & F.col("customer_name").isNotNull())
    per_name = rows.groupBy("country", "contact_no", "customer_name").agg(F.count(F.lit(1)).alias("n"))
    return (per_name.withColumn("folded_name", fold_name(F.col("customer_name")))
            .groupBy("country", "contact_no", "folded_name")
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").cast("bigint").alias("orders"))
            .filter(F.col("variants") >= 2))


# ------------------------------------------------------------------ rates

def fx_rate_moves(spark, root):
    return rt.fx_rate_moves(cur.load_daily_rates(spark, root))


def fx_rate_gaps(spark, root):
    rates = cur.load_daily_rates(spark, root)
    return rt.fx_rate_gaps(cur.curated_sales(spark, root), rates)


def orders_without_rate(spark, root):
    rates = cur.load_daily_rates(spark, root)
    return rt.orders_without_rate(cur.curated_sales(spark, root), rates)


# ------------------------------------------------------------------ audits

def order_status_funnel(spark, root):
    return audits.order_status_funnel(audits.tagged(_feeds(spark, root)))


def redelivery_changes(spark, root):
    return audits.redelivery_changes(audits.tagged(_feeds(spark, root)))


def order_amount_checks(spark, root):
    return audits.order_amount_checks(audits.tagged(_feeds(spark, root)))


def late_file_arrivals(spark, root):
    return audits.late_file_arrivals(audits.tagged(_feeds(spark, root)))


def duplicate_records_in_files(spark, root):
    landed = {c: read_table(spark, root, s.landed_table)
              for c, s in FEEDS.items()}
    return audits.duplicate_records_in_files(landed)


def product_key_anomalies(spark, root):
    return audits.product_key_anomalies(audits.tagged(_feeds(spark, root)))


def status_spelling_anomalies(spark, root):
    return audits.status_spelling_anomalies(audits.tagged(_feeds(spark, root)))


def rejected_feed_files(spark, root):
    return audits.rejected_feed_files(_feeds(spark, root))


def quarantine_bad_records(spark, root):
    """Write the malformed records to a quarantine table and return it."""
    wh = Warehouse(spark, new_run_dir(spark, "quarantine"))
    return wh.write_snapshot(audits.quarantine_bad_records(_feeds(spark, root)), "quarantine")


def feed_file_manifest(spark, root):
    return audits.feed_file_manifest(_feeds(spark, root), load_rates(spark, root))


def pending_feed_files(spark, root):
    return audits.pending_feed_files(_feeds(spark, root), load_rates(spark, root), _ledger(spark, root))


def recent_loads(spark, root):
    return audits.recent_loads(_ledger(spark, root))


def preview_feed_rows(spark, root):
    return audits.preview_feed_rows(read_table(spark, root, "in_order_feed"))


# ------------------------------------------------------------------ ingest

def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _ingest_one(spark, root, table_name):
    """Run one table's ingest in a fresh warehouse seeded with the earlier ledger."""
    wh = Warehouse(spark, new_run_dir(spark, "ingest"))
    ingest.seed_ledger(wh, _ledger(spark, root))
    if table_name == RATE_TABLE:
        plan = ingest.plan_rate_load(read_table(spark, root, "fx_rates"), wh.read("load_ledger"))
    else:
        country = next(c for c, s in FEEDS.items() if s.source_table == table_name)
        plan = ingest.plan_sales_load(read_table(spark, root, FEEDS[country].landed_table),
                                      country, wh.read("load_ledger"))
    return ingest.run_load(wh, plan, ingest.next_load_id(wh), _now())


def ingest_in_sales(spark, root):
    return _ingest_one(spark, root, "in_sales_order")


def ingest_us_sales(spark, root):
    return _ingest_one(spark, root, "us_sales_order")


def ingest_fr_sales(spark, root):
    return _ingest_one(spark, root, "fr_sales_order")


def ingest_fx_rates(spark, root):
    return _ingest_one(spark, root, RATE_TABLE)


def ingest_landing_files(spark, root):
    """Load the raw order files of ``landing_files`` into the source tables of a new warehouse."""
    written = ingest.load_landing_files(Warehouse(spark, new_run_dir(spark, "ingest")), read_table(spark, root, "landing_files"), _now())
    return reduce(DataFrame.unionByName, [rows.select(F.lit(c).alias("country"), "*") for c, rows in written.items()])


def landing_load_report(spark, root):
    return ingest.landing_load_report(read_table(spark, root, "landing_files"))


# ------------------------------------------------------------------ star schema

def _star(spark, root, checks=True):
    wh_root = new_run_dir(spark, "star")
    _build_star(spark, root, wh_root, checks=checks)
    return star_tables(spark, wh_root)


def _star_with_curated(spark, root):
    """The built star and the curated snapshots it was made from, so that no landed record is curated twice."""
    wh_root = new_run_dir(spark, "star")
    _build_star(spark, root, wh_root)
    return star_tables(spark, wh_root), curated_snapshots(spark, wh_root)


def build_star_schema(spark, root):
    return _build_star(spark, root, new_run_dir(spark, "star"))


def landing_to_star(spark, root):
    """Build a star from the raw order files alone and describe its fact rows."""
    wh_root = new_run_dir(spark, "star")
    _landing_to_star(spark, read_table(spark, root, "landing_files"), root, wh_root)
    return described_fact(star_tables(spark, wh_root))


def _load_dimension(spark, root, name):
    """Extend one dimension, as earlier loads left it, by the members of the curated sales."""
    wh = Warehouse(spark, new_run_dir(spark, "dimension"))
    if name in SEEDED_DIMENSIONS:
        seed_dimensions(wh, root, (name,))
    return extend_dimension(wh, cur.curated_sales(spark, root), name)


def load_region_dim(spark, root):
    return _load_dimension(spark, root, "region_dim")


def load_product_dim(spark, root):
    return _load_dimension(spark, root, "product_dim")


def load_promo_code_dim(spark, root):
    return _load_dimension(spark, root, "promo_code_dim")


def load_customer_dim(spark, root):
    return _load_dimension(spark, root, "customer_dim")


def load_payment_dim(spark, root):
    return _load_dimension(spark, root, "payment_dim")


def load_date_dim(spark, root):
    return _load_dimension(spark, root, "date_dim")


def load_sales_fact(spark, root):
    return _star(spark, root)["sales_fact"]


def sales_fact_legacy_lookup(spark, root):
    tables, curated = _star_with_curated(spark, root)
    return fct.legacy_sales_fact(curated, tables)


def check_star_keys(spark, root):
    # The build would stop at a bad key; this report is there to show it.
    tables = _star(spark, root, checks=False)
    return fct.check_star_keys(tables["sales_fact"], tables)


def fact_curated_reconciliation(spark, root):
    tables, curated = _star_with_curated(spark, root)
    return fct.fact_curated_reconciliation(curated, tables["sales_fact"], tables["region_dim"])


def incremental_star_refresh(spark, root):
    """Refresh the warehouse that the load ledger describes with the files landed since; rows per table."""
    wh, landed = Warehouse(spark, new_run_dir(spark, "star")), landed_tables(spark, root)
    bootstrap(wh, root, landed)
    return finish_star(wh, run_ingest(wh, landed, _now()))


def erase_inactive_customers(spark, root):
    """Build the star, then write it anew without the customers who have not ordered for a year."""
    wh_root = new_run_dir(spark, "star")
    _build_star(spark, root, wh_root)
    return erasure.erase_inactive_customers(Warehouse(spark, wh_root), Warehouse(spark, new_run_dir(spark, "erased")))


# ------------------------------------------------------------------ estimates

def approx_distinct_customers(spark, root):
    return rep.approx_distinct_customers(_sales(spark, root))


def approx_order_value_quantiles(spark, root):
    return rep.approx_order_value_quantiles(_sales(spark, root))


def approx_top_products(spark, root):
    return rep.approx_top_products(_sales(spark, root))
