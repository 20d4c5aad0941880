"""Hand-built feed through curation, dimensions and both fact variants."""

from __future__ import annotations

import datetime as dt
import threading
from decimal import Decimal

from pyspark.sql import functions as F

from orderstar import jobs
from orderstar.operators.keys import assign_keys, member_hash
from orderstar.plans.curate import curate, union_feeds
from orderstar.plans.dimensions import DIMENSIONS, calendar, load_dimension, new_dimension_rows
from orderstar.plans.fact import LOOKUPS, check_star_keys, legacy_sales_fact, sales_fact
from orderstar.plans.ingest import plan_rate_load, plan_sales_load
from orderstar.plans.reports import promo_discount_depth
from orderstar.schemas import FEEDS, RATE_COLUMNS, SOURCE_COLUMNS
from orderstar.session import new_run_dir, side_by_side
from orderstar.sources import feeds

T1, T2 = dt.datetime(2020, 1, 5, 1), dt.datetime(2020, 1, 6, 1)
D1, D2, D4 = dt.date(2020, 1, 1), dt.date(2020, 1, 2), dt.date(2020, 1, 4)

# Made-up orders: (key, order, customer, address, promotion, amount, date, payment, shipping, file time)
ORDERS = [
    (1, "A1", "C1", "a1", "S", "830.00", D1, "Paid", "Delivered", T1),
    (2, "A2", "C2", "a2", "S", "415.00", D1, "Paid", "Delivered", T1),
    (3, "A1", "C1", "a1", "S", "800.00", D1, "Paid", "Delivered", T2),
    (4, "A3", "C1", "a9", None, "100.00", D1, "Paid", "Delivered", T2),
    (5, "A4", "C3", "a3", "S", "100.00", D2, "Paid", "Delivered", T1),
    (6, "A4", "C3", "a3", "S", "100.00", D2, "Paid", "Returned", T2),
    (7, "A5", "C4", "a4", "S", "500.00", D4, "Paid", "Delivered", T1),
    (8, "A6", "C4", "a4", "S", "90.00", D4, "Pending", "Delivered", T1),
]


def _source(spark):
    rows = []
    for key, order, cust, addr, promo, amount, day, pay, ship, t in ORDERS:
        rows.append((key, order, cust, "B/M/C/8GB/128GB", 1, int(Decimal(amount)), int(Decimal(amount)), promo,
                     Decimal(amount), Decimal("0.00"), day, pay, ship, "UPI", "P", "555", addr,
                     f"f_{t:%d}.csv", key, t))
    schema = ("sales_order_key bigint, order_id string, customer_name string, mobile_key string, "
              "order_quantity bigint, unit_price bigint, order_value bigint, promotion_code string, "
              "final_order_amount decimal(10,2), tax_amount decimal(10,2), order_dt date, payment_status string, "
              "shipping_status string, payment_method string, payment_provider string, contact_no string, "
              "shipping_address string, stg_file_name string, stg_row_number bigint, stg_last_modified timestamp_ntz")
    return spark.createDataFrame(rows, schema).select(*SOURCE_COLUMNS)


def _rates(spark):
    rows = [(D1, Decimal("80")), (D2, Decimal("75")), (dt.date(2020, 1, 3), Decimal("76"))]
    df = spark.createDataFrame(rows, "exchange_date date, usd2inr decimal(10,7)")
    for c in ["usd2usd", "usd2eu", "usd2can", "usd2uk", "usd2jp"]:
        df = df.withColumn(c, F.lit(None).cast("decimal(10,7)"))
    return df


def _dims(sales):
    return {name: load_dimension(sales, spec) for name, spec in DIMENSIONS.items()}


def test_curation_keeps_newest_delivery_per_date(spark):
    cur = curate(_source(spark), _rates(spark), FEEDS["IN"])
    got = {r.sales_order_key: r.us_total_order_amt for r in cur.collect()}
    assert got == {3: Decimal("10.00000000"), 4: Decimal("1.25000000"),
                   5: Decimal("1.33333333"), 7: Decimal("500.00000000")}


def test_default_and_legacy_fact_totals(spark):
    cur = union_feeds(curate(_source(spark), _rates(spark), FEEDS["IN"])).cache()
    dims = {k: v.cache() for k, v in _dims(cur).items()}
    fact = sales_fact(cur, dims)
    rows = fact.collect()
    assert len(rows) == 4 and sum(r.us_total_order_amt for r in rows) == Decimal("512.58333333")
    assert all(r.bad_rows == 0 for r in check_star_keys(fact, dims).collect())
    legacy = legacy_sales_fact(cur, dims).collect()
    assert len(legacy) == 4 and sum(r.us_total_order_amt for r in legacy) == Decimal("521.33333333")
    assert len({r.order_id_pk for r in legacy}) == 4


def test_key_checks_read_the_fact_three_times_and_count_every_bad_row(spark):
    # Made-up keys: member 1 is stored twice, and the fact also refers to an unknown member and to none.
    dims = {name: spark.createDataFrame([(1,), (1,), (2,)], f"{spec.key} bigint") for name, spec in DIMENSIONS.items()}
    folder = new_run_dir(spark, "fact")
    spark.createDataFrame([(n, *[key] * len(LOOKUPS)) for n, key in ((7, 1), (7, 2), (8, 3), (None, 3), (9, None))],
                          ", ".join(f"{c} bigint" for c in ["order_id_pk", *LOOKUPS])).write.parquet(folder)
    checks = check_star_keys(spark.read.parquet(folder), dims)
    assert {r.check_name: r.bad_rows for r in checks.collect()} == {
        **{f"pk_{name}": 2 for name in dims}, "pk_sales_fact": 3, **{f"fk_{fk}": 3 for fk in LOOKUPS}}
    assert checks._jdf.queryExecution().optimizedPlan().toString().count("Relation [order_id_pk") == 3


def test_legacy_lookup_multiplies_only_orders_that_the_other_lookups_keep(spark):
    sales = union_feeds(curate(_source(spark), _rates(spark), FEEDS["IN"]))
    plan = legacy_sales_fact(sales, _dims(sales))._jdf.queryExecution().analyzed().toString()
    last_join = next(line for line in plan.splitlines() if "Join Inner" in line)
    assert "customer_name" in last_join


def test_dimension_members_and_reruns(spark):
    sales = spark.createDataFrame(
        [("a", None, "k/2", "IN", "APAC"), (None, "a", "b/m/c/8GB/128GB", "IN", "APAC"),
         ("a", None, "b/m/c/8GB/128GB/x", "IN", "APAC")],
        "customer_name string, contact_no string, mobile_key string, country string, region string"
    ).withColumn("shipping_address", F.lit("s"))
    cust = load_dimension(sales, DIMENSIONS["customer_dim"]).cache()
    assert cust.count() == 2 and cust.select("hash_key").distinct().count() == 2
    again = new_dimension_rows(sales, DIMENSIONS["customer_dim"], cust)
    assert again.count() == 0
    prod = {r.mobile_key: r for r in load_dimension(sales, DIMENSIONS["product_dim"]).collect()}
    assert prod["k/2"].color is None and prod["k/2"].model == "2"
    assert prod["b/m/c/8GB/128GB/x"].hdd == "128GB"
    # A changed address is a new member; existing keys stay.
    moved = sales.withColumn("shipping_address", F.lit("t"))
    grown = load_dimension(moved, DIMENSIONS["customer_dim"], cust)
    old = {r.customer_id_pk: r.hash_key for r in cust.collect()}
    new = {r.customer_id_pk: r.hash_key for r in grown.collect()}
    assert len(new) == 4 and all(new[k] == v for k, v in old.items()) and min(set(new) - set(old)) > max(old)


def test_calendar_covers_leap_day_and_empty_input(spark):
    days = spark.createDataFrame([(dt.date(2019, 12, 30),), (dt.date(2020, 3, 1),)], "order_dt date")
    cal = calendar(days).collect()
    assert len(cal) == 63 and any(r.order_dt == dt.date(2020, 2, 29) for r in cal)
    first = min(cal, key=lambda r: r.order_dt)
    assert (first.order_dayofweek, first.order_dayname, first.order_weekday) == (0, "Monday", "Weekday")
    empty = spark.createDataFrame([], "order_dt date")
    assert calendar(empty).count() == 0


def test_assign_keys_dense_and_unique(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumnRenamed("id", "v")
    keyed = assign_keys(df, "k", 101).collect()
    assert sorted(r.k for r in keyed) == list(range(101, 1101))


def test_member_hash_keeps_null_positions(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", "")], "x string, y string")
    assert df.select(member_hash("x", "y").alias("h")).distinct().count() == 3


def test_discount_of_very_large_orders(spark):
    sales = spark.createDataFrame([("IN", "S", 4_000_000_000_000, 5_000_000, Decimal("0.00"))],
                                  "country string, promotion_code string, order_quantity bigint, local_unit_price bigint, local_total_order_amt decimal(10,2)")
    assert promo_discount_depth(sales).first().avg_discount == 1


def test_a_load_parses_its_landed_records_once(spark):
    # Made-up rates: the second file holds a malformed one.
    rows = [(name, 1, T1, day, "1", "0.9", "1.3", "0.8", "80", "150") for name, day in (("a.csv", "2020-01-01"), ("b.csv", "2020-02-30"))]
    folder = new_run_dir(spark, "landed")
    spark.createDataFrame(rows, "file_name string, file_row bigint, file_modified timestamp_ntz, exchange_date string, "
                                + ", ".join(f"{c} string" for c in RATE_COLUMNS)).write.parquet(folder)
    plan = plan_rate_load(spark.read.parquet(folder), None)
    assert [r.stg_file_name for r in plan.rows.collect()] == ["a.csv"]
    assert [(r.file_name, r.bad_field) for r in plan.quarantine.collect()] == [("b.csv", "exchange_date")]
    assert not any(folder in path for part in (plan.rows, plan.quarantine) for path in part.inputFiles())


def test_independent_steps_run_side_by_side():
    # Each step waits for the others, so one after another they would never end.
    together = threading.Barrier(3, timeout=20)
    assert side_by_side(lambda k: (together.wait(), k)[1], range(3)) == [0, 1, 2]


def _landed_folder(spark):
    """Made-up US orders, one without a date, of two customers who share a name, and empty tables of everything else."""
    folder, lineage = new_run_dir(spark, "landed"), "file_name string, file_row bigint, file_modified timestamp_ntz, "
    texts = "order_id string, customer_name string, mobile_key string, "
    amounts = "order_quantity {0}, unit_price {0}, order_value {0}, promotion_code string, final_order_amount {1}, tax_amount {1}, order_dt {2}, "
    states = "payment_status string, shipping_status string, payment_method string, payment_provider string, {} string, shipping_address string"
    schemas = {
        "in_order_feed": lineage + texts + amounts.format("string", "string", "string") + states.format("mobile"),
        "us_order_feed": lineage + texts + amounts.format("bigint", "double", "date") + states.format("phone"),
        "fr_order_feed": lineage + "record string",
        "fx_rates": lineage + "exchange_date string, " + ", ".join(f"{c} string" for c in RATE_COLUMNS),
    }
    orders = [("f.parquet", n, T1, f"U{n}", "C", "B/M/C/8GB/128GB", 1, 10, 10, promo, 10.0 * n, 1.0, day, "Paid", "Delivered", "Card", "P", phone, "a")
              for n, promo, day, phone in [(1, "S", D1, "1"), (2, "S", D2, "2"), (3, None, D2, "2"), (4, "S", None, "1")]]
    for name, schema in schemas.items():
        spark.createDataFrame(orders if name == "us_order_feed" else [], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_reconciliation_reads_the_snapshots_of_the_build(spark, monkeypatch):
    monkeypatch.setattr(jobs.cur, "curated_sales", None)
    row, = jobs.fact_curated_reconciliation(spark, _landed_folder(spark)).collect()
    assert tuple(row) == ("US", 4, Decimal("100.00000000"), 1, 3, Decimal("60.00000000"), True)


def test_legacy_lookup_reads_the_snapshots_of_the_build(spark, monkeypatch):
    monkeypatch.setattr(jobs.cur, "curated_sales", None)
    rows = jobs.sales_fact_legacy_lookup(spark, _landed_folder(spark)).collect()
    # Two members share the name, so each dated order with a promotion appears twice.
    assert sorted(r.order_code for r in rows) == ["U1", "U1", "U2", "U2"]


def test_typed_records_load_without_a_stored_copy(spark, monkeypatch):
    monkeypatch.setattr(feeds, "stored", None)
    plan = plan_sales_load(spark.read.parquet(f"{_landed_folder(spark)}/us_order_feed.parquet"), "US", None)
    assert sorted(r.order_id for r in plan.rows.collect()) == ["U1", "U2", "U3", "U4"]
    assert plan.rejected.isEmpty() and plan.quarantine.isEmpty()
