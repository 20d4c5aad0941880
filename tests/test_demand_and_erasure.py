"""Demand forecasts and the erasure of inactive customers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import diff, duck_rows
from conftest import duck
from orderstar.plans import erasure
from orderstar.plans.curate import curated_sales, sales, with_curated_sales
from orderstar.plans.demand import forecast_product_demand
from orderstar.plans.star import build_star_schema, star_tables
from orderstar.session import new_run_dir
from orderstar.warehouse import Warehouse

SALES = "country string, mobile_key string, order_dt date, order_quantity bigint"


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_backtest_keeps_up_with_the_yearly_mean(spark, request, folder):
    sold = sales(curated_sales(spark, request.getfixturevalue(folder))).select("country", "mobile_key", "order_dt", "order_quantity").checkpoint()
    rows = {(r.country, r.mobile_key): r for r in forecast_product_demand(sold).collect()}
    age = F.datediff(F.lit(sold.agg(F.max("order_dt")).first()[0]), "order_dt")
    simple = sold.groupBy("country", "mobile_key").agg(
        *[F.coalesce(F.sum(F.when(when, F.col("order_quantity"))), F.lit(0)).alias(name)
          for name, when in (("actual", age < 28), ("year", age.between(28, 391)))]).collect()
    assert {(r.country, r.mobile_key): r.actual for r in simple} == {k: r.actual_units for k, r in rows.items()}
    error = sum((r.backtest_units - r.actual_units) ** 2 for r in rows.values())
    assert error <= 1.2 * sum((r.year / 13 - r.actual) ** 2 for r in simple)
    assert all(r.next_units >= 0 for r in rows.values())


def test_sale_events_do_not_raise_the_forecast_and_the_test_period_stays_hidden(spark):
    # Made-up sales: one unit a day, a sale event of 100 units, and a last four weeks of 50 units a day.
    end = dt.date(2024, 12, 31)
    def rows(late):
        days = [("IN", None, end - dt.timedelta(n), late if n < 28 else 100 if n == 40 else 1) for n in range(500)]
        return spark.createDataFrame([*days, ("IN", "new", end, None)], SALES)
    for late in (1, 50):
        got = {r.mobile_key: r for r in forecast_product_demand(rows(late)).collect()}
        assert (got[None].actual_units, round(got[None].backtest_units, 6)) == (28 * late, 28)
        assert (got["new"].actual_units, got["new"].backtest_units) == (0, 0)
    assert forecast_product_demand(rows(1).limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_erased_customers_leave_the_warehouse_and_their_sales_stay(spark, request, folder):
    path = request.getfixturevalue(folder)
    old, new, again = (new_run_dir(spark, "erasure") for _ in range(3))
    build_star_schema(spark, path, old)
    found = erasure.erase_inactive_customers(Warehouse(spark, old), Warehouse(spark, new))
    columns = [c for c in found.columns if c != "customer_id_pk"]
    ref = duck_rows(duck(path), with_curated_sales(erasure.CUSTOMERS_AFTER_ERASURE))
    extra, missing = diff([r.asDict() for r in found.collect()], ref, columns)
    assert ref and not extra and not missing, (extra[:5], missing[:5])

    before, after = star_tables(spark, old), star_tables(spark, new)
    unkeyed = [c for c in before["sales_fact"].columns if c != "customer_id_fk"]
    assert before["sales_fact"].select(unkeyed).exceptAll(after["sales_fact"].select(unkeyed)).isEmpty()
    assert after["sales_fact"].join(after["customer_dim"], F.col("customer_id_fk") == F.col("customer_id_pk"), "left_anti").isEmpty()
    gone = before["customer_dim"].join(after["customer_dim"], "customer_id_pk", "left_anti").where("shipping_address IS NOT NULL")
    assert not gone.isEmpty()
    for table in ("in_sales_order", "us_sales_order", "fr_sales_order"):
        kept = spark.read.parquet(Warehouse(spark, new).path(table))
        assert kept.count() == spark.read.parquet(Warehouse(spark, old).path(table)).count()
    curated = Warehouse(spark, new).read("in_curated")
    assert curated.join(gone, ["customer_name", "contact_no", "shipping_address", "country"], "left_semi").isEmpty()

    repeated = erasure.erase_inactive_customers(Warehouse(spark, new), Warehouse(spark, again))
    assert sorted(map(str, repeated.collect())) == sorted(map(str, found.collect()))


def test_clearing_compares_customers_exactly(spark):
    # Made-up customers: NULL equals NULL, and another country's namesake does not count.
    schema = "customer_name string, contact_no string, shipping_address string"
    rows = spark.createDataFrame([("a", None, "s"), (None, "a", "s"), ("b", "1", "s")], schema)
    active = spark.createDataFrame([("IN", "a", None, "s"), ("FR", "b", "1", "s")], f"country string, {schema}")
    assert sorted(map(str, map(tuple, erasure._cleared(rows, "IN", active).collect()))) == ["('a', None, 's')", "(None, None, None)", "(None, None, None)"]
