"""Curation against its DuckDB statement, and the warehouse load end to end."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import diff, duck_rows
from conftest import duck
from orderstar.plans import curate, ingest
from orderstar.plans.fact import check_star_keys
from orderstar.plans.star import build_star_schema, star_tables
from orderstar.schemas import FEEDS, RATE_COLUMNS, RATE_TABLE
from orderstar.sources.feeds import read_table
from orderstar.warehouse import Warehouse


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_curated_union_matches_duckdb_statement(spark, folder):
    from conftest import data_dir
    root = data_dir(folder)
    got = [r.asDict() for r in curate.curated_sales(spark, root).collect()]
    ref = duck_rows(duck(root), curate.CURATED_SALES_SQL)
    cols = list(ref[0].keys())
    extra, missing = diff(got, ref, cols, places=8)
    assert not extra and not missing, (extra[:3], missing[:3])


def test_star_build_is_repeatable(spark, sf0001, caplog):
    root = tempfile.mkdtemp(prefix="wh-")
    first = dict(map(tuple, build_star_schema(spark, sf0001, root, dt.datetime(2025, 3, 1)).collect()))
    tables = star_tables(spark, root)
    keys_before = sorted(map(tuple, tables["customer_dim"].select("customer_id_pk", "hash_key").collect()))
    curated_rows = sum(first[FEEDS[c].curated_table] for c in FEEDS)
    dated = curate.sales(curate.curated_sales(spark, sf0001)).count()
    assert first["sales_fact"] == dated and curated_rows >= dated
    assert f"{curated_rows - dated} curated orders without a date" in caplog.text
    assert all(r.bad_rows == 0 for r in check_star_keys(tables["sales_fact"], tables).collect())
    second = dict(map(tuple, build_star_schema(spark, sf0001, root, dt.datetime(2025, 3, 2)).collect()))
    for table in ("in_sales_order", "us_sales_order", "fr_sales_order", "exchange_rate"):
        assert second[table] == 0
    for table, n in first.items():
        if table not in ("in_sales_order", "us_sales_order", "fr_sales_order", "exchange_rate"):
            assert second[table] == n, table
    keys_after = sorted(map(tuple, star_tables(spark, root)["customer_dim"]
                            .select("customer_id_pk", "hash_key").collect()))
    assert keys_before == keys_after


def test_earlier_loads_share_one_folder_and_keep_their_ids(spark):
    wh, day = Warehouse(spark, tempfile.mkdtemp(prefix="wh-")), dt.datetime(2025, 1, 2)
    # Made-up rate files, each loaded by a run of its own.
    rates = spark.createDataFrame([(f"rates-{n}.csv", 1, day, f"2025-01-{n + 10}", *"111111") for n in range(9)],
                                  f"file_name string, file_row long, file_modified timestamp, exchange_date string, {' string, '.join(RATE_COLUMNS)} string")
    ledger = spark.createDataFrame([(n, n + 5, RATE_TABLE, f"rates-{n}.csv", day, 1, "LOADED", day) for n in range(9)],
                                   "entry_id long, load_id long, table_name string, file_name string, file_modified timestamp_ntz, row_count long, status string, load_time timestamp_ntz")
    ingest.seed_ledger(wh, ledger)
    ingest.restore_earlier_loads(wh, rates, RATE_TABLE)
    assert len({f.rsplit("/", 1)[0] for f in spark.read.parquet(wh.path(RATE_TABLE)).inputFiles()}) == 1
    assert sorted(r.load_id for r in ingest.committed_rows(wh, RATE_TABLE).collect()) == list(range(5, 14))
    assert ingest.read_source(wh, RATE_TABLE).count() == 9


def test_ingest_skips_loaded_and_hides_interrupted_runs(spark, sf0001):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    ingest.seed_ledger(wh, read_table(spark, sf0001, "load_ledger"))
    landed = read_table(spark, sf0001, "in_order_feed")
    plan = ingest.plan_sales_load(landed, "IN", wh.read("load_ledger"))
    reasons = {r.reason for r in plan.pending.collect()}
    assert reasons <= {"new", "changed", "unfinished"} and "new" in reasons
    # A run that wrote rows but never recorded them stays invisible.
    plan.rows.write.parquet(f"{wh.path('in_sales_order')}/load_id=999")
    assert ingest.read_source(wh, "in_sales_order").count() == 0
    written = ingest.run_load(wh, plan, ingest.next_load_id(wh), dt.datetime(2025, 3, 1))
    n = written.count()
    assert ingest.read_source(wh, "in_sales_order").count() == n
    keys = written.select("sales_order_key").distinct().count()
    assert keys == n
    again = ingest.plan_sales_load(landed, "IN", wh.read("load_ledger"))
    assert again.rows.count() == 0
    assert written.join(plan.parsed.bad_files, written["stg_file_name"] == plan.parsed.bad_files["file_name"],
                        "left_semi").count() == 0
    assert wh.read("rejected_files").count() == plan.rejected.count()
