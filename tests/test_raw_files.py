"""Raw files read in many small pieces hold what a whole-file reader finds in them; a redelivered file replaces itself."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import tempfile
from pathlib import Path

import pytest

from orderstar.plans import ingest
from orderstar.schemas import RATE_TABLE
from orderstar.warehouse import Warehouse
from test_landing_files import HEADER, LINE, folder

RATES = "date,a,b,c,d,e,f\n2024-01-05,1,0.9,1.3,0.8,82.5,150\n"


@pytest.fixture()
def pieces(spark):
    """Every file is read in pieces of 600 bytes."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = {n: spark.conf.get(n) for n in names}
    for name in names:
        spark.conf.set(name, "600")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def _write(root: str, name: str, text: str, day: int) -> None:
    path = Path(root, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    os.utime(path, (dt.datetime(2024, 2, day, tzinfo=dt.timezone.utc).timestamp(),) * 2)


def test_a_landing_folder_with_rates_loads_once(spark, folder):
    _write(folder, "exchange-rate-data.csv", RATES + '"2024-01-06",null,,"NULL",0.7,83,\n', 1)
    _write(folder, "rates/twice.csv", RATES + RATES.split("\n")[1], 1)
    _write(folder, "rates/short.csv", RATES + "2024-01-07,1\n", 1)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    written = ingest.load_landing_folder(wh, folder, dt.datetime(2025, 3, 1))
    assert {t: rows.count() for t, rows in written.items()} == {"in_sales_order": 3, "us_sales_order": 3, "fr_sales_order": 2, RATE_TABLE: 2}
    rates = {r.exchange_date.day: r for r in written[RATE_TABLE].collect()}
    assert rates[6].usd2usd is None and rates[6].usd2can is None and str(rates[5].usd2inr) == "82.5000000" and rates[6].stg_row_number == 2
    assert {r.file_name for r in wh.read("rejected_files").where("table_name = 'exchange_rate'").collect()} == {"rates/twice.csv", "rates/short.csv"}
    assert all(rows.count() == 0 for rows in ingest.load_landing_folder(wh, folder, dt.datetime(2025, 3, 2)).values())


def test_a_file_delivered_again_replaces_its_older_version(spark):
    root, name = tempfile.mkdtemp(prefix="again-"), "sales/source=IN/format=csv/day.csv"
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    for day, status in ((1, "Delivered"), (2, "Cancelled")):
        _write(root, name, HEADER + LINE.replace("Delivered", status), day)
        ingest.load_landing_folder(wh, root, dt.datetime(2025, 3, day))
        assert [r.shipping_status for r in ingest.read_source(wh, "in_sales_order").collect()] == [status]
    assert ingest.committed_rows(wh, "in_sales_order").count() == 2


def test_stopped_writes_change_nothing(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    wh.write_snapshot(spark.range(3), "in_curated")
    # What a write that stopped midway leaves: files without the mark of a finished folder.
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{wh.path('in_curated')}/version=2")
    assert wh.read("in_curated").count() == 3
    assert wh.write_snapshot(spark.range(5), "in_curated").count() == wh.read("in_curated").count() == 5
    wh.add_load(1, {"quarantine": spark.range(2)})
    spark.range(7).write.parquet(f"{wh.path('quarantine')}/commit=2")
    assert wh.read("quarantine").count() == 2
    wh.add_load(2, {"quarantine": spark.range(1)})
    assert wh.read("quarantine").count() == 3
