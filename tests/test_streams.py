"""The feed streams: one pass over a batch, malformed files set aside."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from orderstar.streaming import feeds as streams

DAY = dt.datetime(2024, 5, 2, 3, 0)
TEXT = ["order_id", "customer_name", "mobile_key", "order_quantity", "unit_price", "order_value", "promotion_code", "final_order_amount",
        "tax_amount", "order_dt", "payment_status", "shipping_status", "payment_method", "payment_provider", "mobile", "shipping_address"]


@pytest.fixture
def landing(spark, tmp_path):
    """Two landed files made up for the test: one sound, one with a damaged quantity."""
    def record(name, row, quantity, amount):
        return (name, row, DAY, f"{name}-{row}", "A B", "X/Y/Z/8GB/1TB", quantity, "50", "100", None, amount, "1.00", "2024-05-01",
                "Paid", "Delivered", "Card", "Bank", "1", "Road 1")
    rows = [record("sound.csv", 1, "2", "80.00"), record("sound.csv", 2, "2", "20.00"), record("bad.csv", 1, "two", "7.00"), record("bad.csv", 2, "2", "7.00")]
    folder = str(tmp_path / "landing")
    spark.createDataFrame(rows, "file_name string, file_row long, file_modified timestamp_ntz, " + ", ".join(f"{c} string" for c in TEXT)).coalesce(1).write.parquet(folder)
    return folder


def _refuse(*_args, **_kwargs):
    raise AssertionError("a batch's records were stored between steps")


def test_ingest_keeps_no_copy_of_a_batch(spark, landing, tmp_path, monkeypatch):
    for step in ("persist", "checkpoint"):
        monkeypatch.setattr(DataFrame, step, _refuse)
    out = str(tmp_path / "out")
    streams.start_feed_ingest(spark, "IN", landing, spark.read.parquet(landing).schema, out, str(tmp_path / "progress")).awaitTermination()
    rows = streams.ingested_rows(spark, [out]).collect()
    assert sorted((r.stg_file_name, r.stg_row_number) for r in rows) == [("sound.csv", 1), ("sound.csv", 2)]
    assert len({r.sales_order_key for r in rows}) == 2
    assert [tuple(r)[1:4] for r in spark.read.parquet(os.path.join(out, "rejected")).drop("batch_id").collect()] == [("bad.csv", 1, 1)]
    assert [r.raw_value for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()] == ["two"]


def test_daily_revenue_keeps_no_copy_of_a_batch(spark, landing, tmp_path, monkeypatch):
    monkeypatch.setattr(DataFrame, "persist", _refuse)
    rates = spark.createDataFrame([(dt.date(2024, 5, 1), Decimal("80.0000000"))], "exchange_date date, usd2inr decimal(10,7)")
    state = str(tmp_path / "state")
    streams.start_daily_revenue(spark, "IN", landing, spark.read.parquet(landing).schema, rates, state, str(tmp_path / "progress")).awaitTermination()
    assert [tuple(r) for r in streams.daily_revenue(spark, [state]).collect()] == [("IN", dt.date(2024, 5, 1), 2, Decimal("1.25000000"))]
