"""Exact dollar conversion and the feeds' parsing rules."""

from __future__ import annotations

import json
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from orderstar.functions.money import default_rate, to_usd
from orderstar.functions.parsing import parse_date
from orderstar.sources.feeds import parse_fr, parse_in, parse_us, landed_records


def _expected(amount: Decimal, rate: Decimal) -> Decimal:
    q = (abs(amount) / abs(rate)).quantize(Decimal("1E-8"), rounding=ROUND_HALF_UP) if rate else None
    return q if (amount < 0) == (rate < 0) or q == 0 else -q


def test_to_usd_matches_exact_rounding(spark):
    from decimal import getcontext
    getcontext().prec = 60
    rng = random.Random(7)
    cases = [(Decimal("830.00"), Decimal("80")), (Decimal("100.00"), Decimal("75")),
             (Decimal("100.00"), Decimal("76")), (Decimal("0.01"), Decimal("0.0000001")),
             (Decimal("99999999.99"), Decimal("999.9999999")), (Decimal("-12.34"), Decimal("3")),
             (Decimal("0.00"), Decimal("1.5"))]
    for _ in range(400):
        cases.append((Decimal(rng.randint(0, 10 ** 10 - 1)) / 100,
                      Decimal(rng.randint(1, 10 ** 10 - 1)) / 10 ** 7))
    df = spark.createDataFrame([(a, r) for a, r in cases], "a decimal(10,2), r decimal(10,7)")
    got = df.select("a", "r", to_usd(F.col("a"), default_rate(F.col("r"))).alias("usd")).collect()
    for row in got:
        assert row.usd == _expected(row.a, row.r), (row.a, row.r, row.usd)
    assert str(df.select(to_usd(F.col("a"), F.col("r")).alias("u")).schema["u"].dataType) == "DecimalType(23,8)"


def test_to_usd_next_to_a_half(spark):
    # Unscaled amounts and rates whose quotient is as close to a half of the last place as any can be.
    cases = [(50, 999999999999999), (7961720049, 999999999874399), (6074972445, 999999999176951), (5499999445, 999999999090909)]
    df = spark.createDataFrame([(Decimal(a).scaleb(-2) * sign, Decimal(r).scaleb(-7)) for a, r in cases for sign in (1, -1)], "a decimal(10,2), r decimal(15,7)")
    for row in df.withColumn("usd", to_usd(F.col("a"), F.col("r"))).collect():
        a, r = int(abs(row.a) * 100), int(row.r * 10 ** 7)
        assert int(abs(row.usd).scaleb(8)) == (2 * a * 10 ** 13 + r) // (2 * r) and (row.usd < 0) == (row.a < 0), row


def test_missing_rate_defaults_to_one(spark):
    df = spark.createDataFrame([(Decimal("500.00"), None)], "a decimal(10,2), r decimal(10,7)")
    row = df.select(default_rate(F.col("r")).alias("rate"),
                    to_usd(F.col("a"), default_rate(F.col("r"))).alias("usd")).first()
    assert row.rate == Decimal("1.0000000") and row.usd == Decimal("500.00000000")


IN_COLUMNS = ["file_name", "file_row", "file_modified", "order_id", "customer_name", "mobile_key",
              "order_quantity", "unit_price", "order_value", "promotion_code", "final_order_amount",
              "tax_amount", "order_dt", "payment_status", "shipping_status", "payment_method",
              "payment_provider", "mobile", "shipping_address"]


def _in_row(row, **over):
    base = dict(zip(IN_COLUMNS, ["f.csv", row, None, "O", "N", "K", "1", "10", "10", "", "9.00",
                                 "1.62", "2024-01-01", "Paid", "Delivered", "UPI", "P", "m", "a"]))
    base.update(over)
    return tuple(base[c] for c in IN_COLUMNS)


def test_india_tokens_and_malformed_fields(spark):
    import datetime as dt
    t = dt.datetime(2024, 1, 2)
    rows = [_in_row(1, file_modified=t, promotion_code="NULL", mobile="null", customer_name=" N "),
            _in_row(2, file_modified=t, order_dt="2024-02-30"),
            _in_row(3, file_modified=t, order_dt="30/12/2023"),
            _in_row(4, file_modified=t, order_quantity="two"),
            _in_row(5, file_modified=t, final_order_amount="1250000000.00"),
            _in_row(6, file_modified=t, order_dt="", promotion_code="NA")]
    schema = ", ".join(f"{c} {'bigint' if c == 'file_row' else 'timestamp_ntz' if c == 'file_modified' else 'string'}"
                       for c in IN_COLUMNS)
    out = {r.file_row: r for r in parse_in(landed_records(spark.createDataFrame(rows, schema))).collect()}
    assert out[1].bad_field is None and out[1].promotion_code is None and out[1].contact_no is None
    assert out[1].customer_name == " N "
    assert (out[2].bad_field, out[2].bad_value) == ("order_dt", "2024-02-30")
    assert out[3].bad_field == "order_dt"
    assert (out[4].bad_field, out[4].bad_value) == ("order_quantity", "two")
    assert out[5].bad_field == "final_order_amount"
    assert out[6].bad_field is None and out[6].order_dt is None and out[6].promotion_code == "NA"


def test_us_tax_rounds_to_whole(spark):
    import datetime as dt
    df = spark.createDataFrame(
        [("u.parquet", 1, dt.datetime(2024, 1, 2), "O", "N", "K", 1, 10, 10, None, Decimal("10.00"),
          Decimal("12.50"), dt.date(2024, 1, 1), "Paid", "Delivered", "Card", "P", "p", "a"),
         ("u.parquet", 2, dt.datetime(2024, 1, 2), "O", "N", "K", 1, 10, 10, None,
          Decimal("123456789.00"), Decimal("1.00"), dt.date(2024, 1, 1), "Paid", "Delivered", "Card", "P", "p", "a")],
        "file_name string, file_row bigint, file_modified timestamp_ntz, order_id string, customer_name string, "
        "mobile_key string, order_quantity bigint, unit_price bigint, order_value bigint, promotion_code string, "
        "final_order_amount decimal(12,2), tax_amount decimal(12,2), order_dt date, payment_status string, "
        "shipping_status string, payment_method string, payment_provider string, phone string, shipping_address string")
    out = {r.file_row: r for r in parse_us(landed_records(df)).collect()}
    assert out[1].tax_amount == Decimal("13.00") and out[1].bad_field is None
    assert out[2].bad_field == "final_order_amount"
    kept = {r.file_row: r for r in parse_us(landed_records(df), tax_scale=2).collect()}
    assert kept[1].tax_amount == Decimal("12.50")


def test_france_json_rules(spark):
    import datetime as dt
    t = dt.datetime(2024, 1, 2)
    # Made-up JSON records for the test, including broken ones.
    good = {"Order ID": "F1", "Quantity": "2", "Price per Unit": 10, "Total Price": 20.5, "Tax": "2.5",
            "Order Amount": 19.5, "Order Date": "2024-01-01", "Phone": "+33", "promotion code": "X"}
    records = [json.dumps(good), json.dumps({**good, "Quantity": "deux"}),
               json.dumps({**good, "Order Date": "01/02/2024"}), "[1, 2]", "not json", ""]
    df = spark.createDataFrame([("f.json", i + 1, t, r) for i, r in enumerate(records)],
                               "file_name string, file_row bigint, file_modified timestamp_ntz, record string")
    out = {r.file_row: r for r in parse_fr(landed_records(df)).collect()}
    r = out[1]
    assert r.bad_field is None and r.order_quantity == 2 and r.order_value == 21 and r.tax_amount == Decimal("3.00")
    assert r.final_order_amount == Decimal("19.50") and r.contact_no == "+33" and r.promotion_code is None
    assert (out[2].bad_field, out[2].bad_value) == ("order_quantity", "deux")
    assert out[3].bad_field == "order_dt"
    assert all(out[i].bad_field == "_record" for i in (4, 5, 6))
    assert out[4].bad_value == "[1, 2]"


def test_dates_are_taken_only_as_written(spark):
    texts = ["2024-02-29", "2023-02-29", "2024-01-01\n", " 2024-01-01", "2024-1-1", None]
    value, bad = parse_date(F.col("t"))
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(value.alias("v"), bad.alias("b")).collect()
    assert [(str(r.v), r.b) for r in got] == [("2024-02-29", False), *[("None", True)] * 4, ("None", False)]
