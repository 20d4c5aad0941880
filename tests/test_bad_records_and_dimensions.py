"""Raw values of malformed records, and dimensions loaded by themselves."""

from __future__ import annotations

import datetime as dt

from orderstar import jobs
from orderstar.sources.feeds import parse_feed, read_table


def test_bad_numbers_are_reported_as_written(spark):
    # Made-up records, each with one value that does not fit.
    records = ['{"Order Amount": 12500000000.00, "Delivery Address": "\\"Order Amount\\": 1"}', '{"Order Amount" : "1.10x"}',
               '{"Quantity": 99999999999999999999.10}', '{"Quantity": "deux"}', '{"Tax": 1.10}']
    landed = spark.createDataFrame([("f", k, dt.datetime(2024, 1, 1), r) for k, r in enumerate(records, 1)],
                                   "file_name string, file_row bigint, file_modified timestamp_ntz, record string")
    found = {r.file_row: (r.bad_field, r.bad_value) for r in parse_feed(landed, "FR").records.collect()}
    assert found == {1: ("final_order_amount", "12500000000.00"), 2: ("final_order_amount", "1.10x"),
                     3: ("order_quantity", "99999999999999999999.10"), 4: ("order_quantity", "deux"), 5: (None, None)}


def test_one_dimension_keeps_its_members_and_adds_the_unseen(spark, odd):
    before = {r.customer_id_pk: r.shipping_address for r in read_table(spark, odd, "customer_dim").collect()}
    after = {r.customer_id_pk: r.shipping_address for r in jobs.load_customer_dim(spark, odd).collect()}
    assert len(after) > len(before) and all(after[k] == v for k, v in before.items())
    assert {r.country for r in jobs.load_region_dim(spark, odd).collect()} == {"IN", "US", "FR"}
