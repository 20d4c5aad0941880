"""Customer analyses, order history and rate restatement: DuckDB statements and hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from compare import diff, duck_rows
from conftest import duck
from orderstar import jobs
from orderstar.plans import audits, customers, deliveries, rates, reports

CASES = {
    "sales_by_payment_provider": reports.SALES_BY_PAYMENT_PROVIDER_SQL,
    "brand_switching": customers.BRAND_SWITCHING_SQL,
    "customer_address_changes": customers.CUSTOMER_ADDRESS_CHANGES_SQL,
    "order_change_history": audits.ORDER_CHANGE_HISTORY_SQL,
    "customer_rfm_segments": customers.CUSTOMER_RFM_SEGMENTS_SQL,
    "returns_by_product": deliveries.RETURNS_BY_PRODUCT_SQL,
    "revenue_at_month_close": deliveries.REVENUE_AT_MONTH_CLOSE_SQL,
    "revenue_at_last_known_rate": rates.REVENUE_AT_LAST_KNOWN_RATE_SQL,
}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_statement(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, path)
    ref = duck_rows(duck(path), CASES[name])
    extra, missing = diff([r.asDict() for r in df.collect()], ref, df.columns)
    assert ref and not extra and not missing, (extra[:5], missing[:5])


def test_one_person_behind_a_chain_of_members(spark):
    # Made-up customers: rows 0 to 5 form one chain, the others only share a name, a contact or an address.
    rows = [("IN", "Ann Lee", "1", "a"), ("IN", " ann  LEE", "1", "b"), ("IN", "Ann Lee", None, "b"), ("IN", "ANN LEE", "2", "b"),
            ("IN", "Ann Lee", "2", "c"), ("IN", "Ann Lee", "3", "c"), ("IN", "Ann Lee", "9", "z"), ("IN", "Bob", "1", "a"),
            ("US", "Ann Lee", "1", "a"), ("IN", None, "1", "a"), ("IN", None, "1", "b"), ("IN", "Ann Lee", None, None)]
    df = spark.createDataFrame(rows + rows[:2], "country string, customer_name string, contact_no string, shipping_address string")
    found = {tuple(r)[:4]: r for r in customers.resolve_customer_identities(df).collect()}
    assert len(found) == len(rows)
    chain = [found[r] for r in rows[:6]]
    assert len({r.person_id for r in chain}) == 1 and {(r.person_members, r.person_orders) for r in chain} == {(6, 8)}
    assert len({found[r].person_id for r in rows[6:]} | {chain[0].person_id}) == 7
    assert all(found[r].person_members == 1 for r in rows[6:])


def test_revenue_at_first_and_corrected_rates(spark):
    day, other = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    old, new = dt.datetime(2024, 4, 1), dt.datetime(2024, 5, 1)
    sales = spark.createDataFrame(
        [("IN", day, Decimal("100.00"), Decimal("50"), Decimal("2.00000000")), ("IN", other, Decimal("7.00"), Decimal("1"), Decimal("7.00000000")),
         ("IN", day, None, Decimal("50"), None), ("US", day, Decimal("3.00"), Decimal("1"), Decimal("3.00000000"))],
        "country string, order_dt date, local_total_order_amt decimal(10,2), exchange_rate decimal(15,7), us_total_order_amt decimal(23,8)")
    records = spark.createDataFrame(
        [(day, "b", new, Decimal("50")), (day, "a", old, Decimal("80")), (day, "c", old, Decimal("1"))],
        "exchange_date date, file_name string, file_modified timestamp_ntz, usd2inr decimal(10,7)")
    records = records.selectExpr("*", "1.0 AS usd2usd", "CAST(NULL AS decimal(10,7)) AS usd2eu")
    got = {r.country: r for r in rates.fx_restatement_impact(sales, records).collect()}
    assert (got["IN"].first_usd, got["IN"].current_usd, got["IN"].change_usd) == (Decimal("8.25"), Decimal("9"), Decimal("0.75"))
    assert got["IN"].restated_orders == 2 and got["US"].change_usd == 0 and got["US"].restated_orders == 0


def test_an_order_returning_to_an_earlier_state_starts_a_new_version(spark):
    def row(hour, name, line, status, amount="5.00"):
        return ("IN", "o1", dt.datetime(2024, 1, 1, hour), name, line, dt.date(2024, 1, 1), status, None, Decimal(amount), None)
    records = spark.createDataFrame(
        [row(1, "a", 1, "Paid"), row(2, "b", 1, "Paid"), row(3, "c", 1, "Paid"), row(3, "c", 2, "Refunded"), row(4, "d", 1, "Paid")],
        "country string, order_id string, file_modified timestamp_ntz, file_name string, file_row bigint, order_dt date, "
        "payment_status string, shipping_status string, final_order_amount decimal(10,2), tax_amount decimal(10,2)")
    got = sorted(audits.order_change_history(records).collect(), key=lambda r: r.version_no)
    assert [(r.version_no, r.payment_status, r.valid_from.hour, r.valid_to and r.valid_to.hour, r.is_current) for r in got] == [
        (1, "Paid", 1, 3, False), (2, "Refunded", 3, 4, False), (3, "Paid", 4, None, True)]
