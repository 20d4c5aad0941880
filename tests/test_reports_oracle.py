"""Reports and audits against their DuckDB statements over the same tables."""

from __future__ import annotations

import pytest

from compare import diff, duck_rows
from conftest import duck
from orderstar import jobs
from orderstar.plans import audits, rates, reports

CASES = {
    "revenue_by_country_year_brand": reports.REVENUE_BY_COUNTRY_YEAR_BRAND_SQL,
    "monthly_revenue_by_country": reports.MONTHLY_REVENUE_BY_COUNTRY_SQL,
    "daily_revenue_by_region": reports.DAILY_REVENUE_BY_REGION_SQL,
    "memory_tier_sales": reports.MEMORY_TIER_SALES_SQL,
    "customer_repeat_purchase": reports.CUSTOMER_REPEAT_PURCHASE_SQL,
    "customer_first_order_cohorts": reports.CUSTOMER_FIRST_ORDER_COHORTS_SQL,
    "new_vs_returning_revenue": reports.NEW_VS_RETURNING_REVENUE_SQL,
    "revenue_vs_trailing_average": reports.REVENUE_VS_TRAILING_AVERAGE_SQL,
    "cumulative_revenue_ytd": reports.CUMULATIVE_REVENUE_YTD_SQL,
    "revenue_rollup": reports.REVENUE_ROLLUP_SQL,
    "average_order_value_by_country_month": reports.AVERAGE_ORDER_VALUE_BY_COUNTRY_MONTH_SQL,
    "top_products_by_revenue": reports.TOP_PRODUCTS_BY_REVENUE_SQL,
    "top_customers_by_revenue": reports.TOP_CUSTOMERS_BY_REVENUE_SQL,
    "promo_code_performance": reports.PROMO_CODE_PERFORMANCE_SQL,
    "payment_mix_by_country": reports.PAYMENT_MIX_BY_COUNTRY_SQL,
    "weekday_weekend_revenue": reports.WEEKDAY_WEEKEND_REVENUE_SQL,
    "quarterly_revenue_growth": reports.QUARTERLY_REVENUE_GROWTH_SQL,
    "brand_share_by_country_month": reports.BRAND_SHARE_BY_COUNTRY_MONTH_SQL,
    "order_date_bounds": reports.ORDER_DATE_BOUNDS_SQL,
    "customer_lifetime_summary": reports.CUSTOMER_LIFETIME_SUMMARY_SQL,
    "tax_rate_by_country_month": reports.TAX_RATE_BY_COUNTRY_MONTH_SQL,
    "promo_discount_depth": reports.PROMO_DISCOUNT_DEPTH_SQL,
}
CASES.update({
    "order_status_funnel": audits.ORDER_STATUS_FUNNEL_SQL,
    "late_file_arrivals": audits.LATE_FILE_ARRIVALS_SQL,
    "product_key_anomalies": audits.PRODUCT_KEY_ANOMALIES_SQL,
    "redelivery_changes": audits.REDELIVERY_CHANGES_SQL,
    "recent_loads": audits.RECENT_LOADS_SQL,
    "fx_rate_gaps": rates.FX_RATE_GAPS_SQL,
    "orders_without_rate": rates.ORDERS_WITHOUT_RATE_SQL,
    "daily_fx_rates": rates.DAILY_FX_RATES_SQL,
    "fx_rate_moves": rates.FX_RATE_MOVES_SQL,
})


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_statement(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    got = [r.asDict() for r in df.collect()]
    ref = duck_rows(duck(sf001), CASES[name])
    assert list(ref[0].keys()) == df.columns if ref else True
    extra, missing = diff(got, ref, df.columns, places=6)
    assert not extra and not missing, (extra[:5], missing[:5])
