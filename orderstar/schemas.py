"""Table layouts and the per-country feed specifications."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

LINEAGE = ["file_name", "file_row", "file_modified"]

# The 16 business fields in file order, as the source tables name them.
SALES_FIELDS = [
    "order_id", "customer_name", "mobile_key", "order_quantity", "unit_price",
    "order_value", "promotion_code", "final_order_amount", "tax_amount", "order_dt",
    "payment_status", "shipping_status", "payment_method", "payment_provider",
    "contact_no", "shipping_address",
]

# Keys of the JSON records, in the same order as SALES_FIELDS.
JSON_KEYS = [
    "Order ID", "Customer Name", "Mobile Model", "Quantity", "Price per Unit",
    "Total Price", "Promotion Code", "Order Amount", "Tax", "Order Date",
    "Payment Status", "Shipping Status", "Payment Method", "Payment Provider",
    "Phone", "Delivery Address",
]

SALES_TYPES = {
    "order_id": "string", "customer_name": "string", "mobile_key": "string",
    "order_quantity": "bigint", "unit_price": "bigint", "order_value": "bigint",
    "promotion_code": "string", "final_order_amount": "decimal(10,2)",
    "tax_amount": "decimal(10,2)", "order_dt": "date", "payment_status": "string",
    "shipping_status": "string", "payment_method": "string", "payment_provider": "string",
    "contact_no": "string", "shipping_address": "string",
}

SOURCE_COLUMNS = (["sales_order_key"] + SALES_FIELDS
                  + ["stg_file_name", "stg_row_number", "stg_last_modified"])

CURATED_COLUMNS = [
    "sales_order_key", "order_id", "order_dt", "customer_name", "mobile_key", "country",
    "region", "order_quantity", "local_currency", "local_unit_price", "promotion_code",
    "local_total_order_amt", "local_tax_amt", "exchange_rate", "us_total_order_amt",
    "usd_tax_amt", "payment_status", "shipping_status", "payment_method",
    "payment_provider", "contact_no", "shipping_address",
]

RATE_COLUMNS = ["usd2usd", "usd2eu", "usd2can", "usd2uk", "usd2inr", "usd2jp"]

FACT_COLUMNS = [
    "order_id_pk", "order_code", "date_id_fk", "region_id_fk", "customer_id_fk",
    "payment_id_fk", "product_id_fk", "promo_code_id_fk", "order_quantity",
    "local_total_order_amt", "local_tax_amt", "exchange_rate", "us_total_order_amt",
    "usd_tax_amt",
]

LEDGER_SCHEMA = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("load_id", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("file_modified", T.TimestampNTZType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("load_time", T.TimestampNTZType()),
])


@dataclass(frozen=True)
class FeedSpec:
    """One country's order feed: where it lands, how it parses, how it curates."""

    country: str
    region: str
    currency: str
    rate_column: str
    source_table: str
    curated_table: str
    landed_table: str
    file_format: str


FEEDS = {
    "IN": FeedSpec("IN", "APAC", "INR", "usd2inr", "in_sales_order", "in_curated",
                   "in_order_feed", "csv"),
    "US": FeedSpec("US", "NA", "USD", "usd2usd", "us_sales_order", "us_curated",
                   "us_order_feed", "parquet"),
    "FR": FeedSpec("FR", "EU", "EUR", "usd2eu", "fr_sales_order", "fr_curated",
                   "fr_order_feed", "json"),
}

RATE_TABLE = "exchange_rate"
RATE_LANDED_TABLE = "fx_rates"

# Canonical status spellings the curation filter and the audits know.
PAYMENT_STATUSES = ["Paid", "Pending", "Failed", "Refunded"]
SHIPPING_STATUSES = ["Delivered", "Shipped", "In Transit", "Returned", "Cancelled"]
