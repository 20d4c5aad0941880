"""Curation: from typed source records to one curated snapshot per country.

Per country the job keeps records that are exactly 'Paid' and 'Delivered',
then, per order date, only the records of the newest delivery (every file
sharing the newest modification time survives; an order absent from the
newest file drops with the older file).  Amounts are converted to US dollars
at that date's rate, or at 1 when no rate is known.

The curated snapshots of all countries, unioned, are the sales that feed the
dimensions, the fact and every revenue report.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstar.functions.money import default_rate, to_usd
from orderstar.operators.broadcast import checked_broadcast
from orderstar.operators.delivery import latest_delivery
from orderstar.schemas import CURATED_COLUMNS, FEEDS, RATE_COLUMNS, SALES_FIELDS, FeedSpec
from orderstar.sources.feeds import ParsedFeed, load_feed, load_rates

PAID = "Paid"
DELIVERED = "Delivered"


def daily_rates(rates: ParsedFeed | DataFrame) -> DataFrame:
    """One effective rate row per date from well-formed rate files.

    The newest file wins a date; on equal times the larger file name.  The
    winner's whole row is taken, NULL rates included.
    """
    records = rates.well_formed if isinstance(rates, ParsedFeed) else rates
    version = F.struct("file_modified", "file_name")
    return (records.filter(F.col("exchange_date").isNotNull())
            .groupBy("exchange_date")
            .agg(F.max_by(F.struct(*RATE_COLUMNS), version).alias("r"))
            .select("exchange_date", *[F.col("r").getField(c).alias(c) for c in RATE_COLUMNS]))


def own_rate() -> Column:
    """The rate of each row's own currency, over rows that carry the daily rates."""
    return reduce(F.coalesce, [F.when(F.col("country") == spec.country, F.col(spec.rate_column)) for spec in FEEDS.values()])


def sold() -> Column:
    """Whether a record was both paid and delivered."""
    return (F.col("payment_status") == PAID) & (F.col("shipping_status") == DELIVERED)


def sold_days(records: DataFrame, *measures: Column) -> DataFrame:
    """Each loadable file's order dates with paid and delivered records: ``file_modified``, ``sold`` and ``measures``."""
    days = records.groupBy("file_name", "order_dt").agg(
        F.max("file_modified").alias("file_modified"), F.count_if(sold()).alias("sold"), F.count("bad_field").alias("bad"), *measures)
    return days.withColumn("bad", F.sum("bad").over(Window.partitionBy("file_name"))).filter("bad = 0 AND sold > 0").drop("bad")


def counting_days(feed: ParsedFeed) -> DataFrame:
    """The file and order date of all records that curation keeps, from one summary row per file and date.

    The summary tells both which files hold a malformed record and which of the
    others brought a date's newest paid and delivered orders.
    """
    newest = F.max("file_modified").over(Window.partitionBy("order_dt"))
    return sold_days(feed.records).withColumn("newest", newest).filter("file_modified = newest").select("file_name", "order_dt")


def counting_records(feed: ParsedFeed, days: DataFrame) -> DataFrame:
    """Paid and delivered records of ``counting_days`` in the source-table shape, keyed by their record id."""
    records = feed.records.filter(sold())
    kept = records.join(days, (records["file_name"] == days["file_name"]) & records["order_dt"].eqNullSafe(days["order_dt"]), "left_semi")
    return kept.select(
        (F.col("_rid") + 1).alias("sales_order_key"), *SALES_FIELDS,
        F.col("file_name").alias("stg_file_name"),
        F.col("file_row").alias("stg_row_number"),
        F.col("file_modified").alias("stg_last_modified"))


def curate(source: DataFrame, rates: DataFrame, spec: FeedSpec,
           keys=("order_dt",), default: Decimal | None = Decimal(1)) -> DataFrame:
    """One country's curated rows from its source records and the daily rates.

    ``keys=('order_dt',)`` ranks deliveries per order date; ``('order_id',)``
    ranks per order.  ``default=None`` leaves the rate NULL instead of 1.
    """
    return in_dollars(latest_delivery(source.filter(sold()), keys, "stg_last_modified"), rates, spec, default)


def in_dollars(newest: DataFrame, rates: DataFrame, spec: FeedSpec, default: Decimal | None = Decimal(1)) -> DataFrame:
    """Curated rows of the source records that count, with amounts at their date's rate."""
    day_rate = rates.select(F.col("exchange_date"), F.col(spec.rate_column).alias("_rate"))
    joined = newest.join(day_rate, newest["order_dt"] == day_rate["exchange_date"], "left")
    rate = default_rate(F.col("_rate"), default)
    cols = {
        "sales_order_key": F.col("sales_order_key"),
        "order_id": F.col("order_id"),
        "order_dt": F.col("order_dt"),
        "customer_name": F.col("customer_name"),
        "mobile_key": F.col("mobile_key"),
        "country": F.lit(spec.country),
        "region": F.lit(spec.region),
        "order_quantity": F.col("order_quantity"),
        "local_currency": F.lit(spec.currency),
        "local_unit_price": F.col("unit_price"),
        "promotion_code": F.col("promotion_code"),
        "local_total_order_amt": F.col("final_order_amount"),
        "local_tax_amt": F.col("tax_amount"),
        "exchange_rate": rate,
        "us_total_order_amt": to_usd(F.col("final_order_amount"), rate),
        "usd_tax_amt": to_usd(F.col("tax_amount"), rate),
        "payment_status": F.col("payment_status"),
        "shipping_status": F.col("shipping_status"),
        "payment_method": F.col("payment_method"),
        "payment_provider": F.col("payment_provider"),
        "contact_no": F.col("contact_no"),
        "shipping_address": F.col("shipping_address"),
    }
    return joined.select(*[cols[c].alias(c) for c in CURATED_COLUMNS])


def union_feeds(*frames: DataFrame, distinct: bool = False) -> DataFrame:
    """All countries' curated rows together.

    ``distinct=True`` removes rows equal in every column, as SQL ``UNION``
    does; it costs a shuffle of every row and changes nothing when each
    country's source keys are unique, so the jobs leave it off.
    """
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct() if distinct else out


# ---------------------------------------------------------------- entry points

def load_daily_rates(spark: SparkSession, root: str) -> DataFrame:
    return checked_broadcast(daily_rates(load_rates(spark, root)))


def curate_country(spark: SparkSession, root: str, country: str) -> DataFrame:
    """Curated rows of one country straight from its landed table."""
    return curated_sales(spark, root, (country,))


def curated_sales(spark: SparkSession, root: str, countries: tuple[str, ...] = tuple(FEEDS)) -> DataFrame:
    """The union of the countries' curated snapshots, from the landed tables.

    Each feed is read twice: for one summary of all feeds, and for the records.
    """
    feeds, rates = {c: load_feed(spark, root, c) for c in countries}, load_daily_rates(spark, root)
    days = checked_broadcast(union_feeds(*[counting_days(feed).withColumn("country", F.lit(c)) for c, feed in feeds.items()]))
    return union_feeds(*[in_dollars(counting_records(feed, days.filter(F.col("country") == c)), rates, FEEDS[c])
                         for c, feed in feeds.items()])


def sales(curated: DataFrame) -> DataFrame:
    """Curated rows that carry an order date: the rows the sales fact holds."""
    return curated.filter(F.col("order_dt").isNotNull())


def _read_sql(name: str) -> str:
    from importlib.resources import files
    return files("orderstar.plans").joinpath(name).read_text()


# DuckDB statement of the curated union over the landed tables (a CTE list
# ending in ``curated_sales``); reports append their SELECT to it.
CURATED_SALES_CTES = _read_sql("curated_sales.sql")


def with_curated_sales(select: str) -> str:
    """A complete DuckDB query: the curated CTEs, ``sales`` (dated rows), then ``select``."""
    return (CURATED_SALES_CTES.rstrip()
            + ",\nsales AS (SELECT * FROM curated_sales WHERE order_dt IS NOT NULL)\n" + select)


def usd_sql(amount: str, rate: str) -> str:
    """DuckDB text of ``amount / rate`` rounded half away from zero to 8 places."""
    scaled = f"CAST({rate} * 10000000 AS HUGEINT)"
    return (f"CAST(sign({amount}) * CAST((2 * CAST(abs({amount}) * 100 AS HUGEINT) * 10000000000000 + {scaled}) // (2 * {scaled})"
            f" AS DECIMAL(23,0)) * 0.00000001 AS DECIMAL(23,8))")


# The rate column of a row's own currency.
OWN_RATE_SQL = "CASE country WHEN 'IN' THEN usd2inr WHEN 'US' THEN usd2usd ELSE usd2eu END"

CURATED_SALES_SQL = with_curated_sales("SELECT * EXCLUDE (file_name, file_row) FROM curated_sales")
