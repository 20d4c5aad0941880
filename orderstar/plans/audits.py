"""Audits of the landed feeds: statuses, redeliveries, arithmetic, lateness,
copies, malformed files and records, and file inventories.

All audits work on parsed records with the same rules as ingest, so what an
audit flags is exactly what a load would do with the record.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.operators.broadcast import checked_broadcast
from orderstar.operators.delivery import latest_delivery
from orderstar.plans.curate import DELIVERED, PAID, with_curated_sales
from orderstar.plans.ingest import file_versions, pending_files
from orderstar.schemas import FEEDS, PAYMENT_STATUSES, RATE_TABLE, SHIPPING_STATUSES
from orderstar.sources.feeds import ParsedFeed

SPACE_EDGE = r"^\s|\s$"


def tagged(feeds: dict[str, ParsedFeed], well_formed: bool = True) -> DataFrame:
    """Records of all countries with a ``country`` column."""
    frames = [(f.well_formed if well_formed else f.records).withColumn("country", F.lit(c))
              for c, f in feeds.items()]
    return reduce(DataFrame.unionByName, frames)


def order_status_funnel(records: DataFrame) -> DataFrame:
    return (records.groupBy("country", "payment_status", "shipping_status")
            .agg(F.count(F.lit(1)).alias("records"), F.countDistinct("order_id").alias("distinct_orders")))


def redelivery_changes(records: DataFrame) -> DataFrame:
    """Per (country, order date) delivered more than once: files, newest time, orders kept and dropped."""
    per_date = (records.groupBy(F.col("country").alias("_c"), F.col("order_dt").alias("_d"))
                .agg(F.countDistinct("file_name").alias("files"),
                     F.max("file_modified").alias("latest_modified"),
                     F.countDistinct("file_modified").alias("_versions"))
                .filter(F.col("_versions") > 1))
    dates = checked_broadcast(per_date)
    cond = (records["country"] == dates["_c"]) & records["order_dt"].eqNullSafe(dates["_d"])
    per_order = (records.filter(F.col("order_id").isNotNull()).join(dates, cond)
                 .groupBy("_c", "_d", "order_id")
                 .agg(F.max((F.col("file_modified") == F.col("latest_modified")).cast("int")).alias("kept")))
    counts = per_order.groupBy("_c", "_d").agg(
        F.sum("kept").cast("bigint").alias("orders_latest"),
        F.sum(1 - F.col("kept")).cast("bigint").alias("orders_dropped"))
    counts = counts.withColumnsRenamed({"_c": "_c2", "_d": "_d2"})
    match = (per_date["_c"] == counts["_c2"]) & per_date["_d"].eqNullSafe(counts["_d2"])
    out = per_date.join(counts, match, "left")
    return out.select(F.col("_c").alias("country"), F.col("_d").alias("order_dt"), "files",
                      "latest_modified", F.coalesce("orders_latest", F.lit(0)).alias("orders_latest"),
                      F.coalesce("orders_dropped", F.lit(0)).alias("orders_dropped"))


def order_amount_checks(records: DataFrame) -> DataFrame:
    """Records failing an arithmetic check, with the first check that fails."""
    q, p, v = F.col("order_quantity"), F.col("unit_price"), F.col("order_value")
    a, t = F.col("final_order_amount"), F.col("tax_amount")
    # The product of two whole numbers can pass 64 bits.
    value_bad = v != q.cast("decimal(19,0)") * p.cast("decimal(19,0)")
    # A check with a missing operand is skipped.
    amount_bad = a.isNotNull() & v.isNotNull() & ((a < 0) | (a > v))
    tax_bad = t.isNotNull() & a.isNotNull() & ((t < 0) | (t > a))
    failed = F.when(value_bad, "value").when(amount_bad, "amount").when(tax_bad, "tax")
    return (records.withColumn("failed_check", failed).filter(F.col("failed_check").isNotNull())
            .select("country", "file_name", "file_row", "order_id", "failed_check"))


def late_file_arrivals(records: DataFrame, max_lag_days: int = 2) -> DataFrame:
    per_file = (records.filter(F.col("order_dt").isNotNull())
                .groupBy("file_name", "country")
                .agg(F.max("order_dt").alias("last_order_dt"), F.max("file_modified").alias("file_modified")))
    lag = F.datediff(F.to_date("file_modified"), F.col("last_order_dt"))
    return (per_file.withColumn("lag_days", lag.cast("int"))
            .filter(F.col("lag_days") > max_lag_days)
            .select("file_name", "country", "last_order_dt", "file_modified", "lag_days"))


def duplicate_records_in_files(landed: dict[str, DataFrame]) -> DataFrame:
    """Records repeated inside one file (all columns but the position equal)."""
    frames = []
    for country, df in landed.items():
        cols = [c for c in df.columns if c not in ("file_row", "_rid")]
        groups = df.groupBy(*cols).agg(F.min("file_row").alias("first_row"),
                                       F.count(F.lit(1)).alias("copies"))
        groups = groups.filter(F.col("copies") >= 2)
        if country == "FR":
            order_id = F.get_json_object("record", "$['Order ID']")
        else:
            order_id = F.col("order_id")
        frames.append(groups.select("file_name", "first_row", "copies", order_id.alias("order_id")))
    return reduce(DataFrame.unionByName, frames)


def product_key_anomalies(records: DataFrame) -> DataFrame:
    pieces = F.split(F.col("mobile_key"), "/", -1)
    parts = F.size(pieces)
    spaced = F.exists(pieces, lambda x: x.rlike(SPACE_EDGE))
    issue = F.when(parts < 5, "short").when(parts > 5, "long").when(spaced, "spaces")
    return (records.filter(F.col("mobile_key").isNotNull())
            .groupBy("mobile_key").agg(F.count(F.lit(1)).alias("records"))
            .select("mobile_key", parts.cast("int").alias("parts"), issue.alias("issue"), "records")
            .filter(F.col("issue").isNotNull()))


def _canonical(raw: Column, values: list[str]) -> Column:
    folded = F.upper(F.regexp_replace(raw, r"^\s+|\s+$", ""))
    return reduce(lambda acc, v: acc.when(folded == v.upper(), F.lit(v)),
                  values[1:], F.when(folded == values[0].upper(), F.lit(values[0])))


def status_spelling_anomalies(records: DataFrame) -> DataFrame:
    frames = []
    for column, values in (("payment_status", PAYMENT_STATUSES), ("shipping_status", SHIPPING_STATUSES)):
        raw = F.col(column)
        canon = _canonical(raw, values)
        frames.append(
            records.filter(raw.isNotNull() & ~raw.isin(*values) & canon.isNotNull())
            .groupBy("country", raw.alias("raw_value"))
            .agg(F.count(F.lit(1)).alias("records"))
            .select("country", F.lit(column).alias("status_column"), "raw_value",
                    _canonical(F.col("raw_value"), values).alias("canonical_value"), "records"))
    return reduce(DataFrame.unionByName, frames)


def rejected_feed_files(feeds: dict[str, ParsedFeed]) -> DataFrame:
    frames = []
    for country, feed in feeds.items():
        versions = file_versions(feed.records).select("file_name", F.col("record_count").alias("total_records"))
        frames.append(feed.bad_files.join(versions, "file_name")
                      .select(F.lit(FEEDS[country].source_table).alias("table_name"), "file_name",
                              "bad_records", "total_records", "first_bad_row"))
    return reduce(DataFrame.unionByName, frames)


def quarantine_bad_records(feeds: dict[str, ParsedFeed]) -> DataFrame:
    frames = [f.records.filter(F.col("bad_field").isNotNull())
              .select(F.lit(FEEDS[c].source_table).alias("table_name"), "file_name", "file_row",
                      F.col("bad_field").alias("field"), F.col("bad_value").alias("raw_value"))
              for c, f in feeds.items()]
    return reduce(DataFrame.unionByName, frames)


def _path_part(name: Column, label: str) -> Column:
    value = F.regexp_extract(name, f"{label}=([^/]*)/", 1)
    return F.when(name.rlike(f"{label}=[^/]*/"), value)


def feed_file_manifest(feeds: dict[str, ParsedFeed], rates: ParsedFeed) -> DataFrame:
    frames = []
    for feed in feeds.values():
        recs = feed.records
        good_dt = F.when(F.col("bad_field").isNull(), F.col("order_dt"))
        frames.append(recs.groupBy("file_name").agg(
            F.max("file_modified").alias("file_modified"), F.count(F.lit(1)).alias("record_count"),
            F.min(good_dt).alias("first_order_dt"), F.max(good_dt).alias("last_order_dt")))
    frames.append(rates.records.groupBy("file_name").agg(
        F.max("file_modified").alias("file_modified"), F.count(F.lit(1)).alias("record_count"),
        F.lit(None).cast("date").alias("first_order_dt"), F.lit(None).cast("date").alias("last_order_dt")))
    files = reduce(DataFrame.unionByName, frames)
    name = F.col("file_name")
    return files.select("file_name", _path_part(name, "source").alias("country"),
                        _path_part(name, "format").alias("file_format"), "file_modified",
                        "record_count", "first_order_dt", "last_order_dt")


def pending_feed_files(feeds: dict[str, ParsedFeed], rates: ParsedFeed,
                       ledger: DataFrame | None) -> DataFrame:
    frames = []
    sources = {FEEDS[c].source_table: f for c, f in feeds.items()}
    sources[RATE_TABLE] = rates
    for table, feed in sources.items():
        frames.append(pending_files(file_versions(feed.records), ledger, table)
                      .select(F.lit(table).alias("table_name"), "file_name", "file_modified",
                              "record_count", "reason"))
    return reduce(DataFrame.unionByName, frames)


def order_change_history(records: DataFrame) -> DataFrame:
    """Every version of an order's date, statuses and amounts, with the time it was current.

    Records of one delivery time are reduced to one before the window, which then
    holds an order's deliveries only.
    """
    tracked = ["order_dt", "payment_status", "shipping_status", "final_order_amount", "tax_amount"]
    states = (records.where("order_id IS NOT NULL").groupBy("country", "order_id", "file_modified")
              .agg(F.max_by(F.struct(*tracked), F.struct("file_name", "file_row")).alias("state")))
    in_time = Window.partitionBy("country", "order_id").orderBy("file_modified")
    versions = states.withColumn("before", F.lag("state").over(in_time)).where("NOT state <=> before")
    until = F.lead("file_modified").over(in_time)
    return versions.select("country", "order_id", F.row_number().over(in_time).alias("version_no"), "state.*",
                           F.col("file_modified").alias("valid_from"), until.alias("valid_to"), until.isNull().alias("is_current"))


def recent_loads(ledger: DataFrame, k: int = 10) -> DataFrame:
    w = Window.partitionBy("table_name").orderBy(F.desc("load_time"), F.asc("file_name"), F.asc("entry_id"))
    return (ledger.withColumn("recent_rank", F.row_number().over(w)).filter(F.col("recent_rank") <= k)
            .select("table_name", F.col("recent_rank").cast("int"), "entry_id", "file_name",
                    "file_modified", "row_count", "status", "load_time"))


def preview_feed_rows(landed: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` landed records in delivery order, unchanged.

    The first ``n`` distinct positions are found from the three ordering
    columns alone (a top-k, no full sort), and only their rows are read
    back, so repeated copies of a landed row appear once.
    """
    order = ["file_modified", "file_name", "file_row"]
    first = landed.select(*order).distinct().orderBy(*order).limit(n)
    return (landed.join(F.broadcast(first), order, "left_semi")
            .dropDuplicates(["file_name", "file_row"])
            .orderBy(*order).select(*landed.columns))


def latest_delivery_per_order(records: DataFrame) -> DataFrame:
    """Paid, delivered records from each order's newest delivery."""
    paid = records.filter((F.col("payment_status") == PAID) & (F.col("shipping_status") == DELIVERED))
    kept = latest_delivery(paid, ("country", "order_id"), "file_modified")
    return kept.select("country", "order_id", "order_dt", "final_order_amount",
                       F.col("file_name").alias("stg_file_name"),
                       F.col("file_row").alias("stg_row_number"),
                       F.col("file_modified").alias("stg_last_modified"))


# ---------------------------------------------------------------- DuckDB statements
# Audits stated in DuckDB over the landed tables; ``well_formed`` is the parsed
# records of files without a malformed record.

ORDER_STATUS_FUNNEL_SQL = with_curated_sales("""
SELECT country, payment_status, shipping_status, count(*) AS records, count(DISTINCT order_id) AS distinct_orders
FROM well_formed GROUP BY ALL""")

LATE_FILE_ARRIVALS_SQL = with_curated_sales("""
, f AS (SELECT file_name, country, max(order_dt) AS last_order_dt, max(file_modified) AS file_modified
        FROM well_formed WHERE order_dt IS NOT NULL GROUP BY ALL)
SELECT file_name, country, last_order_dt, file_modified,
       CAST(date_diff('day', last_order_dt, CAST(file_modified AS DATE)) AS INTEGER) AS lag_days
FROM f WHERE date_diff('day', last_order_dt, CAST(file_modified AS DATE)) > 2""")

PRODUCT_KEY_ANOMALIES_SQL = with_curated_sales("""
, k AS (SELECT mobile_key, count(*) AS records FROM well_formed WHERE mobile_key IS NOT NULL GROUP BY ALL)
, p AS (SELECT *, CAST(len(string_split(mobile_key, '/')) AS INTEGER) AS parts,
               list_bool_or(list_transform(string_split(mobile_key, '/'),
                            lambda x: regexp_matches(x, '^\\s|\\s$'))) AS spaced FROM k)
SELECT mobile_key, parts,
       CASE WHEN parts < 5 THEN 'short' WHEN parts > 5 THEN 'long' WHEN spaced THEN 'spaces' END AS issue, records
FROM p WHERE parts <> 5 OR spaced""")

REDELIVERY_CHANGES_SQL = with_curated_sales("""
, d AS (SELECT country, order_dt, count(DISTINCT file_name) AS files, max(file_modified) AS latest_modified
        FROM well_formed GROUP BY ALL HAVING count(DISTINCT file_modified) > 1)
, o AS (SELECT w.country, w.order_dt, w.order_id, max(CAST(w.file_modified = d.latest_modified AS INTEGER)) AS kept
        FROM well_formed w JOIN d ON w.country = d.country AND w.order_dt IS NOT DISTINCT FROM d.order_dt
        WHERE w.order_id IS NOT NULL GROUP BY ALL)
SELECT d.country, d.order_dt, d.files, d.latest_modified,
       CAST(coalesce(sum(o.kept), 0) AS BIGINT) AS orders_latest,
       CAST(coalesce(sum(1 - o.kept), 0) AS BIGINT) AS orders_dropped
FROM d LEFT JOIN o ON o.country = d.country AND o.order_dt IS NOT DISTINCT FROM d.order_dt
GROUP BY d.country, d.order_dt, d.files, d.latest_modified""")

ORDER_CHANGE_HISTORY_SQL = with_curated_sales("""
, s AS (SELECT country, order_id, file_modified, order_dt, payment_status, shipping_status, final_order_amount, tax_amount
        FROM well_formed WHERE order_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY country, order_id, file_modified ORDER BY file_name DESC, file_row DESC) = 1)
, v AS (SELECT * FROM s
        WINDOW w AS (PARTITION BY country, order_id ORDER BY file_modified)
        QUALIFY row_number() OVER w = 1
             OR order_dt IS DISTINCT FROM lag(order_dt) OVER w OR payment_status IS DISTINCT FROM lag(payment_status) OVER w
             OR shipping_status IS DISTINCT FROM lag(shipping_status) OVER w
             OR final_order_amount IS DISTINCT FROM lag(final_order_amount) OVER w
             OR tax_amount IS DISTINCT FROM lag(tax_amount) OVER w)
SELECT country, order_id, CAST(row_number() OVER w AS INTEGER) AS version_no, order_dt, payment_status, shipping_status,
       final_order_amount, tax_amount, file_modified AS valid_from, lead(file_modified) OVER w AS valid_to,
       lead(file_modified) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY country, order_id ORDER BY file_modified)""")

RECENT_LOADS_SQL = """
SELECT table_name, CAST(recent_rank AS INTEGER) AS recent_rank, entry_id, file_name, file_modified, row_count,
       status, load_time
FROM (SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY load_time DESC, file_name, entry_id)
             AS recent_rank FROM load_ledger)
WHERE recent_rank <= 10"""
