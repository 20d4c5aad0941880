"""From landed files to the star schema in one run.

Order of work: ingest the four landed tables (pending files only), curate
each country from its source table and the rate table, insert new members
into the six dimensions, rebuild the fact, then check every declared key.
Each step reads what the previous one wrote, so keys are fixed on disk
before anything refers to them, and a rerun with no new files appends
nothing and changes no key.
"""

from __future__ import annotations

import datetime as _dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.operators.broadcast import checked_broadcast
from orderstar.operators.keys import max_key
from orderstar.plans import ingest
from orderstar.plans.curate import curate, daily_rates, union_feeds
from orderstar.plans.dimensions import DIMENSIONS, conform_existing, new_dimension_rows
from orderstar.plans.fact import LOOKUPS, check_star_keys, sales_fact
from orderstar.schemas import FEEDS, RATE_TABLE
from orderstar.session import side_by_side
from orderstar.sources.feeds import read_table
from orderstar.warehouse import Warehouse

_log = logging.getLogger(__name__)

DIMENSION_ORDER = ["region_dim", "product_dim", "promo_code_dim", "customer_dim",
                   "payment_dim", "date_dim"]
SEEDED_DIMENSIONS = ("product_dim", "customer_dim")


def landed_tables(spark: SparkSession, landed_root: str) -> dict[str, DataFrame]:
    """The landed records of every source table: three order feeds and the rate files."""
    tables = {spec.source_table: read_table(spark, landed_root, spec.landed_table) for spec in FEEDS.values()}
    return {**tables, RATE_TABLE: read_table(spark, landed_root, "fx_rates")}


def seed_dimensions(wh: Warehouse, landed_root: str, names: tuple = SEEDED_DIMENSIONS) -> None:
    """Start the dimensions from the members that earlier loads inserted."""
    for name in names:
        path = f"{landed_root.rstrip('/')}/{name}.parquet"
        if wh._fs_exists(path):
            wh.write_snapshot(conform_existing(wh.spark.read.parquet(path), DIMENSIONS[name]), name)


def bootstrap(wh: Warehouse, landed_root: str, landed: dict[str, DataFrame]) -> None:
    """Seed a new warehouse from the earlier ledger, dimensions and loads.

    A marker is written when everything is in place.  Without it, a stopped
    earlier attempt is replaced from the start.
    """
    spark = wh.spark
    marker = wh.path("seeded")
    if wh._fs_exists(f"{marker}/_SUCCESS"):
        return
    ledger_path = f"{landed_root.rstrip('/')}/load_ledger.parquet"
    if wh._fs_exists(ledger_path):
        ingest.seed_ledger(wh, spark.read.parquet(ledger_path))
    seed_dimensions(wh, landed_root)
    if wh._fs_exists(ledger_path):
        side_by_side(lambda table_name: ingest.restore_earlier_loads(wh, landed[table_name], table_name), landed)
    spark.range(1).write.mode("overwrite").parquet(marker)


def run_ingest(wh: Warehouse, landed: dict[str, DataFrame], load_time: _dt.datetime) -> dict[str, DataFrame]:
    """Load every pending file of the landed tables; returns rows written per table.

    The tables' files are parsed side by side.  Loads follow one another, because each takes the next number.
    """
    def plan(table_name: str) -> ingest.LoadPlan:
        base = 0 if table_name == RATE_TABLE else max_key(ingest.committed_rows(wh, table_name), "sales_order_key")
        return ingest.plan_load(landed[table_name], table_name, wh.read("load_ledger"), base)

    return {p.table_name: ingest.run_load(wh, p, ingest.next_load_id(wh), load_time) for p in side_by_side(plan, landed)}


def run_curation(wh: Warehouse) -> dict[str, DataFrame]:
    """Replace each country's curated snapshot from its committed source rows."""
    rate_source = ingest.read_source(wh, RATE_TABLE)
    rates = daily_rates(rate_source.withColumnsRenamed(
        {"stg_file_name": "file_name", "stg_last_modified": "file_modified"}))
    rates = checked_broadcast(rates)
    snapshots = side_by_side(lambda spec: wh.write_snapshot(curate(ingest.read_source(wh, spec.source_table), rates, spec), spec.curated_table), FEEDS.values())
    return {spec.curated_table: rows for spec, rows in zip(FEEDS.values(), snapshots, strict=True)}


def run_dimensions(wh: Warehouse, curated: DataFrame) -> dict[str, DataFrame]:
    """Append each dimension's new members; returns the whole dimensions."""
    return dict(zip(DIMENSION_ORDER, side_by_side(lambda name: extend_dimension(wh, curated, name), DIMENSION_ORDER), strict=True))


def extend_dimension(wh: Warehouse, curated: DataFrame, name: str) -> DataFrame:
    """Append one dimension's new members and return it whole."""
    wh.append(new_dimension_rows(curated, DIMENSIONS[name], wh.read(name)), name)
    return wh.read(name)


def build_star_schema(spark: SparkSession, landed_root: str, warehouse_root: str,
                      load_time: _dt.datetime | None = None, checks: bool = True) -> DataFrame:
    """Run ingest, curation, dimensions and fact; rows written per table.

    Raises when a key check of the finished star fails.
    """
    load_time = load_time or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    wh = Warehouse(spark, warehouse_root)
    landed = landed_tables(spark, landed_root)
    for records in landed.values():
        # Earlier loads and pending files are both told by these; Spark uses the cached rows for either.
        ingest.file_versions(records).cache()
    bootstrap(wh, landed_root, landed)
    return finish_star(wh, run_ingest(wh, landed, load_time), checks)


def landing_to_star(spark: SparkSession, files: DataFrame, landed_root: str, warehouse_root: str,
                    load_time: _dt.datetime | None = None) -> DataFrame:
    """Build or refresh a star from raw order files; rows written per table.

    ``files`` holds ``file_name``, ``file_modified`` and ``content``.  Rate records
    and the members known so far come from ``landed_root``.  A marker tells that
    the members are in place; without it a stopped first run seeds them again.
    """
    load_time = load_time or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    wh = Warehouse(spark, warehouse_root)
    marker = wh.path("seeded")
    if not wh._fs_exists(f"{marker}/_SUCCESS"):
        seed_dimensions(wh, landed_root)
        spark.range(1).write.mode("overwrite").parquet(marker)
    written = {FEEDS[c].source_table: rows for c, rows in ingest.load_landing_files(wh, files, load_time).items()}
    rates = ingest.plan_rate_load(read_table(spark, landed_root, "fx_rates"), wh.read("load_ledger"))
    written[RATE_TABLE] = ingest.run_load(wh, rates, ingest.next_load_id(wh), load_time)
    return finish_star(wh, written)


def finish_star(wh: Warehouse, written: dict[str, DataFrame], checks: bool = True) -> DataFrame:
    """Curate the source tables, extend the dimensions and rebuild the fact; rows per table."""
    spark, curated = wh.spark, run_curation(wh)
    # Read from the snapshots each time: a dimension needs few of their columns.
    union = union_feeds(*curated.values())
    dims = run_dimensions(wh, union)
    fact = wh.write_snapshot(sales_fact(union, dims), "sales_fact")
    tables = {**written, **curated, **dims, "sales_fact": fact}
    undated = {name: F.count_if(F.col("order_dt").isNull()) for name in curated}
    counts = reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("row_count"), undated.get(name, F.lit(0).cast("bigint")).alias("undated"))
        .select(F.lit(name).alias("table_name"), "row_count", "undated") for name, df in tables.items()]).collect()
    _log.warning("%d curated orders without a date are not in the sales fact", sum(r.undated for r in counts))
    if checks:
        bad = check_star_keys(fact, dims).filter("bad_rows > 0").collect()
        if bad:
            raise RuntimeError(f"star schema key checks failed: {bad}")
    return spark.createDataFrame([(r.table_name, r.row_count) for r in counts], "table_name string, row_count bigint")


def described_fact(tables: dict[str, DataFrame]) -> DataFrame:
    """The fact with each foreign key replaced by what identifies the member it points to."""
    out = tables["sales_fact"]
    for foreign, (name, _, attributes) in LOOKUPS.items():
        own = [a for a in attributes if a not in ("country", "region") or name == "region_dim"]
        members = tables[name].select(F.col(DIMENSIONS[name].key).alias(foreign), *own)
        out = out.join(members, foreign)
    return out.select("order_code", "order_dt", "country", "region", "mobile_key", "customer_name", "contact_no",
                      "shipping_address", "payment_method", "payment_provider", F.col("promo_code").alias("promotion_code"),
                      "order_quantity", "local_total_order_amt", "local_tax_amt", "exchange_rate", "us_total_order_amt", "usd_tax_amt")


def curated_snapshots(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """The curated rows of all countries that a built warehouse made its dimensions and fact from."""
    wh = Warehouse(spark, warehouse_root)
    return union_feeds(*[wh.read(spec.curated_table) for spec in FEEDS.values()])


def star_tables(spark: SparkSession, warehouse_root: str) -> dict[str, DataFrame]:
    """The dimensions and the fact of a built warehouse."""
    wh = Warehouse(spark, warehouse_root)
    return {name: wh.read(name) for name in [*DIMENSION_ORDER, "sales_fact"]}
