"""Ingest: load new, changed or unfinished landed files into source tables.

The load ledger records every file a run loaded (table, file name, file
modification time, rows, status).  A file is skipped when the ledger holds a
'LOADED' entry for it with the same modification time; a changed file (new
time) or one whose load never finished loads again.  A file holding a
malformed record loads nothing and is reported instead.

A run writes its rows into a new ``load_id=<n>`` folder first; ledger entries,
rejected files and quarantined records become visible last, together.  Readers
trust only load ids that the ledger lists as 'LOADED', so a run that stops
midway leaves tables and ledger as they were, and its retry simply writes again.

Rows of loads older than the warehouse share the folder ``load_id=0`` and name
their load in a column, because there can be thousands of such loads.

A file delivered again under its name replaces what it said before: of each
file, only the rows of its newest load count.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderstar.operators.broadcast import checked_broadcast
from orderstar.operators.keys import assign_keys, max_key
from orderstar.schemas import FEEDS, LEDGER_SCHEMA, RATE_COLUMNS, RATE_TABLE, SALES_FIELDS
from orderstar.session import new_run_dir
from orderstar.sources.feeds import ParsedFeed, parse_feed, parse_rates
from orderstar.sources.landing import country_of, is_rate_file, raw_files, unpack_files, with_content
from orderstar.sources.raw_files import scan_files
from orderstar.warehouse import Warehouse

LOADED = "LOADED"
EARLIER_LOAD = "earlier_load_id"


def file_versions(records: DataFrame) -> DataFrame:
    """One row per landed file: its modification time and record count."""
    return records.groupBy("file_name").agg(F.max("file_modified").alias("file_modified"),
                                            F.count(F.lit(1)).alias("record_count"))


def pending_files(versions: DataFrame, ledger: DataFrame | None, table_name: str) -> DataFrame:
    """Files the next run must load, with the reason: new, changed or unfinished."""
    if ledger is None:
        return versions.withColumn("reason", F.lit("new"))
    entries = ledger.filter(F.col("table_name") == table_name).select(
        "file_name", F.col("file_modified").alias("_led_mod"), "status")
    joined = versions.join(entries, "file_name", "left")
    is_loaded = F.col("status") == LOADED
    per_file = joined.groupBy("file_name", "file_modified", "record_count").agg(
        F.max(F.when(is_loaded & (F.col("_led_mod") == F.col("file_modified")), 1).otherwise(0)).alias("same"),
        F.max(F.when(is_loaded, 1).otherwise(0)).alias("loaded"),
        F.count("status").alias("entries"))
    reason = (F.when(F.col("entries") == 0, "new")
              .when(F.col("loaded") == 1, "changed").otherwise("unfinished"))
    return (per_file.filter(F.col("same") == 0)
            .select("file_name", "file_modified", "record_count", reason.alias("reason")))


def source_rows(well_formed: DataFrame, key_base: int, extra: tuple = ()) -> DataFrame:
    """Typed records in the source-table layout with keys above ``key_base``."""
    return well_formed.select(*extra,
        (F.col("_rid") + F.lit(key_base + 1)).alias("sales_order_key"), *SALES_FIELDS,
        F.col("file_name").alias("stg_file_name"), F.col("file_row").alias("stg_row_number"),
        F.col("file_modified").alias("stg_last_modified")).select(
        *[c for c in ["sales_order_key", *SALES_FIELDS, "stg_file_name", "stg_row_number",
                      "stg_last_modified", *extra]])


def rate_rows(well_formed: DataFrame, extra: tuple = ()) -> DataFrame:
    return well_formed.select(
        *extra,
        "exchange_date", *RATE_COLUMNS,
        F.col("file_name").alias("stg_file_name"), F.col("file_row").alias("stg_row_number"),
        F.col("file_modified").alias("stg_last_modified"))


class LoadPlan:
    """What one ingest run of one table will do with the pending files, the only ones in ``parsed``."""

    def __init__(self, table_name: str, parsed: ParsedFeed, pending: DataFrame, key_base: int = 0):
        self.table_name = table_name
        # Few rows that every part of a load asks for; found once.
        parsed.bad_files = parsed.bad_files.cache()
        self.parsed, self.pending = parsed, pending
        self.rows = rate_rows(parsed.well_formed) if table_name == RATE_TABLE else source_rows(parsed.well_formed, key_base)
        self.loaded = pending.join(parsed.bad_files, "file_name", "left_anti")
        self.rejected = parsed.bad_files.join(pending.select("file_name", "file_modified"), "file_name")
        self.quarantine = parsed.records.filter(F.col("bad_field").isNotNull())


def _parse(landed: DataFrame, table_name: str) -> ParsedFeed:
    """The parsed records, which a load needs to judge the files, to write their rows and to quarantine bad ones."""
    country = next((c for c, spec in FEEDS.items() if spec.source_table == table_name), None)
    return parse_feed(landed, country, store=True) if country else parse_rates(landed, store=True)


def _parse_landed(landed: DataFrame, table_name: str) -> ParsedFeed:
    """Landed records parsed; the US ones come typed, so reading them again costs less than storing them."""
    us = FEEDS["US"].source_table
    return parse_feed(landed, "US") if table_name == us else _parse(landed, table_name)


def plan_load(landed: DataFrame, table_name: str, ledger: DataFrame | None, key_base: int = 0) -> LoadPlan:
    """Plan a table's load from its landed records.

    File names and times alone tell which files are pending; only those are parsed.
    """
    pending = pending_files(file_versions(landed), ledger, table_name).cache()
    own = landed.join(checked_broadcast(pending.select("file_name")), "file_name", "left_semi")
    return LoadPlan(table_name, _parse_landed(own, table_name), pending, key_base)


def plan_sales_load(landed: DataFrame, country: str, ledger: DataFrame | None, key_base: int = 0) -> LoadPlan:
    return plan_load(landed, FEEDS[country].source_table, ledger, key_base)


def plan_rate_load(landed: DataFrame, ledger: DataFrame | None) -> LoadPlan:
    return plan_load(landed, RATE_TABLE, ledger)


def unpacked_feed(unpacked: DataFrame, table_name: str) -> ParsedFeed:
    """Parse what was read from raw files, counting unreadable files among the bad ones."""
    files = unpacked.where("file_row = 0")
    parsed = _parse(unpacked.where("file_row > 0").drop("record_count", "unreadable"), table_name)
    unreadable = files.where("unreadable").select("file_name", F.lit(0).cast("bigint").alias("bad_records"),
                                                  F.lit(None).cast("bigint").alias("first_bad_row"))
    return ParsedFeed(parsed.records, parsed.bad_files.unionByName(unreadable))


def _unpacked(files: DataFrame, country: str) -> DataFrame:
    """What ``unpack_files`` finds, written to a folder of this run, so that no later step unpacks a file again."""
    folder = new_run_dir(files.sparkSession, "unpacked")
    unpack_files(files, country).write.parquet(folder)
    return files.sparkSession.read.parquet(folder)


def _load_raw(wh: Warehouse, files: DataFrame, table_name: str, read: Callable[[DataFrame], DataFrame],
              load_time: _dt.datetime) -> DataFrame:
    """Load what ``read`` finds in the pending ones of one table's raw files; the rows written."""
    ledger, load_id = wh.read("load_ledger"), next_load_id(wh)
    listed = files.select("file_name", "file_modified", F.lit(0).cast("bigint").alias("record_count"))
    unpacked = read(files.join(pending_files(listed, ledger, table_name), "file_name", "left_semi"))
    base = 0 if table_name == RATE_TABLE else max_key(committed_rows(wh, table_name), "sales_order_key")
    found = unpacked.where("file_row = 0").select("file_name", "file_modified", "record_count")
    return run_load(wh, LoadPlan(table_name, unpacked_feed(unpacked, table_name), found, base), load_id, load_time)


def load_landing_files(wh: Warehouse, files: DataFrame, load_time: _dt.datetime) -> dict[str, DataFrame]:
    """Load the pending order files among ``files`` (with their bytes) into the source tables; rows written per country."""
    return {country: _load_raw(wh, files.where(country_of(F.col("file_name")) == country), spec.source_table,
                               lambda own, country=country: _unpacked(own, country), load_time)
            for country, spec in FEEDS.items()}


def load_landing_folder(wh: Warehouse, root: str, load_time: _dt.datetime,
                        tables: Collection[str] = (*[spec.source_table for spec in FEEDS.values()], RATE_TABLE)) -> dict[str, DataFrame]:
    """Load the pending files of a landing folder: orders below ``sales/``, exchange rates elsewhere; rows written per table.

    Plain files of any size are read in pieces.  Compressed ones cannot be split
    and are unpacked one to a task; rate files come plain.
    """
    files, name = raw_files(wh.spark, root), F.col("file_name")
    packed = name.endswith(".gz")

    def read(own: DataFrame, country: str | None) -> DataFrame:
        plain = scan_files(own.where(~packed), country)
        return plain.unionByName(_unpacked(with_content(own.where(packed)), country)) if country in ("IN", "FR") else plain

    written = {}
    for table_name in tables:
        country = next((c for c, spec in FEEDS.items() if spec.source_table == table_name), None)
        own = files.where(country_of(name) == country if country else is_rate_file(name))
        written[table_name] = _load_raw(wh, own, table_name, lambda pending, country=country: read(pending, country), load_time)
    return written


def landing_load_report(files: DataFrame) -> DataFrame:
    """Whether each order file loads, with how many records, or why not."""
    reports = []
    for country in FEEDS:
        unpacked = unpack_files(files, country).checkpoint()
        malformed = unpacked_feed(unpacked, FEEDS[country].source_table).bad_files.where("bad_records > 0").select("file_name", F.lit(True).alias("malformed"))
        reason = F.when(F.col("unreadable"), "unreadable").when(F.col("malformed"), "malformed")
        reports.append(unpacked.where("file_row = 0").join(malformed, "file_name", "left").select(
            "file_name", F.lit(country).alias("country"), "file_modified",
            F.when(reason.isNull(), LOADED).otherwise("REJECTED").alias("status"), reason.alias("reason"),
            F.when(reason.isNull(), F.col("record_count")).otherwise(0).alias("record_count")))
    return reduce(DataFrame.unionByName, reports)


# ------------------------------------------------------------------ ledger

def committed_loads(ledger: DataFrame | None, table_name: str, among: list[int]) -> list[int]:
    """Those of some load ids that have a 'LOADED' entry for ``table_name``."""
    if ledger is None:
        return []
    rows = (ledger.filter((F.col("table_name") == table_name) & (F.col("status") == LOADED) & F.col("load_id").isin(among))
            .select("load_id").distinct().collect())
    return sorted(r[0] for r in rows)


def committed_rows(wh: Warehouse, table_name: str) -> DataFrame | None:
    """All rows that finished loads wrote to a source table, with their ``load_id``."""
    folders = wh.load_folders(table_name)
    if not folders:
        return None
    own = wh.spark.read.parquet(wh.path(table_name)).drop("load_id", EARLIER_LOAD)
    # Only the folder of earlier loads has their column, so it is named here.
    rows = wh.spark.read.schema(T.StructType([*own.schema.fields, T.StructField(EARLIER_LOAD, T.LongType())])).parquet(wh.path(table_name))
    loads = committed_loads(wh.read("load_ledger"), table_name, folders)
    return (rows.filter(F.col("load_id").isin([0, *loads]))
            .select(*own.columns, F.coalesce(EARLIER_LOAD, "load_id").alias("load_id")))


def write_earlier_loads(wh: Warehouse, rows: DataFrame, table_name: str) -> None:
    """Write the rows of loads before this warehouse's own, each with its ``load_id``."""
    rows.withColumnRenamed("load_id", EARLIER_LOAD).write.mode("overwrite").parquet(f"{wh.path(table_name)}/load_id=0")


def read_source(wh: Warehouse, table_name: str) -> DataFrame | None:
    """A source table as it stands: of every file, the rows that its newest version's last load wrote."""
    rows = committed_rows(wh, table_name)
    if rows is None:
        return None
    newest = (wh.read("load_ledger").filter((F.col("table_name") == table_name) & (F.col("status") == LOADED))
              .groupBy(F.col("file_name").alias("stg_file_name"))
              .agg(F.max_by("load_id", F.struct("file_modified", "load_id")).alias("load_id")))
    return rows.join(checked_broadcast(newest), ["stg_file_name", "load_id"], "left_semi").select(*[c for c in rows.columns if c != "load_id"])


def ledger_entries(loaded: DataFrame, table_name: str, load_id: int, entry_base: int,
                   load_time: _dt.datetime) -> DataFrame:
    """One 'LOADED' entry per loaded file, files without records included."""
    per_file = loaded.select("file_name", "file_modified", F.col("record_count").alias("row_count"))
    keyed = assign_keys(per_file, "entry_id", entry_base + 1)
    return keyed.select(
        "entry_id", F.lit(load_id).cast("bigint").alias("load_id"),
        F.lit(table_name).alias("table_name"), "file_name",
        F.col("file_modified").cast("timestamp_ntz"), "row_count",
        F.lit(LOADED).alias("status"),
        F.lit(load_time).cast("timestamp_ntz").alias("load_time"))


def next_load_id(wh: Warehouse) -> int:
    return max([max_key(wh.read("load_ledger"), "load_id"), *wh.committed()]) + 1


def run_load(wh: Warehouse, plan: LoadPlan, load_id: int, load_time: _dt.datetime) -> DataFrame:
    """Write one table's pending rows, then record them; returns the rows written.

    Malformed pending files go to ``rejected_files`` and their bad records
    to ``quarantine`` instead of failing the run, once per version of a file.
    """
    target = f"{wh.path(plan.table_name)}/load_id={load_id}"
    plan.rows.write.mode("overwrite").parquet(target)
    entries = ledger_entries(plan.loaded, plan.table_name, load_id, max_key(wh.read("load_ledger"), "entry_id"), load_time)
    rejected = plan.rejected.select(F.lit(plan.table_name).alias("table_name"), "file_name", "file_modified",
                                    "bad_records", "first_bad_row", F.lit(load_id).cast("bigint").alias("load_id"))
    version, reported = ["table_name", "file_name", "file_modified"], wh.read("rejected_files")
    if reported is not None:
        rejected = rejected.join(reported, version, "left_anti")
    bad_records = plan.quarantine.join(rejected, ["file_name", "file_modified"], "left_semi")
    wh.add_load(load_id, {"load_ledger": entries, "quarantine": quarantine_rows(bad_records, plan.table_name), "rejected_files": rejected})
    return wh.spark.read.parquet(target)


def quarantine_rows(bad_records: DataFrame, table_name: str) -> DataFrame:
    return bad_records.select(F.lit(table_name).alias("table_name"), "file_name", "file_row",
                              F.col("bad_field").alias("field"),
                              F.col("bad_value").alias("raw_value"))


def seed_ledger(wh: Warehouse, ledger: DataFrame) -> None:
    """Start the warehouse ledger from an earlier ledger's entries."""
    wh.add_load(0, {"load_ledger": ledger.select(*[F.col(f.name).cast(f.dataType) for f in LEDGER_SCHEMA.fields])})


def restore_earlier_loads(wh: Warehouse, landed: DataFrame, table_name: str) -> None:
    """Rebuild the source rows (orders or rates) of files the seeded ledger lists as loaded.

    Each file's rows carry the load id of the ledger entry that loaded it, so
    the restored table is exactly what those loads appended.
    """
    loaded = checked_broadcast(
        wh.read("load_ledger").filter((F.col("table_name") == table_name) & (F.col("status") == LOADED))
        .join(file_versions(landed), ["file_name", "file_modified"], "left_semi")
        .groupBy("file_name").agg(F.max("load_id").alias("load_id")))
    restored = _parse_landed(landed.join(loaded, "file_name", "left_semi"), table_name).well_formed.join(loaded, "file_name")
    rows = rate_rows(restored, ("load_id",)) if table_name == RATE_TABLE else source_rows(restored, 0, ("load_id",))
    write_earlier_loads(wh, rows, table_name)
