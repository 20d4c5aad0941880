"""Landed order and rate records, parsed by each feed's rules.

A landed table holds one row per record of a delivered file, with the file's
name, the record's 1-based position and the file's modification time.  This
module turns those rows into typed records and marks the malformed ones:

* India arrives as CSV text read by position; the tokens '', 'null' and
  'NULL' mean a missing value, and nothing else is altered.
* The US arrives as typed Parquet; tax is parsed without a scale, so it is
  rounded to a whole number.
* France arrives as one JSON object per record, fields taken by exact key.
* Rate files are CSV text: a date and six rates in local units per dollar.

A file with any malformed record loads nothing (``well_formed``); the bad
records themselves stay available for audits and quarantine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderstar.functions.parsing import (
    first_failure, fit_decimal, null_tokens, parse_date, parse_decimal,
    parse_rounded_decimal, parse_rounded_whole, parse_whole, round_whole_fit,
)
from orderstar.operators.broadcast import checked_broadcast
from orderstar.schemas import FEEDS, JSON_KEYS, LINEAGE, RATE_COLUMNS, SALES_FIELDS
from orderstar.session import stored

RECORD_ID = "_rid"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def drop_copies(df: DataFrame) -> DataFrame:
    """One row per (file_name, file_row).

    Landed rows that agree on file and position are copies of one record.
    The record keeps the smallest scan-time id, so the choice is the same on
    every recomputation.  The aggregate combines map-side, so a record copied
    many times does not pile up in one task.
    """
    others = [c for c in df.columns if c not in ("file_name", "file_row", RECORD_ID)]
    return (df.groupBy("file_name", "file_row")
              .agg(F.min(RECORD_ID).alias(RECORD_ID), *[F.first(c).alias(c) for c in others])
              .select(*df.columns))


def _with_record_id(df: DataFrame) -> DataFrame:
    # Taken straight after the scan, so it is stable when a task is retried.
    return df.withColumn(RECORD_ID, F.monotonically_increasing_id())


def _finish(df: DataFrame, typed: dict, checks: list) -> DataFrame:
    bad_field, bad_value = first_failure(checks)
    return df.select(
        RECORD_ID, *LINEAGE,
        *[typed[f].alias(f) for f in SALES_FIELDS],
        bad_field.alias("bad_field"), bad_value.alias("bad_value"),
    )


def parse_in(landed: DataFrame) -> DataFrame:
    """India CSV text records to typed records."""
    raw = {f: null_tokens(F.col("mobile" if f == "contact_no" else f)) for f in SALES_FIELDS}
    typed = dict(raw)
    checks = []
    parsers = {
        "order_quantity": parse_whole, "unit_price": parse_whole, "order_value": parse_whole,
        "final_order_amount": lambda c: parse_decimal(c, 10, 2),
        "tax_amount": lambda c: parse_decimal(c, 10, 2),
        "order_dt": parse_date,
    }
    for f in SALES_FIELDS:
        if f in parsers:
            value, bad = parsers[f](raw[f])
            typed[f] = value
            checks.append((f, bad, raw[f]))
    return _finish(landed, typed, checks)


def parse_us(landed: DataFrame, tax_scale: int = 0) -> DataFrame:
    """US Parquet records; amounts narrowed to decimal(10,2), tax rounded.

    ``tax_scale=0`` rounds tax to a whole number as the source table does;
    ``tax_scale=2`` keeps the cents.
    """
    typed = {f: F.col("phone" if f == "contact_no" else f) for f in SALES_FIELDS}
    amount, amount_bad = fit_decimal(F.col("final_order_amount"), 10, 2)
    if tax_scale == 0:
        tax, tax_bad = round_whole_fit(F.col("tax_amount"), 10, 2)
    else:
        tax, tax_bad = fit_decimal(F.col("tax_amount"), 10, 2)
    typed["order_quantity"] = F.col("order_quantity").cast("bigint")
    typed["unit_price"] = F.col("unit_price").cast("bigint")
    typed["order_value"] = F.col("order_value").cast("bigint")
    typed["order_dt"] = F.col("order_dt").cast("date")
    typed["final_order_amount"] = amount
    typed["tax_amount"] = tax
    checks = [("final_order_amount", amount_bad, F.col("final_order_amount")),
              ("tax_amount", tax_bad, F.col("tax_amount"))]
    return _finish(landed, typed, checks)


_JSON_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for k in JSON_KEYS]
    + [T.StructField("_corrupt", T.StringType())])


def parse_fr(landed: DataFrame) -> DataFrame:
    """France JSON records: exact keys, numbers bare or quoted.

    A record that is not a JSON object is malformed as a whole (field
    ``_record``).
    """
    parsed = landed.withColumn(
        "_j", F.from_json("record", _JSON_SCHEMA,
                          {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}))
    not_object = (F.col("_j._corrupt").isNotNull() | F.col("_j").isNull()
                  | (F.trim(F.col("record")) == ""))
    raw = {f: F.col("_j").getField(k) for f, k in zip(SALES_FIELDS, JSON_KEYS)}
    typed = dict(raw)
    checks = [("_record", not_object, F.col("record"))]
    parsers = {
        "order_quantity": parse_rounded_whole, "unit_price": parse_rounded_whole,
        "order_value": parse_rounded_whole,
        "final_order_amount": lambda c: parse_decimal(c, 10, 2),
        "tax_amount": lambda c: parse_rounded_decimal(c, 10, 2),
        "order_dt": parse_date,
    }
    for f, key in zip(SALES_FIELDS, JSON_KEYS, strict=True):
        if f in parsers:
            value, bad = parsers[f](raw[f])
            typed[f] = value
            checks.append((f, bad, _as_written(key, raw[f])))
    return _finish(parsed, typed, checks)


def parse_fx(landed: DataFrame) -> DataFrame:
    """Rate file records: date, ``usd2usd`` whole, five rates at 7 decimals."""
    date, date_bad = parse_date(null_tokens(F.col("exchange_date"), ("",)))
    cols = {"exchange_date": date}
    checks = [("exchange_date", date_bad, F.col("exchange_date"))]
    for r in RATE_COLUMNS:
        raw = null_tokens(F.col(r), ("",))
        if r == "usd2usd":
            whole, bad = parse_rounded_whole(raw)
            value = whole.try_cast("decimal(10,7)")
            bad = bad | (whole.isNotNull() & value.isNull())
        else:
            value, bad = parse_decimal(raw, 10, 7)
        cols[r] = value
        checks.append((r, bad, raw))
    bad_field, bad_value = first_failure(checks)
    return landed.select(RECORD_ID, *LINEAGE, *[cols[c].alias(c) for c in cols],
                         bad_field.alias("bad_field"), bad_value.alias("bad_value"))


def _as_written(key: str, parsed: Column) -> Column:
    """A bare number as the record's text has it, any other value as parsed.

    JSON parsers render 1.10 as 1.1 and large numbers with an exponent.
    """
    bare = F.regexp_extract("record", rf'"{key}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    return F.when(bare != "", bare).otherwise(parsed)


PARSERS = {"IN": parse_in, "US": parse_us, "FR": parse_fr}


@dataclass
class ParsedFeed:
    """Typed records of one landed table and the verdict on each file."""

    records: DataFrame
    """Every record with ``bad_field``/``bad_value`` (NULL when well formed)."""

    bad_files: DataFrame
    """One row per file holding a malformed record: file_name, bad_records, first_bad_row."""

    files: DataFrame | None = None
    """Name, time and record count of every file, where files without records count too."""

    _well_formed: DataFrame | None = None

    @property
    def well_formed(self) -> DataFrame:
        """Records of files without a malformed record."""
        if self._well_formed is None:
            self._well_formed = self.records.join(
                checked_broadcast(self.bad_files.select("file_name")), "file_name", "left_anti")
        return self._well_formed


def _bad_files(records: DataFrame, extra_bad=None) -> DataFrame:
    bad = records.filter(F.col("bad_field").isNotNull())
    files = bad.groupBy("file_name").agg(F.count(F.lit(1)).alias("bad_records"),
                                         F.min("file_row").alias("first_bad_row"))
    if extra_bad is not None:
        files = files.unionByName(extra_bad).groupBy("file_name").agg(
            F.sum("bad_records").alias("bad_records"), F.min("first_bad_row").alias("first_bad_row"))
    return files


def landed_records(landed: DataFrame, copies: bool = False) -> DataFrame:
    """Landed rows with a stable record id.

    A file name and row number identify a landed row, so nothing is shuffled by
    default; ``copies`` collapses rows that a faulty landing repeated.
    """
    df = _with_record_id(landed)
    return drop_copies(df) if copies else df


def parse_feed(landed: DataFrame, country: str, drop_copies_: bool = False, store: bool = False, **options) -> ParsedFeed:
    """Parse one country's landed table; with ``store``, once for all steps that use the records."""
    records = PARSERS[country](landed_records(landed, drop_copies_), **options)
    if store:
        records = stored(records, "parsed")
    return ParsedFeed(records, _bad_files(records))


def parse_rates(landed: DataFrame, drop_copies_: bool = False, store: bool = False) -> ParsedFeed:
    """Parse landed rate records; a date repeated within one file spoils the file."""
    records = parse_fx(landed_records(landed, drop_copies_))
    if store:
        records = stored(records, "parsed")
    repeated = (records.filter(F.col("exchange_date").isNotNull())
                .groupBy("file_name", "exchange_date")
                .agg(F.count(F.lit(1)).alias("n"), F.min("file_row").alias("first_bad_row"))
                .filter("n > 1")
                .groupBy("file_name")
                .agg(F.sum("n").alias("bad_records"), F.min("first_bad_row").alias("first_bad_row")))
    return ParsedFeed(records, _bad_files(records, repeated))


def load_feed(spark: SparkSession, root: str, country: str, **options) -> ParsedFeed:
    """Read and parse a country's landed table from ``root``."""
    return parse_feed(read_table(spark, root, FEEDS[country].landed_table), country, **options)


def load_rates(spark: SparkSession, root: str) -> ParsedFeed:
    return parse_rates(read_table(spark, root, "fx_rates"))
