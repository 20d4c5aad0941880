"""Continuous ingest of landed order files and a continuously revised daily revenue."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderstar.functions.money import default_rate, to_usd
from orderstar.operators.broadcast import checked_broadcast
from orderstar.plans.curate import sold, sold_days
from orderstar.plans.ingest import quarantine_rows, source_rows
from orderstar.schemas import FEEDS, SOURCE_COLUMNS
from orderstar.sources.feeds import parse_feed

# Keys of one micro-batch start at batch_id * KEY_SPAN + 1, those of its tasks TASK_SPAN apart.
KEY_SPAN = 10 ** 12
TASK_SPAN = 10 ** 8


def _file_stream(spark: SparkSession, landing_dir: str, schema: StructType,
                 max_files_per_trigger: int) -> DataFrame:
    """Landed records as a stream of files, oldest modification time first."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("latestFirst", "false")
            .parquet(landing_dir))


def _landed(batch: DataFrame, schema_names: list[str]) -> DataFrame:
    return batch.select(*[c for c in schema_names if c in batch.columns and not c.startswith("_")])


def _batch_key(start: int) -> Column:
    """A key from ``start`` for each record of a batch, from its task and its place there; no record is counted or stored for it."""
    record = F.col("sales_order_key") - 1
    task, place = F.shiftright(record, 33), record.bitwiseAND((1 << 33) - 1)
    fits = (place < TASK_SPAN) & (task < KEY_SPAN // TASK_SPAN)
    return F.when(fits, F.lit(start) + task * TASK_SPAN + place).otherwise(F.raise_error(F.lit("a batch has more records than keys; lower max_files_per_trigger")).cast("bigint"))


def start_feed_ingest(spark: SparkSession, country: str, landing_dir: str, schema: StructType,
                      output_dir: str, checkpoint_dir: str, available_now: bool = True,
                      max_files_per_trigger: int = 200) -> StreamingQuery:
    """Stream one country's landed files into its source rows.

    Well-formed files land in ``<output_dir>/rows/batch_id=<n>``; malformed
    files go to ``<output_dir>/rejected`` and their bad records to
    ``<output_dir>/quarantine``, each per batch.
    """
    spec = FEEDS[country]
    names = schema.fieldNames()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        landed = _landed(batch, names)
        parsed = parse_feed(landed, country)
        bad_files = parsed.bad_files = parsed.bad_files.cache()
        first_key = (batch_id * len(FEEDS) + list(FEEDS).index(country)) * KEY_SPAN + 1
        (source_rows(parsed.well_formed, 0).withColumn("sales_order_key", _batch_key(first_key))
         .select(F.lit(country).alias("country"), *SOURCE_COLUMNS)
         .write.mode("overwrite").parquet(f"{output_dir}/rows/batch_id={batch_id}"))
        (bad_files.select(F.lit(spec.source_table).alias("table_name"), "file_name",
                          "bad_records", "first_bad_row")
         .write.mode("overwrite").parquet(f"{output_dir}/rejected/batch_id={batch_id}"))
        # Only the records of malformed files are parsed again.
        suspects = parse_feed(landed.join(checked_broadcast(bad_files.select("file_name")), "file_name", "left_semi"), country)
        (quarantine_rows(suspects.records.filter(F.col("bad_field").isNotNull()), spec.source_table)
         .write.mode("overwrite").parquet(f"{output_dir}/quarantine/batch_id={batch_id}"))
        bad_files.unpersist()

    writer = (_file_stream(spark, landing_dir, schema, max_files_per_trigger).writeStream
              .foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_rows(spark: SparkSession, output_dirs: list[str]) -> DataFrame:
    """Rows written so far by the ingest streams (the batch folder column dropped)."""
    frames = [spark.read.parquet(f"{d}/rows").drop("batch_id") for d in output_dirs]
    return reduce(DataFrame.unionByName, frames)


def start_daily_revenue(spark: SparkSession, country: str, landing_dir: str, schema: StructType,
                        rates: DataFrame, state_dir: str, checkpoint_dir: str,
                        available_now: bool = True, max_files_per_trigger: int = 200) -> StreamingQuery:
    """Stream one country's files into per-delivery revenue aggregates.

    Each batch keeps paid, delivered records of its well-formed files,
    converts them at the day's rate and stores, per (order date, file
    time), the row count and dollar sum.  The newest file time of a date
    wins when the aggregates are read, so a redelivery replaces a date's
    figures and a late file still counts.
    """
    spec = FEEDS[country]
    names = schema.fieldNames()
    day_rate = rates.select("exchange_date", F.col(spec.rate_column).alias("_rate")).cache()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        records = parse_feed(_landed(batch, names), country).records
        rated = records.join(F.broadcast(day_rate), records["order_dt"] == day_rate["exchange_date"], "left")
        usd = F.when(sold(), to_usd(F.col("final_order_amount"), default_rate(F.col("_rate"))))
        # A summary row per file and date tells malformed files too, so each record is parsed once.
        (sold_days(rated, F.sum(usd).alias("usd")).groupBy("order_dt", "file_modified")
         .agg(F.sum("sold").alias("orders"), F.sum("usd").cast("decimal(38,8)").alias("usd_revenue"))
         .select(F.lit(country).alias("country"), "*")
         .write.mode("overwrite").parquet(f"{state_dir}/batch_id={batch_id}"))

    writer = (_file_stream(spark, landing_dir, schema, max_files_per_trigger).writeStream
              .foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_revenue(spark: SparkSession, state_dirs: list[str]) -> DataFrame:
    """Current daily revenue per country from the per-delivery aggregates."""
    state = reduce(DataFrame.unionByName, [spark.read.parquet(d).drop("batch_id") for d in state_dirs])
    state = state.filter(F.col("order_dt").isNotNull())
    newest = state.groupBy(F.col("country").alias("_c"), F.col("order_dt").alias("_d")).agg(
        F.max("file_modified").alias("_m"))
    cond = ((state["country"] == newest["_c"]) & (state["order_dt"] == newest["_d"])
            & (state["file_modified"] == newest["_m"]))
    return (state.join(newest, cond, "left_semi")
            .groupBy("country", "order_dt")
            .agg(F.sum("orders").cast("bigint").alias("orders"),
                 F.sum("usd_revenue").cast("decimal(38,8)").alias("usd_revenue")))
