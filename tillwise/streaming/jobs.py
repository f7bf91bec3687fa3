"""Streaming jobs over order lines as they reach head office.

Each job reads the line table of a folder as a stream, runs until the lines
available now are processed (``availableNow``; a deployment would use a
processing-time trigger instead) and returns its stored result.  Checkpoints
and outputs live in ``output_dir``, by default in the shared work folder keyed
by the input folder, so a rerun resumes from the last committed micro-batch
and adds nothing twice.

Jobs that need prices read the order headers as a second stream.  Lines and
headers wait for each other in a stored table, of which a batch reads only the
part that its own orders may be in, and results do not depend on the order of
arrival.  Each batch then stores its priced lines or a small summary of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.functions import DAY_START_HOUR
from tillwise.operators.common import partitions_for, sum_double
from tillwise.operators.enrich import classify_products, rename_products, unmatched_lines
from tillwise.operators.extract import HEADER_COLUMNS, LINE_COLUMNS, price_lines
from tillwise.schemas import ORDER_HEADERS, ORDER_LINES, SALES_LINES
from tillwise.session import job_folder
from tillwise.sources import read_pos_tables, read_table
from tillwise.streaming.operators import (
    LINE_KEY,
    arrivals,
    last_batch,
    order_lines_stream,
    read_batches,
    table_stream,
    write_batch,
)

PRICED_LINES = T.StructType([*SALES_LINES.fields, T.StructField("synced_at", T.TimestampNTZType())])
CUTOFF_HOURS_AFTER_DAY_END = 48
ORDER_KEY = ["source_db", "order_key"]

Summary = Callable[[DataFrame], DataFrame]


def order_events(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Live lines and live headers as one stream."""
    live = F.col("line_deleted") == 0
    return (lines.where(live).select(*LINE_COLUMNS, "synced_at", F.lit(False).alias("is_header"))
            .unionByName(headers.where(live).select("order_key", *HEADER_COLUMNS, F.lit(True).alias("is_header")),
                         allowMissingColumns=True))


def newly_priced_lines(events: DataFrame, branches: DataFrame, batch_id: int) -> DataFrame:
    """The lines that can be priced since this batch: their line or their header came with it, the other by then.

    Copies count as the row that came first, so a line is priced once, however
    late its header or a copy of either arrives.
    """
    parts = partitions_for(events)

    def first_copies(is_header: bool, columns: tuple[str, ...], key: list[str], batch: str) -> DataFrame:
        rest = [c for c in columns if c not in key]
        return (events.where(F.col("is_header") == is_header).repartition(parts, *ORDER_KEY).groupBy(*key)
                .agg(F.min(F.struct("batch_id", *rest)).alias("first"))
                .select(*key, F.col("first.batch_id").alias(batch), *(f"first.{c}" for c in rest)))

    lines = first_copies(False, (*LINE_COLUMNS, "synced_at"), [*ORDER_KEY, "line_id"], "line_batch")
    headers = first_copies(True, ("order_key", *HEADER_COLUMNS), ORDER_KEY, "header_batch")
    pairs = lines.join(headers, ORDER_KEY).where(F.greatest("line_batch", "header_batch") == batch_id)
    return price_lines(pairs, branches, keep=("synced_at",)).select(*PRICED_LINES.fieldNames())


LINES_BY_MONTH = T.StructType([*ORDER_LINES.fields, T.StructField("line_month", T.StringType())])


def stored_lines(spark: SparkSession, out: str, months: list[str], before: int) -> DataFrame:
    """The lines of the given months that batches below ``before`` have stored."""
    return read_batches(spark, f"{out}/lines", LINES_BY_MONTH, before=before).where(
        F.col("line_month").isin(months)).drop("line_month")


def store_new_lines(batch: DataFrame, batch_id: int, out: str) -> DataFrame:
    """Store the lines of a batch that no earlier batch has, and return them."""
    spark = batch.sparkSession
    dated = batch.withColumn("line_month", F.date_format("line_ts", "yyyy-MM"))
    months = [r[0] for r in dated.select("line_month").distinct().collect()]
    known = stored_lines(spark, out, months, batch_id).select(*LINE_KEY)
    write_batch(dated.dropDuplicates(LINE_KEY).join(known, LINE_KEY, "left_anti").select(
        *LINES_BY_MONTH.fieldNames()), f"{out}/lines", batch_id, by=("line_month",))
    return spark.read.schema(LINES_BY_MONTH).parquet(f"{out}/lines/batch_id={batch_id}").drop("line_month")


def _run(stream: DataFrame, process: Callable[[DataFrame, int], None], out: str) -> None:
    """Hand what is available now to ``process``, batch by batch."""
    (stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{out}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


def run_lines(spark: SparkSession, folder: str, out: str, lines: DataFrame | None,
              summary: Summary | None = None) -> None:
    """Store each new line once, and ``summary`` of each batch of them."""
    def process(batch: DataFrame, batch_id: int) -> None:
        new = store_new_lines(batch, batch_id, out)
        if summary:
            write_batch(summary(new), f"{out}/summary", batch_id)

    _run(order_lines_stream(spark, f"{folder}/order_lines.parquet") if lines is None else lines, process, out)


def run_priced_lines(spark: SparkSession, folder: str, out: str, lines: DataFrame | None, summary: Summary,
                     after: Callable[[DataFrame, int], None] | None = None) -> DataFrame:
    """Price lines as they and their headers arrive; the stored summaries of all batches.

    ``lines`` replaces the stream of the folder's own line table.  ``after``
    sees each batch's summary, to raise alerts or close days.
    """
    schema = summary(spark.createDataFrame([], PRICED_LINES)).schema

    branches = read_table(spark, folder, "branches")

    def process(batch: DataFrame, batch_id: int) -> None:
        events = arrivals(spark, batch, f"{out}/arrived", batch_id)
        write_batch(summary(newly_priced_lines(events, branches, batch_id)), f"{out}/summary", batch_id)
        if after:
            after(spark.read.schema(schema).parquet(f"{out}/summary/batch_id={batch_id}"), batch_id)

    if lines is None:
        lines = order_lines_stream(spark, f"{folder}/order_lines.parquet")
    headers = table_stream(spark, f"{folder}/order_headers.parquet", ORDER_HEADERS)
    _run(order_events(lines, headers), process, out)
    return read_batches(spark, f"{out}/summary", schema)


def _folder(spark: SparkSession, name: str, folder: str, output_dir: str | None) -> str:
    return output_dir or job_folder(spark, f"stream_{name}", folder)


def stream_clean_order_lines(spark: SparkSession, folder: str, output_dir: str | None = None,
                             lines: DataFrame | None = None) -> DataFrame:
    """Synced order lines landed once each in a clean table."""
    out = _folder(spark, "clean_order_lines", folder, output_dir)
    run_lines(spark, folder, out, lines)
    return read_batches(spark, f"{out}/lines", LINES_BY_MONTH).drop("line_month")


def stream_sales_lines(spark: SparkSession, folder: str, output_dir: str | None = None,
                       lines: DataFrame | None = None) -> DataFrame:
    """Priced sales lines kept current as order lines stream in."""
    out = _folder(spark, "sales_lines", folder, output_dir)
    return run_priced_lines(spark, folder, out, lines, lambda priced: priced.drop("synced_at"))


def stream_hourly_store_visitors(spark: SparkSession, folder: str, output_dir: str | None = None,
                                 lines: DataFrame | None = None) -> DataFrame:
    """Live visitor counts per store, trading day and hour."""
    out = _folder(spark, "hourly_store_visitors", folder, output_dir)
    tables = read_pos_tables(spark, folder)
    keys = ["store", "business_date", "hour"]

    def visitors(priced: DataFrame) -> DataFrame:
        typed = classify_products(rename_products(priced, tables.alias_rules), tables.menu_catalog)
        guests = F.when(F.col("product_type") == "Visitor", F.col("quantity"))
        return typed.groupBy(*keys).agg(sum_double(guests).alias("visitors"), F.count("*").alias("lines"))

    return run_priced_lines(spark, folder, out, lines, visitors).groupBy(*keys).agg(
        F.sum("visitors").alias("visitors"), F.sum("lines").alias("lines"))


def flash_summary(priced: DataFrame) -> DataFrame:
    """Per store and trading day: on-time lines and sales, and late lines.

    A day ends at the next day's start; a line is on time if it reached head
    office within 48 hours of that.
    """
    cutoff = (F.to_timestamp_ntz(F.date_add("business_date", 1))
              + F.make_dt_interval(F.lit(0), F.lit(DAY_START_HOUR + CUTOFF_HOURS_AFTER_DAY_END)))
    on_time = F.col("synced_at") <= cutoff
    return priced.groupBy("store", "business_date", cutoff.alias("cutoff")).agg(
        F.count(F.when(on_time, 1)).alias("lines"), sum_double(F.when(on_time, F.col("sales"))).alias("sales"),
        F.count(F.when(~on_time, 1)).alias("late_lines"), F.max("synced_at").alias("newest"))


def _flash_total(parts: DataFrame, *by: str) -> DataFrame:
    return parts.groupBy("store", "business_date", *by).agg(
        F.sum("lines").alias("lines"), F.sum("sales").alias("sales"), F.sum("late_lines").alias("late_lines"))


def stream_daily_flash_cutoff(spark: SparkSession, folder: str, output_dir: str | None = None,
                              lines: DataFrame | None = None) -> DataFrame:
    """Daily store sales closing 48 hours after each trading day ends, later lines counted apart.

    A day's totals are reported once, in the table ``closed``, by the first
    batch that has seen a line synced after its cutoff.  Running totals exist
    only for open days, in the table ``open``; what comes in for a closed day
    is kept in ``after_close``.  The result also holds the days still open.
    """
    out = _folder(spark, "daily_flash_cutoff", folder, output_dir)
    day = T.StructType([f for f in flash_summary(spark.createDataFrame([], PRICED_LINES)).schema if f.name != "newest"])
    moment = T.StructType([T.StructField("newest", T.StringType())])

    def close_days(summary: DataFrame, batch_id: int) -> None:
        session = summary.sparkSession
        before = read_batches(session, f"{out}/synced_until", moment, before=batch_id).agg(F.max("newest")).first()[0]
        latest = summary.agg(F.date_format(F.max("newest"), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
        now = max((t for t in (before, latest) if t), default=None)
        write_batch(session.createDataFrame([(now,)], moment), f"{out}/synced_until", batch_id)

        def past(time: str | None) -> Column:
            return F.coalesce(F.col("cutoff") < F.lit(time).cast("timestamp_ntz"), F.lit(False))

        parts = summary.select(*day.fieldNames())
        write_batch(parts.where(past(before)), f"{out}/after_close", batch_id)
        days = _flash_total(last_batch(session, f"{out}/open", day, before=batch_id).unionByName(
            parts.where(~past(before))), "cutoff").select(*day.fieldNames())
        write_batch(days.where(past(now)), f"{out}/closed", batch_id)
        write_batch(days.where(~past(now)), f"{out}/open", batch_id)

    run_priced_lines(spark, folder, out, lines, flash_summary, close_days)
    return _flash_total(read_batches(spark, f"{out}/closed", day)
                        .unionByName(read_batches(spark, f"{out}/after_close", day))
                        .unionByName(last_batch(spark, f"{out}/open", day)))


def stream_unmatched_product_alerts(spark: SparkSession, folder: str, output_dir: str | None = None,
                                    lines: DataFrame | None = None) -> DataFrame:
    """One alert per till product name missing from the catalogue, with its first sighting.

    New names go to the table ``alerts``, each once; the result adds up their lines.
    """
    out = _folder(spark, "unmatched_product_alerts", folder, output_dir)
    tables = read_pos_tables(spark, folder)

    def sightings(priced: DataFrame) -> DataFrame:
        renamed = rename_products(priced, tables.alias_rules)
        return unmatched_lines(renamed, tables.menu_catalog).groupBy("product").agg(
            F.min(F.struct("synced_at", "source_db", "line_id", "store")).alias("first"), F.count("*").alias("lines"))

    def alert(summary: DataFrame, batch_id: int) -> None:
        known = read_batches(summary.sparkSession, f"{out}/alerts", summary.schema, before=batch_id)
        write_batch(summary.join(known.select("product"), "product", "left_anti"), f"{out}/alerts", batch_id)

    return (run_priced_lines(spark, folder, out, lines, sightings, alert).groupBy("product")
            .agg(F.min("first").alias("first"), F.sum("lines").alias("lines"))
            .select("product", F.col("first.synced_at").alias("first_synced_at"),
                    F.col("first.store").alias("first_store"), "lines"))


def sync_lag(lines: DataFrame) -> DataFrame:
    """Per branch and arrival hour: lines, worst delay in seconds, lines over an hour late."""
    delay = F.timestamp_diff("MICROSECOND", F.col("line_ts"), F.col("synced_at"))
    return (lines.groupBy("branch_id", F.date_trunc("hour", "synced_at").cast("timestamp_ntz").alias("sync_hour"))
            .agg(F.count("*").alias("lines"), F.floor(F.max(delay) / 1_000_000).cast("bigint").alias("max_delay_s"),
                 F.count(F.when(delay > 3_600_000_000, 1)).alias("over_1h")))


def stream_sync_lag_monitor(spark: SparkSession, folder: str, output_dir: str | None = None,
                            lines: DataFrame | None = None) -> DataFrame:
    """Per branch and hour of arrival, how late lines reach head office."""
    out = _folder(spark, "sync_lag_monitor", folder, output_dir)
    run_lines(spark, folder, out, lines, sync_lag)
    schema = sync_lag(spark.createDataFrame([], ORDER_LINES)).schema
    return read_batches(spark, f"{out}/summary", schema).groupBy("branch_id", "sync_hour").agg(
        F.sum("lines").alias("lines"), F.max("max_delay_s").alias("max_delay_s"), F.sum("over_1h").alias("over_1h"))
