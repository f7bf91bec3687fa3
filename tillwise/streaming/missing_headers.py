"""Alerts for orders whose lines reached head office without their header.

Lines and headers arrive as two streams and meet in a stored table, of which a
batch reads only the part that its own orders may be in.  An order waits until
headers synced after its deadline have been seen; then its alert is raised, once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.operators.common import partitions_for
from tillwise.schemas import HEADER_SYNCS
from tillwise.session import job_folder
from tillwise.streaming.operators import (
    arrivals,
    last_batch,
    order_lines_stream,
    read_batches,
    table_stream,
    write_batch,
)

ORDER = ["source_db", "order_key"]
# Times are microseconds since 1970, prices are cents.
ORDER_STATUS = ("source_db string, order_key bigint, branch_id bigint, first_at bigint, deadline bigint, lines bigint, "
                "cents bigint, header_at bigint, missing boolean, missing_until bigint")
HEADERS_UNTIL = T.StructType([T.StructField("header_at", T.LongType())])


def _micros(column: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(column))


def _time(micros: str) -> Column:
    seconds = (F.col(micros).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    zero = F.lit(0)
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(zero, zero, zero, seconds)


def order_status(events: DataFrame, wait: int) -> DataFrame:
    """Per order with lines: the first line, the deadline, the lines until then, the header, and the newest batch.

    Copies of a line or header count once.
    """
    line = ~F.col("is_header")
    copies = events.repartition(partitions_for(events), *ORDER).groupBy(*ORDER, "is_header", "line_id").agg(
        *(F.min(c).alias(c) for c in ("at", "branch_id", "cents")), F.max("batch_id").alias("batch_id"))
    due = F.min(F.when(line, F.col("at"))).over(Window.partitionBy(*ORDER)) + wait
    in_time = line & (F.col("at") <= F.col("deadline"))
    status = copies.withColumn("deadline", due).groupBy(*ORDER).agg(
        F.min(F.when(line, F.struct("at", "line_id", "branch_id"))).alias("first"), F.max("deadline").alias("deadline"),
        F.count(F.when(in_time, 1)).alias("lines"), F.sum(F.when(in_time, F.col("cents"))).alias("cents"),
        F.min(F.when(~line, F.col("at"))).alias("header_at"), F.max("batch_id").alias("newest"))
    return status.where(F.col("first").isNotNull()).select(
        *ORDER, "newest", "first.branch_id", F.col("first.at").alias("first_at"), "deadline", "lines", "cents", "header_at",
        (F.col("header_at").isNull() | (F.col("header_at") > F.col("deadline"))).alias("missing"))


def stream_missing_header_alerts(spark: SparkSession, folder: str, output_dir: str | None = None,
                                 lines: DataFrame | None = None, headers: DataFrame | None = None,
                                 wait_hours: float = 24.0) -> DataFrame:
    """Orders whose header did not arrive within ``wait_hours`` of their first line.

    Alerts go to the table ``alerts``, each once, also across restarts.  The
    result has every alerted order with its lines up to the deadline and, if
    the header still came, when.  It doesn't depend on which stream is read faster.
    ``lines`` and ``headers`` replace the streams of the folder's own tables.
    """
    out = output_dir or job_folder(spark, "stream_missing_header_alerts", folder)
    lines = order_lines_stream(spark, f"{folder}/order_lines.parquet") if lines is None else lines
    headers = table_stream(spark, f"{folder}/header_syncs.parquet", HEADER_SYNCS) if headers is None else headers
    zero = F.lit(0).cast("bigint")
    events = lines.select(
        *ORDER, F.lit(False).alias("is_header"), _micros("synced_at").alias("at"), "line_id", "branch_id",
        F.coalesce((F.col("extended_price") * 100).cast("bigint"), zero).alias("cents")).unionByName(headers.select(
            *ORDER, F.lit(True).alias("is_header"), _micros("synced_at").alias("at"), zero.alias("line_id"),
            zero.alias("branch_id"), zero.alias("cents")))
    stored = spark.createDataFrame([], f"{ORDER_STATUS}, batch bigint").schema
    wait = int(wait_hours * 3_600_000_000)

    def headers_until(before: int | None = None) -> int | None:
        seen = read_batches(spark, f"{out}/headers_until", HEADERS_UNTIL, before=before)
        return seen.agg(F.max("header_at")).first()[0]

    def process(batch: DataFrame, batch_id: int) -> None:
        arrived = arrivals(spark, batch, f"{out}/arrived", batch_id)
        newest = arrived.where(F.col("is_header") & (F.col("batch_id") == batch_id)).agg(F.max("at")).first()[0]
        earlier = order_status(arrived.where(F.col("batch_id") < batch_id), wait).where("missing").select(
            *ORDER, F.col("deadline").alias("missing_until"))
        touched = order_status(arrived, wait).where(F.col("newest") == batch_id).join(earlier, ORDER, "left")
        write_batch(touched.where("missing OR missing_until IS NOT NULL").withColumnRenamed("newest", "batch").select(
            *stored.fieldNames()), f"{out}/orders", batch_id)
        changed = spark.read.schema(stored).parquet(f"{out}/orders/batch_id={batch_id}")
        before = headers_until(batch_id)
        now = max((t for t in (before, newest) if t is not None), default=None)
        write_batch(spark.createDataFrame([(now,)], HEADERS_UNTIL), f"{out}/headers_until", batch_id)
        # An order whose earlier deadline had passed before this batch has its alert already.
        fresh = changed.where(F.col("missing") & ~F.coalesce(F.col("missing_until") < F.lit(before), F.lit(False)))
        waiting = last_batch(spark, f"{out}/waiting", stored, before=batch_id).join(
            changed.select(*ORDER), ORDER, "left_anti").unionByName(fresh)
        due = F.coalesce(F.col("deadline") < F.lit(now), F.lit(False))
        write_batch(waiting.where(due), f"{out}/alerts", batch_id)
        write_batch(waiting.where(~due), f"{out}/waiting", batch_id)

    (events.writeStream.foreachBatch(process).option("checkpointLocation", f"{out}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    latest = (read_batches(spark, f"{out}/orders", stored).groupBy(*ORDER)
              .agg(F.max_by(F.struct(*[c for c in stored.fieldNames() if c not in ORDER]), "batch").alias("now"))
              .select(*ORDER, "now.*"))
    return latest.where(F.col("missing") & (F.col("deadline") < F.lit(headers_until()))).select(
        *ORDER, "branch_id", _time("first_at").alias("first_synced_at"), "lines",
        (F.col("cents").cast("decimal(28,0)") / 100).cast("decimal(28,2)").alias("price"),
        _time("header_at").alias("header_synced_at"))
