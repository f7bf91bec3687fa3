"""A month's extract kept current by merging in order lines as they reach head office.

Lines never change once rung up (sync copies are exact), so an upsert by line
identity is an insert of the lines not stored yet: a merge prices the month's
lines synced so far and appends those whose (source_db, line_id) is missing.
A line whose header came late is thus found by the next merge.  File appends
commit atomically per job, so a repeated or resumed merge stores no line twice
and loses none.  Each row keeps its sync time, and the extract at any earlier
moment is a filter on it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.operators import extract
from tillwise.schemas import SALES_LINES
from tillwise.sinks import month_path, read_month
from tillwise.sources import PosTables

STORED_LINES = T.StructType([*SALES_LINES.fields, T.StructField("synced_at", T.TimestampNTZType())])


def stored_extract(spark: SparkSession, root: str, year: int, month: int,
                   as_of: dt.datetime | None = None) -> DataFrame:
    """The stored month extract, as known at ``as_of`` (empty before the first merge)."""
    lines = read_month(spark, f"{root}/lines", year, month, STORED_LINES)
    if as_of is not None:
        lines = lines.where(F.col("synced_at") <= F.lit(as_of).cast("timestamp_ntz"))
    return lines.drop("synced_at")


def merge_synced_lines(spark: SparkSession, tables: PosTables, year: int, month: int,
                       as_of: dt.datetime, root: str) -> None:
    """Merge every line of the month synced by ``as_of`` into the stored extract."""
    fresh = extract.monthly_extract(tables.order_lines, tables.order_headers, tables.branches, year, month,
                                    synced_by=as_of, keep=("synced_at",)).select(*STORED_LINES.fieldNames())
    stored = read_month(spark, f"{root}/lines", year, month, STORED_LINES).select("source_db", "line_id")
    (fresh.join(stored, ["source_db", "line_id"], "left_anti").select(*STORED_LINES.fieldNames())
     .write.mode("append").parquet(month_path(f"{root}/lines", year, month)))
