"""Read the till tables straight from the head-office databases over JDBC.

Lines and headers are read in parallel slices of ``order_key`` (one query per
slice), with the month window and delete flags pushed into each query, so the
database returns only live rows of the window and no single connection
carries the whole month.  ``session_init`` can set a dirty-read isolation level
so the extract never blocks the tills.  Times load as ``TIMESTAMP_NTZ``, so the
trading-day rules do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

READ_UNCOMMITTED = "SET TRANSACTION ISOLATION LEVEL READ UNCOMMITTED"


def read_jdbc_table(spark: SparkSession, url: str, table: str, *, properties: dict[str, str],
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int = 64,
                    fetch_size: int = 10_000, session_init: str | None = None) -> DataFrame:
    """One table, sliced on ``partition_column`` when bounds are given."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", str(fetch_size)).option("preferTimestampNTZ", "true"))
    for key, value in properties.items():
        reader = reader.option(key, value)
    if session_init:
        reader = reader.option("sessionInitStatement", session_init)
    if partition_column and lower_bound is not None and upper_bound is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def read_pos_database(spark: SparkSession, url: str, source_db: str, *,
                      properties: dict[str, str], key_bounds: tuple[int, int],
                      line_window: tuple[dt.datetime, dt.datetime] | None = None,
                      tables: dict[str, str] | None = None, num_partitions: int = 64,
                      session_init: str | None = READ_UNCOMMITTED
                      ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(order lines, order headers, branches) of one POS database, tagged with ``source_db``.

    ``tables`` maps ``order_lines``, ``order_headers`` and ``branches`` to the
    database's table names (or sub-queries).  Filters on the returned frames
    (the line window, the delete flags) are pushed down into the slice queries.
    """
    names = {"order_lines": "order_lines", "order_headers": "order_headers",
             "branches": "branches", **(tables or {})}
    lo, hi = key_bounds

    def sliced(name: str) -> DataFrame:
        return read_jdbc_table(spark, url, names[name], properties=properties,
                               partition_column="order_key", lower_bound=lo, upper_bound=hi,
                               num_partitions=num_partitions, session_init=session_init)

    lines = sliced("order_lines").withColumn("source_db", F.lit(source_db))
    if line_window is not None:
        lines = lines.where(F.col("line_ts").between(F.lit(line_window[0]).cast("timestamp_ntz"),
                                                     F.lit(line_window[1]).cast("timestamp_ntz")))
    headers = sliced("order_headers").withColumn("source_db", F.lit(source_db))
    branches = read_jdbc_table(spark, url, names["branches"], properties=properties,
                               session_init=session_init)
    return lines, headers, branches


def union_sources(*frames: DataFrame) -> DataFrame:
    """Append the same table from several databases, keeping every row (by column name)."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
