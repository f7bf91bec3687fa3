"""Streaming building blocks: the line source, and tables written batch by batch.

Each micro-batch writes its rows to a folder named by its number, in overwrite
mode.  A batch replayed after a restart rewrites the same folder, so its rows
land exactly once.  Repeated lines are found by comparing line ids with those
stored by earlier batches, so a line may arrive however late.  Copies share
their line time, so the stored lines are kept by month and only the months of
a batch's own lines are read.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.schemas import ORDER_LINES
from tillwise.sinks import exists

LINE_KEY = ["source_db", "line_id"]


def order_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                       ) -> DataFrame:
    """The order lines under ``path`` as a stream."""
    return table_stream(spark, path, ORDER_LINES, max_files_per_trigger)


def table_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """A table as a stream: one Parquet file, or a directory that grows."""
    reader = spark.readStream.schema(schema).format("parquet").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def write_batch(df: DataFrame, root: str, batch_id: int, by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows to ``root/batch_id=<n>``, replacing a replayed batch.

    ``by`` names columns to keep the rows apart by, so that later reads can skip folders.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*by)
     .parquet(f"{root}/batch_id={batch_id}"))


def read_batches(spark: SparkSession, root: str, schema: T.StructType,
                 before: int | None = None) -> DataFrame:
    """The rows of all micro-batches, or of those with a number below ``before``."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    if not exists(spark, root):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(full).parquet(root)
    return (rows if before is None else rows.where(F.col("batch_id") < before)).drop("batch_id")


def arrivals(spark: SparkSession, batch: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Store a batch's rows, and return them with the earlier rows that may belong to the same orders.

    Rows carry ``source_db``, ``order_key`` and, in the result, the ``batch_id``
    they came with.  Earlier rows are read from the batch's own span of order
    keys in each database only: tills number orders as they open them, so the
    statistics of the stored files leave out the rest of the history.
    """
    write_batch(batch, root, batch_id)
    stored = spark.read.schema(T.StructType([*batch.schema.fields, T.StructField("batch_id", T.LongType())])).parquet(root)
    new = stored.where(F.col("batch_id") == batch_id)
    if batch_id == 0:
        return new
    spans = new.groupBy("source_db").agg(F.min("order_key"), F.max("order_key")).collect()
    near = reduce(or_, (F.col("source_db").eqNullSafe(db) & F.col("order_key").between(low, high)
                        for db, low, high in spans), F.lit(False))
    return new.unionByName(stored.where((F.col("batch_id") < batch_id) & near))


def last_batch(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The rows of the latest micro-batch (below ``before``) alone."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    if not exists(spark, root):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(full).parquet(root)
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    # Folder names alone answer this, also for batches without rows.
    numbers = [int(f.rpartition("batch_id=")[2].split("/")[0]) for f in rows.inputFiles()]
    numbers = [n for n in numbers if before is None or n < before]
    return rows.where(F.col("batch_id") == max(numbers, default=-1)).drop("batch_id")
