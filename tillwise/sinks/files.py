"""Writers for snapshots and reports, one folder per report and month.

Every month is written to ``<root>/year=<Y>/month=<M>`` with Spark's overwrite
mode, so rerunning a month replaces exactly that month and leaves the others
untouched, and the folders read back as a table partitioned by year and month.
Text files keep values exactly: every value quoted, with quotes doubled and
blanks, line breaks and backslashes as they are; NULL reads \\N.
"""

from __future__ import annotations

import os
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TEXT_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quoteAll": "true",
    "nullValue": "\\N",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def month_path(root: str, year: int, month: int) -> str:
    return os.path.join(root, f"year={year}", f"month={month}")


def write_month(df: DataFrame, root: str, year: int, month: int, fmt: str = "parquet",
                single_file: bool = False) -> str:
    """Replace one month's folder of a table with ``df``; returns the folder."""
    path = month_path(root, year, month)
    # Rows are brought together once they are computed, not computed in one task.
    out = df.repartition(1) if single_file else df
    writer = out.write.mode("overwrite")
    if fmt == "csv":
        writer = writer.options(**TEXT_OPTIONS)
    writer.format(fmt).save(path)
    return path


def write_months(df: DataFrame, root: str, fmt: str = "parquet", groups: tuple[str, ...] = ()) -> str:
    """Write a frame with ``year`` and ``month`` columns, replacing only the months present.

    ``groups`` names columns to split each month by; only the groups present are replaced.
    """
    writer = (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("year", "month", *groups))
    if fmt == "csv":
        writer = writer.options(**TEXT_OPTIONS)
    writer.format(fmt).save(root)
    return root


def write_table(df: DataFrame, path: str, groups: tuple[str, ...] = ()) -> str:
    """Replace the whole table at ``path``, split by ``groups``, whatever the session says about partitions."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*groups).parquet(path))
    return path


def stored_months(spark: SparkSession, root: str, fmt: str = "parquet") -> set[tuple[int, int]]:
    """The months of a table that hold files, told from folder names without a Spark job."""
    try:
        files = spark.read.schema("year int, month int").format(fmt).load(root).inputFiles()
    except AnalysisException:
        return set()
    found = (re.search(r"/year=(\d+)/month=(\d+)/", f) for f in files)
    return {(int(m[1]), int(m[2])) for m in found if m}


def read_month(spark: SparkSession, root: str, year: int, month: int, schema: T.StructType,
               fmt: str = "parquet") -> DataFrame:
    """Read one month back with the declared schema; a month never written has no rows."""
    path = month_path(root, year, month)
    if not exists(spark, path, fmt):
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.options(**TEXT_OPTIONS)
    return reader.load(path)


def empty_month(spark: SparkSession, root: str, year: int, month: int, fmt: str = "parquet") -> None:
    """Replace one month of a table, if it was written before, with no rows."""
    path = month_path(root, year, month)
    if exists(spark, path, fmt):
        schema = spark.read.format(fmt).options(**TEXT_OPTIONS if fmt == "csv" else {}).load(path).schema
        write_month(spark.createDataFrame([], schema), root, year, month, fmt)


def write_per_group_files(df: DataFrame, root: str, year: int, month: int,
                          groups: tuple[str, ...], order: tuple[str, ...] = ()) -> str:
    """One headed text file per combination of ``groups`` under one month's folder."""
    return write_group_files(df, month_path(root, year, month), groups, order)


def write_group_files(df: DataFrame, path: str, groups: tuple[str, ...], order: tuple[str, ...] = ()) -> str:
    """One headed text file per combination of ``groups``, replacing what ``path`` held.

    The rows of a combination are brought to one task (report rows are few:
    one per group and hour) so each combination's folder holds one file,
    its rows sorted by ``order``.  Combinations that no longer occur go too,
    whatever the session says about partitions that a write doesn't touch.
    """
    (df.repartition(*groups).sortWithinPartitions(*groups, *order).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").options(**TEXT_OPTIONS).partitionBy(*groups).csv(path))
    return path


def count_rows(spark: SparkSession, path: str, fmt: str = "parquet") -> int:
    """Rows stored under ``path`` (Parquet counts come from file footers); 0 if there are no files."""
    if not exists(spark, path, fmt):
        return 0
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(**TEXT_OPTIONS)
    return reader.load(path).count()


def exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """Whether a readable table is stored at ``path``."""
    try:
        spark.read.format(fmt).load(path).schema
    except AnalysisException:
        return False
    return True
