"""Read the POS and mapping tables from a folder of files.

Each table is ``<folder>/<name>.<format>`` (Parquet by default).  Columns are
selected by name and cast to the declared schema, so a reader never depends
on column order and Catalyst can prune and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One table, columns bound by name and typed as declared.

    Parquet is read with the declared schema (columns resolve by name, and no
    file footers are read to infer one).  Text files are read with their
    header and no type inference, so every value arrives as text and columns
    are picked by header name before they are cast.
    """
    path = os.path.join(folder, f"{name}.{fmt}")
    schema = TABLE_SCHEMAS.get(name)
    if fmt == "parquet" and schema is not None:
        return spark.read.schema(schema).parquet(path)
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("inferSchema", "false")
    df = reader.load(path)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class PosTables:
    """The inputs of a month-end run; each table is opened on first use."""

    NAMES = ("order_lines", "order_headers", "branches", "alias_rules", "menu_catalog",
             "store_directory", "pos_export")

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder
        self.fmt = fmt
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = read_table(self.spark, self.folder, name, self.fmt)
        return self._opened[name]

    order_lines = property(lambda self: self.table("order_lines"))
    order_headers = property(lambda self: self.table("order_headers"))
    branches = property(lambda self: self.table("branches"))
    alias_rules = property(lambda self: self.table("alias_rules"))
    menu_catalog = property(lambda self: self.table("menu_catalog"))
    store_directory = property(lambda self: self.table("store_directory"))
    pos_export = property(lambda self: self.table("pos_export"))


def read_pos_tables(spark: SparkSession, folder: str, fmt: str = "parquet") -> PosTables:
    """The seven tables of a folder; each is opened when a job first uses it."""
    return PosTables(spark, folder, fmt)
