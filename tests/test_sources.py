"""Readers bind columns by name, keep text exactly and set unparseable rows aside."""

import os
import tempfile

from pyspark.sql import functions as F

from tests.support import scale_dir
from tillwise import jobs
from tillwise.schemas import SALES_LINES
from tillwise.sinks import read_month, write_month
from tillwise.sources import read_pos_tables
from tillwise.sources.sales_files import read_sales_text


def test_sales_text_binds_headers_by_name(spark):
    # A made-up file with the columns out of order and one impossible date.
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "sales.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write("Product,Store,Date,Hour,Check,Order Type,Quantity,Sales\n")
        out.write("Tea ,A,2023-06-01,13.0,7,Alacarte,2.0,3.5\n")
        out.write("Menu,B,2024-02-30,12,8,Package,1,10\n")
        out.write("Soup,C,2023-06-02,NA,9,Package,nan,4\n")
    ok, bad = read_sales_text(spark, path)
    rows = {r["store"]: r for r in ok.collect()}
    assert set(rows) == {"A", "C"}
    assert (rows["A"]["product"], rows["A"]["hour"], rows["A"]["quantity"]) == ("Tea ", 13, 2.0)
    assert rows["C"]["hour"] is None and rows["C"]["quantity"] is None
    assert [r["reason"] for r in bad.collect()] == ["bad_date"]


def test_extract_snapshot_round_trips_exactly(spark):
    lines = jobs.sales_lines(spark, scale_dir("odd"))
    root = tempfile.mkdtemp(prefix="run-")
    write_month(lines, root, 2099, 1, fmt="csv")
    back = read_month(spark, root, 2099, 1, SALES_LINES, fmt="csv")
    assert back.count() == lines.count()
    assert back.exceptAll(lines).count() == 0
    padded = lines.where(F.col("store").rlike(" $") | F.col("product").rlike(" $")).count()
    assert back.where(F.col("store").rlike(" $") | F.col("product").rlike(" $")).count() == padded


def test_tables_open_lazily(spark):
    tables = read_pos_tables(spark, scale_dir("sf0.001"))
    assert tables._opened == {}
    assert tables.branches.columns == ["branch_id", "branch_name"]
    assert list(tables._opened) == ["branches"]


def test_ingest_writes_the_quarantine(spark):
    folder = scale_dir("odd")
    target = tempfile.mkdtemp(prefix="run-") + "/quarantine"
    accepted = jobs.ingest_pos_export(spark, folder, quarantine_dir=target)
    held = spark.read.parquet(target)
    rejects = jobs.export_rejects(spark, folder)
    assert held.count() == rejects.count() > 0
    assert held.exceptAll(rejects).count() == 0
    total = spark.read.parquet(os.path.join(folder, "pos_export.parquet")).count()
    assert accepted.count() + held.count() == total
