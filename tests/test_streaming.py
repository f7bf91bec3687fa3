"""Streaming jobs: a growing directory, files out of order, late headers, and restarts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.support import TABLES, assert_same_rows, duckdb_rows, scale_dir
from tillwise import jobs
from tillwise.duckdb_sql import STREAM_MISSING_HEADER_ALERTS_SQL
from tillwise.operators.extract import sales_lines
from tillwise.operators.enrich import unmatched_products
from tillwise.sources import read_table
from tillwise.streaming import jobs as sj
from tillwise.schemas import HEADER_SYNCS
from tillwise.streaming.missing_headers import stream_missing_header_alerts
from tillwise.streaming.missing_headers import order_status
from tillwise.streaming.operators import arrivals, last_batch, order_lines_stream, table_stream


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def growing(spark):
    """A folder whose line table is a directory of files that arrive newest first, in two runs.

    A third of the headers come only after the last line.  Each job runs when
    the first half of the lines is there, again for the rest, and once more
    when all headers are.
    """
    given, folder = scale_dir("sf0.001"), tempfile.mkdtemp(prefix="run-")
    for name in TABLES:
        if name not in ("order_lines", "order_headers"):
            os.symlink(os.path.join(given, f"{name}.parquet"), f"{folder}/{name}.parquet")
    lines, headers = read_table(spark, given, "order_lines").cache(), read_table(spark, given, "order_headers")
    names = ("clean_order_lines", "sales_lines", "hourly_store_visitors", "daily_flash_cutoff",
             "unmatched_product_alerts", "sync_lag_monitor")
    cut = lines.agg(F.percentile_approx(F.unix_micros(F.col("synced_at").cast("timestamp")), 0.5)).first()[0]
    newer = F.unix_micros(F.col("synced_at").cast("timestamp")) > cut
    got = {}
    for step, part in enumerate((lines.where(newer), lines.where(~newer), None)):
        if part is not None:
            part.repartition(3).write.parquet(f"{folder}/order_lines.parquet/arrived={step}")
        if step != 1:  # Each header arrives once: later batches must remember it.
            headers.where((F.col("order_key") % 3 == 0) == (step == 2)).write.parquet(
                f"{folder}/order_headers.parquet/arrived={step}")
        for name in names:
            stream = order_lines_stream(spark, f"{folder}/order_lines.parquet", max_files_per_trigger=2)
            got[name] = _rows(getattr(sj, f"stream_{name}")(spark, folder, f"{folder}/out/{name}", stream))
    return given, lines, headers, folder, got


def _priced(spark, growing):
    given, lines, headers, *_ = growing
    return sales_lines(lines, headers, read_table(spark, given, "branches"), keep=("synced_at",))


def test_clean_lines_are_stored_once(growing):
    _, lines, _, _, got = growing
    assert_same_rows(got["clean_order_lines"], _rows(lines.distinct()))


def test_a_batch_reads_only_its_own_months(spark, growing):
    out = f"{growing[3]}/out/clean_order_lines"
    one = sj.stored_lines(spark, out, ["2023-06"], before=100)
    files = {f.rpartition("line_month=")[2].split("/")[0] for f in read_files(one)}
    assert files == {"2023-06"} and one.count() == growing[1].distinct().where(
        "line_ts >= '2023-06-01' AND line_ts < '2023-07-01'").count() > 0


def read_files(frame):
    """The files that a scan reads once folders are skipped."""
    return [r[0] for r in frame.select(F.input_file_name()).distinct().collect()]


def test_sales_lines_do_not_depend_on_arrival(spark, growing):
    assert_same_rows(got := growing[-1]["sales_lines"], _rows(jobs.sales_lines(spark, growing[0])))
    assert len(got) > 4000


@pytest.mark.parametrize("name", (
    "daily_flash_cutoff", "hourly_store_visitors", "sales_lines", "unmatched_product_alerts"))
def test_lines_meet_headers_without_keyed_state(growing, name):
    # Arrivals are joined from a stored table: a state entry for each line made long histories too slow.
    out = f"{growing[3]}/out/{name}"
    assert os.path.isdir(f"{out}/arrived") and not os.path.exists(f"{out}/checkpoint/state")


def test_live_visitors_equal_a_batch_count(spark, growing):
    given = growing[0]
    typed = jobs.enriched_lines(spark, given)
    guests = typed.where("product_type = 'Visitor'").groupBy("store", "business_date", "hour").agg(F.sum("quantity"))
    lines = jobs.sales_lines(spark, given).groupBy("store", "business_date", "hour").count()
    want = _rows(lines.join(guests, ["store", "business_date", "hour"], "left").select(
        "store", "business_date", "hour", F.coalesce("sum(quantity)", F.lit(0.0)), "count"))
    assert_same_rows(growing[-1]["hourly_store_visitors"], want)


def test_flash_counts_late_lines_apart(spark, growing):
    late = F.col("synced_at") > F.to_timestamp_ntz(F.date_add("business_date", 3)) + F.make_dt_interval(F.lit(0), F.lit(6))
    want = _priced(spark, growing).groupBy("store", "business_date").agg(
        F.count(F.when(~late, 1)), F.coalesce(F.sum(F.when(~late, F.col("sales"))), F.lit(0.0)), F.count(F.when(late, 1)))
    assert_same_rows(growing[-1]["daily_flash_cutoff"], _rows(want))
    closed = spark.read.parquet(f"{growing[3]}/out/daily_flash_cutoff/closed")
    assert closed.count() == closed.select("store", "business_date").distinct().count() > 0
    # Running totals are only kept for days that no line was synced after the cutoff of.
    kept = last_batch(spark, f"{growing[3]}/out/daily_flash_cutoff/open", closed.drop("batch_id").schema)
    assert kept.join(closed, ["store", "business_date"], "left_semi").count() == 0
    assert 0 < kept.count() < closed.count() / 10


def test_each_unknown_product_is_alerted_once(spark, growing):
    given = growing[0]
    want = unmatched_products(jobs.enriched_lines(spark, given), read_table(spark, given, "menu_catalog"))
    assert sorted(r[0] for r in growing[-1]["unmatched_product_alerts"]) == sorted(r[0] for r in want.collect())
    alerts = spark.read.parquet(f"{growing[3]}/out/unmatched_product_alerts/alerts")
    assert alerts.count() == alerts.select("product").distinct().count()


def test_sync_lag_hours_in_a_half_hour_zone(spark, growing):
    want = _rows(sj.sync_lag(growing[1].distinct()))
    assert_same_rows(growing[-1]["sync_lag_monitor"], want)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert_same_rows(_rows(sj.sync_lag(growing[1].distinct())), want)
        assert all(r[1].minute == 0 for r in want)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("first", ("order_lines", "header_syncs"))
def test_missing_headers_do_not_depend_on_the_faster_stream(spark, first):
    given, folder = scale_dir("sf0.001"), tempfile.mkdtemp(prefix="run-")
    parts = {}
    for name in ("order_lines", "header_syncs"):
        rows = read_table(spark, given, name)
        parts[name] = [rows.where(f"synced_at < '{cut}' AND synced_at >= '{start}'") for start, cut in
                       (("2000-01-01", "2023-09-01"), ("2023-09-01", "2024-04-01"), ("2024-04-01", "2100-01-01"))]
    second = "header_syncs" if first == "order_lines" else "order_lines"
    # One table is two parts ahead of the other; each step is a run of its own.
    for step, arrivals in enumerate((((first, 0), (first, 1)), ((first, 2), (second, 0)), ((second, 1),), ((second, 2),))):
        for name, part in arrivals:
            parts[name][part].coalesce(1).write.parquet(f"{folder}/{name}.parquet/part={part}")
        os.makedirs(f"{folder}/{second}.parquet", exist_ok=True)
        got = stream_missing_header_alerts(
            spark, folder, f"{folder}/out", order_lines_stream(spark, f"{folder}/order_lines.parquet", 1),
            table_stream(spark, f"{folder}/header_syncs.parquet", HEADER_SYNCS, 1))
    _, want = duckdb_rows(given, STREAM_MISSING_HEADER_ALERTS_SQL)
    assert_same_rows(_rows(got), want)
    alerts = spark.read.parquet(f"{folder}/out/alerts").select("source_db", "order_key")
    assert alerts.count() == alerts.distinct().count() == len(want) > 5


def test_a_batch_meets_only_earlier_rows_of_its_own_orders_span(spark):
    root = tempfile.mkdtemp(prefix="run-") + "/arrived"
    first = spark.createDataFrame([("a", k) for k in range(100)] + [("b", 50)], "source_db string, order_key long")
    assert arrivals(spark, first, root, 0).count() == 101
    met = arrivals(spark, spark.createDataFrame([("a", 49), ("a", 51)], first.schema), root, 1)
    assert sorted(_rows(met)) == [("a", 49, 0), ("a", 49, 1), ("a", 50, 0), ("a", 51, 0), ("a", 51, 1)]


def test_order_status_counts_copies_once_and_lines_until_the_deadline(spark):
    # Made-up order: two lines in time, one of them twice, a late line, and a header after the deadline.
    events = spark.createDataFrame(
        [("a", 1, False, at, line, 7, 100, 0) for at, line in ((5, 2), (5, 2), (9, 1), (16, 3))]
        + [("a", 1, True, 20, 0, 0, 0, 1), ("a", 2, True, 1, 0, 0, 0, 1)],
        "source_db string, order_key long, is_header boolean, at long, line_id long, branch_id long, cents long, batch_id long")
    assert _rows(order_status(events, 10)) == [("a", 1, 1, 7, 5, 15, 2, 200, 20, True)]
