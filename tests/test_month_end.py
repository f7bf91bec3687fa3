"""Month-end runs: reports written per month, reruns replace one month, backfill resumes."""

import datetime as dt
import os
import shutil
import subprocess
import sys
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import TABLES, assert_same_rows, scale_dir
from tillwise import jobs
from tillwise.operators import checks as checks_ops
from tillwise.operators import consolidate, enrich, extract, mix, stores, visitors
from tillwise.plans import as_of, month_end
from tillwise.schemas import SALES_LINES
from tillwise.sinks import TEXT_OPTIONS, count_rows, month_path, read_month, write_group_files, write_month
from tillwise.sources import read_pos_tables
from tillwise.sources.till_database import TillDatabase, till_tables


@pytest.fixture(scope="module")
def folder():
    return scale_dir("sf0.001")


def _fresh():
    return tempfile.mkdtemp(prefix="run-")


def _direct_reports(spark, folder, year, month):
    t = read_pos_tables(spark, folder)
    lines = extract.monthly_extract(t.order_lines, t.order_headers, t.branches, year, month)
    enriched = enrich.enrich_lines(consolidate.consolidate_lines(lines), t.alias_rules,
                                   t.menu_catalog, t.store_directory)
    chk = checks_ops.checks(enriched)
    return {
        "product_mix": mix.product_mix(enriched).count(),
        "store_mix": mix.store_mix(enriched).count(),
        "store_summary": stores.store_summary(chk).count(),
        "visitor_summary": visitors.visitor_summary(chk).count(),
        "hourly_visitors": visitors.hourly_visitors(chk).count(),
    }


def test_month_end_run_writes_five_reports(spark, folder):
    out = _fresh()
    rows = {r["report"]: r["row_count"]
            for r in month_end.month_end_run(spark, folder, 2023, 6, out).collect()}
    assert rows == _direct_reports(spark, folder, 2023, 6)
    snapshot = read_month(spark, f"{out}/extract", 2023, 6, SALES_LINES, fmt="csv")
    t = read_pos_tables(spark, folder)
    direct = extract.monthly_extract(t.order_lines, t.order_headers, t.branches, 2023, 6)
    assert snapshot.exceptAll(direct).count() == 0 and direct.exceptAll(snapshot).count() == 0
    hourly = os.listdir(month_path(f"{out}/hourly_visitors", 2023, 6))
    assert any(name.startswith("day_group=") for name in hourly)
    for group in [g for g in hourly if g.startswith("day_group=")]:
        types = os.listdir(os.path.join(month_path(f"{out}/hourly_visitors", 2023, 6), group))
        assert "order_type=Total" in types
        for t_dir in [d for d in types if d.startswith("order_type=")]:
            files = [f for f in os.listdir(os.path.join(month_path(
                f"{out}/hourly_visitors", 2023, 6), group, t_dir)) if f.endswith(".csv")]
            assert len(files) == 1


def test_rerun_replaces_only_its_month(spark, folder):
    out = _fresh()
    month_end.month_end_run(spark, folder, 2023, 6, out)
    month_end.month_end_run(spark, folder, 2023, 7, out)
    july = spark.read.parquet(month_path(f"{out}/product_mix", 2023, 7)).count()
    first = spark.read.parquet(month_path(f"{out}/product_mix", 2023, 6)).count()
    month_end.month_end_run(spark, folder, 2023, 6, out)
    assert spark.read.parquet(month_path(f"{out}/product_mix", 2023, 6)).count() == first
    assert spark.read.parquet(month_path(f"{out}/product_mix", 2023, 7)).count() == july
    stored = spark.read.parquet(f"{out}/product_mix")
    assert stored.where((F.col("year") == 2023) & (F.col("month") == 6)).count() == first


def test_unknown_product_blocks_the_month(spark, folder):
    # A copy of the small tables with one catalogue entry removed, made for this test.
    work = _fresh()
    for t in TABLES:
        if t != "menu_catalog":
            shutil.copy(os.path.join(folder, f"{t}.parquet"), work)
    catalogue = spark.read.parquet(os.path.join(folder, "menu_catalog.parquet"))
    sold = jobs.enriched_lines(spark, folder).where(
        (F.year("business_date") == 2023) & (F.month("business_date") == 6)
        & F.col("product_type").isNotNull()).select("product").first()["product"]
    (catalogue.where(F.lower("product") != sold.lower()).coalesce(1).write
     .parquet(os.path.join(work, "menu_catalog.parquet")))
    out = _fresh()
    rows = month_end.month_end_run(spark, work, 2023, 6, out).collect()
    assert [r["report"] for r in rows] == ["unmatched_products"] and rows[0]["row_count"] >= 1
    names = [r[0] for r in spark.read.parquet(
        month_path(f"{out}/unmatched_products", 2023, 6)).collect()]
    assert sold in names
    assert not os.path.exists(month_path(f"{out}/product_mix", 2023, 6))


def test_backfill_resumes_without_duplicates(spark, folder):
    out = _fresh()
    month_end.month_end_run(spark, folder, 2023, 3, out)
    resumed = sorted(tuple(r) for r in
                     month_end.backfill_month_reports(spark, folder, out).collect())
    fresh = sorted(tuple(r) for r in
                   month_end.backfill_month_reports(spark, folder, _fresh()).collect())
    assert resumed == fresh
    again = sorted(tuple(r) for r in
                   month_end.backfill_month_reports(spark, folder, out).collect())
    assert again == fresh
    months = {(r[0], r[1]) for r in fresh}
    assert len(fresh) == sum(5 if any(x[2] != "unmatched_products" for x in fresh
                                      if (x[0], x[1]) == m) else 1 for m in months)


def test_backfill_writes_what_single_runs_write_and_redoes_changed_months(spark, folder):
    some = _copy_without(spark, folder, "order_lines", "line_ts < '2023-05-20' OR line_ts >= '2023-08-10'")
    out = _fresh()
    rows = sorted(tuple(r) for r in month_end.backfill_month_reports(spark, some, out).collect())
    months = sorted({r[:2] for r in rows})
    assert months == [(2023, m) for m in (5, 6, 7, 8)]
    for year, month in months:
        single = _fresh()
        want = month_end.month_end_run(spark, some, year, month, single).collect()
        assert sorted(r[2:] for r in rows if r[:2] == (year, month)) == sorted(map(tuple, want))
        for report in [r.report for r in want]:
            fmt = "csv" if report == "hourly_visitors" else "parquet"
            got, ref = (spark.read.format(fmt).options(**TEXT_OPTIONS if fmt == "csv" else {}).load(
                month_path(f"{root}/{report}", year, month)) for root in (out, single))
            # A store mix of several months also has columns, all zero, for stores without sales in the month.
            extra = [c for c in got.columns if c not in ref.columns]
            assert report == "store_mix" or not extra
            assert not extra or got.where(" OR ".join(f"`{c}` <> 0" for c in extra)).count() == 0
            names = [f"`{c}`" for c in ref.columns]
            assert_same_rows(*([tuple(r) for r in f.select(*names).collect()] for f in (got, ref)))
    files = {m: sorted(os.listdir(month_path(f"{out}/extract_lines", *m))) for m in months}
    more = _copy_without(spark, folder, "order_lines", "line_ts < '2023-05-20' OR line_ts >= '2023-08-11'")
    again = sorted(tuple(r) for r in month_end.backfill_month_reports(spark, more, out).collect())
    redone = {m for m in months if sorted(os.listdir(month_path(f"{out}/extract_lines", *m))) != files[m]}
    assert redone == {(2023, 8)} and {r[:2] for r in again} == set(months)
    fresh = month_end.backfill_month_reports(spark, more, _fresh()).collect()
    assert again == sorted(tuple(r) for r in fresh)


def test_export_run_counts_whole_export(spark, folder):
    out = _fresh()
    rows = {r["report"]: r["row_count"]
            for r in month_end.month_end_run_from_export(spark, folder, 2023, 6, out).collect()}
    t = read_pos_tables(spark, folder)
    lines = consolidate.consolidate_lines(jobs.export_accepted_of(t))
    enriched = enrich.enrich_lines(lines, t.alias_rules, t.menu_catalog, t.store_directory)
    missing = enrich.unmatched_products(enriched, t.menu_catalog).count()
    if missing:
        assert rows == {"unmatched_products": missing}
        return
    chk = checks_ops.checks(enriched)
    assert rows == {
        "product_mix": mix.product_mix(enriched).count(),
        "store_mix": mix.store_mix(enriched).count(),
        "store_summary": stores.store_summary(chk).count(),
        "visitor_summary": 7,
        "hourly_visitors": visitors.hourly_visitors(chk).count(),
    }


def test_as_of_merges_equal_the_definition(spark, folder):
    out, t = _fresh(), read_pos_tables(spark, folder)
    close = extract.month_close(2023, 6)
    headers = t.order_headers
    moments = (dt.datetime(2023, 6, 10), dt.datetime(2023, 6, 25), close, close)
    for step, moment in enumerate(moments):
        # A third of the headers arrive only before the last merge.
        t._opened["order_headers"] = headers if step == 3 else headers.where(F.col("order_key") % 3 != 0)
        as_of.merge_synced_lines(spark, t, 2023, 6, moment, out)
    for moment in moments:
        stored = as_of.stored_extract(spark, out, 2023, 6, moment)
        expected = extract.monthly_extract(t.order_lines, headers, t.branches, 2023, 6, synced_by=moment)
        assert stored.count() == expected.count() > 0
        assert stored.exceptAll(expected).count() == 0


def _copy_without(spark, folder, table, rows):
    """A copy of the small tables with some rows of one table taken out, made for a test."""
    work = _fresh()
    for t in TABLES:
        if t != table:
            os.symlink(os.path.join(folder, f"{t}.parquet"), os.path.join(work, f"{t}.parquet"))
    spark.read.parquet(os.path.join(folder, f"{table}.parquet")).where(f"NOT ({rows})").write.parquet(
        os.path.join(work, f"{table}.parquet"))
    return work


def test_blocked_rerun_empties_reports_and_backfill_redoes_the_month(spark, folder):
    june = "date_format(line_ts, 'yyyy-MM') <> '2023-06'"
    good, out = _copy_without(spark, folder, "order_lines", june), _fresh()
    sold = jobs.enriched_lines(spark, good).where("product_type IS NOT NULL").first()["product"]
    bad = _copy_without(spark, good, "menu_catalog", f"lower(product) = lower('{sold}')")
    first = month_end.month_end_run(spark, good, 2023, 6, out).collect()
    assert len(first) == 5
    assert month_end.month_end_run(spark, bad, 2023, 6, out).collect()[0]["report"] == "unmatched_products"
    for name in ("product_mix", "store_mix", "store_summary", "visitor_summary"):
        assert spark.read.parquet(month_path(f"{out}/{name}", 2023, 6)).count() == 0
    left = month_path(f"{out}/hourly_visitors", 2023, 6)
    assert not [name for name in os.listdir(left) if name.startswith("day_group=")]
    redone = month_end.backfill_month_reports(spark, good, out).where("year = 2023 AND month = 6").collect()
    assert sorted(r["report"] for r in redone) == sorted(r["report"] for r in first)


def test_month_without_lines_writes_empty_reports(spark, folder):
    rows = {r["report"]: r["row_count"] for r in month_end.month_end_run(spark, folder, 2031, 1, _fresh()).collect()}
    assert rows["product_mix"] == rows["store_mix"] == 0 and len(rows) == 5


def test_text_extract_keeps_odd_names(spark, folder):
    # Store and product names made up to strain a text file.
    odd = ['a "quoted", name', "back\\slash\\", " blanks ", "line\nbreak", "cr\r\nlf", "", None]
    columns = [f.name for f in month_end.EXPORT_LINES]
    lines = spark.createDataFrame([(n, dt.date(2023, 6, 1), 12, str(i), "Alacarte", n, 1.0, 0.1 + i)
                                   for i, n in enumerate(odd)], month_end.EXPORT_LINES)
    root = _fresh()
    write_month(lines, root, 2023, 6, fmt="csv")
    back = read_month(spark, root, 2023, 6, month_end.EXPORT_LINES, fmt="csv")
    assert back.columns == columns
    assert sorted(map(repr, back.collect())) == sorted(map(repr, lines.collect()))


def test_run_from_text_equals_run_from_export(spark, folder):
    source = _fresh()
    spark.read.parquet(os.path.join(folder, "pos_export.parquet")).selectExpr(
        "product AS Product", "store AS Store", "business_date", "hour", "1 AS other", "check_id", "order_type",
        "quantity", "sales").write.options(**TEXT_OPTIONS).csv(f"{source}/lines")
    by_text = month_end.month_end_run_from_text(spark, f"{source}/lines", folder, 2023, 6, _fresh())
    by_table = month_end.month_end_run_from_export(spark, folder, 2023, 6, _fresh())
    assert sorted(map(tuple, by_text.collect())) == sorted(map(tuple, by_table.collect()))
    out = _fresh()
    with pytest.raises(AnalysisException):
        month_end.month_end_run_from_text(spark, f"{source}/none", folder, 2023, 6, out)
    assert not os.listdir(out)


def test_chain_run_joins_all_sources(spark, folder):
    out = _fresh()
    rows = {r["report"]: r for r in month_end.chain_month_end_run(spark, folder, 2023, 6, out).collect()}
    saved = read_month(spark, f"{out}/extract_lines", 2023, 6, month_end.EXPORT_LINES)
    t = read_pos_tables(spark, folder)
    own = extract.monthly_extract(t.order_lines, t.order_headers, t.branches, 2023, 6).count()
    sent = extract.business_month(jobs.export_accepted_of(t), 2023, 6).count()
    assert saved.count() == own + sent > own
    if len(rows) == 5:
        assert rows["product_mix"]["sales"] == pytest.approx(rows["store_mix"]["sales"], rel=0.2)
        assert rows["hourly_visitors"]["sales"] is None


def test_product_mix_by_month_equals_the_monthly_report(spark, folder):
    got = month_end.product_mix_by_month(spark, folder).where("year = 2023 AND month = 6").drop("year", "month")
    t = read_pos_tables(spark, folder)
    lines = extract.monthly_extract(t.order_lines, t.order_headers, t.branches, 2023, 6)
    want = mix.product_mix(enrich.enrich_lines(consolidate.consolidate_lines(lines), t.alias_rules, t.menu_catalog,
                                               t.store_directory))
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


RESTART = """
import sys, datetime as dt
from tillwise import build_session
from tillwise.plans import month_end
from tillwise.streaming import jobs
spark = build_session("local[2]", shuffle_partitions=2, extra_conf={"spark.checkpoint.dir": sys.argv[2]})
print("ROWS", month_end.month_extract_as_of(spark, sys.argv[1], as_of=dt.datetime(2023, 6, int(sys.argv[3]))).count(),
      jobs.stream_clean_order_lines(spark, sys.argv[1]).count())
"""


def test_a_second_application_finds_what_the_first_stored(spark, folder):
    shared = _fresh()
    rows = []
    for day in ("20", "10", "20"):
        out = subprocess.run([sys.executable, "-c", RESTART, folder, shared, day], capture_output=True, text=True,
                             timeout=300, check=True)
        rows.append(out.stdout.rpartition("ROWS")[2].split())
    assert rows[0] == rows[2] and int(rows[1][0]) < int(rows[0][0]) and rows[1][1] == rows[0][1]
    stream = [d for d in os.listdir(shared) if d.startswith("stream_clean")]
    batches = os.listdir(os.path.join(shared, stream[0], os.listdir(os.path.join(shared, stream[0]))[0], "lines"))
    assert len(stream) == 1 and batches == ["batch_id=0"]


def test_rerun_hourly_report_drops_groups_that_no_longer_occur(spark, tmp_path):
    schema = "day_group string, order_type string, hour int, visitors double"
    rows = [("Friday", "Alacarte", 12, 3.0), ("Friday", "Undefined", 13, 1.0), ("Weekend", "Package", 9, 2.0)]
    groups = ("day_group", "order_type")
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "dynamic"
    path = write_group_files(spark.createDataFrame(rows, schema), str(tmp_path / "hourly"), groups, ("hour",))
    write_group_files(spark.createDataFrame(rows[:1], schema), path, groups, ("hour",))
    assert count_rows(spark, path, "csv") == 1
    assert os.listdir(os.path.join(path, "day_group=Friday")) == ["order_type=Alacarte"]


def test_run_from_database_frames_equals_the_run_from_tables(spark, folder):
    tables = read_pos_tables(spark, folder)
    databases = {}
    for name in ("pos_main", "pos_legacy"):
        own = F.col("source_db") == name
        lines = tables.order_lines.where(own).distinct().withColumnRenamed("line_ts", "OrderDateTime")
        headers = (tables.order_headers.where(own).distinct().withColumnRenamed("order_ts", "orderdatetime")
                   .withColumnRenamed("order_type_code", "OrderType").withColumn("Till", F.lit(1)))
        databases[name] = TillDatabase(lines.drop("line_id", "synced_at"), headers, tables.branches)
    for month in (6, 7):
        given, own = _fresh(), _fresh()
        want = month_end.month_end_run(spark, folder, 2023, month, given).collect()
        got = month_end.month_end_run_from_databases(spark, databases, folder, 2023, month, own).collect()
        assert got == want
        for report in [r.report for r in want if r.report != "hourly_visitors"]:
            assert_same_rows(*([tuple(r) for r in spark.read.parquet(month_path(f"{root}/{report}", 2023, month)).collect()]
                               for root in (own, given)))
    twice = {"a": databases["pos_main"]._replace(lines=databases["pos_main"].lines.unionAll(databases["pos_main"].lines))}
    one, two = (till_tables(d, "a", extract.month_window(2023, 6))[0].distinct().count()
                for d in (databases["pos_main"], twice["a"]))
    assert two == 2 * one > 0
