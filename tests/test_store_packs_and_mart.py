"""The stores' own month-end packs, and the tables behind the dashboards."""

import os

import pytest
from pyspark.sql import functions as F

from tests.support import TABLES, assert_same_rows, scale_dir
from tillwise import jobs
from tillwise.operators import checks as checks_ops
from tillwise.operators import consolidate, enrich, extract, mix, stores, visitors
from tillwise.plans.sales_mart import broken_links, sales_mart
from tillwise.plans.store_packs import store_month_packs
from tillwise.sinks import TEXT_OPTIONS, month_path
from tillwise.sources import read_pos_tables


@pytest.fixture(scope="module")
def sellable(spark, tmp_path_factory):
    """The small tables with only those lines whose product the catalogue has, so that no month is blocked."""
    given, work = scale_dir("sf0.001"), str(tmp_path_factory.mktemp("tables"))
    known = jobs.enriched_lines(spark, given).where("product_type IS NOT NULL").select(
        F.col("sold_as").alias("menu_item_text")).distinct()
    for name in TABLES:
        if name != "order_lines":
            os.symlink(os.path.join(given, f"{name}.parquet"), os.path.join(work, f"{name}.parquet"))
    (spark.read.parquet(os.path.join(given, "order_lines.parquet")).join(known, "menu_item_text", "left_semi")
     .write.parquet(os.path.join(work, "order_lines.parquet")))
    return work


def test_each_store_gets_the_reports_of_its_own_lines(spark, sellable, tmp_path):
    rows = [tuple(r) for r in store_month_packs(spark, sellable, 2023, 6, str(tmp_path)).collect()]
    t = read_pos_tables(spark, sellable)
    lines = extract.monthly_extract(t.order_lines, t.order_headers, t.branches, 2023, 6)
    enriched = enrich.enrich_lines(consolidate.consolidate_lines(lines), t.alias_rules, t.menu_catalog,
                                   t.store_directory).cache()
    names = sorted(r[0] for r in enriched.select("store").distinct().collect())
    assert sorted({r[0] for r in rows}) == names and len(rows) == 4 * len(names) > 20
    for store in (names[0], names[len(names) // 2], names[-1]):
        own = enriched.where(F.col("store") == store)
        checks = checks_ops.checks(own)
        frames = {"product_mix": mix.product_mix(own), "store_summary": stores.store_summary(checks),
                  "visitor_summary": visitors.visitor_summary(checks), "hourly_visitors": visitors.hourly_visitors(checks)}
        counts = {r[1]: r[2] for r in rows if r[0] == store}
        for name, frame in frames.items():
            want = [tuple(r) for r in frame.collect()]
            assert counts[name] == len(want)
            path = month_path(f"{tmp_path}/{name}", 2023, 6)
            schema = mix.product_mix(enriched, ("store",)).schema if name == "product_mix" else None
            saved = {"product_mix": schema, "store_summary": frame.schema}.get(name)
            packs = [d for d in os.listdir(path) if d.startswith("pack=")]
            assert len(packs) == sum(r[1] == name and r[2] > 0 for r in rows)
            if saved:
                got = spark.read.schema(saved).options(**TEXT_OPTIONS).csv(path).where(F.col("store") == store)
                assert_same_rows([tuple(r) for r in got.select(*frame.columns).collect()], want)
    totals = {name: sum(r[3] for r in rows if r[1] == name) for name in ("product_mix", "store_summary")}
    direct = stores.store_summary(checks_ops.checks(enriched, by=("store",))).agg(F.sum("total_sales")).first()[0]
    assert totals["store_summary"] == pytest.approx(direct) and totals["product_mix"] > 0


def test_blocked_packs_leave_none_of_an_earlier_run(spark, sellable, tmp_path):
    out = str(tmp_path)
    assert store_month_packs(spark, sellable, 2023, 6, out).count() > 20
    work = str(tmp_path / "tables")
    os.makedirs(work)
    for name in TABLES:
        if name != "menu_catalog":
            os.symlink(os.path.join(sellable, f"{name}.parquet"), os.path.join(work, f"{name}.parquet"))
    spark.read.parquet(os.path.join(sellable, "menu_catalog.parquet")).limit(3).write.parquet(f"{work}/menu_catalog.parquet")
    (row,) = store_month_packs(spark, work, 2023, 6, out).collect()
    names = spark.read.parquet(month_path(f"{out}/unmatched_products", 2023, 6)).count()
    assert tuple(row) == (None, "unmatched_products", names, None) and names > 0
    for name in ("product_mix", "store_summary", "visitor_summary", "hourly_visitors"):
        assert not [d for d in os.listdir(month_path(f"{out}/{name}", 2023, 6)) if d.startswith("pack=")]


def test_mart_holds_every_sale_once(spark, tmp_path):
    folder, out = scale_dir("sf0.001"), str(tmp_path)
    rows = {r["table_name"]: r for r in sales_mart(spark, folder, out).collect()}
    lines, checks = jobs.enriched_lines(spark, folder).cache(), jobs.checks(spark, folder)
    want = {"sales": lines.count(), "checks": checks.count(), "products": lines.select("product").distinct().count(),
            "stores": lines.select("store").distinct().count(),
            "days": lines.select("business_date").distinct().count()}
    assert {name: r["row_count"] for name, r in rows.items()} == want
    assert rows["sales"]["sales"] == pytest.approx(rows["checks"]["sales"]) and rows["days"]["sales"] is None
    again = sales_mart(spark, folder, out).collect()
    assert_same_rows([tuple(r) for r in again], [tuple(r) for r in rows.values()])
    tables = {name: spark.read.parquet(f"{out}/{name}") for name in want}
    assert broken_links(tables).count() == 0
    store = tables["stores"].first()["store"]
    twice = tables["stores"].unionByName(tables["stores"].where(F.col("store") == store))
    assert {(r["value"], r["matches"]) for r in broken_links({**tables, "stores": twice}).collect()} == {(store, 2)}
