"""Laws the chain keeps: totals are conserved and results do not depend on partitioning."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, scale_dir
from tillwise import jobs
from tillwise.operators import checks as checks_ops
from tillwise.operators import consolidate, enrich, visitors
from tillwise.sources import read_pos_tables


@pytest.fixture(scope="module")
def tables(spark):
    return read_pos_tables(spark, scale_dir("odd"))


@pytest.fixture(scope="module")
def lines(spark, tables):
    return jobs.sales_lines_of(tables).cache()


def _enrich(lines, t):
    return enrich.enrich_lines(consolidate.consolidate_lines(lines), t.alias_rules,
                               t.menu_catalog, t.store_directory)


def _totals(df):
    return df.agg(F.sum("quantity"), F.sum("sales")).first()


def test_consolidation_and_enrichment_conserve_totals(lines, tables):
    kept = lines.na.drop(subset=["store", "order_type", "business_date", "product", "check_id",
                                 "hour"])
    q_in, s_in = _totals(kept)
    q_c, s_c = _totals(consolidate.consolidate_lines(lines))
    q_e, s_e = _totals(_enrich(lines, tables))
    assert q_c == pytest.approx(q_in) and s_c == pytest.approx(s_in)
    assert q_e == pytest.approx(q_in) and s_e == pytest.approx(s_in)


def test_baskets_add_up_to_checks(lines, tables):
    enriched = _enrich(lines, tables)
    basket_sales = checks_ops.check_baskets(enriched).groupBy("check_id").agg(
        F.sum("sales").alias("b"))
    joined = checks_ops.checks(enriched).join(basket_sales, "check_id")
    assert joined.where(F.abs(F.col("sales") - F.col("b")) > 1e-6).count() == 0


def test_hourly_total_is_sum_of_types(lines, tables):
    hourly = visitors.hourly_visitors(checks_ops.checks(_enrich(lines, tables)))
    totals = hourly.where(F.col("order_type") == "Total")
    summed = (hourly.where(F.col("order_type") != "Total")
              .groupBy("day_group", "hour").agg(F.sum("visitor").alias("s")))
    joined = totals.join(summed, ["day_group", "hour"], "full")
    assert joined.where(F.abs(F.col("visitor") - F.col("s")) > 1e-9).count() == 0
    assert joined.where(F.col("visitor").isNull() | F.col("s").isNull()).count() == 0


def test_checks_ignore_partitioning_and_order(lines, tables):
    base = checks_ops.checks(_enrich(lines, tables)).collect()
    shuffled = lines.repartition(7, F.rand(3)).orderBy(F.rand(5))
    again = checks_ops.checks(_enrich(shuffled, tables)).collect()
    assert_same_rows([tuple(r) for r in again], [tuple(r) for r in base], "checks")


def test_later_duplicate_sheet_rule_changes_nothing(spark, lines, tables):
    rules = tables.alias_rules
    first = rules.orderBy("position").first()
    # A made-up later rule repeating the first key in upper case with another target.
    extra = spark.createDataFrame([(10_000, first["old_name"].upper(), "Something Else")],
                                  rules.schema)

    class Sheets:
        alias_rules = rules.unionByName(extra)
        menu_catalog = tables.menu_catalog
        store_directory = tables.store_directory

    base = _enrich(lines, tables).collect()
    again = _enrich(lines, Sheets).collect()
    assert_same_rows([tuple(r) for r in again], [tuple(r) for r in base], "enriched")
