"""A small hand-worked month: 14 sales lines, three sheets, every report checked by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillwise.operators import checks as checks_ops
from tillwise.operators import consolidate, enrich, mix, stores, visitors
from tillwise.operators.export import accepted_rows, with_parsed_columns

# Invented store, product and check values, made up for this test.
EXPORT_ROWS = [
    ("A", "2023-06-01", "12", "1", "Alacarte", "Menu", "1", "100"),
    ("A", "2023-06-01", "12", "1", "Alacarte", "Menu", "1", "100"),
    ("A", "2023-06-01", "12", "1", "Alacarte", "coke", "2", "20"),
    ("A", "2023-06-01", "12", "1", "Alacarte", "Soup", "1", "30"),
    ("A", "2023-06-02", "1", "2", "Package", "Menu", "5", "500"),
    ("A", "2023-06-02", "1", "2", "Package", "Soup", "1", "30"),
    ("A", "2023-06-02", "1", "2", "Package", "Bag", "1", "2"),
    ("B", "2023-06-03", "19", "3", "Package", "Menu", "6", "600"),
    ("B", "2023-06-03", "19", "3", "Package", "Soup", "2", "60"),
    ("B", "2023-06-03", "19", "3", "Package", "COLA", "1", "10"),
    ("C", "2023-06-05", "12", "4", "Alacarte", "Menu", "2.5", "250"),
    ("D", "2023-06-04", "20", "5", "Undefined", "Tea", "1", "5"),
    ("A", "2023-06-01", "12", "", "Alacarte", "Menu", "9", "900"),
    ("A", "2023-06-01", "15", "6", "Undefined", "Tea", "2", "10"),
]
EXPORT_COLS = "store string, business_date string, hour string, check_id string, " \
              "order_type string, product string, quantity string, sales string"
ALIASES = [(1, "Coke", "Cola"), (2, "COKE", "Tea"), (3, None, "Tea")]
CATALOGUE = [
    (1, "Menu", "Visitor", "Food", "Set", "Adult"),
    (2, "Cola", "Beverage", "Drink", "Cold", "Can"),
    (3, "Soup", "Soup", "Food", "Bowl", "Lentil"),
    (4, "Tea", "Hot Drink", "Drink", "Hot", "Glass"),
    (5, "Bag", "Packaging", "Misc", "Misc", None),
    (6, "cola", "Dessert", "Food", "Sweet", "Float"),
]
DIRECTORY = [(1, "a", "North", "OWN"), (2, "b", "South", "FR"), (3, "c", "South", "JV")]


@pytest.fixture(scope="module")
def sheets(spark):
    return (
        spark.createDataFrame(ALIASES, "position int, old_name string, new_name string"),
        spark.createDataFrame(CATALOGUE, "position int, product string, product_type string, "
                                         "category string, product_group string, detail string"),
        spark.createDataFrame(DIRECTORY, "position int, store string, region string, "
                                         "own_fr string"),
    )


@pytest.fixture(scope="module")
def enriched(spark, sheets):
    raw = spark.createDataFrame(EXPORT_ROWS, EXPORT_COLS)
    lines = consolidate.consolidate_lines(accepted_rows(with_parsed_columns(raw)))
    return enrich.enrich_lines(lines, *sheets).cache()


@pytest.fixture(scope="module")
def checks(enriched):
    return checks_ops.checks(enriched).cache()


def _by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_consolidation_merges_and_drops(spark):
    raw = spark.createDataFrame(EXPORT_ROWS, EXPORT_COLS)
    assert consolidate.consolidate_lines(accepted_rows(with_parsed_columns(raw))).count() == 12


def test_checks(checks):
    got = _by(checks, "check_id")
    expected = {
        "1": ("A", "OWN", "Alacarte", 2, 2, 1, 0, 250),
        "2": ("A", "OWN", "Package", 5, 0, 1, 0, 532),
        "3": ("B", "FR", "Package", 6, 1, 2, 0, 670),
        "4": ("C", "JV", "Alacarte", 2.5, 0, 0, 0, 250),
        "5": ("D", None, "Undefined", 0, 0, 0, 1, 5),
        "6": ("A", "OWN", "Undefined", 0, 0, 0, 2, 10),
    }
    assert set(got) == set(expected)
    for cid, (store, own, otype, vis, bev, soup, hot, sales) in expected.items():
        row = got[cid]
        assert (row["store"], row["own_fr"], row["order_type"]) == (store, own, otype)
        assert (row["visitor"], row["beverage"], row["soup"], row["hot_drink"]) == \
               (vis, bev, soup, hot)
        assert row["sales"] == pytest.approx(sales)
        assert row["starter"] == row["other"] == row["dessert"] == 0


def test_product_mix(enriched):
    got = _by(mix.product_mix(enriched), "product")
    assert set(got) == {"COLA", "Cola", "Menu", "Soup", "Tea"}
    menu = got["Menu"]
    assert (menu["own_alacarte_quantity"], menu["fr_alacarte_quantity"],
            menu["total_alacarte_quantity"]) == (2, 0, 4.5)
    assert (menu["own_package_sales"], menu["fr_package_sales"],
            menu["total_package_sales"]) == (500, 600, 1100)
    assert got["COLA"]["fr_package_quantity"] == 1
    assert got["Cola"]["own_alacarte_sales"] == 20
    assert all(v == 0 for k, v in got["Tea"].items() if k.endswith(("quantity", "sales")))


def test_store_mix(enriched):
    wide = mix.store_mix(enriched)
    assert [c for c in wide.columns if c.startswith("quantity_")] == \
           ["quantity_A", "quantity_B", "quantity_C"]
    rows = {(r["product"], r["order_type"]): r for r in wide.collect()}
    assert len(rows) == 7
    assert (rows[("Menu", "Alacarte")]["quantity_A"], rows[("Menu", "Alacarte")]["quantity_C"]) \
        == (2, 2.5)
    assert rows[("Tea", "Undefined")]["sales_A"] == 10
    assert rows[("COLA", "Package")]["sales_B"] == 10


def test_store_summary(checks):
    got = _by(stores.store_summary(checks), "store")
    a, b, c, d = got["A"], got["B"], got["C"], got["D"]
    assert (a["alacarte_days_open"], a["package_days_open"]) == (1, 1)
    assert (a["daily_alacarte_visitor"], a["daily_package_visitor"], a["daily_visitors"]) == \
           (2, 5, 7)
    assert (a["total_sales"], a["total_check_count"], a["total_visitors_per_check_count"]) == \
           (782, 2, 3.5)
    assert b["daily_visitors"] is None and b["total_visitors"] == 6
    assert (c["own_fr"], c["daily_visitors"], c["total_visitors_per_check_count"]) == \
           ("JV", 2.5, 2.5)
    assert d["own_fr"] is None and d["total_check_count"] is None
    assert d["total_visitors_per_check_count"] == 0
    fixed = _by(stores.store_summary(checks, corrected=True), "store")
    assert [fixed[s]["daily_visitors"] for s in "ABCD"] == [3.5, 6, 2.5, 0]
    assert fixed["D"]["total_check_count"] == 0


def test_visitor_summary(checks):
    rows = visitors.visitor_summary(checks).collect()
    assert [r["visitor_count"] for r in rows] == ["0 Visitors", "1 Visitors", "2 Visitors",
                                                  "3 Visitors", "4 Visitors", "4+ Visitors",
                                                  "Total"]
    by = {r["visitor_count"]: r for r in rows}
    assert (by["0 Visitors"]["hot_drink"], by["2 Visitors"]["visitors"]) == (3, 2)
    assert (by["4+ Visitors"]["visitors"], by["4+ Visitors"]["soup"]) == (11, 3)
    assert (by["Total"]["visitors"], by["Total"]["beverage"], by["Total"]["soup"]) == (15.5, 3, 4)
    assert [by[k]["soup_beverage_perc"] for k in ("2 Visitors", "4+ Visitors", "Total")] == \
           [100, 0, 0]
    fixed = {r["visitor_count"]: r for r in visitors.visitor_summary(checks, True).collect()}
    assert fixed["4+ Visitors"]["soup_beverage_perc"] == 50
    assert fixed["Total"]["soup_beverage_perc"] == pytest.approx(200 / 3)


def test_hourly_visitors(checks):
    rows = {(r["day_group"], r["order_type"], r["hour"]): r["visitor"]
            for r in visitors.hourly_visitors(checks).collect()}
    assert rows == {
        ("Weekday", "Alacarte", 12): 4.5, ("Weekday", "Undefined", 15): 0,
        ("Weekday", "Total", 12): 4.5, ("Weekday", "Total", 15): 0,
        ("Friday", "Package", 1): 5, ("Friday", "Total", 1): 5,
        ("Weekend", "Package", 19): 6, ("Weekend", "Undefined", 20): 0,
        ("Weekend", "Total", 19): 6, ("Weekend", "Total", 20): 0,
    }


def test_gate_lists_renamed_unknowns(spark, sheets, enriched):
    aliases, catalogue, directory = sheets
    assert enrich.unmatched_products(enriched, catalogue).count() == 0
    # 'pop' is renamed to 'coke', which the catalogue lacks.
    more = aliases.union(spark.createDataFrame([(4, "pop", "coke")], aliases.schema))
    raw = spark.createDataFrame([("A", "2023-06-01", "12", "9", "Alacarte", "pop", "1", "1")],
                                EXPORT_COLS)
    lines = consolidate.consolidate_lines(accepted_rows(with_parsed_columns(raw)))
    renamed = enrich.enrich_lines(lines, more, catalogue, directory)
    assert [r["product"] for r in enrich.unmatched_products(renamed, catalogue).collect()] == \
           ["coke"]
    with pytest.raises(enrich.UnmatchedProductsError):
        enrich.require_catalogued(renamed, catalogue)


def test_trailing_blank_is_unknown(spark, sheets):
    aliases, catalogue, directory = sheets
    raw = spark.createDataFrame([("A", "2023-06-01", "12", "9", "Alacarte", "Tea ", "1", "1")],
                                EXPORT_COLS)
    lines = consolidate.consolidate_lines(accepted_rows(with_parsed_columns(raw)))
    renamed = enrich.enrich_lines(lines, aliases, catalogue, directory)
    assert enrich.unmatched_products(renamed, catalogue).count() == 1


def test_first_header_wins_on_reused_check(spark, sheets):
    raw = spark.createDataFrame(EXPORT_ROWS + [("B", "2023-06-01", "12", "1", "Alacarte",
                                                "Menu", "1", "1")], EXPORT_COLS)
    lines = consolidate.consolidate_lines(accepted_rows(with_parsed_columns(raw)))
    got = _by(checks_ops.checks(enrich.enrich_lines(lines, *sheets)), "check_id")
    assert got["1"]["store"] == "A" and got["1"]["visitor"] == 3


def test_day_start_and_hour(spark):
    from tillwise.functions import business_date, order_hour
    df = spark.createDataFrame([(dt.datetime(2023, 6, 1, 5, 59),), (dt.datetime(2023, 7, 1, 5, 59),)],
                               "ts timestamp_ntz")
    rows = df.select(business_date("ts").alias("d"), order_hour("ts").alias("h")).collect()
    assert [(r["d"], r["h"]) for r in rows] == [(dt.date(2023, 5, 31), 5),
                                                (dt.date(2023, 6, 30), 5)]


def test_net_sales_allocation(spark):
    from tillwise.functions import allocate_net_sales
    df = spark.createDataFrame([(40.0, 90.0, 100.0), (40.0, 90.0, 0.0), (40.0, None, 100.0)],
                               "p double, d double, s double")
    got = [r[0] for r in df.select(allocate_net_sales("p", "d", "s")).collect()]
    assert got == [36.0, 0.0, 0.0]


def test_order_types(spark):
    from tillwise.functions import decode_order_type
    df = spark.createDataFrame([(1,), (4,), (5,), (0,), (6,), (None,)], "c int")
    got = [r[0] for r in df.select(decode_order_type("c")).collect()]
    assert got == ["Alacarte", "Alacarte", "Package", "Undefined", "Undefined", "Undefined"]


def test_dotted_capital_i_folds_like_unicode(spark):
    from tillwise.functions import match_key
    df = spark.createDataFrame([("İlvora Square",)], "s string")
    assert df.select(match_key("s")).first()[0] == "İlvora Square".lower()


def test_day_groups(spark):
    from tillwise.functions import day_group
    days = [dt.date(2023, 6, d) for d in range(5, 12)]  # Monday to Sunday
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(day_group("d")).collect()]
    assert got == ["Weekday"] * 4 + ["Friday", "Weekend", "Weekend"]


def test_export_parse_rules(spark):
    # Made-up export cells exercising the missing-value tokens and parse rules.
    raw = spark.createDataFrame([
        ("S", "2024-02-30", "13", "1", "Alacarte", "X", "1", "1"),
        ("S", "2024-02-28", "13.0", "1", "Alacarte", "X", "2.0", "1.25"),
        ("S", "2024-02-28", "24", "1", "Alacarte", "X", "1", "1"),
        ("S", "NA", "nan", "", "Alacarte", "X", "N/A", "abc"),
    ], EXPORT_COLS)
    parsed = with_parsed_columns(raw)
    reasons = [r["reason"] for r in parsed.orderBy(F.col("hour")).collect()]
    assert sorted(reasons, key=str) == sorted([None, "bad_date", "bad_hour", "bad_sales"], key=str)
    ok = accepted_rows(parsed).first()
    assert (ok["hour"], ok["quantity"], ok["sales"]) == (13, 2.0, 1.25)
