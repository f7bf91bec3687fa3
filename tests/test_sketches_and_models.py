"""Queries without a fixed answer, checked against exact counts, brute force or held-out data."""

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import scale_dir
from tillwise import jobs
from tillwise.operators import approx, baskets, forecast, mix, suggestions
from tillwise.sources import read_pos_tables


@pytest.fixture(scope="module")
def folder():
    return scale_dir("sf0.01")


@pytest.fixture(scope="module")
def all_checks(spark, folder):
    return jobs.checks(spark, folder).cache()


def test_distinct_checks_within_bounds(spark, folder):
    lines = jobs.sales_lines(spark, folder)
    exact = {(r["store"], r["y"], r["m"]): r["n"] for r in lines.groupBy(
        "store", F.year("business_date").alias("y"), F.month("business_date").alias("m"))
        .agg(F.count_distinct("check_id").alias("n")).collect()}
    got = approx.approx_distinct_checks(lines).collect()
    assert len(got) == len(exact)
    for r in got:
        n = exact[(r["store"], r["year"], r["month"])]
        if n < 100:
            assert r["checks"] == n
        else:
            assert abs(r["checks"] - n) <= 0.05 * n


def test_percentiles_are_near_rank(all_checks):
    got = {r["store"]: r for r in approx.approx_check_value_percentiles(all_checks).collect()}
    values = {}
    for r in all_checks.select("store", "sales").collect():
        values.setdefault(r["store"], []).append(r["sales"])
    for store, vals in values.items():
        vals = np.array(vals)
        n = len(vals)
        assert got[store]["checks"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[store][col]
            assert v in vals
            assert (vals <= v).sum() >= (q - 0.01) * n - 1e-9
            assert (vals >= v).sum() >= (1 - q - 0.01) * n - 1e-9


def test_top_products_follow_counts(spark, folder):
    lines = jobs.sales_lines(spark, folder)
    got = approx.top_product_spellings(lines).collect()
    counts = {}
    for r in lines.select(F.year("business_date").alias("y"), F.month("business_date").alias("m"),
                          "product").collect():
        key = (r["y"], r["m"])
        counts.setdefault(key, {}).setdefault(r["product"], 0)
        counts[key][r["product"]] += 1
    by_month = {}
    for r in got:
        by_month.setdefault((r["year"], r["month"]), []).append(r)
    assert set(by_month) == set(counts)
    for key, rows in by_month.items():
        exact = counts[key]
        n = sum(exact.values())
        rows.sort(key=lambda r: r["rank"])
        assert len(rows) == min(20, len(exact))
        twentieth = sorted(exact.values(), reverse=True)[len(rows) - 1]
        for r in rows:
            assert exact[r["product"]] >= twentieth - 0.001 * n
            assert abs(r["lines"] - exact[r["product"]]) <= 0.001 * n
        assert [r["lines"] for r in rows] == sorted((r["lines"] for r in rows), reverse=True)


def test_audit_sample(all_checks):
    sample = approx.audit_check_sample(all_checks, per_store=25, seed=3)
    sizes = {r["store"]: r["n"] for r in all_checks.groupBy("store").agg(
        F.count("*").alias("n")).collect()}
    drawn = {r["store"]: r["n"] for r in sample.groupBy("store").agg(
        F.count("*").alias("n")).collect()}
    assert drawn == {s: min(25, n) for s, n in sizes.items()}
    assert sample.exceptAll(all_checks).count() == 0
    again = approx.audit_check_sample(all_checks.repartition(3), per_store=25, seed=3)
    assert sorted(r[0] for r in sample.select("check_id").collect()) == \
           sorted(r[0] for r in again.select("check_id").collect())


def _brute_sets(item_sets, min_count):
    counts = {}
    for items in item_sets:
        for size in range(1, len(items) + 1):
            for combo in itertools.combinations(sorted(items), size):
                counts[combo] = counts.get(combo, 0) + 1
    return {k: v for k, v in counts.items() if v >= min_count}


def test_frequent_sets_match_brute_force(spark):
    # Small invented baskets; check 5 counts in n but holds no items.
    rows = [(1, "a", 1.0), (1, "b", 1.0), (1, "c", 1.0), (2, "a", 1.0), (2, "b", 2.0),
            (3, "a", 1.0), (3, "c", 0.0), (4, "b", 1.0), (4, "c", 1.0), (5, "x", 0.0)]
    b = spark.createDataFrame(rows, "check_id long, product string, quantity double")
    got = {tuple(r["items"]): r["checks"] for r in
           baskets.frequent_product_sets(b, min_support=0.4).collect()}
    sets = [{"a", "b", "c"}, {"a", "b"}, {"a"}, {"b", "c"}]
    assert got == _brute_sets(sets, math.ceil(0.4 * 5))
    pairs = {(r["product_a"], r["product_b"]): r for r in
             baskets.product_pair_affinity(b, min_checks=2).collect()}
    assert set(pairs) == {("a", "b"), ("b", "c")}
    ab = pairs[("a", "b")]
    assert (ab["pair_checks"], ab["checks_a"], ab["checks_b"]) == (2, 3, 3)
    assert ab["lift"] == pytest.approx(2 * 5 / 9)


def test_frequent_sets_subsets_listed(spark, folder):
    sets = {tuple(r["items"]): r["checks"]
            for r in jobs.frequent_product_sets(spark, folder).collect()}
    for items, n in sets.items():
        for size in range(1, len(items)):
            for sub in itertools.combinations(items, size):
                assert sets[sub] >= n


def test_forecast_beats_flat_average_on_held_out_weeks(spark, all_checks):
    daily = forecast.store_daily_visitors(all_checks).cache()
    end = daily.agg(F.max("business_date")).first()[0]
    cutoff = end - dt.timedelta(days=28)
    history = daily.where(F.col("business_date") <= F.lit(cutoff))
    predicted = forecast.forecast_daily_visitors(history, cutoff, horizon_days=28)
    actual = daily.where(F.col("business_date") > F.lit(cutoff))
    joined = predicted.join(actual.withColumnRenamed("business_date", "forecast_date"),
                            ["store", "forecast_date"], "left").fillna(0.0, ["visitors"])
    flat = history.groupBy("store").agg((F.sum("visitors") / F.lit(56.0)).alias("flat"))
    scored = joined.join(flat, "store", "left").fillna(0.0, ["flat"])
    err = scored.agg(F.avg(F.abs(F.col("forecast_visitors") - F.col("visitors"))).alias("m"),
                     F.avg(F.abs(F.col("flat") - F.col("visitors"))).alias("b")).first()
    assert err["m"] < err["b"]
    assert predicted.select("store").distinct().count() > 0


def test_type_suggestions_beat_majority_on_held_out_rows(spark, folder):
    catalogue = read_pos_tables(spark, folder).menu_catalog.where(
        F.col("product").isNotNull() & F.col("product_type").isNotNull())
    train = catalogue.where(F.col("position") % 2 == 0)
    test = catalogue.where(F.col("position") % 2 == 1)
    got = suggestions.suggest_types(test, train)
    scored = got.join(test.select("product", "product_type"), "product")
    accuracy = scored.agg(F.avg((F.col("suggested_type") == F.col("product_type"))
                                .cast("double"))).first()[0]
    top = train.groupBy("product_type").count().orderBy(F.desc("count")).first()["product_type"]
    majority = test.agg(F.avg((F.col("product_type") == top).cast("double"))).first()[0]
    assert accuracy > majority


def test_store_mix_round_trips_to_long_form(spark, folder):
    from tillwise.operators import mix
    enriched = jobs.enriched_lines(spark, folder)
    long = mix.store_product_sales(enriched).collect()
    wide = mix.store_mix(enriched).collect()
    keys = mix.STORE_MIX_KEYS
    cells = {}
    for r in long:
        cells[tuple(r[k] for k in keys) + (r["store"],)] = (r["quantity"], r["sales"])
    stores = sorted({r["store"] for r in long})
    assert len(wide) == len({k[:-1] for k in cells})
    for row in wide:
        key = tuple(row[k] for k in keys)
        for store in stores:
            q, s = cells.get(key + (store,), (0.0, 0.0))
            assert row[f"quantity_{store}"] == pytest.approx(q)
            assert row[f"sales_{store}"] == pytest.approx(s)


def test_forecast_of_a_new_and_of_a_closed_store(spark):
    # Two weeks at 100 visitors a day, and a store that traded only long ago.
    end = dt.date(2024, 6, 30)
    days = [("new", end - dt.timedelta(days=i), 100.0) for i in range(14)]
    days += [("old", end - dt.timedelta(days=300 + i), 50.0) for i in range(14)]
    daily = spark.createDataFrame(days, "store string, business_date date, visitors double")
    rows = forecast.forecast_daily_visitors(daily, end).collect()
    assert len(rows) == 56
    assert all(abs(r.forecast_visitors - 100) < 1e-6 for r in rows if r.store == "new")
    assert all(r.forecast_visitors < 1 for r in rows if r.store == "old")


def test_store_columns_never_clash():
    names = [suffix.lower() for _, suffix in mix.store_mix_columns(["A", "a", "a (2)", "A (2)", "b"])]
    assert len(set(names)) == 5
