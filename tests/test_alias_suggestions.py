"""The closest catalogue name equals a comparison of all pairs, on names made up for the test."""

import random

from tests.support import scale_dir
from tillwise import jobs
from tillwise.operators.alias_suggestions import nearest_products


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, diagonal + (x != y))
    return row[-1]


def comparable(name):
    return " ".join(w for w in name.lower().split(" ") if w)


def closest(name, catalogue):
    best = min(((edits(comparable(name), comparable(p)), at, p) for at, p in catalogue), default=(None, None, None))
    return name, best[2], best[0]


def test_equals_all_pairs(spark):
    rng = random.Random(3)
    word = lambda n: "".join(rng.choice("aábc") for _ in range(n))
    products = [" ".join(word(rng.randint(1, 6)) for _ in range(rng.randint(1, 3))) for _ in range(40)]
    catalogue = list(enumerate([*products, products[4].upper(), "  Lentil   Soup ", "lentil soup", "", "x" * 160]))
    names = {word(rng.randint(1, 14)) for _ in range(60)} | {p[:2] + "z" + p[3:] for p in products} | {
        "LENTIL SOUP", "lentil  soop", "", " ", "z", "qqqqqqqq", "w" * 40, "x" * 150, products[7] + " "}
    sold = spark.createDataFrame([(n,) for n in sorted(names)], "product string")
    got = nearest_products(sold, spark.createDataFrame(catalogue, "position int, product string")).collect()
    assert {tuple(r) for r in got} == {closest(n, catalogue) for n in names} and len(got) == len(names)
    # All products are much longer, and no letter agrees.
    far = [(1, "abcdefghijkl"), (2, "abcdefghijk")]
    got = nearest_products(sold, spark.createDataFrame(far, "position int, product string")).collect()
    assert {tuple(r) for r in got} == {closest(n, far) for n in names}


def test_empty_catalogue(spark):
    got = nearest_products(spark.createDataFrame([("soup",)], "product string"),
                           spark.createDataFrame([], "position int, product string")).collect()
    assert [tuple(r) for r in got] == [("soup", None, None)]


def test_suggestions_cover_the_blocking_names(spark):
    folder = scale_dir("sf0.01")
    got = jobs.alias_rule_suggestions(spark, folder).collect()
    enriched = jobs.enriched_lines(spark, folder)
    catalogue = [(r.position, r.product) for r in jobs.effective_menu_catalog(spark, folder).collect()]
    lines = {}
    for r in enriched.collect():
        lines.setdefault(r["product"], []).append(r)
    assert {r["product"] for r in got} == {r[0] for r in jobs.unmatched_products(spark, folder).collect()}
    for r in got:
        assert tuple(r)[:3] == closest(r["product"], catalogue)
        own = lines[r["product"]]
        assert r.months == len({(x.business_date.year, x.business_date.month) for x in own})
        assert abs(r.sales - sum(x.sales for x in own)) < 1e-6 * max(1, abs(r.sales))
