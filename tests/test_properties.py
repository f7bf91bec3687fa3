"""Random small inputs (with NULLs, case variants and negatives) against a plain-Python brute force."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.support import assert_same_rows
from tillwise.operators import checks as checks_ops
from tillwise.operators import consolidate, enrich

# Invented stores, products and sheets for the generated rows.
STORES = ["A", "a", "B", None]
PRODUCTS = ["Menu", "menu", "Soup", "Tea ", "Cola", None]
TYPES = ["Alacarte", "Package", "Undefined"]
ALIASES = [(1, "menu", "Menu"), (2, "MENU", "Soup")]
CATALOGUE = [(1, "Menu", "Visitor", "Food", "Set", "A"), (2, "Soup", "Soup", "Food", "Bowl", "B"),
             (3, "cola", "Beverage", "Drink", "Cold", None)]
DIRECTORY = [(1, "a", "North", "OWN"), (2, "B", "South", None)]

line = st.tuples(
    st.sampled_from(STORES),
    st.sampled_from(TYPES),
    st.sampled_from([dt.date(2023, 6, 1), dt.date(2023, 6, 2)]),
    st.sampled_from(PRODUCTS),
    st.sampled_from([1, 2, 3, None]),
    st.sampled_from([12, 13]),
    st.one_of(st.none(), st.sampled_from([-1.0, 0.0, 1.0, 2.5])),
    st.one_of(st.none(), st.sampled_from([0.0, 3.25, 10.0])),
)
SCHEMA = ("store string, order_type string, business_date date, product string, check_id long, "
          "hour int, quantity double, sales double")


def _consolidate(rows):
    out = {}
    for r in rows:
        if any(v is None for v in r[:6]):
            continue
        q, s = out.get(r[:6], (0.0, 0.0))
        out[r[:6]] = (q + (r[6] or 0.0), s + (r[7] or 0.0))
    return out


def _first(sheet, key_index, key):
    for row in sorted(sheet):
        k = row[key_index]
        if k and k.lower() == key.lower():
            return row
    return None


def _checks(rows):
    by_check = {}
    for (store, otype, day, product, check, hour), (q, s) in _consolidate(rows).items():
        rule = _first([a for a in ALIASES if a[2]], 1, product)
        renamed = rule[2] if rule else product
        item = _first(CATALOGUE, 1, renamed)
        place = _first(DIRECTORY, 1, store)
        header = (store, otype, day, hour, place[3] if place else None,
                  place[2] if place else None)
        entry = by_check.setdefault(check, {"headers": [], "visitor": 0.0, "beverage": 0.0,
                                            "soup": 0.0, "sales": 0.0})
        entry["headers"].append(header)
        ptype = item[2] if item else None
        for name, label in (("visitor", "Visitor"), ("beverage", "Beverage"), ("soup", "Soup")):
            if ptype == label:
                entry[name] += q
        entry["sales"] += s

    def order(h):
        return tuple((v is not None, v if v is not None else 0) for v in h)

    return [(c, *min(e["headers"], key=order), e["visitor"], e["beverage"], e["soup"], e["sales"])
            for c, e in by_check.items()]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=0, max_size=25))
def test_consolidation_and_checks_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = consolidate.consolidate_lines(df).collect()
    want = [(*k, q, s) for k, (q, s) in _consolidate(rows).items()]
    assert_same_rows([tuple(r) for r in got], want, "consolidate")

    sheets = (spark.createDataFrame(ALIASES, "position int, old_name string, new_name string"),
              spark.createDataFrame(CATALOGUE, "position int, product string, product_type string,"
                                               " category string, product_group string,"
                                               " detail string"),
              spark.createDataFrame(DIRECTORY, "position int, store string, region string,"
                                               " own_fr string"))
    enriched = enrich.enrich_lines(consolidate.consolidate_lines(df), *sheets)
    rolled = checks_ops.checks(enriched).select(
        "check_id", "store", "order_type", "business_date", "hour", "own_fr", "region",
        "visitor", "beverage", "soup", "sales").collect()
    assert_same_rows([tuple(r) for r in rolled], _checks(rows), "checks")
