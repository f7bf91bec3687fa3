"""Scalar building blocks, all built-in Spark expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A trading day starts at 06:00: orders before that belong to the previous day.
DAY_START_HOUR = 6

# Till order-type codes: 1-4 are dine-in kinds, 5 is package (takeaway);
# anything else, NULL included, is reported as Undefined.
ORDER_TYPE_CODES = {"Alacarte": (1, 2, 3, 4), "Package": (5,)}
UNDEFINED = "Undefined"

# Product types whose quantities a check counts, with their column names.
COUNTED_TYPES = (
    ("Visitor", "visitor"),
    ("Beverage", "beverage"),
    ("Starter", "starter"),
    ("Other", "other"),
    ("Soup", "soup"),
    ("Dessert", "dessert"),
    ("Hot Drink", "hot_drink"),
)

# Whole cell values of the stores' text export that mean "missing".
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A", "n/a")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def business_date(order_ts: str | Column, day_start_hour: int = DAY_START_HOUR) -> Column:
    """Calendar date of the order time shifted back by the day-start hour."""
    return F.to_date(_col(order_ts) - F.make_dt_interval(F.lit(0), F.lit(day_start_hour)))


def order_hour(order_ts: str | Column) -> Column:
    """Clock hour of the order time, not shifted."""
    return F.hour(_col(order_ts))


def decode_order_type(code: str | Column, codes: dict[str, tuple[int, ...]] | None = None,
                      undefined: str = UNDEFINED) -> Column:
    """Map a till order-type code to its reported order type."""
    codes = codes or ORDER_TYPE_CODES
    c = _col(code)
    expr = None
    for label, values in codes.items():
        cond = c.isin(*values)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(undefined))


def allocate_net_sales(price: str | Column, amount_due: str | Column,
                       sub_total: str | Column) -> Column:
    """Line price times amount due over subtotal, in doubles.

    The factor spreads order-level discounts and service over the lines; it
    is 0 when the subtotal is 0 or either amount is NULL.  A NULL price stays
    NULL.
    """
    due = _col(amount_due).cast("double")
    sub = _col(sub_total).cast("double")
    factor = F.coalesce(F.when(sub != 0, due / sub), F.lit(0.0))
    return _col(price).cast("double") * factor


def match_key(c: str | Column) -> Column:
    """Lookup key of a mapping sheet: Unicode lower case, nothing trimmed."""
    return F.lower(_col(c))


def day_group(d: str | Column) -> Column:
    """Weekday (Monday to Thursday), Friday or Weekend, of a business date."""
    wd = F.weekday(_col(d))  # Monday = 0
    return (F.when(wd <= 3, F.lit("Weekday"))
            .when(wd == 4, F.lit("Friday"))
            .otherwise(F.lit("Weekend")))


def party_size_bucket(visitor: str | Column, cap: int = 4) -> Column:
    """Index 0..cap for exactly that many visitors, cap+1 for more; NULL otherwise."""
    v = _col(visitor)
    expr = F.when(v > cap, F.lit(cap + 1))
    for k in range(cap + 1):
        expr = expr.when(v == k, F.lit(k))
    return expr


def safe_ratio(num: str | Column, den: str | Column, zero: Column | None = None) -> Column:
    """num / den as double; ``zero`` (default NULL) when den is 0 or NULL."""
    n = _col(num).cast("double")
    d = _col(den).cast("double")
    out = F.when(d != 0, n / d)
    return out if zero is None else F.coalesce(out, zero)
