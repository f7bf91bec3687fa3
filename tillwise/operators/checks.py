"""Roll enriched lines up into customer checks and their baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions import COUNTED_TYPES
from tillwise.operators.common import sum_double, sum_if
from tillwise.operators.enrich import PRODUCT_ATTRIBUTES

HEADER_FIELDS = ("store", "order_type", "business_date", "hour", "own_fr", "region")
TYPE_COLUMNS = tuple(name for _, name in COUNTED_TYPES)
CHECK_COLUMNS = ("check_id", *HEADER_FIELDS, *TYPE_COLUMNS, "sales")


def checks(enriched: DataFrame, counted_types=COUNTED_TYPES, check_key: str = "check_id",
           by: tuple[str, ...] = ()) -> DataFrame:
    """One row per check: header, net sales and the quantity of each counted product type.

    The header fields come together from one line of the check, the smallest
    (store, order_type, business_date, hour, own_fr, region) tuple, so fields of
    conflicting lines never mix.  Sales cover every line, whatever its type.
    Enriched lines are already partitioned by check, so this needs no shuffle.
    ``by`` names further columns, such as year and month, within which a check
    number stands for one check.
    """
    # Hash-aggregate per check and header tuple first (almost always one
    # tuple per check), so the struct minimum, which Spark evaluates with a
    # sort-based aggregate, only sorts check-grain rows.
    types = [sum_if(F.col("product_type") == label, "quantity").alias(name)
             for label, name in counted_types]
    keys = [*by, check_key]
    fields = [f for f in HEADER_FIELDS if f not in by]
    per_header = enriched.groupBy(*keys, *fields).agg(
        *types, sum_double("sales").alias("sales"))
    header = F.min(F.struct(*fields)).alias("header")
    rolled = per_header.groupBy(*keys).agg(
        header, *[F.sum(name).alias(name) for _, name in counted_types],
        F.sum("sales").alias("sales"))
    return rolled.select(*keys, *[F.col(f"header.{f}").alias(f) for f in fields],
                         *[name for _, name in counted_types], "sales")


BASKET_COLUMNS = ("check_id", "product", *PRODUCT_ATTRIBUTES, "quantity", "sales")


def check_baskets(enriched: DataFrame) -> DataFrame:
    """One row per check and renamed product: its attributes and summed quantity and sales.

    Attributes are looked up from the product name, so grouping by them as
    well as the product keeps the aggregate hash-based without changing groups.
    """
    keys = ("check_id", "product", *PRODUCT_ATTRIBUTES)
    return (enriched.groupBy(*keys)
            .agg(sum_double("quantity").alias("quantity"), sum_double("sales").alias("sales")))
