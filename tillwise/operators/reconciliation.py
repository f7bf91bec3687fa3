"""Every order line of each month, counted once, with the reason why reports leave it out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions import allocate_net_sales, business_date
from tillwise.operators.common import sum_double
from tillwise.operators.enrich import (
    PRODUCT_ATTRIBUTES,
    attach_store_attributes,
    classify_products,
    rename_products,
)
from tillwise.operators.extract import HEADER_COLUMNS, LINE_COLUMNS, in_month_window
from tillwise.operators.mappings import effective_menu_catalog


def _live(flag: str) -> Column:
    return F.coalesce(F.col(flag) == 0, F.lit(False))


def lines_with_outcome(order_lines: DataFrame, order_headers: DataFrame, branches: DataFrame,
                       alias_rules: DataFrame, menu_catalog: DataFrame, store_directory: DataFrame) -> DataFrame:
    """All distinct order lines with the month they belong to and their first reason to drop out.

    The path is that of the sales lines, with outer joins: one shuffle of
    lines and headers by order key, then the small tables.
    """
    lines = (order_lines.select(*LINE_COLUMNS, "line_ts", "line_deleted").repartition("order_key").distinct())
    headers = (order_headers.select("order_key", F.struct(*HEADER_COLUMNS, "line_deleted").alias("header"))
               .repartition("order_key").groupBy("order_key").agg(F.collect_set("header").alias("headers")))
    own = F.filter(F.coalesce("headers", F.array()), lambda h: h["source_db"] == F.col("source_db"))
    stores = branches.select("branch_id", F.col("branch_name").alias("store"))
    known = effective_menu_catalog(menu_catalog).select(F.col("match_key").alias("known_product"))
    found = (lines.join(headers, "order_key", "left").withColumn("header", F.get(own, F.lit(0)))
             .join(stores, "branch_id", "left").withColumnRenamed("menu_item_text", "product"))
    found = attach_store_attributes(classify_products(rename_products(found, alias_rules), menu_catalog),
                                    store_directory)
    found = found.join(known, F.lower("product") == F.col("known_product"), "left")
    day = business_date("header.order_ts")
    incomplete = F.lit(False)
    for c in ("own_fr", *PRODUCT_ATTRIBUTES):
        incomplete = incomplete | F.col(c).isNull()
    outcome = (F.when(F.col("header").isNull(), "no_header")
               .when(~_live("line_deleted") | ~_live("header.line_deleted"), "deleted")
               .when(F.col("store").isNull(), "unknown_branch")
               .when(F.col("sold_as").isNull(), "no_product")
               .when(~in_month_window("line_ts", day), "outside_window")
               .when(F.col("known_product").isNull(), "unmatched_product")
               .when(incomplete, "not_in_mixes").otherwise("reported"))
    sales = allocate_net_sales("extended_price", "header.amount_due", "header.sub_total")
    return found.select(F.coalesce(day, business_date("line_ts")).alias("business_date"), outcome.alias("outcome"),
                        "extended_price", sales.alias("sales"))


def month_close_reconciliation(*tables: DataFrame) -> DataFrame:
    """Per month and outcome: lines, their price, and their share of net sales.

    ``tables`` are those of :func:`lines_with_outcome`.  Lines that never
    become sales lines (no live header, or an unknown branch) have no sales.
    """
    sold = ~F.col("outcome").isin("no_header", "deleted", "unknown_branch")
    price = F.coalesce(F.sum("extended_price"), F.lit(0)).cast("decimal(28,2)")
    return (lines_with_outcome(*tables)
            .groupBy(F.year("business_date").alias("year"), F.month("business_date").alias("month"), "outcome")
            .agg(F.count("*").alias("lines"), price.alias("price"), sum_double(F.when(sold, F.col("sales"))).alias("sales")))
