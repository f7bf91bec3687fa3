"""Declared schemas of the inputs and of the shared intermediate relations."""

from __future__ import annotations

from pyspark.sql import types as T

ORDER_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("order_key", T.LongType()),
    T.StructField("branch_id", T.LongType()),
    T.StructField("line_ts", T.TimestampNTZType()),
    T.StructField("menu_item_text", T.StringType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("extended_price", T.DecimalType(18, 2)),
    T.StructField("line_deleted", T.IntegerType()),
    T.StructField("source_db", T.StringType()),
    T.StructField("synced_at", T.TimestampNTZType()),
])

ORDER_HEADERS = T.StructType([
    T.StructField("order_key", T.LongType()),
    T.StructField("source_db", T.StringType()),
    T.StructField("order_ts", T.TimestampNTZType()),
    T.StructField("order_type_code", T.IntegerType()),
    T.StructField("amount_due", T.DecimalType(18, 2)),
    T.StructField("sub_total", T.DecimalType(18, 2)),
    T.StructField("line_deleted", T.IntegerType()),
])

HEADER_SYNCS = T.StructType([
    T.StructField("order_key", T.LongType()),
    T.StructField("source_db", T.StringType()),
    T.StructField("synced_at", T.TimestampNTZType()),
])

BRANCHES = T.StructType([
    T.StructField("branch_id", T.LongType()),
    T.StructField("branch_name", T.StringType()),
])

# The stores' export is text throughout, bound by column name.
POS_EXPORT = T.StructType([
    T.StructField(name, T.StringType()) for name in
    ("store", "business_date", "hour", "check_id", "order_type", "product", "quantity", "sales")
])

ALIAS_RULES = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("old_name", T.StringType()),
    T.StructField("new_name", T.StringType()),
])

MENU_CATALOG = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("product", T.StringType()),
    T.StructField("product_type", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("product_group", T.StringType()),
    T.StructField("detail", T.StringType()),
])

STORE_DIRECTORY = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("store", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("own_fr", T.StringType()),
])

TABLE_SCHEMAS = {
    "order_lines": ORDER_LINES,
    "order_headers": ORDER_HEADERS,
    "header_syncs": HEADER_SYNCS,
    "branches": BRANCHES,
    "pos_export": POS_EXPORT,
    "alias_rules": ALIAS_RULES,
    "menu_catalog": MENU_CATALOG,
    "store_directory": STORE_DIRECTORY,
}

# Priced sales lines: the line-level input every report is built from.
SALES_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source_db", T.StringType()),
    T.StructField("store", T.StringType()),
    T.StructField("business_date", T.DateType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("check_id", T.LongType()),
    T.StructField("order_type", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("sales", T.DoubleType()),
])

CONSOLIDATION_KEYS = ("store", "order_type", "business_date", "product", "check_id", "hour")
