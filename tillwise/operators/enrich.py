"""Rename sold products, attach product and store attributes, and gate unknown products.

The three lookups join on the case-folded key.  Spark broadcasts the sheets as
long as their files are small, so the lines keep their partitioning by check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions import match_key
from tillwise.operators.mappings import (
    effective_alias_rules,
    effective_menu_catalog,
    effective_store_directory,
)

PRODUCT_ATTRIBUTES = ("product_type", "category", "product_group", "detail")
STORE_ATTRIBUTES = ("own_fr", "region")


class UnmatchedProductsError(RuntimeError):
    """Raised when sold products are missing from the catalogue."""

    def __init__(self, count: int, saved_to: str | None = None):
        self.count = count
        self.saved_to = saved_to
        where = f"; list saved to {saved_to}" if saved_to else ""
        super().__init__(f"{count} sold product names are not in the catalogue{where}")


def rename_products(lines: DataFrame, alias_rules: DataFrame) -> DataFrame:
    """Keep the sold text as ``sold_as`` and rename ``product`` by the first matching rule, once."""
    rules = (effective_alias_rules(alias_rules)
             .select(F.col("match_key").alias("alias_key"), "new_name"))
    renamed = (lines.withColumnRenamed("product", "sold_as")
               .join(rules, match_key("sold_as") == F.col("alias_key"), "left"))
    return (renamed.withColumn("product", F.coalesce(F.col("new_name"), F.col("sold_as")))
            .drop("alias_key", "new_name"))


def classify_products(lines: DataFrame, menu_catalog: DataFrame) -> DataFrame:
    """Attach type, category, group and detail of the renamed product (NULL if unknown)."""
    catalog = (effective_menu_catalog(menu_catalog)
             .select(F.col("match_key").alias("product_key"),
                     *PRODUCT_ATTRIBUTES))
    return (lines.join(catalog, match_key("product") == F.col("product_key"), "left")
            .drop("product_key"))


def attach_store_attributes(lines: DataFrame, store_directory: DataFrame) -> DataFrame:
    """Attach ownership class and region of the store; an unknown store gets NULLs."""
    stores = (effective_store_directory(store_directory)
             .select(F.col("match_key").alias("store_key"), *STORE_ATTRIBUTES))
    return (lines.join(stores, match_key("store") == F.col("store_key"), "left")
            .drop("store_key"))


ENRICHED_COLUMNS = ("store", "order_type", "business_date", "sold_as", "check_id", "hour",
                    "product", "quantity", "sales", *PRODUCT_ATTRIBUTES, *STORE_ATTRIBUTES)


def enrich_lines(consolidated: DataFrame, alias_rules: DataFrame, menu_catalog: DataFrame,
                 store_directory: DataFrame) -> DataFrame:
    """Consolidated lines renamed and given product and store attributes (no gate)."""
    out = rename_products(consolidated, alias_rules)
    out = classify_products(out, menu_catalog)
    out = attach_store_attributes(out, store_directory)
    return out.select(*ENRICHED_COLUMNS)


def unmatched_lines(renamed: DataFrame, menu_catalog: DataFrame) -> DataFrame:
    """Lines whose renamed product has a name that is not catalogued, ignoring case."""
    keys = effective_menu_catalog(menu_catalog).select("match_key")
    return renamed.where(F.col("product").isNotNull()).join(
        keys, match_key("product") == F.col("match_key"), "left_anti")


def unmatched_products(enriched: DataFrame, menu_catalog: DataFrame) -> DataFrame:
    """Distinct renamed products, compared exactly, whose case-folded name is not catalogued."""
    return unmatched_lines(enriched.select("product"), menu_catalog).distinct()


def require_catalogued(enriched: DataFrame, menu_catalog: DataFrame,
                       save_unmatched=None) -> DataFrame:
    """Return ``enriched`` if every product is catalogued, else save the list and raise.

    ``save_unmatched`` is called with the unmatched-name DataFrame before the
    error is raised and may return where it was written.  The error holds the
    number of names, which tills may type in any number, not the names.
    """
    missing = unmatched_products(enriched, menu_catalog).persist()
    try:
        count = missing.count()
        if not count:
            return enriched
        raise UnmatchedProductsError(count, save_unmatched(missing) if save_unmatched else None)
    finally:
        missing.unpersist()


def product_alias_usage(enriched: DataFrame, alias_rules: DataFrame) -> DataFrame:
    """How often each effective rename rule fires (rules that never fire included)."""
    fired = (enriched.groupBy(match_key("sold_as").alias("match_key"))
             .agg(F.count("*").alias("rows_renamed"), F.sum("quantity").alias("quantity")))
    rules = effective_alias_rules(alias_rules)
    return (rules.join(fired, "match_key", "left")
            .select("position", "old_name", "new_name",
                    F.coalesce("rows_renamed", F.lit(0).cast("bigint")).alias("rows_renamed"),
                    F.coalesce("quantity", F.lit(0.0)).alias("quantity")))
