"""The hand-kept mapping sheets: the rows that apply, and the rows that need fixing.

Each sheet is read top to bottom and the first row whose key matches, ignoring
case, wins; ``position`` stands for the sheet row order.  Picking the winner
is a ``min`` of a (position, ...) struct per case-folded key: an aggregate,
not a window, and it also stops join fan-out on the sold lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions import match_key


def _first_per_key(df: DataFrame, key: str, value_cols: tuple[str, ...]) -> DataFrame:
    best = F.min(F.struct("position", *value_cols)).alias("best")
    picked = (df.withColumn("match_key", match_key(key))
              .groupBy("match_key").agg(best))
    return picked.select("match_key", *[F.col(f"best.{c}").alias(c)
                                        for c in ("position", *value_cols)])


def _blank(c: str):
    return F.col(c).isNull() | (F.col(c) == "")


def effective_alias_rules(alias_rules: DataFrame) -> DataFrame:
    """First rename rule per case-folded old name; rules with a blank side are left out."""
    usable = alias_rules.where(~_blank("old_name") & ~_blank("new_name"))
    return _first_per_key(usable, "old_name", ("old_name", "new_name"))


def effective_menu_catalog(menu_catalog: DataFrame) -> DataFrame:
    """First catalogue row per case-folded product; blank attributes still count."""
    usable = menu_catalog.where(F.col("product").isNotNull())
    return _first_per_key(usable, "product",
                          ("product", "product_type", "category", "product_group", "detail"))


def effective_store_directory(store_directory: DataFrame) -> DataFrame:
    """First directory row per case-folded store name."""
    usable = store_directory.where(F.col("store").isNotNull())
    return _first_per_key(usable, "store", ("store", "region", "own_fr"))


SHEET_KEYS = (("alias_rules", "old_name"), ("menu_catalog", "product"),
              ("store_directory", "store"))


def mapping_table_issues(alias_rules: DataFrame, menu_catalog: DataFrame,
                         store_directory: DataFrame) -> DataFrame:
    """One row per sheet row and issue: blank_key, blank_target, shadowed, padded_key, chained."""
    sheets = {"alias_rules": alias_rules, "menu_catalog": menu_catalog,
              "store_directory": store_directory}
    parts = []
    for name, key in SHEET_KEYS:
        rows = sheets[name].select("position", F.col(key).alias("key_text"),
                                   *(["new_name"] if name == "alias_rules" else []))
        rows = rows.withColumn("map_table", F.lit(name))
        blank = F.col("key_text").isNull() | (F.col("key_text") == "")
        parts.append(rows.where(blank).withColumn("issue", F.lit("blank_key")))
        padded = F.col("key_text").rlike(r"^[ \t]|[ \t]$")
        parts.append(rows.where(padded).withColumn("issue", F.lit("padded_key")))
        keyed = rows.where(~blank).withColumn("mk", match_key("key_text"))
        winners = keyed.groupBy("mk").agg(F.min("position").alias("first_position"))
        shadowed = (keyed.join(winners, "mk")
                    .where(F.col("position") > F.col("first_position")))
        parts.append(shadowed.withColumn("issue", F.lit("shadowed")))
        if name == "alias_rules":
            no_target = F.col("new_name").isNull() | (F.col("new_name") == "")
            parts.append(rows.where(no_target).withColumn("issue", F.lit("blank_target")))
            olds = (rows.where(F.col("key_text").isNotNull())
                    .select(match_key("key_text").alias("target_key")).distinct())
            chained = (rows.where(F.col("new_name").isNotNull())
                       .withColumn("target_key", match_key("new_name"))
                       .join(olds, "target_key", "left_semi"))
            parts.append(chained.withColumn("issue", F.lit("chained")))
    cols = ["map_table", "position", "issue", "key_text"]
    return reduce(DataFrame.unionByName, [p.select(*cols) for p in parts])
