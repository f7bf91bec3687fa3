"""The closest catalogue name for every name that blocks a month-end run.

Names and products meet by shared pairs of neighbouring letters, never all
with all.  One edit changes at most two pairs, so the number of shared pairs
bounds the edit distance from below.  The product with the most shared pairs
gives a first distance; only products whose bound lies within it are compared
in full.  Names so short or so far away that no shared pair is needed meet
the products of each possible length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.common import sum_double
from tillwise.operators.enrich import unmatched_lines


def comparable(name: str | Column) -> Column:
    """Lower case, without outer spaces, inner runs of spaces cut to one."""
    return F.regexp_replace(F.trim(F.lower(name)), " +", " ")


def _letter_pairs(names: DataFrame, text: str, size: str) -> DataFrame:
    """(text, size, pair, n): neighbouring letters of each text, its ends marked, and how often each occurs."""
    marked = F.concat(F.lit("\x01"), text, F.lit("\x02"))
    pairs = F.transform(F.sequence(F.lit(1), F.col(size) + 1), lambda i: F.substring(marked, i, F.lit(2)))
    return (names.select(text, size, F.explode(pairs).alias("pair"))
            .groupBy(text, size, "pair").agg(F.count("*").alias(f"{text}_n")))


def nearest_products(names: DataFrame, catalogue: DataFrame) -> DataFrame:
    """(product, suggestion, distance) for each distinct ``product`` of ``names``.

    ``suggestion`` is the product of ``catalogue`` (position, product) with
    the smallest edit distance between the ``comparable`` forms; among equals
    the first in sheet order.  Both are NULL if the catalogue is empty.
    """
    sold = names.select("product", comparable("product").alias("name"))
    wanted = sold.select("name", F.length("name").alias("size")).distinct()
    listed = (catalogue.select(comparable("product").alias("target"), "position", "product")
              .groupBy("target").agg(F.min(F.struct("position", "product")).alias("row"))
              .withColumn("target_size", F.length("target")))
    shared = (_letter_pairs(wanted, "name", "size").join(_letter_pairs(listed, "target", "target_size"), "pair")
              .groupBy("name", "size", "target", "target_size")
              .agg(F.sum(F.least("name_n", "target_n")).alias("shared")))
    first = (shared.groupBy("name").agg(F.max_by("target", F.struct("shared", "target")).alias("first"))
             .select("name", F.levenshtein("name", "first").alias("within")))
    # Two texts are at most as far apart as the longer one is long.
    shortest = listed.agg(F.min("target_size")).scalar()
    reach = (wanted.join(first, "name", "left")
             .withColumn("within", F.coalesce("within", F.greatest("size", shortest))))
    longer = F.greatest("size", "target_size")
    by_pairs = (shared.join(reach.select("name", "within"), "name")
                .where(F.col("shared") >= longer + 1 - 2 * F.col("within")).select("name", "target"))
    # Without a shared pair, both texts have fewer letters than twice the distance.
    lowest, highest = F.greatest(F.col("size") - F.col("within"), F.lit(0)), F.least(
        F.col("size") + F.col("within"), 2 * F.col("within") - 1)
    by_size = (reach.where((F.col("size") < 2 * F.col("within")) & (lowest <= highest))
               .withColumn("target_size", F.explode(F.sequence(lowest, highest)))
               .join(listed.select("target", "target_size"), "target_size").select("name", "target"))
    compared = (by_pairs.unionByName(by_size).distinct().join(listed.select("target", "row"), "target")
                .groupBy("name").agg(F.min(F.struct(F.levenshtein("name", "target").alias("distance"),
                                                    "row.position", "row.product")).alias("best")))
    return sold.distinct().join(compared, "name", "left").select(
        "product", F.col("best.product").alias("suggestion"), F.col("best.distance").alias("distance"))


def alias_rule_suggestions(enriched: DataFrame, menu_catalog: DataFrame) -> DataFrame:
    """Per sold name missing from the catalogue: the closest product, and the months and sales it holds up."""
    blocking = (unmatched_lines(enriched.select("product", "business_date", "sales"), menu_catalog)
                .groupBy("product", F.trunc("business_date", "month").alias("month"))
                .agg(sum_double("sales").alias("sales"))
                .groupBy("product").agg(F.count("*").alias("months"), F.sum("sales").alias("sales")))
    products = menu_catalog.where(F.col("product").isNotNull()).select("position", "product")
    return (nearest_products(blocking.select("product"), products).join(blocking, "product")
            .select("product", "suggestion", "distance", "months", "sales"))
