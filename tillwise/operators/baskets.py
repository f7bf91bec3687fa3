"""What sells together: product sets, pair affinity, type attach rates and basket sizes.

Frequent sets of any size come from Spark ML's distributed FP-Growth, which
grows conditional pattern trees per item instead of listing every subset of
each check.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions import COUNTED_TYPES
from tillwise.operators.common import count_if, sum_double
from tillwise.session import work_dir


def check_item_sets(baskets: DataFrame) -> DataFrame:
    """Per check, the distinct products it contains (basket rows with quantity above 0).

    Every check appears, with an empty list if it holds nothing, so the row
    count is the number of checks.  A check is one bill, so its list is small;
    baskets are grouped by check already, so this needs no shuffle.
    """
    held = F.when(F.col("quantity") > 0, F.col("product"))
    return baskets.groupBy("check_id").agg(F.array_sort(F.collect_set(held)).alias("items"))


def frequent_item_sets(item_sets: DataFrame, min_count: int, transactions: int,
                       partitions: int | None = None) -> DataFrame:
    """All product sets contained in at least ``min_count`` of the ``transactions`` checks."""
    spark = item_sets.sparkSession
    if transactions == 0:
        return spark.createDataFrame([], "items array<string>, checks bigint")
    min_count = max(int(min_count), 1)
    # FP-Growth keeps sets with freq >= ceil(minSupport * transactions); aim just
    # below min_count and filter exactly afterwards.
    support = max(min_count - 0.5, 0.5) / transactions
    fp = FPGrowth(itemsCol="items", minSupport=min(support, 1.0), minConfidence=1.0)
    if partitions:
        fp = fp.setNumPartitions(partitions)
    model = fp.fit(item_sets.select("items"))
    return (model.freqItemsets
            .where(F.col("freq") >= min_count)
            .select(F.array_sort("items").alias("items"), F.col("freq").alias("checks")))


def _saved_item_sets(baskets: DataFrame) -> tuple[DataFrame, int]:
    """Item sets written to the checkpoint folder (FP-Growth reads its input several times)."""
    work_dir(baskets.sparkSession)
    sets = check_item_sets(baskets).checkpoint(eager=True)
    return sets, sets.count()


def frequent_product_sets(baskets: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Every product set bought together on at least ``min_support`` of all checks."""
    sets, n = _saved_item_sets(baskets)
    min_count = math.ceil(min_support * n - 1e-9)
    found = frequent_item_sets(sets, min_count, n)
    return found.select("items", "checks",
                        (F.col("checks") / F.lit(float(n) if n else 1.0)).alias("support"))


def product_pair_affinity(baskets: DataFrame, min_checks: int = 50) -> DataFrame:
    """Support, confidence and lift of product pairs bought together on ``min_checks`` checks.

    Products on fewer checks cannot be in such a pair and go first; then the
    pairs within each check, a bill of a few products, are counted.
    """
    sets, n = _saved_item_sets(baskets)
    products = (sets.select(F.explode("items").alias("product")).groupBy("product")
                .agg(F.count("*").alias("checks")).where(F.col("checks") >= min_checks))
    held = (sets.select("check_id", F.explode("items").alias("product"))
            .join(products.select("product"), "product", "left_semi")
            .groupBy("check_id").agg(F.array_sort(F.collect_list("product")).alias("items")))
    later = F.transform("items", lambda a, i: F.transform(
        F.slice("items", i + 2, F.size("items")), lambda b: F.struct(a.alias("product_a"), b.alias("product_b"))))
    pairs = (held.select(F.inline(F.flatten(later))).groupBy("product_a", "product_b")
             .agg(F.count("*").alias("pair_checks")).where(F.col("pair_checks") >= min_checks))
    a = products.select(F.col("product").alias("product_a"), F.col("checks").alias("checks_a"))
    b = products.select(F.col("product").alias("product_b"), F.col("checks").alias("checks_b"))
    joined = pairs.join(a, "product_a").join(b, "product_b")
    nf = F.lit(float(n))
    return joined.select(
        "product_a", "product_b", "pair_checks", "checks_a", "checks_b",
        (F.col("pair_checks") / nf).alias("support"),
        (F.col("pair_checks") / F.col("checks_a")).alias("confidence_ab"),
        (F.col("pair_checks") / F.col("checks_b")).alias("confidence_ba"),
        (F.col("pair_checks") * nf / (F.col("checks_a") * F.col("checks_b"))).alias("lift"))


def type_attach_matrix(checks: DataFrame, counted_types=COUNTED_TYPES) -> DataFrame:
    """For each ordered pair of counted types, the share of base-type checks with the other.

    One aggregate pass counts all 7 + 42 combinations as conditional counts;
    ``stack`` then unpivots the single row into 42 rows.
    """
    has = {label: F.col(name) > 0 for label, name in counted_types}
    aggs = []
    for i, (base, _) in enumerate(counted_types):
        aggs.append(count_if(has[base]).alias(f"b{i}"))
        for j, (other, _) in enumerate(counted_types):
            if i != j:
                aggs.append(count_if(has[base] & has[other]).alias(f"p{i}_{j}"))
    counts = checks.agg(*aggs)
    entries = []
    for i, (base, _) in enumerate(counted_types):
        for j, (other, _) in enumerate(counted_types):
            if i != j:
                entries.append(f"'{base}', '{other}', b{i}, p{i}_{j}")
    stacked = counts.selectExpr(
        f"stack({len(entries)}, {', '.join(entries)}) "
        "AS (base_type, attached_type, base_checks, both_checks)")
    pct = F.coalesce(F.when(F.col("base_checks") > 0,
                            F.lit(100.0) * F.col("both_checks") / F.col("base_checks")),
                     F.lit(0.0))
    return stacked.select("base_type", "attached_type",
                          F.col("base_checks").cast("bigint").alias("base_checks"),
                          F.col("both_checks").cast("bigint").alias("both_checks"),
                          pct.alias("attach_pct"))


def basket_size_distribution(baskets: DataFrame, checks: DataFrame) -> DataFrame:
    """Checks, sales and average sales per order type and number of distinct products bought."""
    sizes = baskets.groupBy("check_id").agg(
        count_if(F.col("quantity") > 0).cast("int").alias("basket_size"))
    joined = checks.select("check_id", "order_type", "sales").join(sizes, "check_id", "left")
    joined = joined.withColumn("basket_size", F.coalesce("basket_size", F.lit(0)))
    out = joined.groupBy("order_type", "basket_size").agg(
        F.count("*").alias("checks"), sum_double("sales").alias("sales"))
    return out.withColumn("avg_sales", F.col("sales") / F.col("checks"))
