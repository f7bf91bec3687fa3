"""Sketch-based and sampled reports: distinct checks, check-value percentiles, top products, audit sample.

The sketches are mergeable aggregates, so they combine map-side and a huge
store never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# percentile_approx accuracy: rank error at most 1 / accuracy of the group size.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_checks(sales_lines: DataFrame) -> DataFrame:
    """Distinct checks and line count per store and month.

    Lines are partitioned by check already, so counting each check once needs
    no shuffle of the lines and is exact; no sketch would be cheaper.
    """
    month = ("store", F.year("business_date").alias("year"), F.month("business_date").alias("month"))
    per_check = sales_lines.groupBy("check_id", *month).agg(F.count("*").alias("lines"))
    return per_check.groupBy("store", "year", "month").agg(
        F.count("check_id").alias("checks"), F.sum("lines").alias("lines"))


def approx_check_value_percentiles(checks: DataFrame, accuracy: int = PERCENTILE_ACCURACY
                                   ) -> DataFrame:
    """Approximate median, 90th and 99th percentile of check sales per store."""
    q = F.percentile_approx("sales", [0.5, 0.9, 0.99], accuracy).alias("q")
    out = checks.groupBy("store").agg(F.count("*").alias("checks"), q)
    return out.select("store", "checks", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def top_product_spellings(sales_lines: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most frequent product spellings per month by number of lines.

    Counting per (month, spelling) is a partial aggregate whose shuffle is
    bounded by the number of spellings, so the counts are exact at no more
    cost than a sketch; the rank filter keeps the per-month step small.
    """
    counts = sales_lines.groupBy(F.year("business_date").alias("year"),
                                 F.month("business_date").alias("month"), "product").agg(
        F.count("*").alias("lines"))
    w = Window.partitionBy("year", "month").orderBy(F.col("lines").desc(), F.col("product"))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return (ranked.where(F.col("rank") <= top)
            .select("year", "month", F.col("rank").cast("int").alias("rank"), "product", "lines"))


def audit_check_sample(checks: DataFrame, per_store: int = 25, seed: int = 7) -> DataFrame:
    """A seeded, uniform sample of up to ``per_store`` checks per store, without replacement.

    Each check gets a pseudo-random rank from a hash of its id and the seed,
    which does not depend on partitioning or retries; the smallest ranks per
    store win.  The rank filter lets Spark keep only ``per_store`` candidates
    per store in each task before the shuffle.
    """
    key = F.xxhash64(F.col("check_id"), F.lit(seed))
    w = Window.partitionBy("store").orderBy(key, F.col("check_id"))
    ranked = checks.withColumn("draw", F.row_number().over(w))
    return ranked.where(F.col("draw") <= per_store).drop("draw")
