"""Data-quality checks on the till tables: copies, orphans, unknown ids, mismatches, delays.

Each check is an aggregate or a join that Spark plans; repeated sync copies
are removed with a keys-only aggregate (copies collapse map-side before the
shuffle), and Spark broadcasts dimensions while their files are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions import business_date as trading_day
from tillwise.functions import match_key
from tillwise.operators.common import count_if, sum_double
from tillwise.operators.mappings import effective_store_directory


def _hours_between(later: str, earlier: str) -> F.Column:
    """Wall-clock hours between two zone-less times (no session time zone involved)."""
    return F.timestamp_diff("MICROSECOND", F.col(earlier), F.col(later)) / F.lit(3_600_000_000.0)


def duplicate_line_rows(order_lines: DataFrame) -> DataFrame:
    """(source_db, line_id) pairs delivered more than once, and whether all copies agree.

    Rows are partitioned by line once; both the grouping by every column (NULL
    equals NULL there) and the count per line use that.
    """
    versions = order_lines.repartition("source_db", "line_id").groupBy(*order_lines.columns).agg(F.count("*").alias("n"))
    per_line = versions.groupBy("source_db", "line_id").agg(
        F.sum("n").cast("bigint").alias("copies"), F.count("*").alias("versions"))
    return (per_line.where(F.col("copies") > 1)
            .select("source_db", "line_id", "copies", (F.col("versions") == 1).alias("identical")))


def _distinct_lines(order_lines: DataFrame, *cols: str) -> DataFrame:
    """One row per line (sync copies are exact, so a distinct over the needed columns)."""
    keep = list(dict.fromkeys(("source_db", "line_id", *cols)))
    return order_lines.select(*keep).distinct()


def orphan_order_lines(order_lines: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Lines, whatever their delete flag, whose (source_db, order_key) has no header."""
    keys = order_headers.select("source_db", "order_key")
    orphans = order_lines.join(keys, ["source_db", "order_key"], "left_anti")
    return _distinct_lines(orphans, "order_key", "branch_id", "line_ts", "extended_price")


def unknown_branch_lines(order_lines: DataFrame, branches: DataFrame) -> DataFrame:
    """Branch ids on lines that the branch table lacks: lines, first and last time, price."""
    known = branches.select("branch_id").distinct()
    unknown = order_lines.join(known, "branch_id", "left_anti")
    lines = _distinct_lines(unknown, "branch_id", "line_ts", "extended_price")
    return lines.groupBy("branch_id").agg(
        F.count("*").alias("lines"),
        F.min("line_ts").alias("first_line_ts"),
        F.max("line_ts").alias("last_line_ts"),
        F.coalesce(F.sum("extended_price"), F.lit(0).cast("decimal(28,2)")).alias("price"))


def cross_source_key_collisions(order_headers: DataFrame, sales_lines: DataFrame) -> DataFrame:
    """Order keys with a header in both databases, and how many sales lines they merge."""
    headers = order_headers.select("order_key", "source_db", "order_ts").distinct()
    both = headers.groupBy("order_key").agg(
        F.min(F.when(F.col("source_db") == "pos_main", F.col("order_ts"))).alias("main_order_ts"),
        F.min(F.when(F.col("source_db") == "pos_legacy", F.col("order_ts")))
        .alias("legacy_order_ts"),
    ).where(F.col("main_order_ts").isNotNull() & F.col("legacy_order_ts").isNotNull())
    merged = (sales_lines.groupBy(F.col("check_id").alias("order_key"))
              .agg(F.count("*").alias("merged_lines")))
    return (both.join(merged, "order_key", "left")
            .select("order_key", "main_order_ts", "legacy_order_ts",
                    F.coalesce("merged_lines", F.lit(0).cast("bigint")).alias("merged_lines")))


def header_subtotal_mismatch(order_lines: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Live orders whose subtotal differs from the exact sum of their live line prices."""
    lines = (order_lines.where((F.col("line_deleted") == 0) & F.col("extended_price").isNotNull())
             .select("source_db", "line_id", "order_key", "extended_price")
             .repartition("order_key").distinct())
    totals = lines.groupBy("source_db", "order_key").agg(
        F.sum("extended_price").alias("lines_total"))
    headers = (order_headers.where(F.col("line_deleted") == 0)
               .select("source_db", "order_key", "sub_total")
               .repartition("order_key").distinct())
    joined = headers.join(totals, ["source_db", "order_key"], "left").withColumn(
        "lines_total", F.coalesce("lines_total", F.lit(0).cast("decimal(28,2)")))
    return (joined.where(F.col("sub_total") != F.col("lines_total"))
            .select("source_db", "order_key", "sub_total", "lines_total",
                    (F.col("sub_total") - F.col("lines_total")).alias("difference")))


def late_synced_lines(order_lines: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per branch and month of line time: lines, lines synced over a day late, worst delay."""
    lines = _distinct_lines(order_lines, "branch_id", "line_ts", "synced_at")
    delay = _hours_between("synced_at", "line_ts")
    return (lines.withColumn("delay", delay)
            .groupBy("branch_id", F.year("line_ts").alias("year"),
                     F.month("line_ts").alias("month"))
            .agg(F.count("*").alias("lines"),
                 count_if(F.col("delay") > late_after_hours).alias("late_lines"),
                 F.max("delay").alias("max_delay_hours")))


def cross_day_lines(priced_lines_with_ts: DataFrame) -> DataFrame:
    """Sales lines rung up on a later (or earlier) trading day than their order."""
    with_day = priced_lines_with_ts.withColumn("line_business_date", trading_day("line_ts"))
    return (with_day.where(F.col("line_business_date") != F.col("business_date"))
            .select("source_db", "line_id", "check_id", "store", "business_date",
                    "line_business_date", "line_ts", "sales"))


def void_and_comp_rate(order_lines: DataFrame, branches: DataFrame) -> DataFrame:
    """Per branch and month: deleted, negative (void) and free (comp) line counts."""
    names = branches.select("branch_id", "branch_name")
    lines = _distinct_lines(order_lines, "branch_id", "line_ts", "line_deleted", "quantity",
                            "extended_price").join(names, "branch_id", "inner")
    out = (lines.groupBy("branch_id", F.year("line_ts").alias("year"),
                         F.month("line_ts").alias("month"), "branch_name")
           .agg(F.count("*").alias("lines"),
                count_if(F.col("line_deleted") == 1).alias("deleted_lines"),
                count_if(F.col("quantity") < 0).alias("negative_lines"),
                count_if((F.col("quantity") > 0) & (F.col("extended_price") == 0))
                .alias("comp_lines")))
    return out.select("branch_id", "year", "month", "branch_name", "lines", "deleted_lines",
                      "negative_lines", "comp_lines",
                      (F.col("deleted_lines") / F.col("lines")).alias("deleted_rate"))


def discount_by_store_month(priced_lines_with_price: DataFrame) -> DataFrame:
    """Per store and month: gross line prices, allocated net sales and the discount between."""
    out = (priced_lines_with_price
           .groupBy("store", F.year("business_date").alias("year"),
                    F.month("business_date").alias("month"))
           .agg(sum_double("extended_price").alias("gross"), sum_double("sales").alias("net")))
    out = out.withColumn("discount", F.col("gross") - F.col("net"))
    return out.withColumn("discount_rate",
                          F.when(F.col("gross") != 0, F.col("discount") / F.col("gross")))


def menu_price_history(priced_lines_with_price: DataFrame) -> DataFrame:
    """Per till spelling and month: lowest and highest unit price of paid, positive lines."""
    paid = priced_lines_with_price.where((F.col("quantity") > 0) & (F.col("extended_price") > 0))
    unit = F.col("extended_price").cast("double") / F.col("quantity")
    return (paid.withColumn("unit_price", unit)
            .groupBy("product", F.year("business_date").alias("year"),
                     F.month("business_date").alias("month"))
            .agg(F.count("*").alias("lines"), F.min("unit_price").alias("min_unit_price"),
                 F.max("unit_price").alias("max_unit_price")))


def stores_missing_from_directory(sales_lines: DataFrame, store_directory: DataFrame) -> DataFrame:
    """Stores with sales but no directory entry (exact text), with their lines and sales.

    Lines are first summed per store (map-side), so only one row per store
    meets the directory lookup.
    """
    per_store = sales_lines.groupBy("store").agg(F.count("*").alias("lines"),
                                                 sum_double("sales").alias("sales"))
    keys = effective_store_directory(store_directory).select("match_key")
    return (per_store.join(keys, match_key("store") == F.col("match_key"), "left_anti")
            .select("store", "lines", "sales"))
