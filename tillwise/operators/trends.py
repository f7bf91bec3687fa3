"""Store and product trend reports over checks and enriched lines.

Reports first aggregate to a small grain (store-day, store-month,
product-month) with map-side partial aggregation; the windows that follow are
partitioned by store or product, whose groups are bounded by the calendar
(days or months), never by the number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions import day_group
from tillwise.operators.common import count_if, sum_double


def _ym(df: DataFrame) -> DataFrame:
    return (df.withColumn("year", F.year("business_date"))
            .withColumn("month", F.month("business_date")))


def _month_index(year: str = "year", month: str = "month") -> F.Column:
    return F.col(year) * 12 + F.col(month) - 1


def daily_store_flash(checks: DataFrame) -> DataFrame:
    """Per store and trading day: checks, visitors, net sales and package checks."""
    return checks.groupBy("store", "business_date").agg(
        F.count("*").alias("checks"), sum_double("visitor").alias("visitors"),
        sum_double("sales").alias("sales"),
        count_if(F.col("order_type") == "Package").alias("package_checks"))


def average_check_value(checks: DataFrame) -> DataFrame:
    """Average net sales per check (and per visitor) by store, month and order type."""
    out = _ym(checks).groupBy("store", "year", "month", "order_type").agg(
        F.count("*").alias("checks"), sum_double("sales").alias("sales"),
        sum_double("visitor").alias("visitors"))
    return out.select(
        "store", "year", "month", "order_type", "checks", "sales",
        (F.col("sales") / F.col("checks")).alias("avg_check"), "visitors",
        F.when(F.col("visitors") != 0, F.col("sales") / F.col("visitors")).alias("avg_per_visitor"))


def party_size_label(visitor: str = "visitor", cap: int = 4) -> F.Column:
    v = F.col(visitor)
    expr = F.when(v > cap, F.lit(f"{cap}+"))
    for k in range(cap + 1):
        expr = expr.when(v == k, F.lit(str(k)))
    return expr.otherwise(F.lit("other"))


def party_size_distribution(checks: DataFrame) -> DataFrame:
    """Checks, sales and average check per order type and party size."""
    out = (checks.withColumn("party_size", party_size_label())
           .groupBy("order_type", "party_size")
           .agg(F.count("*").alias("checks"), sum_double("sales").alias("sales")))
    return out.withColumn("avg_check", F.col("sales") / F.col("checks"))


def peak_hour_per_store(checks: DataFrame) -> DataFrame:
    """The clock hour with the most visitors per store (smallest hour on ties) and its share."""
    hourly = checks.groupBy("store", "hour").agg(sum_double("visitor").alias("visitors"))
    best = hourly.groupBy("store").agg(
        F.max(F.struct(F.col("visitors"), (-F.col("hour")).alias("neg_hour"))).alias("best"),
        F.sum("visitors").alias("total"))
    return best.select(
        "store", (-F.col("best.neg_hour")).cast("int").alias("peak_hour"),
        F.col("best.visitors").alias("visitors"),
        F.when(F.col("total") != 0, F.col("best.visitors") / F.col("total")).alias("share"))


def hourly_visitors_daily_average(checks: DataFrame) -> DataFrame:
    """Average visitors per trading day for each store, day group and hour."""
    grouped = checks.withColumn("day_group", day_group("business_date"))
    visitors = grouped.groupBy("store", "day_group", "hour").agg(
        sum_double("visitor").alias("visitors"))
    days = (grouped.select("store", "day_group", "business_date").distinct()
            .groupBy("store", "day_group").agg(F.count("*").alias("trading_days")))
    out = visitors.join(days, ["store", "day_group"], "inner")
    return out.select("store", "day_group", "hour", "trading_days", "visitors",
                      (F.col("visitors") / F.col("trading_days")).alias("avg_visitors"))


def _store_months(checks: DataFrame) -> DataFrame:
    return (_ym(checks).groupBy("store", "year", "month")
            .agg(F.count("*").alias("checks"), sum_double("sales").alias("sales"))
            .withColumn("month_index", _month_index()))


def store_month_growth(checks: DataFrame) -> DataFrame:
    """Month-over-month net sales change per store (NULL without the previous month)."""
    monthly = _store_months(checks)
    w = Window.partitionBy("store").orderBy("month_index")
    prev_idx = F.lag("month_index").over(w)
    prev_sales = F.when(prev_idx == F.col("month_index") - 1, F.lag("sales").over(w))
    out = monthly.withColumn("prev_sales", prev_sales)
    growth = F.when(F.col("prev_sales") != 0, F.col("sales") / F.col("prev_sales") - 1)
    return out.select("store", "year", "month", "checks", "sales", "prev_sales",
                      growth.alias("growth"))


def same_store_sales_growth(checks: DataFrame) -> DataFrame:
    """Year-over-year growth per month over stores trading in both months."""
    monthly = _store_months(checks).select("store", "year", "month", "month_index", "sales")
    before = monthly.select("store", (F.col("month_index") + 12).alias("month_index"),
                            F.col("sales").alias("sales_year_before"))
    both = monthly.join(before, ["store", "month_index"], "inner")
    out = both.groupBy("year", "month").agg(
        F.count("*").alias("stores"), F.sum("sales").alias("sales"),
        F.sum("sales_year_before").alias("sales_year_before"))
    growth = F.when(F.col("sales_year_before") != 0,
                    F.col("sales") / F.col("sales_year_before") - 1)
    return out.withColumn("growth", growth)


def _store_days(checks: DataFrame) -> DataFrame:
    return checks.groupBy("store", "business_date").agg(
        F.count("*").alias("checks"), sum_double("visitor").alias("visitors"),
        sum_double("sales").alias("sales"))


def rolling_7day_visitors(checks: DataFrame, days: int = 7) -> DataFrame:
    """Visitors per store over the trailing calendar week ending on each trading day."""
    daily = _store_days(checks).withColumn("day_number", F.unix_date("business_date"))
    w = Window.partitionBy("store").orderBy("day_number").rangeBetween(-(days - 1), 0)
    return daily.select("store", "business_date",
                        F.sum("visitors").over(w).alias("visitors_7d"),
                        F.count("*").over(w).cast("int").alias("days_traded_7d"))


def month_to_date_sales(checks: DataFrame) -> DataFrame:
    """Running month-to-date net sales and checks per store on each trading day."""
    daily = _ym(_store_days(checks))
    w = (Window.partitionBy("store", "year", "month").orderBy("business_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("store", "business_date", F.col("sales").alias("day_sales"),
                        F.sum("sales").over(w).alias("mtd_sales"),
                        F.sum("checks").over(w).cast("bigint").alias("mtd_checks"))


def store_trading_gaps(checks: DataFrame, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` days without a check between a store's first and last day."""
    days = checks.select("store", "business_date").distinct()
    w = Window.partitionBy("store").orderBy("business_date")
    with_prev = days.withColumn("prev_day", F.lag("business_date").over(w))
    gap = F.datediff("business_date", "prev_day") - 1
    return (with_prev.where(gap >= min_days)
            .select("store", F.date_add("prev_day", 1).alias("gap_start"),
                    F.date_sub("business_date", 1).alias("gap_end"),
                    gap.cast("int").alias("days")))


def product_month_trend(enriched: DataFrame) -> DataFrame:
    """Monthly quantity and sales per renamed product, with last month's quantity."""
    monthly = (_ym(enriched).groupBy("product", "year", "month")
               .agg(sum_double("quantity").alias("quantity"), sum_double("sales").alias("sales"))
               .withColumn("month_index", _month_index()))
    w = Window.partitionBy("product").orderBy("month_index")
    prev = F.when(F.lag("month_index").over(w) == F.col("month_index") - 1,
                  F.lag("quantity").over(w))
    return monthly.select("product", "year", "month", "quantity", "sales",
                          prev.alias("prev_quantity"))


def top_products_per_store(enriched: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` best-selling products of each store by quantity (ties by product name).

    The rank filter lets Spark keep only the top rows per store in each task
    before the shuffle, so a very large store never gathers in one task.
    """
    sold = enriched.groupBy("store", "product").agg(
        sum_double("quantity").alias("quantity"), sum_double("sales").alias("sales"))
    w = Window.partitionBy("store").orderBy(F.col("quantity").desc(), F.col("product").asc())
    ranked = sold.withColumn("rank", F.row_number().over(w))
    return (ranked.where(F.col("rank") <= top)
            .select("store", F.col("rank").cast("int").alias("rank"), "product", "quantity",
                    "sales"))


def region_category_mix(enriched: DataFrame) -> DataFrame:
    """Monthly quantity and sales per region and category, with the category's sales share."""
    mix = (_ym(enriched.where(F.col("region").isNotNull() & F.col("category").isNotNull()))
           .groupBy("region", "category", "year", "month")
           .agg(sum_double("quantity").alias("quantity"), sum_double("sales").alias("sales")))
    w = Window.partitionBy("region", "year", "month")
    total = F.sum("sales").over(w)
    return mix.select("region", "category", "year", "month", "quantity", "sales",
                      F.when(total != 0, F.col("sales") / total).alias("share"))


def ownership_month_comparison(checks: DataFrame) -> DataFrame:
    """Owned, franchised and other stores per month: stores, checks, visitors, sales, averages.

    Stores are counted from a pre-aggregate per (class, month, store), so the
    distinct count needs no row expansion.
    """
    per_store = (_ym(checks).groupBy("own_fr", "year", "month", "store")
                 .agg(F.count("*").alias("checks"), sum_double("visitor").alias("visitors"),
                      sum_double("sales").alias("sales")))
    out = per_store.groupBy("own_fr", "year", "month").agg(
        F.count("*").alias("stores"), F.sum("checks").cast("bigint").alias("checks"),
        F.sum("visitors").alias("visitors"), F.sum("sales").alias("sales"))
    return out.select("own_fr", "year", "month", "stores", "checks", "visitors", "sales",
                      (F.col("sales") / F.col("checks")).alias("avg_check"),
                      (F.col("visitors") / F.col("checks")).alias("visitors_per_check"))


def store_anomaly_days(checks: DataFrame, min_days: int = 8, threshold: float = 3.0) -> DataFrame:
    """Store-days whose sales lie more than ``threshold`` standard deviations from the weekday mean."""
    daily = _store_days(checks).withColumn("weekday", F.weekday("business_date"))
    stats = daily.groupBy("store", "weekday").agg(
        F.avg("sales").alias("mean_sales"), F.stddev_pop("sales").alias("std_sales"),
        F.count("*").alias("n"))
    joined = daily.join(stats, ["store", "weekday"], "inner").where(
        (F.col("n") >= min_days) & (F.col("std_sales") > 0))
    z = (F.col("sales") - F.col("mean_sales")) / F.col("std_sales")
    return (joined.withColumn("z", z).where(F.abs(F.col("z")) > threshold)
            .select("store", "business_date", "sales", "mean_sales", "std_sales", "z"))


def order_type_mix(checks: DataFrame) -> DataFrame:
    """Per store and month: checks and sales of each order type, and their shares of the month."""
    per_type = (_ym(checks).groupBy("store", "year", "month", "order_type")
                .agg(F.count("*").alias("checks"), sum_double("sales").alias("sales")))
    w = Window.partitionBy("store", "year", "month")
    all_checks = F.sum("checks").over(w)
    all_sales = F.sum("sales").over(w)
    return per_type.select(
        "store", "year", "month", "order_type", "checks", "sales",
        (F.col("checks") / all_checks).alias("check_share"),
        F.when(all_sales != 0, F.col("sales") / all_sales).alias("sales_share"))


# Dayparts by clock hour of the order: (name, first hour, last hour); late runs past midnight.
DAYPARTS = (("breakfast", 6, 10), ("lunch", 11, 14), ("afternoon", 15, 17), ("dinner", 18, 21))
LATE_DAYPART = "late"


def daypart(hour: str = "hour") -> F.Column:
    h = F.col(hour)
    expr = None
    for name, first, last in DAYPARTS:
        cond = h.between(first, last)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(LATE_DAYPART))


def daypart_sales(checks: DataFrame) -> DataFrame:
    """Per store, month and daypart (breakfast, lunch, afternoon, dinner, late): checks, visitors, sales."""
    return (_ym(checks).withColumn("daypart", daypart())
            .groupBy("store", "year", "month", "daypart")
            .agg(F.count("*").alias("checks"), sum_double("visitor").alias("visitors"),
                 sum_double("sales").alias("sales")))
