"""Store performance report over checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions import safe_ratio
from tillwise.operators.common import count_if, sum_if

CHANNELS = (("alacarte", "Alacarte"), ("package", "Package"))


def _store_owner() -> F.Column:
    """Ownership class of the store's check with the smallest check id."""
    return F.min(F.struct("check_id", "own_fr"))["own_fr"].alias("own_fr")


def store_channel_totals(checks: DataFrame) -> DataFrame:
    """Per store: ownership, and sales and visitors of dine-in and package checks."""
    aggs = [_store_owner()]
    for name, label in CHANNELS:
        aggs.append(sum_if(F.col("order_type") == label, "sales").alias(f"{name}_sales"))
    for name, label in CHANNELS:
        aggs.append(sum_if(F.col("order_type") == label, "visitor").alias(f"{name}_visitors"))
    return checks.groupBy("store").agg(*aggs)


def store_days_and_checks(checks: DataFrame) -> DataFrame:
    """Per store and reported order type: distinct trading days and number of checks."""
    labels = [label for _, label in CHANNELS]
    return (checks.where(F.col("order_type").isin(*labels))
            .groupBy("store", "order_type")
            .agg(F.count_distinct("business_date").alias("days_open"),
                 F.count("*").alias("check_count")))


STORE_SUMMARY_COLUMNS = (
    "own_fr", "alacarte_days_open", "package_days_open", "store",
    "daily_alacarte_visitor", "daily_package_visitor", "daily_visitors",
    "alacarte_sales", "package_sales", "total_sales",
    "alacarte_visitors", "package_visitors", "total_visitors",
    "alacarte_check_count", "package_check_count", "total_check_count",
    "alacarte_visitors_per_check_count", "package_visitors_per_check_count",
    "total_visitors_per_check_count",
)


def store_summary(checks: DataFrame, corrected: bool = False, by: tuple[str, ...] = ()) -> DataFrame:
    """Days open, daily visitors, sales, visitors, checks and visitors per check, per store.

    By default ``daily_visitors`` divides total visitors by dine-in days and is
    NULL without them, and ``total_check_count`` is NULL when 0.  With
    ``corrected=True`` daily visitors divide by days with either order type and
    both become 0 instead of NULL.  One aggregate pass; distinct days are exact.
    ``by`` names further columns, such as year and month, to report apart.
    """
    # Pre-aggregate to store-days first: distinct trading days become plain
    # counts of flags, with map-side combining and no row expansion.
    day_aggs = [F.min(F.struct("check_id", "own_fr")).alias("owner")]
    for name, label in CHANNELS:
        is_t = F.col("order_type") == label
        day_aggs += [
            count_if(is_t).alias(f"{name}_check_count"),
            sum_if(is_t, "sales").alias(f"{name}_sales"),
            sum_if(is_t, "visitor").alias(f"{name}_visitors"),
        ]
    days = checks.groupBy(*by, "store", "business_date").agg(*day_aggs)
    aggs = [F.min("owner")["own_fr"].alias("own_fr")]
    for name, _ in CHANNELS:
        aggs += [
            count_if(F.col(f"{name}_check_count") > 0).alias(f"{name}_days_open"),
            F.sum(f"{name}_sales").alias(f"{name}_sales"),
            F.sum(f"{name}_visitors").alias(f"{name}_visitors"),
            F.sum(f"{name}_check_count").cast("bigint").alias(f"{name}_check_count"),
        ]
    traded = (F.col("alacarte_check_count") + F.col("package_check_count")) > 0
    aggs.append(count_if(traded).alias("any_days_open"))
    base = days.groupBy(*by, "store").agg(*aggs)

    zero = F.lit(0.0)
    total_visitors = F.col("alacarte_visitors") + F.col("package_visitors")
    total_checks = F.col("alacarte_check_count") + F.col("package_check_count")
    if corrected:
        daily_visitors = F.coalesce(F.when(F.col("any_days_open") > 0,
                                           total_visitors / F.col("any_days_open")), zero)
        total_check_count = total_checks
    else:
        daily_visitors = F.when(F.col("alacarte_days_open") > 0,
                                total_visitors / F.col("alacarte_days_open"))
        total_check_count = F.when(total_checks != 0, total_checks)

    def per(num, den):
        return safe_ratio(num, den, zero)

    out = base.select(
        *by, "own_fr", "alacarte_days_open", "package_days_open", "store",
        per(F.col("alacarte_visitors"), F.col("alacarte_days_open")).alias("daily_alacarte_visitor"),
        per(F.col("package_visitors"), F.col("package_days_open")).alias("daily_package_visitor"),
        daily_visitors.cast("double").alias("daily_visitors"),
        "alacarte_sales", "package_sales",
        (F.col("alacarte_sales") + F.col("package_sales")).alias("total_sales"),
        "alacarte_visitors", "package_visitors",
        total_visitors.alias("total_visitors"),
        "alacarte_check_count", "package_check_count",
        total_check_count.cast("bigint").alias("total_check_count"),
        per(F.col("alacarte_visitors"), F.col("alacarte_check_count"))
        .alias("alacarte_visitors_per_check_count"),
        per(F.col("package_visitors"), F.col("package_check_count"))
        .alias("package_visitors_per_check_count"),
        per(total_visitors, total_check_count).alias("total_visitors_per_check_count"),
    )
    return out.select(*by, *STORE_SUMMARY_COLUMNS)
