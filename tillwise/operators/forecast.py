"""Daily visitor forecast per store for staffing and purchasing.

A weekday-seasonal, recency-weighted average: for each store and weekday, the
visitors of that weekday, weighted so recent weeks count more, times the
equally weighted share of those weekdays the store traded since it opened.
Everything is an aggregate or an equi-join at store-day grain; the only value
brought to the driver is the data's last trading day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.common import sum_double

WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def store_daily_visitors(checks: DataFrame) -> DataFrame:
    """Visitors per store and trading day."""
    return checks.groupBy("store", "business_date").agg(sum_double("visitor").alias("visitors"))


def forecast_daily_visitors(daily: DataFrame, history_end: dt.date, horizon_days: int = 28,
                            decay: float = 0.85) -> DataFrame:
    """Forecast rows for the ``horizon_days`` after ``history_end`` for stores trading before it."""
    hist = daily.where(F.col("business_date") <= F.lit(history_end))
    weeks_ago = F.floor(F.datediff(F.lit(history_end), F.col("business_date")) / 7)
    stats = (hist.withColumn("w", F.pow(F.lit(decay), weeks_ago)).withColumn("weekday", F.weekday("business_date"))
             .groupBy("store", "weekday")
             .agg((F.sum(F.col("w") * F.col("visitors")) / F.sum("w")).alias("mean_open"),
                  F.sum("w").alias("open_weight"), F.stddev_samp("visitors").alias("std_open"),
                  F.count("*").alias("open_days")))
    # Weights of all weeks in which the weekday occurred since the store's first day.
    opened = hist.groupBy("store").agg(F.min("business_date").alias("opened"))
    days_back = F.pmod(F.weekday(F.lit(history_end)) - F.col("weekday"), F.lit(7))
    weeks = F.floor((F.datediff(F.lit(history_end), F.col("opened")) - days_back) / 7) + 1
    stats = stats.join(opened, "store").withColumn(
        "open_share", F.col("open_weight") * (1 - decay) / (1 - F.pow(F.lit(decay), weeks)))
    stores = hist.select("store").distinct()
    first = history_end + dt.timedelta(days=1)
    last = history_end + dt.timedelta(days=horizon_days)
    future = stores.select("store", F.explode(F.sequence(F.lit(first), F.lit(last)))
                           .alias("forecast_date"))
    future = future.withColumn("weekday", F.weekday("forecast_date"))
    joined = future.join(stats, ["store", "weekday"], "left")
    expected = F.coalesce(F.col("open_share") * F.col("mean_open"), F.lit(0.0))
    spread = F.coalesce(F.col("std_open"), F.lit(0.0)) * F.lit(1.96)
    names = F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.col("weekday") + 1)
    return joined.select(
        "store", "forecast_date", names.alias("weekday"),
        expected.alias("forecast_visitors"),
        F.greatest(F.lit(0.0), expected - spread).alias("low"),
        (expected + spread).alias("high"),
        F.coalesce(F.col("open_days"), F.lit(0)).cast("int").alias("history_days"))


def daily_visitor_forecast(checks: DataFrame, horizon_days: int = 28,
                           history_end: dt.date | None = None) -> DataFrame:
    """Forecast each store's daily visitors for the weeks after the data's last trading day."""
    daily = store_daily_visitors(checks)
    if history_end is None:
        history_end = daily.agg(F.max("business_date")).first()[0]
    if history_end is None:
        return daily.sparkSession.createDataFrame(
            [], "store string, forecast_date date, weekday string, forecast_visitors double, "
                "low double, high double, history_days int")
    return forecast_daily_visitors(daily, history_end, horizon_days)
