"""Each store's monthly measures next to the medians of the chain and of its region."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.enrich import attach_store_attributes
from tillwise.operators.stores import STORE_SUMMARY_COLUMNS, store_summary

MEASURES = tuple(c for c in STORE_SUMMARY_COLUMNS if c not in ("store", "own_fr"))


def store_month_scorecard(checks: DataFrame, store_directory: DataFrame) -> DataFrame:
    """One row per store, month and measure of the store performance report.

    Medians are exact and skip NULL values.  They are computed on report rows,
    one for each store and month; a group never holds more than the stores of
    one month.
    """
    months = checks.withColumns({"year": F.year("business_date"), "month": F.month("business_date")})
    summary = store_summary(months, by=("year", "month")).drop("own_fr")
    stores = attach_store_attributes(summary, store_directory)
    long = stores.select("store", "year", "month", "region", *(F.col(c).cast("double") for c in MEASURES)).unpivot(
        ["store", "year", "month", "region"], list(MEASURES), "measure", "value")
    chain = Window.partitionBy("year", "month", "measure")
    region = Window.partitionBy("year", "month", "measure", "region")
    return long.select("store", "year", "month", "measure", "region", "value",
                       F.median("value").over(chain).alias("chain_median"),
                       F.when(F.col("region").isNotNull(), F.median("value").over(region)).alias("region_median"))
