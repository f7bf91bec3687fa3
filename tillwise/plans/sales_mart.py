"""The tables behind the chain's dashboards: sales and checks with lists of products, stores and days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions import day_group
from tillwise.jobs import enriched_of
from tillwise.operators import checks as checks_ops
from tillwise.operators.enrich import PRODUCT_ATTRIBUTES, STORE_ATTRIBUTES
from tillwise.session import job_folder
from tillwise.sinks import write_table
from tillwise.sources import read_pos_tables

# Each row of the first table leads to one row of the second by this column.
LINKS = (("sales", "products", "product"), ("sales", "stores", "store"), ("sales", "days", "business_date"),
         ("checks", "stores", "store"), ("checks", "days", "business_date"))


class BrokenLinkError(RuntimeError):
    """Raised when rows of the mart lead to no row, or to several, of a list."""


def broken_links(tables: dict[str, DataFrame]) -> DataFrame:
    """The values of each link that don't lead to exactly one row: (link, value, matches)."""
    found = None
    for source, target, column in LINKS:
        used = tables[source].select(F.col(column).cast("string").alias("value")).distinct()
        listed = (tables[target].groupBy(F.col(column).cast("string").alias("value"))
                  .agg(F.count("*").alias("matches")))
        bad = (used.join(listed, "value", "left").select(
            F.lit(f"{source}.{column}").alias("link"), "value", F.coalesce("matches", F.lit(0)).alias("matches"))
            .where("matches <> 1"))
        found = bad if found is None else found.unionByName(bad)
    return found


def sales_mart(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Build the five tables and return each one's rows and total sales.

    ``sales`` and ``checks`` are kept by year and month, so that a dashboard
    reads only its period.  Building again replaces all tables.
    """
    root = output_dir or job_folder(spark, "sales_mart", folder)

    def store(name: str, frame: DataFrame, by_month: bool = False) -> DataFrame:
        if by_month:
            frame = (frame.withColumn("year", F.year("business_date")).withColumn("month", F.month("business_date"))
                     .hint("rebalance", "year", "month"))
        path = write_table(frame, f"{root}/{name}", ("year", "month") if by_month else ())
        return spark.read.schema(frame.schema).parquet(path)

    sales = store("sales", enriched_of(read_pos_tables(spark, folder)), by_month=True)
    tables = {
        "sales": sales,
        "checks": store("checks", checks_ops.checks(sales), by_month=True),
        "products": store("products", sales.select("product", *PRODUCT_ATTRIBUTES).distinct()),
        "stores": store("stores", sales.select("store", *STORE_ATTRIBUTES).distinct()),
        "days": store("days", sales.select("business_date", "year", "month").distinct()
                      .withColumn("day_group", day_group("business_date"))),
    }
    broken = broken_links(tables).first()
    if broken:
        raise BrokenLinkError(f"{broken['link']} = {broken['value']!r} leads to {broken['matches']} rows")
    out = None
    for name, table in tables.items():
        total = F.coalesce(F.sum("sales"), F.lit(0.0)) if "sales" in table.columns else F.lit(None).cast("double")
        row = table.agg(F.count("*").alias("row_count"), total.alias("sales")).select(
            F.lit(name).alias("table_name"), "row_count", "sales")
        out = row if out is None else out.unionByName(row)
    return out
