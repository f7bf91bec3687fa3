"""Month-end packs: each store's own reports, from its own lines alone."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import checks as checks_ops
from tillwise.operators import consolidate, enrich, extract, mix, stores, visitors
from tillwise.plans.month_end import save_blocking_names
from tillwise.session import job_folder
from tillwise.sinks import TEXT_OPTIONS, month_path, write_group_files
from tillwise.sources import read_pos_tables

# The reports of a pack, the order of their rows, and their sales.
PACK_REPORTS = {
    "product_mix": (("product",), "total_alacarte_sales + total_package_sales"),
    "store_summary": ((), "total_sales"),
    "visitor_summary": (("visitor_count",), None),
    "hourly_visitors": (("day_group", "order_type", "hour"), None),
}
PACK_ROWS = "store string, report string, row_count bigint, sales double"


def store_month_packs(spark: SparkSession, folder: str, year: int = 2023, month: int = 6,
                      output_dir: str | None = None) -> DataFrame:
    """Write every store's four reports for a month; one row per store and report.

    A report's files lie in ``<report>/year=<Y>/month=<M>/pack=<store>``, one
    headed text file for each store; a report without rows has none.  All
    stores are computed together.  An unknown product blocks all packs: its
    name is saved and packs of an earlier run go.  A rerun replaces the month.
    """
    root = output_dir or job_folder(spark, "store_packs", folder)
    tables = read_pos_tables(spark, folder)
    lines = extract.monthly_extract(tables.order_lines, tables.order_headers, tables.branches, year, month)
    enriched = enrich.enrich_lines(consolidate.consolidate_lines(lines), tables.alias_rules, tables.menu_catalog,
                                   tables.store_directory).persist(StorageLevel.MEMORY_AND_DISK)
    # A check number that two stores share is two checks here.
    checks = checks_ops.checks(enriched, by=("store",)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        blocked = save_blocking_names(enriched, tables.menu_catalog, year, month, root)
        frames = {
            "product_mix": mix.product_mix(enriched, ("store",)),
            "store_summary": stores.store_summary(checks),
            "visitor_summary": visitors.visitor_summary(checks, groups=enriched.select("store").distinct()),
            "hourly_visitors": visitors.hourly_visitors(checks, ("store",)),
        }
        saved = {}
        for name, frame in frames.items():
            # Rows keep their store's name, since a folder name can't tell an empty one.
            pack = (frame.where(F.lit(False)) if blocked else frame).withColumn("pack", F.col("store"))
            path = write_group_files(pack, month_path(f"{root}/{name}", year, month), ("pack",), PACK_REPORTS[name][0])
            saved[name] = spark.read.schema(pack.schema).options(**TEXT_OPTIONS).csv(path)
    finally:
        checks.unpersist()
        enriched.unpersist()
    if blocked:
        return spark.createDataFrame([(None, "unmatched_products", blocked, None)], PACK_ROWS)

    def written(name: str) -> DataFrame:
        sales = PACK_REPORTS[name][1]
        return saved[name].groupBy("store").agg(
            F.count("*").alias("row_count"), F.sum(F.expr(sales or "CAST(NULL AS DOUBLE)")).alias("sales")).select(
                "store", F.lit(name).alias("report"), "row_count", "sales")

    # Every store has party sizes, so these name all packs.
    packs = saved["visitor_summary"].select("store").distinct().select(
        "store", F.explode(F.array(*(F.lit(n) for n in PACK_REPORTS))).alias("report"))
    with_sales = F.col("report").isin([n for n, (_, sales) in PACK_REPORTS.items() if sales])
    return packs.join(reduce(DataFrame.unionByName, map(written, PACK_REPORTS)), ["store", "report"], "left").select(
        "store", "report", F.coalesce("row_count", F.lit(0).cast("bigint")).alias("row_count"),
        F.when(with_sales, F.coalesce("sales", F.lit(0.0))).alias("sales"))
