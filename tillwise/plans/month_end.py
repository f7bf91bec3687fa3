"""Month-end runs: extract, consolidate, enrich, gate on unknown products, write five reports.

Output layout under one root folder (each table partitioned by year and month)::

    extract_lines/        the month's sales lines, which the run continues from
    extract/              the same lines as headed text files
    unmatched_products/   the names that blocked the month (emptied when a
                          later run of the month passes the gate)
    product_mix/ store_mix/ store_summary/ visitor_summary/   Parquet reports
    hourly_visitors/      one headed text file per day group and order type,
                          order type 'Total' holding the all-types file
    runs/                 one row per written report: the month's commit record

A month is written with overwrite mode, so a rerun replaces exactly that
month.  A rerun first empties the month's run record and writes it last, and a
blocked month's earlier reports are emptied.  A backfill's record also tells
what the month was computed from, so a resumed one redoes changed months.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.functions import DAY_START_HOUR
from tillwise.operators import checks as checks_ops
from tillwise.operators import consolidate, enrich, export, extract, mix, stores, visitors
from tillwise.plans.as_of import merge_synced_lines, stored_extract
from tillwise.schemas import SALES_LINES
from tillwise.session import job_folder
from tillwise.sinks import (
    TEXT_OPTIONS,
    count_rows,
    empty_month,
    exists,
    month_path,
    read_month,
    stored_months,
    write_month,
    write_months,
    write_per_group_files,
)
from tillwise.sources import PosTables, read_pos_tables
from tillwise.sources.jdbc import union_sources
from tillwise.sources.sales_files import read_sales_text
from tillwise.sources.till_database import TillDatabase, till_tables

# Written reports and the keys their rows are ordered by.
REPORT_ORDER = {
    "product_mix": ("product", "product_type", "category", "product_group", "detail"),
    "store_mix": ("product", "order_type", "product_type", "category", "product_group", "detail"),
    "store_summary": ("store",),
    "visitor_summary": ("visitor_count",),
}
HOURLY_GROUPS = ("day_group", "order_type")
MONTH_FIELDS = [T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())]
RUN_SCHEMA = T.StructType([T.StructField("report", T.StringType()),
                           T.StructField("row_count", T.LongType())])
EXPORT_LINES = T.StructType([
    T.StructField("store", T.StringType()), T.StructField("business_date", T.DateType()),
    T.StructField("hour", T.IntegerType()), T.StructField("check_id", T.StringType()),
    T.StructField("order_type", T.StringType()), T.StructField("product", T.StringType()),
    T.StructField("quantity", T.DoubleType()), T.StructField("sales", T.DoubleType()),
])


def _root(spark: SparkSession, output_dir: str | None, name: str, source: str) -> str:
    return output_dir or job_folder(spark, name, source)


def month_reports(spark: SparkSession, lines: DataFrame, tables: PosTables, year: int,
                  month: int, root: str) -> DataFrame:
    """Consolidate and enrich ``lines``, gate on unknown products, write the month's reports.

    Returns (report, row_count): the five reports, or the single row
    ('unmatched_products', names) when the month is blocked.
    """
    empty_month(spark, f"{root}/runs", year, month)
    consolidated = consolidate.consolidate_lines(consolidate.by_check(lines))
    enriched = enrich.enrich_lines(consolidated, tables.alias_rules, tables.menu_catalog,
                                   tables.store_directory)
    enriched = enriched.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        blocked = save_blocking_names(enriched, tables.menu_catalog, year, month, root)
        if blocked:
            rows = [("unmatched_products", blocked)]
            for name in REPORT_ORDER:
                empty_month(spark, f"{root}/{name}", year, month)
            if exists(spark, month_path(f"{root}/hourly_visitors", year, month), "csv"):
                _empty_hourly(spark, root, year, month)
        else:
            rows = _write_reports(spark, enriched, year, month, root)
    finally:
        enriched.unpersist()
    result = spark.createDataFrame(rows, RUN_SCHEMA)
    write_month(result, f"{root}/runs", year, month, single_file=True)
    return result


def save_blocking_names(enriched: DataFrame, menu_catalog: DataFrame, year: int, month: int, root: str) -> int:
    """The gate: save the month's unmatched names and return how many block it.

    A month that passes replaces the list of an earlier blocked run with an empty one.
    """
    missing = enrich.unmatched_products(enriched, menu_catalog).persist()
    try:
        blocked = missing.count()
        if blocked or exists(enriched.sparkSession, month_path(f"{root}/unmatched_products", year, month)):
            write_month(missing, f"{root}/unmatched_products", year, month, single_file=True)
        return blocked
    finally:
        missing.unpersist()


def _empty_hourly(spark: SparkSession, root: str, year: int, month: int) -> None:
    none = spark.createDataFrame([], "day_group string, order_type string, hour int, visitor double")
    write_per_group_files(none, f"{root}/hourly_visitors", year, month, HOURLY_GROUPS)


def _write_reports(spark: SparkSession, enriched: DataFrame, year: int, month: int, root: str
                   ) -> list[tuple[str, int]]:
    checks = checks_ops.checks(enriched).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        frames = {
            "product_mix": mix.product_mix(enriched),
            "store_mix": mix.store_mix(enriched, mix.mix_stores(enriched)),
            "store_summary": stores.store_summary(checks),
            "visitor_summary": visitors.visitor_summary(checks),
        }
        rows = []
        for name, frame in frames.items():
            # One sorted file each: only finished report rows meet in one task.
            ordered = frame.repartition(1).sortWithinPartitions(*REPORT_ORDER[name])
            path = write_month(ordered, f"{root}/{name}", year, month)
            rows.append((name, count_rows(spark, path)))
        hourly = write_per_group_files(visitors.hourly_visitors(checks),
                                       f"{root}/hourly_visitors", year, month,
                                       HOURLY_GROUPS, order=("hour",))
        rows.append(("hourly_visitors", count_rows(spark, hourly, "csv")))
    finally:
        checks.unpersist()
    return rows


def _saved(lines: DataFrame, root: str, year: int, month: int) -> DataFrame:
    """Save a month's extract as a table and as text files; return the saved rows."""
    write_month(lines, f"{root}/extract_lines", year, month)
    saved = read_month(lines.sparkSession, f"{root}/extract_lines", year, month, lines.schema)
    write_month(saved, f"{root}/extract", year, month, fmt="csv")
    return saved


def month_end_run(spark: SparkSession, folder: str, year: int = 2023, month: int = 6,
                  output_dir: str | None = None) -> DataFrame:
    """The month-end run fed by the POS databases.

    The month's extract is saved first and read back, which both keeps the
    snapshot and cuts the lineage of everything after it.
    """
    root = _root(spark, output_dir, "month_end", folder)
    tables = read_pos_tables(spark, folder)
    lines = extract.monthly_extract(tables.order_lines, tables.order_headers, tables.branches,
                                    year, month)
    return month_reports(spark, _saved(lines, root, year, month), tables, year, month, root)


def monthly_extract_snapshot(spark: SparkSession, folder: str, year: int = 2023, month: int = 6,
                             output_dir: str | None = None) -> DataFrame:
    """Save one business month of sales lines as headed text files; return the saved rows."""
    root = _root(spark, output_dir, "month_end", folder)
    tables = read_pos_tables(spark, folder)
    lines = extract.monthly_extract(tables.order_lines, tables.order_headers, tables.branches,
                                    year, month)
    return _saved(lines, root, year, month)


def month_end_run_from_export(spark: SparkSession, folder: str, year: int = 2023, month: int = 6,
                              output_dir: str | None = None) -> DataFrame:
    """The month-end run fed by the stores' export; year and month only name the folders.

    Unparseable rows are written to the month's quarantine; the whole export
    counts, with no date filter, and check ids stay text.
    """
    root = _root(spark, output_dir, "month_end_export", folder)
    tables = read_pos_tables(spark, folder)
    return _run_from_parsed(*export.ingest_pos_export(tables.pos_export), tables, year, month, root)


def month_end_run_from_text(spark: SparkSession, path: str, folder: str, year: int = 2023,
                            month: int = 6, output_dir: str | None = None) -> DataFrame:
    """The month-end run fed by headed text files of sales lines at ``path``.

    Columns are found by header name.  ``folder`` holds the mapping sheets;
    year and month only name the output folders.  A missing file fails the run
    before anything is written.
    """
    lines, rejected = read_sales_text(spark, path)
    root = _root(spark, output_dir, "month_end_text", path)
    return _run_from_parsed(lines, rejected, read_pos_tables(spark, folder), year, month, root)


def _run_from_parsed(lines: DataFrame, rejected: DataFrame, tables: PosTables, year: int, month: int,
                     root: str) -> DataFrame:
    spark = lines.sparkSession
    write_month(rejected, f"{root}/quarantine", year, month)
    write_month(lines, f"{root}/accepted", year, month)
    accepted = read_month(spark, f"{root}/accepted", year, month, EXPORT_LINES)
    return month_reports(spark, accepted, tables, year, month, root)


def chain_month_end_run(spark: SparkSession, folder: str, year: int = 2023, month: int = 6,
                        output_dir: str | None = None) -> DataFrame:
    """One month-end run over every store: both POS databases and the stores' export joined.

    Lines meet their headers within each database; then the sources are
    appended with check ids as text, so equal texts form one check.  Each
    report comes with its net sales where it has any.
    """
    root = _root(spark, output_dir, "month_end_chain", folder)
    tables = read_pos_tables(spark, folder)
    parsed, rejected = export.ingest_pos_export(tables.pos_export)
    write_month(rejected, f"{root}/quarantine", year, month)
    columns = EXPORT_LINES.fieldNames()
    databases = [extract.monthly_extract(
        tables.order_lines.where(F.col("source_db") == name), tables.order_headers.where(F.col("source_db") == name),
        tables.branches, year, month).withColumn("check_id", F.col("check_id").cast("string")).select(*columns)
        for name in ("pos_main", "pos_legacy")]
    joined = union_sources(*databases, extract.business_month(parsed, year, month).select(*columns))
    rows = month_reports(spark, _saved(joined, root, year, month), tables, year, month, root).collect()

    def net_sales(report: str) -> float | None:
        if report not in ("product_mix", "store_mix", "store_summary"):
            return None
        saved = spark.read.parquet(month_path(f"{root}/{report}", year, month))
        wanted = {"product_mix": ("total_alacarte_sales", "total_package_sales"), "store_summary": ("total_sales",)}
        names = wanted.get(report) or [c for c in saved.columns if c.startswith("sales_")]
        sums = saved.agg(*(F.sum(f"`{c}`") for c in names)).first() if names else ()
        return float(sum(v or 0.0 for v in sums))

    return spark.createDataFrame([(r["report"], r["row_count"], net_sales(r["report"])) for r in rows],
                                 "report string, row_count bigint, sales double")


def month_end_run_from_databases(spark: SparkSession, databases: dict[str, TillDatabase], folder: str,
                                 year: int = 2023, month: int = 6, output_dir: str | None = None) -> DataFrame:
    """The month-end run fed by any number of till databases, each in its own table layout.

    Lines meet only the headers and branches of their own database.  ``folder``
    holds the mapping sheets; each database gives its lines of the month's window.
    """
    root = _root(spark, output_dir, "month_end_databases", folder)
    window = extract.month_window(year, month)
    lines = union_sources(*(extract.monthly_extract(*till_tables(tables, name, window), year, month)
                            for name, tables in databases.items()))
    return month_reports(spark, _saved(lines, root, year, month), read_pos_tables(spark, folder), year, month, root)


def product_mix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The product mix of every business month in one pass; unknown products block no month."""
    tables = read_pos_tables(spark, folder)
    consolidated = consolidate.consolidate_lines(all_month_extracts(tables))
    enriched = enrich.enrich_lines(consolidated, tables.alias_rules, tables.menu_catalog, tables.store_directory)
    return mix.product_mix(enriched.withColumn("year", F.year("business_date"))
                           .withColumn("month", F.month("business_date")), by=("year", "month"))


def enrich_sales(spark: SparkSession, folder: str, year: int = 2023, month: int = 6,
                 output_dir: str | None = None) -> DataFrame:
    """One month's enriched lines; saves the unmatched names and raises if any product is unknown."""
    root = _root(spark, output_dir, "month_end", folder)
    tables = read_pos_tables(spark, folder)
    lines = extract.monthly_extract(tables.order_lines, tables.order_headers, tables.branches,
                                    year, month)
    enriched = enrich.enrich_lines(consolidate.consolidate_lines(lines), tables.alias_rules,
                                   tables.menu_catalog, tables.store_directory).persist(
                                       StorageLevel.MEMORY_AND_DISK)

    def save(missing: DataFrame) -> str:
        return write_month(missing, f"{root}/unmatched_products", year, month, single_file=True)

    return enrich.require_catalogued(enriched, tables.menu_catalog, save)


def in_own_month_window(lines_with_ts: DataFrame) -> DataFrame:
    """Keep lines rung up inside the extract window of their own business month.

    The window of month M runs from the 1st 00:00 to the 2nd of the next month
    00:00, inclusive, so all months' extracts come from one pass.
    """
    return lines_with_ts.where(extract.in_month_window("line_ts", F.col("business_date")))


def all_month_extracts(tables: PosTables) -> DataFrame:
    """Every business month's extract at once, with ``year`` and ``month`` columns."""
    lines = extract.sales_lines(tables.order_lines, tables.order_headers, tables.branches,
                                keep=("line_ts",))
    return (in_own_month_window(lines).drop("line_ts")
            .withColumn("year", F.year("business_date"))
            .withColumn("month", F.month("business_date")))


def month_inputs(tables: PosTables) -> dict[tuple[int, int], str]:
    """Each business month among the sales lines, with a digest of what its reports are made from.

    The digest adds up hashes of the month's lines, in whatever order they
    come, and covers the three mapping sheets.  The months are as few as in a calendar.
    """
    def digest(frame: DataFrame) -> Column:
        return F.concat_ws(":", F.count("*"), F.sum(F.xxhash64(*frame.columns).cast("decimal(20,0)")))

    sheets = [t.agg(digest(t)).first()[0] for t in (tables.alias_rules, tables.menu_catalog, tables.store_directory)]
    lines = all_month_extracts(tables)
    return {(r["year"], r["month"]): "/".join([r["digest"], *sheets])
            for r in lines.groupBy("year", "month").agg(digest(lines).alias("digest")).collect()}


def _in_months(months: Iterable[tuple[int, int]]) -> Column:
    return (F.col("year") * 100 + F.col("month")).isin([y * 100 + m for y, m in months])


def _run_records(spark: SparkSession, root: str) -> DataFrame:
    schema = T.StructType([*RUN_SCHEMA.fields, T.StructField("inputs", T.StringType()), *MONTH_FIELDS])
    if not stored_months(spark, f"{root}/runs"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/runs")


def backfill_month_reports(spark: SparkSession, folder: str, output_dir: str | None = None,
                           resume: bool = True) -> DataFrame:
    """Month-end reports for every business month, one stored output set per month.

    All months go through each step together, so the number of jobs doesn't
    grow with the months.  A blocked month saves its unmatched names and holds
    up no other.  With ``resume``, months whose lines and mapping sheets are
    those of their stored reports are left as they are; months with late
    lines, changed sheets or no complete record are computed anew.  The months
    computed together have one column set in their store mix: a store without
    sales in a month is all zeros there.
    """
    root = _root(spark, output_dir, "month_end", folder)
    tables = read_pos_tables(spark, folder)
    inputs = month_inputs(tables)
    kept = set()
    if resume:
        records = _run_records(spark, root).select("year", "month", "inputs").distinct().collect()
        kept = {(r["year"], r["month"]) for r in records if r["inputs"] == inputs.get((r["year"], r["month"]))}
    pending = sorted(set(inputs) - kept)
    if pending:
        _empty_months(spark, root, pending)
        rows = _reports_of_months(spark, tables, pending, root)
        records = spark.createDataFrame([(*row, inputs[row[2:]]) for row in rows],
                                        T.StructType([*RUN_SCHEMA.fields, *MONTH_FIELDS,
                                                      T.StructField("inputs", T.StringType())]))
        write_months(records.coalesce(1), f"{root}/runs")
    return _run_records(spark, root).where(_in_months(inputs)).select("year", "month", "report", "row_count")


def _empty_months(spark: SparkSession, root: str, months: list[tuple[int, int]]) -> None:
    """Empty what earlier runs stored for these months, their run records first."""
    for name in ("runs", *REPORT_ORDER, "unmatched_products"):
        for year, month in sorted(stored_months(spark, f"{root}/{name}") & set(months)):
            empty_month(spark, f"{root}/{name}", year, month)
    for year, month in sorted(stored_months(spark, f"{root}/hourly_visitors", "csv") & set(months)):
        _empty_hourly(spark, root, year, month)


def _reports_of_months(spark: SparkSession, tables: PosTables, months: list[tuple[int, int]], root: str
                       ) -> list[tuple[str, int, int, int]]:
    """Save the extracts and write the reports of several months at once: (report, row_count, year, month)."""
    by = ("year", "month")
    # Rebalancing gives each month files of a good size, however many lines it has.
    write_months(all_month_extracts(tables).where(_in_months(months)).hint("rebalance", *by), f"{root}/extract_lines")
    saved = (spark.read.schema(T.StructType([*SALES_LINES.fields, *MONTH_FIELDS]))
             .parquet(f"{root}/extract_lines").where(_in_months(months)))
    write_months(saved, f"{root}/extract", "csv")

    def store(report: str, frame: DataFrame, fmt: str = "parquet", groups: tuple[str, ...] = (),
              order: tuple[str, ...] = ()) -> dict[tuple[int, int], int]:
        """Write one file for each month (and group) of finished rows; count the months' rows."""
        ordered = frame.repartition(*by, *groups).sortWithinPartitions(*by, *groups, *order)
        write_months(ordered, f"{root}/{report}", fmt, groups)
        options = TEXT_OPTIONS if fmt == "csv" else {}
        stored = spark.read.schema(frame.schema).options(**options).format(fmt).load(f"{root}/{report}")
        return {(r["year"], r["month"]): r["count"]
                for r in stored.where(_in_months(months)).groupBy(*by).count().collect()}

    lines = consolidate.consolidate_lines(consolidate.by_check(saved))
    enriched = (enrich.enrich_lines(lines, tables.alias_rules, tables.menu_catalog, tables.store_directory)
                .withColumn("year", F.year("business_date")).withColumn("month", F.month("business_date"))
                .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        names = enrich.unmatched_lines(enriched.select(*by, "product"), tables.menu_catalog).distinct()
        blocked = store("unmatched_products", names)
        rows = [("unmatched_products", count, *month) for month, count in blocked.items()]
        passed = [month for month in months if month not in blocked]
        if not passed:
            return rows
        sold = enriched.where(_in_months(passed))
        checks = checks_ops.checks(sold, by=by).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            frames = {
                "product_mix": mix.product_mix(sold, by),
                "store_mix": mix.store_mix(sold, mix.mix_stores(sold), by),
                "store_summary": stores.store_summary(checks, by=by),
                "visitor_summary": visitors.visitor_summary(
                    checks, groups=spark.createDataFrame(passed, T.StructType(MONTH_FIELDS))),
            }
            counts = {name: store(name, frame, order=REPORT_ORDER[name]) for name, frame in frames.items()}
            counts["hourly_visitors"] = store("hourly_visitors", visitors.hourly_visitors(checks, by), "csv",
                                              HOURLY_GROUPS, ("hour",))
        finally:
            checks.unpersist()
    finally:
        enriched.unpersist()
    return rows + [(name, count.get(month, 0), *month) for name, count in counts.items() for month in passed]


def restated_months(tables: PosTables) -> DataFrame:
    """Per month and store: lines that synced after the month closed, and the sales they moved.

    One pass over all months: a line of month M is late when it synced after
    M's close (the 2nd of the next month, 06:00).
    """
    lines = extract.sales_lines(tables.order_lines, tables.order_headers, tables.branches,
                                keep=("line_ts", "synced_at"))
    final = in_own_month_window(lines)
    month_start = F.trunc("business_date", "month")
    close = F.to_timestamp_ntz(F.date_add(F.add_months(month_start, 1), 1)) + F.make_dt_interval(
        F.lit(0), F.lit(DAY_START_HOUR))
    late = F.col("synced_at") > close
    sales0 = F.coalesce(F.col("sales"), F.lit(0.0))
    out = (final.groupBy(F.year("business_date").alias("year"),
                         F.month("business_date").alias("month"), "store")
           .agg(F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("late_lines"),
                F.sum(F.when(~late, sales0).otherwise(0.0)).alias("closed_sales"),
                F.sum(sales0).alias("final_sales")))
    return (out.where(F.col("late_lines") > 0)
            .withColumn("late_sales", F.col("final_sales") - F.col("closed_sales")))


def late_line_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """How much each store's month changed because lines synced after the month closed."""
    return restated_months(read_pos_tables(spark, folder))


def month_extract_as_of(spark: SparkSession, folder: str, year: int = 2023, month: int = 6,
                        as_of: dt.datetime | None = None, output_dir: str | None = None
                        ) -> DataFrame:
    """The month's extract as known at ``as_of``, kept in a stored table by merging synced lines.

    See :func:`tillwise.plans.as_of.merge_synced_lines`; ``as_of`` defaults to
    the month's close.
    """
    root = _root(spark, output_dir, "month_extract_as_of", folder)
    tables = read_pos_tables(spark, folder)
    as_of = as_of or extract.month_close(year, month)
    merge_synced_lines(spark, tables, year, month, as_of, root)
    return stored_extract(spark, root, year, month, as_of)
