"""Ready-to-run jobs: each takes a session and the folder holding the input tables.

Every job reads the tables lazily and returns a DataFrame; nothing is
collected.  The shared chain is

    order lines + headers + branches -> sales lines -> consolidated lines
        -> enriched lines (renamed, classified) -> checks -> reports

and each job builds only the part of the chain it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import alias_suggestions, approx, baskets, clusters, consolidate, enrich, export, extract
from tillwise.operators import checks as checks_ops
from tillwise.operators import forecast, mappings, menu, mix, quality, reconciliation, scorecard, stores
from tillwise.operators import open_orders, suggestions, trends
from tillwise.operators import visitors
from tillwise.operators.common import partitions_for
from tillwise.session import job_folder
from tillwise.sinks import TEXT_OPTIONS, write_group_files
from tillwise.sources import PosTables, read_pos_tables


# ---------------------------------------------------------------- the chain

def sales_lines_of(t: PosTables, keep: tuple[str, ...] = ()) -> DataFrame:
    return extract.sales_lines(t.order_lines, t.order_headers, t.branches, keep=keep,
                               partitions=partitions_for(t.order_lines))


def consolidated_of(t: PosTables) -> DataFrame:
    return consolidate.consolidate_lines(sales_lines_of(t))


def enriched_of(t: PosTables) -> DataFrame:
    return enrich.enrich_lines(consolidated_of(t), t.alias_rules, t.menu_catalog,
                               t.store_directory)


def checks_of(t: PosTables) -> DataFrame:
    return checks_ops.checks(enriched_of(t))


# ---------------------------------------------------------------- jobs

def sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Priced sales lines of both POS databases over all dates."""
    return sales_lines_of(read_pos_tables(spark, folder))


def consolidate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines summed per store, order type, trading day, product text, check and hour."""
    return consolidated_of(read_pos_tables(spark, folder))


def effective_alias_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The first rename rule per case-folded old name."""
    return mappings.effective_alias_rules(read_pos_tables(spark, folder).alias_rules)


def effective_menu_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The first catalogue row per case-folded product name."""
    return mappings.effective_menu_catalog(read_pos_tables(spark, folder).menu_catalog)


def effective_store_directory(spark: SparkSession, folder: str) -> DataFrame:
    """The first store-directory row per case-folded store name."""
    return mappings.effective_store_directory(read_pos_tables(spark, folder).store_directory)


def mapping_table_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Blank, shadowed, chained and padded entries of the three mapping sheets."""
    t = read_pos_tables(spark, folder)
    return mappings.mapping_table_issues(t.alias_rules, t.menu_catalog, t.store_directory)


def enriched_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidated lines renamed and classified, over all dates, without the gate."""
    return enriched_of(read_pos_tables(spark, folder))


def unmatched_products(spark: SparkSession, folder: str) -> DataFrame:
    """Renamed products sold but missing from the catalogue."""
    t = read_pos_tables(spark, folder)
    return enrich.unmatched_products(enriched_of(t), t.menu_catalog)


def product_segment_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity and sales per product, attributes, ownership and order type."""
    return mix.product_segment_sales(enriched_of(read_pos_tables(spark, folder)))


def product_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The product mix report over all dates."""
    return mix.product_mix(enriched_of(read_pos_tables(spark, folder)))


def store_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The store mix in long form over all dates."""
    return mix.store_product_sales(enriched_of(read_pos_tables(spark, folder)))


def store_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The wide store mix report over all dates."""
    return mix.store_mix(enriched_of(read_pos_tables(spark, folder)))


def checks(spark: SparkSession, folder: str) -> DataFrame:
    """Customer checks over all dates."""
    return checks_of(read_pos_tables(spark, folder))


def check_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Per check and renamed product: attributes, quantity and sales."""
    return checks_ops.check_baskets(enriched_of(read_pos_tables(spark, folder)))


def store_channel_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per store: ownership and dine-in and package sales and visitors."""
    return stores.store_channel_totals(checks_of(read_pos_tables(spark, folder)))


def store_days_and_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Per store and order type: trading days and checks."""
    return stores.store_days_and_checks(checks_of(read_pos_tables(spark, folder)))


def store_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The store performance report over all dates."""
    return stores.store_summary(checks_of(read_pos_tables(spark, folder)))


def store_summary_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """The store performance report with the corrected daily visitors and check total."""
    return stores.store_summary(checks_of(read_pos_tables(spark, folder)), corrected=True)


def soup_beverage_attach_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per visitor value: checks with soup and the share that also bought a beverage."""
    return visitors.soup_beverage_attach_rate(checks_of(read_pos_tables(spark, folder)))


def visitor_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The party-size report over all dates."""
    return visitors.visitor_summary(checks_of(read_pos_tables(spark, folder)))


def visitor_summary_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """The party-size report with attach rates over all of each row's checks."""
    return visitors.visitor_summary(checks_of(read_pos_tables(spark, folder)), corrected=True)


def hourly_visitors_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Visitors by day group, order type and clock hour."""
    return visitors.hourly_visitors_by_type(checks_of(read_pos_tables(spark, folder)))


def hourly_visitors(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """The hourly traffic report, with a total over order types.

    It is saved as one headed text file per day group and order type, and one
    total file per day group; the saved rows are returned.
    """
    report = visitors.hourly_visitors(checks_of(read_pos_tables(spark, folder)))
    path = write_group_files(report, output_dir or job_folder(spark, "hourly_visitors", folder),
                             ("day_group", "order_type"), order=("hour",))
    return spark.read.schema(report.schema).options(**TEXT_OPTIONS).csv(path).select(*report.columns)


def peak_open_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Per store and trading day: the most orders open at the same time, and when."""
    lines = sales_lines_of(read_pos_tables(spark, folder), keep=("order_ts", "line_ts"))
    return open_orders.peak_open_orders(lines)


# ---------------------------------------------------------------- data quality

def duplicate_line_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines delivered more than once, and whether the copies agree."""
    return quality.duplicate_line_rows(read_pos_tables(spark, folder).order_lines)


def orphan_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines whose order header is missing."""
    t = read_pos_tables(spark, folder)
    return quality.orphan_order_lines(t.order_lines, t.order_headers)


def unknown_branch_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Branch ids on lines that the branch table does not know."""
    t = read_pos_tables(spark, folder)
    return quality.unknown_branch_lines(t.order_lines, t.branches)


def cross_source_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Order keys used by both POS databases, which merge two orders into one check."""
    t = read_pos_tables(spark, folder)
    return quality.cross_source_key_collisions(t.order_headers, sales_lines_of(t))


def header_subtotal_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Live orders whose subtotal differs from their live line prices."""
    t = read_pos_tables(spark, folder)
    return quality.header_subtotal_mismatch(t.order_lines, t.order_headers)


def late_synced_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per branch and month, lines that reached head office more than a day late."""
    return quality.late_synced_lines(read_pos_tables(spark, folder).order_lines)


def cross_day_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines rung up on another trading day than their order."""
    return quality.cross_day_lines(sales_lines_of(read_pos_tables(spark, folder),
                                                  keep=("line_ts",)))


def void_and_comp_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per branch and month: deleted, voided and free lines."""
    t = read_pos_tables(spark, folder)
    return quality.void_and_comp_rate(t.order_lines, t.branches)


def discount_by_store_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per store and month: gross prices against allocated net sales."""
    return quality.discount_by_store_month(
        sales_lines_of(read_pos_tables(spark, folder), keep=("extended_price",)))


def menu_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per till spelling and month: lowest and highest unit price."""
    return quality.menu_price_history(
        sales_lines_of(read_pos_tables(spark, folder), keep=("extended_price",)))


def stores_missing_from_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Stores with sales but no store-directory entry."""
    t = read_pos_tables(spark, folder)
    return quality.stores_missing_from_directory(sales_lines_of(t), t.store_directory)


def product_alias_usage(spark: SparkSession, folder: str) -> DataFrame:
    """How often each effective rename rule fires."""
    t = read_pos_tables(spark, folder)
    return enrich.product_alias_usage(enriched_of(t), t.alias_rules)


def alias_rule_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """The closest catalogue name for each sold name that is missing there, with what it holds up."""
    t = read_pos_tables(spark, folder)
    return alias_suggestions.alias_rule_suggestions(enriched_of(t), t.menu_catalog)


def month_close_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: how many order lines the reports count, and why the others dropped out."""
    t = read_pos_tables(spark, folder)
    return reconciliation.month_close_reconciliation(t.order_lines, t.order_headers, t.branches, t.alias_rules,
                                                     t.menu_catalog, t.store_directory)


def comp_and_void_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and product: lines given away free or voided."""
    t = read_pos_tables(spark, folder)
    return menu.comp_and_void_by_product(t.order_lines, t.branches, t.alias_rules)


# ---------------------------------------------------------------- the stores' export

def export_parsed(t: PosTables) -> DataFrame:
    return export.with_parsed_columns(t.pos_export)


def export_accepted_of(t: PosTables) -> DataFrame:
    return export.accepted_rows(export_parsed(t))


def export_checks_of(t: PosTables) -> DataFrame:
    lines = consolidate.consolidate_lines(consolidate.by_check(export_accepted_of(t)))
    enriched = enrich.enrich_lines(lines, t.alias_rules, t.menu_catalog, t.store_directory)
    return checks_ops.checks(enriched)


def ingest_pos_export(spark: SparkSession, folder: str, quarantine_dir: str | None = None
                      ) -> DataFrame:
    """Typed export rows; rows that cannot be parsed are written to a quarantine table.

    The quarantine goes to ``quarantine_dir`` (default: a folder in the shared
    work folder) as Parquet, replacing an earlier one.
    """
    parsed = export_parsed(read_pos_tables(spark, folder))
    target = quarantine_dir or job_folder(spark, "pos_export_quarantine", folder)
    export.rejected_rows(parsed).write.mode("overwrite").parquet(target)
    return export.accepted_rows(parsed)


def export_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Export rows that cannot be parsed, with the reason."""
    return export.rejected_rows(export_parsed(read_pos_tables(spark, folder)))


def export_repeated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Export rows that appear more than once."""
    return export.export_repeated_rows(read_pos_tables(spark, folder).pos_export)


def check_id_shared_by_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Export check numbers used by more than one store."""
    return export.check_id_shared_by_stores(export_accepted_of(read_pos_tables(spark, folder)))


def export_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Customer checks built from the stores' export."""
    return export_checks_of(read_pos_tables(spark, folder))


# ---------------------------------------------------------------- trends

def daily_store_flash(spark: SparkSession, folder: str) -> DataFrame:
    """Checks, visitors and net sales per store and trading day."""
    return trends.daily_store_flash(checks_of(read_pos_tables(spark, folder)))


def average_check_value(spark: SparkSession, folder: str) -> DataFrame:
    """Average net sales per check by store, month and order type."""
    return trends.average_check_value(checks_of(read_pos_tables(spark, folder)))


def party_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Checks of each party size per order type, with sales and average check."""
    return trends.party_size_distribution(checks_of(read_pos_tables(spark, folder)))


def peak_hour_per_store(spark: SparkSession, folder: str) -> DataFrame:
    """The clock hour with the most visitors per store."""
    return trends.peak_hour_per_store(checks_of(read_pos_tables(spark, folder)))


def hourly_visitors_daily_average(spark: SparkSession, folder: str) -> DataFrame:
    """Average visitors per trading day per store, day group and hour."""
    return trends.hourly_visitors_daily_average(checks_of(read_pos_tables(spark, folder)))


def store_month_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month net sales change per store."""
    return trends.store_month_growth(checks_of(read_pos_tables(spark, folder)))


def same_store_sales_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Year-over-year sales growth over comparable stores."""
    return trends.same_store_sales_growth(checks_of(read_pos_tables(spark, folder)))


def rolling_7day_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Visitors per store over the trailing seven calendar days."""
    return trends.rolling_7day_visitors(checks_of(read_pos_tables(spark, folder)))


def month_to_date_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Running month-to-date net sales per store."""
    return trends.month_to_date_sales(checks_of(read_pos_tables(spark, folder)))


def store_trading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of three or more days without a check inside a store's trading span."""
    return trends.store_trading_gaps(checks_of(read_pos_tables(spark, folder)))


def product_month_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly quantity and sales per product with the previous month's quantity."""
    return trends.product_month_trend(enriched_of(read_pos_tables(spark, folder)))


def top_products_per_store(spark: SparkSession, folder: str) -> DataFrame:
    """The five best-selling products of each store."""
    return trends.top_products_per_store(enriched_of(read_pos_tables(spark, folder)))


def region_category_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly quantity and sales per region and category."""
    return trends.region_category_mix(enriched_of(read_pos_tables(spark, folder)))


def ownership_month_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Owned, franchised and other stores compared per month."""
    return trends.ownership_month_comparison(checks_of(read_pos_tables(spark, folder)))


def store_anomaly_days(spark: SparkSession, folder: str) -> DataFrame:
    """Store-days with sales far from the store's usual level for the weekday."""
    return trends.store_anomaly_days(checks_of(read_pos_tables(spark, folder)))


def store_month_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's monthly measures next to the chain's and its region's medians."""
    t = read_pos_tables(spark, folder)
    return scorecard.store_month_scorecard(checks_of(t), t.store_directory)


def sales_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Per store and month: price and volume effects behind the year-over-year sales change."""
    return menu.sales_change_drivers(enriched_of(read_pos_tables(spark, folder)))


def menu_engineering_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and product: popularity against net price in four quadrants."""
    return menu.menu_engineering_matrix(enriched_of(read_pos_tables(spark, folder)))


# ---------------------------------------------------------------- baskets

def _baskets_and_checks(spark: SparkSession, folder: str):
    enriched = enriched_of(read_pos_tables(spark, folder))
    return checks_ops.check_baskets(enriched), checks_ops.checks(enriched)


def product_pair_affinity(spark: SparkSession, folder: str, min_checks: int = 50) -> DataFrame:
    """Support, confidence and lift of products bought together."""
    enriched = enriched_of(read_pos_tables(spark, folder))
    return baskets.product_pair_affinity(checks_ops.check_baskets(enriched), min_checks)


def frequent_product_sets(spark: SparkSession, folder: str, min_support: float = 0.01
                          ) -> DataFrame:
    """All product sets bought together on at least one percent of checks."""
    enriched = enriched_of(read_pos_tables(spark, folder))
    return baskets.frequent_product_sets(checks_ops.check_baskets(enriched), min_support)


def type_attach_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each counted type's checks that also contain each other type."""
    return baskets.type_attach_matrix(checks_of(read_pos_tables(spark, folder)))


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Checks per order type and number of distinct products bought."""
    b, c = _baskets_and_checks(spark, folder)
    return baskets.basket_size_distribution(b, c)


# ---------------------------------------------------------------- sketches and samples

def approx_distinct_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct checks per store and month."""
    return approx.approx_distinct_checks(sales_lines_of(read_pos_tables(spark, folder)))


def approx_check_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate check-value percentiles per store."""
    return approx.approx_check_value_percentiles(checks_of(read_pos_tables(spark, folder)))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent product spellings per month."""
    return approx.top_product_spellings(sales_lines_of(read_pos_tables(spark, folder)))


def audit_check_sample(spark: SparkSession, folder: str, per_store: int = 25, seed: int = 7
                       ) -> DataFrame:
    """A seeded random sample of up to 25 checks per store."""
    return approx.audit_check_sample(checks_of(read_pos_tables(spark, folder)), per_store, seed)


# ---------------------------------------------------------------- models

def daily_visitor_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's daily visitors forecast for the four weeks after the data ends."""
    return forecast.daily_visitor_forecast(checks_of(read_pos_tables(spark, folder)))


def product_type_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """A suggested product type for each unmatched till name, learned from the catalogue."""
    t = read_pos_tables(spark, folder)
    missing = enrich.unmatched_products(enriched_of(t), t.menu_catalog)
    catalogue = mappings.effective_menu_catalog(t.menu_catalog)
    return suggestions.suggest_types(missing, catalogue)


def store_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Store segments by hourly and weekly traffic shape and order-type mix."""
    return clusters.store_profile_clusters(checks_of(read_pos_tables(spark, folder)))


def order_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per store and month: dine-in, package and undefined checks and sales with their shares."""
    return trends.order_type_mix(checks_of(read_pos_tables(spark, folder)))


def daypart_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per store, month and daypart: checks, visitors and sales."""
    return trends.daypart_sales(checks_of(read_pos_tables(spark, folder)))
