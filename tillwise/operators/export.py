"""The stores' text export: typing, quarantine of unparseable rows, repeats and check ids.

All parsing is built-in column expressions (regular expressions plus
``try_to_date`` and ``try_cast``), so a bad value never fails the job: it
gives a reason and the row goes to quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions import NULL_TOKENS

EXPORT_COLUMNS = ("store", "business_date", "hour", "check_id", "order_type", "product",
                  "quantity", "sales")

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
WHOLE_HOUR_PATTERN = r"^[0-9]+(\.0+)?$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _missing_to_null(c: str, null_tokens: tuple[str, ...]) -> F.Column:
    return F.when(~F.col(c).isin(*null_tokens), F.col(c))


def with_parsed_columns(raw: DataFrame, null_tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Add typed ``p_*`` columns and a ``reason`` (NULL when the row parses)."""
    text = {c: _missing_to_null(c, null_tokens) for c in EXPORT_COLUMNS}
    date_ok = text["business_date"].rlike(DATE_PATTERN)
    p_date = F.when(date_ok, F.try_to_date(text["business_date"], "yyyy-MM-dd"))
    hour_num = F.when(text["hour"].rlike(WHOLE_HOUR_PATTERN), text["hour"].try_cast("double"))
    p_hour = F.when((hour_num >= 0) & (hour_num <= 23), hour_num.cast("int"))
    p_qty = F.when(text["quantity"].rlike(DECIMAL_PATTERN), text["quantity"].try_cast("double"))
    p_sales = F.when(text["sales"].rlike(DECIMAL_PATTERN), text["sales"].try_cast("double"))
    parsed = raw.select(
        *EXPORT_COLUMNS,
        *[text[c].alias(f"p_{c}") for c in ("store", "check_id", "order_type", "product")],
        p_date.alias("p_business_date"), p_hour.alias("p_hour"),
        p_qty.alias("p_quantity"), p_sales.alias("p_sales"),
        text["business_date"].isNotNull().alias("has_date"),
        text["hour"].isNotNull().alias("has_hour"),
        text["quantity"].isNotNull().alias("has_quantity"),
        text["sales"].isNotNull().alias("has_sales"),
    )
    reason = (F.when(F.col("has_date") & F.col("p_business_date").isNull(), F.lit("bad_date"))
              .when(F.col("has_hour") & F.col("p_hour").isNull(), F.lit("bad_hour"))
              .when(F.col("has_quantity") & F.col("p_quantity").isNull(), F.lit("bad_quantity"))
              .when(F.col("has_sales") & F.col("p_sales").isNull(), F.lit("bad_sales")))
    return parsed.withColumn("reason", reason)


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Typed export rows that passed every check (repeats kept)."""
    return parsed.where(F.col("reason").isNull()).select(
        F.col("p_store").alias("store"),
        F.col("p_business_date").alias("business_date"),
        F.col("p_hour").alias("hour"),
        F.col("p_check_id").alias("check_id"),
        F.col("p_order_type").alias("order_type"),
        F.col("p_product").alias("product"),
        F.col("p_quantity").alias("quantity"),
        F.col("p_sales").alias("sales"),
    )


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Unparseable export rows, unchanged, with the first failing check as ``reason``."""
    return parsed.where(F.col("reason").isNotNull()).select(*EXPORT_COLUMNS, "reason")


def ingest_pos_export(raw: DataFrame, null_tokens: tuple[str, ...] = NULL_TOKENS
                      ) -> tuple[DataFrame, DataFrame]:
    """(accepted typed rows, quarantined raw rows with a reason)."""
    parsed = with_parsed_columns(raw, null_tokens)
    return accepted_rows(parsed), rejected_rows(parsed)


def export_repeated_rows(raw: DataFrame) -> DataFrame:
    """Distinct raw export rows (all eight columns, exact) that occur more than once."""
    return (raw.groupBy(*EXPORT_COLUMNS).agg(F.count("*").alias("copies"))
            .where(F.col("copies") > 1))


def check_id_shared_by_stores(accepted: DataFrame) -> DataFrame:
    """Check numbers used by more than one store, which a run would merge into one check.

    Pre-aggregating to distinct (check, store) pairs keeps the per-check step
    small however many lines one check number has.
    """
    pairs = (accepted.where(F.col("check_id").isNotNull())
             .groupBy("check_id", "store").agg(F.count("*").alias("n")))
    return (pairs.groupBy("check_id")
            .agg(F.count("store").alias("stores"), F.sum("n").cast("bigint").alias("lines"),
                 F.min("store").alias("first_store"))
            .where(F.col("stores") > 1))
