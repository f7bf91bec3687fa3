"""Read headed sales-line text files (a saved monthly extract or a stores' export).

Columns are found by header name, never by position, and every value is read
as text first; the typed rows and the rows that cannot be parsed (with a
reason) come back separately, so a bad cell never stops a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions import NULL_TOKENS
from tillwise.operators.export import EXPORT_COLUMNS, accepted_rows, rejected_rows
from tillwise.operators.export import with_parsed_columns

# Header names a sales-line file may use for each column (engine name first).
HEADER_NAMES = {
    "store": ("store", "Store"),
    "business_date": ("business_date", "Date"),
    "hour": ("hour", "Hour"),
    "check_id": ("check_id", "Check"),
    "order_type": ("order_type", "Order Type"),
    "product": ("product", "Product"),
    "quantity": ("quantity", "Quantity"),
    "sales": ("sales", "Sales"),
}


def read_sales_text(spark: SparkSession, path: str, null_tokens: tuple[str, ...] = NULL_TOKENS,
                    ) -> tuple[DataFrame, DataFrame]:
    """(typed sales lines, rejected raw rows with a reason) of headed text files at ``path``."""
    raw = (spark.read.option("header", "true").option("inferSchema", "false")
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
           .option("multiLine", "true").option("escape", '"')
           .csv(path))
    present = set(raw.columns)
    cols = []
    for name in EXPORT_COLUMNS:
        found = next((h for h in HEADER_NAMES[name] if h in present), None)
        if found is None:
            raise ValueError(f"{path}: no column for {name} (tried {HEADER_NAMES[name]})")
        cols.append(F.col(f"`{found}`").cast("string").alias(name))
    parsed = with_parsed_columns(raw.select(*cols), null_tokens)
    return accepted_rows(parsed), rejected_rows(parsed)
