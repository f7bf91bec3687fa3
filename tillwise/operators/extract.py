"""From till tables to priced sales lines.

Plan shape (the reason for the explicit repartition): lines and headers are
hash-partitioned once, by ``order_key`` alone.  Removing repeated rows, the
line-to-header join on (source_db, order_key), the consolidation by check and
the check roll-up all need rows of one order key together, so every later
step reuses this partitioning and the facts are shuffled exactly once.  An
order key is one customer bill per database, so a partition holds whole
bills; the skewed dimensions (branch, source database, product) are never
shuffle keys at line grain, and their reports aggregate map-side first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions import DAY_START_HOUR, allocate_net_sales, business_date, decode_order_type, order_hour


def month_window(year: int, month: int) -> tuple[dt.datetime, dt.datetime]:
    """Line-time window of a business month: the 1st 00:00 to the 2nd of the next month 00:00."""
    nxt_year, nxt_month = (year + 1, 1) if month == 12 else (year, month + 1)
    return dt.datetime(year, month, 1), dt.datetime(nxt_year, nxt_month, 2)


def in_month_window(line_ts: str | Column, business_day: Column) -> Column:
    """Whether a line was rung up inside the extract window of its own business month."""
    start = F.trunc(business_day, "month")
    end = F.date_add(F.add_months(start, 1), 1)
    return (F.col(line_ts) if isinstance(line_ts, str) else line_ts).between(
        F.to_timestamp_ntz(start), F.to_timestamp_ntz(end))


def month_close(year: int, month: int) -> dt.datetime:
    """When a month's books close: the 2nd of the next month at 06:00."""
    nxt_year, nxt_month = (year + 1, 1) if month == 12 else (year, month + 1)
    return dt.datetime(nxt_year, nxt_month, 2, 6, 0, 0)


def distinct_lines(order_lines: DataFrame, partitions: int | None = None) -> DataFrame:
    """Order lines with repeated sync copies removed, hash-partitioned by order key.

    Rows equal in line id are exact copies; copies share their order key, so
    they meet in one partition and no second shuffle is needed.  Because the
    copies are exact, a distinct over all columns (a keys-only hash aggregate)
    removes them without sorting.
    """
    parts = [partitions] if partitions else []
    return order_lines.repartition(*parts, "order_key").distinct()


HEADER_COLUMNS = ("source_db", "order_ts", "order_type_code", "amount_due", "sub_total")
LINE_COLUMNS = ("line_id", "order_key", "branch_id", "menu_item_text", "quantity",
                "extended_price", "source_db")


def live_line_pairs(order_lines: DataFrame, order_headers: DataFrame,
                    partitions: int | None = None,
                    line_extras: tuple[str, ...] = ()) -> DataFrame:
    """Live lines joined to their live header (both delete flags 0; NULL drops).

    Only the line columns the priced lines need (plus ``line_extras``) are
    shuffled; the delete filter runs in the scan.
    """
    lines = distinct_lines(order_lines.where(F.col("line_deleted") == 0)
                           .select(*LINE_COLUMNS, *line_extras), partitions)
    # The headers of one order key, a row for each database at most, travel as
    # one list.  The join is then on the order key alone, which both sides are
    # partitioned by, and each line takes the header of its own database.
    headers = (order_headers.where(F.col("line_deleted") == 0)
               .select("order_key", F.struct(*HEADER_COLUMNS).alias("header"))
               .repartition(*([partitions] if partitions else []), "order_key")
               .groupBy("order_key").agg(F.collect_set("header").alias("headers")))
    own = F.filter("headers", lambda h: h["source_db"] == F.col("source_db"))
    return (lines.join(headers, "order_key").withColumn("header", F.explode(own))
            .select(*lines.columns, *(f"header.{c}" for c in HEADER_COLUMNS if c != "source_db")))


def price_lines(pairs: DataFrame, branches: DataFrame, *, keep: tuple[str, ...] = ()) -> DataFrame:
    """Name the store, derive trading day, hour and order type, allocate net sales."""
    stores = branches.select("branch_id", F.col("branch_name").alias("store"))
    joined = pairs.join(stores, "branch_id", "inner")
    return joined.select(
        "line_id",
        "source_db",
        "store",
        business_date("order_ts").alias("business_date"),
        order_hour("order_ts").alias("hour"),
        F.col("order_key").alias("check_id"),
        decode_order_type("order_type_code").alias("order_type"),
        F.col("menu_item_text").alias("product"),
        "quantity",
        allocate_net_sales("extended_price", "amount_due", "sub_total").alias("sales"),
        *keep,
    )


def sales_lines(order_lines: DataFrame, order_headers: DataFrame, branches: DataFrame, *,
                line_ts_window: tuple[dt.datetime, dt.datetime] | None = None,
                synced_by: dt.datetime | None = None,
                order_ts_range: tuple[dt.datetime, dt.datetime] | None = None,
                keep: tuple[str, ...] = (),
                partitions: int | None = None) -> DataFrame:
    """Priced sales lines of both POS databases, one row per live line.

    ``line_ts_window`` keeps lines rung up inside the (inclusive) window and
    ``synced_by`` keeps lines that reached head office by then; both filters
    apply to the line table, so they reach the scan.  ``keep`` carries extra
    line or header columns (such as ``line_ts``) through.  ``order_ts_range``
    (start inclusive, end exclusive) prunes headers before the shuffle.
    """
    lines = order_lines
    headers = order_headers
    if order_ts_range is not None:
        start, end = order_ts_range
        headers = headers.where((F.col("order_ts") >= F.lit(start).cast("timestamp_ntz"))
                                & (F.col("order_ts") < F.lit(end).cast("timestamp_ntz")))
    if line_ts_window is not None:
        lo, hi = line_ts_window
        lines = lines.where(F.col("line_ts").between(F.lit(lo).cast("timestamp_ntz"),
                                                     F.lit(hi).cast("timestamp_ntz")))
    if synced_by is not None:
        lines = lines.where(F.col("synced_at") <= F.lit(synced_by).cast("timestamp_ntz"))
    line_extras = tuple(c for c in keep if c in order_lines.columns and c not in LINE_COLUMNS)
    return price_lines(live_line_pairs(lines, headers, partitions, line_extras), branches,
                       keep=keep)


def business_month(lines: DataFrame, year: int, month: int) -> DataFrame:
    """Keep the rows whose trading day falls in the given month."""
    return lines.where((F.year("business_date") == year) & (F.month("business_date") == month))


def monthly_extract(order_lines: DataFrame, order_headers: DataFrame, branches: DataFrame,
                    year: int, month: int, *, synced_by: dt.datetime | None = None,
                    keep: tuple[str, ...] = (),
                    partitions: int | None = None) -> DataFrame:
    """One business month of sales lines: line-time window, then the month trim.

    An order opened before 06:00 on the 1st belongs to the previous month; a
    line rung up after the 2nd of the next month is outside the window even
    when its order belongs to the month.
    """
    window = month_window(year, month)
    nxt_year, nxt_month = (year + 1, 1) if month == 12 else (year, month + 1)
    day_start = dt.timedelta(hours=DAY_START_HOUR)
    orders_in_month = (dt.datetime(year, month, 1) + day_start,
                       dt.datetime(nxt_year, nxt_month, 1) + day_start)
    lines = sales_lines(order_lines, order_headers, branches, line_ts_window=window,
                        synced_by=synced_by, order_ts_range=orders_in_month,
                        keep=keep, partitions=partitions)
    return business_month(lines, year, month)
