"""How many orders a store has open at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STORE_DAY = ("store", "business_date")


def peak_open_orders(lines: DataFrame) -> DataFrame:
    """Per store and trading day: orders, the most open at one moment, and the first such moment.

    ``lines`` are sales lines with ``order_ts`` and ``line_ts``.  An order is
    open from its start to its last line in the store, both included.  Starts
    and ends are summed per moment first, so a running total over a store's
    day needs no pairs of orders.
    """
    orders = lines.groupBy("source_db", "check_id", *STORE_DAY, "order_ts").agg(F.max("line_ts").alias("last_ts"))
    moments = orders.select(*STORE_DAY, F.explode(F.array(
        F.struct(F.col("order_ts").alias("ts"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.greatest("order_ts", "last_ts").alias("ts"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
    )).alias("m")).groupBy(*STORE_DAY, "m.ts").agg(F.sum("m.opened").alias("opened"), F.sum("m.closed").alias("closed"))
    so_far = Window.partitionBy(*STORE_DAY).orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # An order that ends at this moment is still open at it.
    is_open = F.sum("opened").over(so_far) - F.sum("closed").over(so_far) + F.col("closed")
    return (moments.withColumn("is_open", is_open).groupBy(*STORE_DAY)
            .agg(F.sum("opened").alias("orders"), F.min(F.struct((-F.col("is_open")).alias("fewer"), "ts")).alias("peak"))
            .select(*STORE_DAY, "orders", (-F.col("peak.fewer")).alias("peak_orders"), F.col("peak.ts").alias("peak_ts")))
