"""Party-size and hourly traffic reports over checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions import day_group, party_size_bucket
from tillwise.operators.common import count_if, sum_double

TOTAL_LABEL = "Total"
SUMMARY_ITEMS = ("beverage", "starter", "dessert", "soup", "hot_drink")


def _attach(both, base):
    return F.coalesce(F.when(base > 0, F.lit(100.0) * both / base), F.lit(0.0))


def soup_beverage_attach_rate(checks: DataFrame) -> DataFrame:
    """Per distinct visitor value: checks with soup, of which also a beverage, and the share."""
    soup = F.col("soup") > 0
    both = soup & (F.col("beverage") > 0)
    rates = checks.groupBy("visitor").agg(count_if(soup).alias("soup_checks"),
                                          count_if(both).alias("soup_and_beverage"))
    return rates.withColumn("attach_pct", _attach(F.col("soup_and_beverage"), F.col("soup_checks")))


def visitor_summary(checks: DataFrame, corrected: bool = False, cap: int = 4,
                    groups: DataFrame | None = None) -> DataFrame:
    """Seven rows: checks of exactly 0..4 visitors, more than 4, and the total.

    One pass: a rollup over the party-size bucket, so the per-bucket rows and
    the total come from the same scan, told apart with ``grouping()``; a
    seven-row label table makes every row appear even without checks.  By
    default the attach rate of the large-party row uses checks of exactly
    ``cap + 1`` visitors and the total's is 0; ``corrected=True`` uses all of
    the row's checks.  ``groups`` holds the distinct values of further columns,
    such as year and month, to report apart: seven rows for each of its rows.
    """
    by = groups.columns if groups is not None else []
    soup = F.col("soup") > 0
    both = soup & (F.col("beverage") > 0)
    large = F.col("visitor") == cap + 1
    rolled = (checks.withColumn("bucket", party_size_bucket("visitor", cap))
              .groupingSets([[*by, "bucket"], by], *by, "bucket")
              .agg(F.grouping("bucket").alias("is_total"),
                   sum_double("visitor").alias("visitors"),
                   *[sum_double(c).alias(c) for c in SUMMARY_ITEMS],
                   count_if(soup).alias("soup_checks"), count_if(both).alias("both_checks"),
                   count_if(soup & large).alias("soup_large"),
                   count_if(both & large).alias("both_large")))
    rolled = rolled.withColumn(
        "row_index", F.when(F.col("is_total") == 1, F.lit(cap + 2)).otherwise(F.col("bucket")))
    labels = _labels(groups if by else checks.sparkSession.range(1), by, cap)
    joined = labels.join(rolled if by else F.broadcast(rolled), [*by, "row_index"], "left")
    if corrected:
        perc = _attach(F.col("both_checks"), F.col("soup_checks"))
    else:
        perc = (F.when(F.col("row_index") == cap + 2, F.lit(0.0))
                .when(F.col("row_index") == cap + 1,
                      _attach(F.col("both_large"), F.col("soup_large")))
                .otherwise(_attach(F.col("both_checks"), F.col("soup_checks"))))
    zero = F.lit(0.0)
    return joined.orderBy(*by, "row_index").select(
        *by, "visitor_count",
        F.coalesce("visitors", zero).alias("visitors"),
        *[F.coalesce(c, zero).alias(c) for c in SUMMARY_ITEMS],
        F.coalesce(perc, zero).alias("soup_beverage_perc"),
    )


def _labels(groups: DataFrame, by: list[str], cap: int) -> DataFrame:
    names = [f"{k} Visitors" for k in range(cap + 1)] + [f"{cap}+ Visitors", TOTAL_LABEL]
    return groups.select(*by, F.posexplode(F.array(*[F.lit(n) for n in names])).alias("row_index", "visitor_count"))


def hourly_visitors_by_type(checks: DataFrame) -> DataFrame:
    """Visitors by day group (of the trading day), order type and clock hour; sums."""
    return (checks.withColumn("day_group", day_group("business_date"))
            .groupBy("day_group", "order_type", "hour")
            .agg(sum_double("visitor").alias("visitor")))


def hourly_visitors(checks: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Hourly visitors per order type plus a 'Total' order type, in one grouping-sets pass.

    ``by`` names further columns, such as year and month, to report apart.
    """
    grouped = (checks.withColumn("day_group", day_group("business_date"))
               .groupingSets([[*by, "day_group", "order_type", "hour"], [*by, "day_group", "hour"]],
                             *by, "day_group", "order_type", "hour")
               .agg(F.grouping("order_type").alias("all_types"),
                    sum_double("visitor").alias("visitor")))
    return grouped.select(
        *by, "day_group",
        F.when(F.col("all_types") == 1, F.lit(TOTAL_LABEL)).otherwise(F.col("order_type"))
        .alias("order_type"),
        "hour", "visitor")
