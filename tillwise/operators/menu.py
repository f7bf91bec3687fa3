"""Reports on the menu itself: what sells at which price, what changed, what was given away."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions import match_key, safe_ratio
from tillwise.operators.common import count_if, sum_double, sum_if
from tillwise.operators.enrich import rename_products

#: A product is popular from this share of an equal split of its category on.
POPULAR_SHARE = 0.7
#: Relative differences below this come from adding numbers in another order.
_EQUAL_WITHIN = 1e-5


def _at_least(a: Column, b: Column) -> Column:
    return (a >= b) | (F.abs(a - b) < _EQUAL_WITHIN * F.greatest(F.abs(a), F.abs(b)))


def menu_engineering_matrix(enriched: DataFrame) -> DataFrame:
    """Per month and product: popularity in its category and net price, as one of four quadrants."""
    products = (enriched.where(F.col("category").isNotNull())
                .groupBy(F.year("business_date").alias("year"), F.month("business_date").alias("month"),
                         match_key("product").alias("product"), "category")
                .agg(sum_double("quantity").alias("quantity"), sum_double("sales").alias("sales"))
                .where(F.col("quantity") > 0))
    category = Window.partitionBy("year", "month", "category")
    total = F.sum("quantity").over(category)
    out = products.select("*", (F.col("quantity") / total).alias("share"),
                          (F.col("sales") / F.col("quantity")).alias("net_price"),
                          (F.sum("sales").over(category) / total).alias("category_price"),
                          F.count("*").over(category).alias("listed"))
    popular = _at_least(F.col("share"), POPULAR_SHARE / F.col("listed"))
    dear = _at_least(F.col("net_price"), F.col("category_price"))
    quadrant = F.when(popular & dear, "star").when(popular, "plowhorse").when(dear, "puzzle").otherwise("dog")
    return out.withColumn("quadrant", quadrant).drop("listed")


def sales_change_drivers(enriched: DataFrame) -> DataFrame:
    """Per store and month: the change of sales against a year earlier, split into price and volume.

    Each month's product totals count twice, as this year's figures and as the
    next year's earlier ones, so both meet in one aggregate without a join.
    """
    monthly = (enriched.groupBy("store", F.year("business_date").alias("year"),
                                F.month("business_date").alias("month"), match_key("product").alias("product"))
               .agg(sum_double("quantity").alias("quantity"), sum_double("sales").alias("sales")))
    now = F.struct(F.col("year"), F.lit(False).alias("earlier"))
    before = F.struct((F.col("year") + 1).alias("year"), F.lit(True).alias("earlier"))
    both = monthly.withColumn("seen", F.explode(F.array(now, before))).select(
        "store", "seen.year", "month", "product", "quantity", "sales", "seen.earlier")
    is_now, is_before = ~F.col("earlier"), F.col("earlier")
    products = both.groupBy("store", "year", "month", "product").agg(
        count_if(is_now).alias("n1"), count_if(is_before).alias("n0"),
        sum_if(is_now, "quantity").alias("q1"), sum_if(is_now, "sales").alias("s1"),
        sum_if(is_before, "quantity").alias("q0"), sum_if(is_before, "sales").alias("s0"))
    kept = (F.col("q0") > 0) & (F.col("q1") > 0)
    at_old_prices = F.when(kept, F.col("q1") * F.col("s0") / F.col("q0"))
    out = products.groupBy("store", "year", "month").agg(
        F.sum("n1").alias("n1"), F.sum("n0").alias("n0"),
        sum_double("s0").alias("prev_sales"), sum_double("s1").alias("sales"),
        sum_if(kept, "s0").alias("kept_prev_sales"), sum_double(at_old_prices).alias("kept_sales_at_old_prices"),
        sum_if(kept, "s1").alias("kept_sales")).where((F.col("n1") > 0) & (F.col("n0") > 0))
    return out.drop("n1", "n0").withColumns({
        "price_index": safe_ratio("kept_sales", "kept_sales_at_old_prices"),
        "volume_index": safe_ratio("kept_sales_at_old_prices", "kept_prev_sales")})


def comp_and_void_by_product(order_lines: DataFrame, branches: DataFrame, alias_rules: DataFrame) -> DataFrame:
    """Per month and renamed product: lines given away free, and lines voided by negative entries."""
    lines = (order_lines.select("source_db", "line_id", "branch_id", "line_ts", F.col("menu_item_text").alias("product"),
                                "quantity", "extended_price").distinct()
             .join(branches.select("branch_id"), "branch_id", "left_semi"))
    comp = (F.col("quantity") > 0) & (F.col("extended_price") == 0)
    void = F.col("quantity") < 0
    void_price = F.coalesce(F.sum(F.when(void, F.col("extended_price"))), F.lit(0)).cast("decimal(28,2)")
    out = (rename_products(lines, alias_rules)
           .groupBy(F.year("line_ts").alias("year"), F.month("line_ts").alias("month"),
                    match_key("product").alias("product"))
           .agg(F.count("*").alias("lines"), count_if(comp).alias("comp_lines"),
                sum_if(comp, "quantity").alias("comp_quantity"), count_if(void).alias("void_lines"),
                void_price.alias("void_price")))
    return out.withColumns({"comp_rate": F.col("comp_lines") / F.col("lines"),
                            "void_rate": F.col("void_lines") / F.col("lines")})
