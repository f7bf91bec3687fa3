"""Product mix and store mix reports over enriched lines.

The reports are single conditional aggregates: every segment measure is a
``sum(when(...))`` in one pass, so the lines are scanned once and partially
aggregated before the (small) shuffle on the report keys.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.common import sum_double, sum_if
from tillwise.operators.enrich import PRODUCT_ATTRIBUTES

PRODUCT_KEYS = ("product", *PRODUCT_ATTRIBUTES)

# Report segments: ownership classes (None = any non-NULL class) and order types.
OWNERSHIP_SEGMENTS = (("own", "OWN"), ("fr", "FR"), ("total", None))
ORDER_TYPE_SEGMENTS = (("alacarte", "Alacarte"), ("package", "Package"))


def _classified(enriched: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows with every product attribute, ownership and order type known."""
    return enriched.na.drop(how="any", subset=[*PRODUCT_KEYS, "own_fr", "order_type", *extra])


def product_segment_sales(enriched: DataFrame) -> DataFrame:
    """Quantity and sales per product, attributes, ownership class and order type."""
    keys = (*PRODUCT_KEYS, "own_fr", "order_type")
    return (_classified(enriched).groupBy(*keys)
            .agg(sum_double("quantity").alias("quantity"), sum_double("sales").alias("sales")))


def product_mix(enriched: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per product: quantity and sales of owned, franchised and all stores, dine-in and package.

    ``total_`` covers any ownership class, so a joint venture counts only there.
    A product sold only as Undefined still gets a row of zeros.  ``by`` names
    further columns, such as year and month, to report apart.
    """
    measures = []
    for measure in ("quantity", "sales"):
        for type_name, type_label in ORDER_TYPE_SEGMENTS:
            for own_name, own_label in OWNERSHIP_SEGMENTS:
                cond = F.col("order_type") == type_label
                if own_label is not None:
                    cond = cond & (F.col("own_fr") == own_label)
                measures.append(sum_if(cond, measure).alias(f"{own_name}_{type_name}_{measure}"))
    return _classified(enriched).groupBy(*by, *PRODUCT_KEYS).agg(*measures)


STORE_MIX_KEYS = ("product", "order_type", *PRODUCT_ATTRIBUTES)


def store_product_sales(enriched: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Store mix in long form: per product, order type, attributes and store.

    Ownership is looked up from the store name, so it rides along as a
    grouping key without changing the groups (and keeps the aggregate hash-based).
    ``by`` names further columns, such as year and month, to report apart.
    """
    keys = (*by, "product", "order_type", *PRODUCT_ATTRIBUTES, "store")
    return (_classified(enriched, ("store",)).groupBy(*keys, "own_fr")
            .agg(sum_double("quantity").alias("quantity"), sum_double("sales").alias("sales"))
            .select(*keys, "own_fr", "quantity", "sales"))


def store_mix_columns(stores: list[str]) -> list[tuple[str, str]]:
    """(store, column suffix) pairs; a name already taken, ignoring case, gets the next free number."""
    taken: set[str] = set()
    out = []
    for store in stores:
        suffix, n = store, 1
        while suffix.lower() in taken:
            n += 1
            suffix = f"{store} ({n})"
        taken.add(suffix.lower())
        out.append((store, suffix))
    return out


def mix_stores(enriched: DataFrame) -> list[str]:
    """The stores a store mix has columns for: one per branch or export store with classified lines."""
    stores = _classified(enriched, ("store",)).select("store").distinct()
    return [r["store"] for r in stores.orderBy("store").collect()]


def store_mix(enriched: DataFrame, stores: list[str] | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Wide store mix: product and order type rows, a quantity and a sales column per store.

    The pivot values are the stores (a bounded list: one per branch or export
    store); pass ``stores`` to fix the column set, otherwise it is the sorted
    distinct stores of the classified lines.  Gaps are 0.  Finding the stores
    needs a pass over the lines, so the long form (one row per product, order
    type and store) is kept in memory for the pivot that follows.  ``by`` names
    further columns, such as year and month, to report apart.
    """
    mix_keys = (*by, *STORE_MIX_KEYS)
    long = store_product_sales(enriched, by)
    if stores is None:
        long = long.persist(StorageLevel.MEMORY_AND_DISK)
        stores = [r["store"] for r in long.select("store").distinct().orderBy("store").collect()]
    names = store_mix_columns(stores)
    if not names:
        return long.select(*mix_keys)
    index = {store: i for i, (store, _) in enumerate(names)}
    mapping = F.create_map(*[x for store, i in index.items() for x in (F.lit(store), F.lit(i))])
    keyed = long.withColumn("store_index", mapping[F.col("store")])
    wide = (keyed.groupBy(*mix_keys).pivot("store_index", list(range(len(names))))
            .agg(F.sum("quantity").alias("q"), F.sum("sales").alias("s")))
    cols = [F.col(k) for k in mix_keys]
    cols += [F.coalesce(F.col(f"{i}_q"), F.lit(0.0)).alias(f"quantity_{suffix}")
             for i, (_, suffix) in enumerate(names)]
    cols += [F.coalesce(F.col(f"{i}_s"), F.lit(0.0)).alias(f"sales_{suffix}")
             for i, (_, suffix) in enumerate(names)]
    return wide.select(*cols)
