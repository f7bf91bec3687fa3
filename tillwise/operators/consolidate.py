"""Sum sales lines that share store, order type, trading day, product text, check and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillwise.operators.common import sum_double
from tillwise.schemas import CONSOLIDATION_KEYS


def by_check(lines: DataFrame, partitions: int | None = None) -> DataFrame:
    """Hash-partition lines by check, so consolidation and the check roll-up share one shuffle.

    Lines read from files (a saved extract, the stores' export) arrive in no
    particular partitioning; priced POS lines are already partitioned by order
    key and need no call.
    """
    return lines.repartition(*([partitions] if partitions else []), "check_id")


def consolidate_lines(lines: DataFrame, keys: tuple[str, ...] = CONSOLIDATION_KEYS) -> DataFrame:
    """One row per distinct key tuple, compared exactly (case and blanks matter).

    Rows with a NULL key drop; NULL measures are skipped and an all-NULL group
    sums to 0.  Consolidation runs before any rename, so renamed rows of one
    check can later share a product.  When the input is partitioned by check
    (as priced sales lines are), this aggregate needs no shuffle.
    """
    complete = lines.na.drop(how="any", subset=list(keys))
    return complete.groupBy(*keys).agg(sum_double("quantity").alias("quantity"),
                                       sum_double("sales").alias("sales"))
