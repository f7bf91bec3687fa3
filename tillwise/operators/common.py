"""Helpers shared by the operators: NULL-safe sums and counts, and the size of a task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 200_000


def partitions_for(table: DataFrame) -> int:
    """Partitions that give a task the same number of rows, and so the same memory, however large the table.

    Counting a stored Parquet table reads no column of it.
    """
    return max(table.sparkSession.sparkContext.defaultParallelism, -(-table.count() // ROWS_PER_TASK))


def sum_double(c: str | Column) -> Column:
    """Double sum skipping NULLs, 0.0 for an empty or all-NULL group."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col.cast("double")), F.lit(0.0))


def sum_if(cond: Column, value: str | Column) -> Column:
    """Double sum of ``value`` over rows meeting ``cond``; 0.0 if none."""
    col = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(F.when(cond, col.cast("double"))), F.lit(0.0))


def count_if(cond: Column) -> Column:
    """Number of rows meeting ``cond`` as BIGINT (0 if none)."""
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint"),
                      F.lit(0).cast("bigint"))
