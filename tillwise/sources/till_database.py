"""The tables of a till database under the column names that the extract uses.

A database names its columns in its own way and gives lines no id.  Columns are
found by name, whatever their order and case; others are ignored.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.schemas import BRANCHES, ORDER_HEADERS, ORDER_LINES

# Names in the till databases where they differ in more than case and underscores.
TILL_NAMES = {"line_ts": "OrderDateTime", "order_ts": "OrderDateTime", "order_type_code": "OrderType"}


class TillDatabase(NamedTuple):
    """The three tables of one database, as :func:`tillwise.sources.jdbc.read_pos_database` returns them."""

    lines: DataFrame
    headers: DataFrame
    branches: DataFrame


def _plain(name: str) -> str:
    return name.replace("_", "").lower()


def renamed_columns(table: DataFrame, schema: T.StructType, without: tuple[str, ...] = ()) -> DataFrame:
    """The columns of ``schema`` with its types, found under their own or the tills' names."""
    given = {_plain(c): c for c in table.columns}
    found = []
    for field in schema.fields:
        if field.name in without:
            continue
        names = [n for n in (field.name, TILL_NAMES.get(field.name, field.name)) if _plain(n) in given]
        if not names:
            raise ValueError(f"no column {field.name} among {', '.join(table.columns)}")
        found.append(F.col(f"`{given[_plain(names[0])]}`").cast(field.dataType).alias(field.name))
    return table.select(*found)


def till_tables(database: TillDatabase, name: str, window: tuple[dt.datetime, dt.datetime]
                ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(order lines, order headers, branches) of one database, with ``name`` as their source.

    Only lines inside ``window`` are fetched.  Each row is a sale of its own,
    also if another is equal, so every line gets an id.
    """
    own = {"source_db": F.lit(name)}
    first, last = (F.lit(t).cast("timestamp_ntz") for t in window)
    lines = renamed_columns(database.lines, ORDER_LINES, without=("line_id", "source_db", "synced_at"))
    lines = lines.where(F.col("line_ts").between(first, last)).withColumns(
        own | {"line_id": F.monotonically_increasing_id()})
    headers = renamed_columns(database.headers, ORDER_HEADERS, without=("source_db",)).withColumns(own)
    return lines, headers, renamed_columns(database.branches, BRANCHES)
