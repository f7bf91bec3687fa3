"""Readers: POS tables from files or JDBC, the stores' text export, mapping sheets."""

from tillwise.sources.tables import PosTables, read_pos_tables, read_table

__all__ = ["PosTables", "read_pos_tables", "read_table"]
