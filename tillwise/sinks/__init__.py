"""Writers for extract snapshots, reports, quarantine and per-group text files."""

from tillwise.sinks.files import (
    TEXT_OPTIONS,
    count_rows,
    empty_month,
    exists,
    month_path,
    read_month,
    stored_months,
    write_month,
    write_months,
    write_group_files,
    write_per_group_files,
    write_table,
)

__all__ = ["TEXT_OPTIONS", "count_rows", "empty_month", "exists", "month_path", "read_month",
           "stored_months", "write_month", "write_months", "write_group_files", "write_per_group_files", "write_table"]
