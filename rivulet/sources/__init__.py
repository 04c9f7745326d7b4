"""Batch readers: Parquet tables, text files, CSV files and JDBC tables."""

from rivulet.sources.tables import (
    read_csv_header,
    read_csv_headerless,
    read_csv_typed,
    read_jdbc,
    read_table,
    read_text_lines,
    table_path,
)

__all__ = [
    "read_table",
    "table_path",
    "read_text_lines",
    "read_csv_header",
    "read_csv_headerless",
    "read_csv_typed",
    "read_jdbc",
]
