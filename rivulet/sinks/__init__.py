"""Batch writers: CSV and text folders, relational tables (Spark catalog or JDBC)."""

from rivulet.sinks.files import write_csv, write_text_lines
from rivulet.sinks.tables import RelationalTarget, append_rows, create_table, read_target

__all__ = ["write_csv", "write_text_lines", "RelationalTarget", "append_rows", "create_table", "read_target"]
