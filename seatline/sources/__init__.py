"""Typed readers and writers for the store tables, request logs and JSON exports."""

from seatline.sources.tables import read_jdbc_table, read_table, table_path, write_table

__all__ = ["read_jdbc_table", "read_table", "table_path", "write_table"]
