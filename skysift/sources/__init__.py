"""Readers for the catalogue tables."""

from skysift.sources.catalog import merged_catalog, preview_columns, read_table, table_path

__all__ = ["merged_catalog", "preview_columns", "read_table", "table_path"]
