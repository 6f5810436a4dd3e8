"""Readers: landed Parquet tables, raw workbook cells and .xlsx files."""

from sellerlens.sources.tables import read_table

__all__ = ["read_table"]
