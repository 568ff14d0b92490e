"""Readers and writers for the platform's tables."""

from donorlens.sources.tables import TABLES, load_tables, read_table

__all__ = ["TABLES", "load_tables", "read_table"]
