"""Readers and writers for the tables the modelling jobs consume and produce."""

from augur.sources.tables import read_table, table_path, write_table

__all__ = ["read_table", "table_path", "write_table"]
