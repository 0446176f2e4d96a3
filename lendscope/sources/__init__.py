"""Table readers for the lending, outreach and landed-file data."""

from lendscope.sources.tables import LENDING_TABLES, SEARCHABLE_TABLES, Tables, read_table, table_path

__all__ = ["LENDING_TABLES", "SEARCHABLE_TABLES", "Tables", "read_table", "table_path"]
