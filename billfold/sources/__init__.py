"""Table sources: explicit schemas, Parquet loading and webhook parsing."""

from billfold.sources.tables import Tables, load_tables, read_table

__all__ = ["Tables", "load_tables", "read_table"]
