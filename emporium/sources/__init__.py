"""Raw source tables: declared schemas and validated readers."""

from emporium.sources.raw import RAW_TABLES, SCHEMAS, RawTables, load_sources, read_source

__all__ = ["RAW_TABLES", "SCHEMAS", "RawTables", "load_sources", "read_source"]
