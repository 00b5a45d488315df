"""Reading source tables with declared schemas, and writing results."""

from tatlens.sources.readers import SourceTables, read_source, table_scan
from tatlens.sources.schemas import SOURCE_SCHEMAS

__all__ = ["SourceTables", "read_source", "table_scan", "SOURCE_SCHEMAS"]
