"""Raw-table schemas and readers."""

from cairn.sources.tables import RAW_SCHEMAS, read_table

__all__ = ["RAW_SCHEMAS", "read_table"]
