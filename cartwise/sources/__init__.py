"""Reading and writing the marketplace feeds and derived tables."""

from cartwise.sources.schemas import RAW_SCHEMAS
from cartwise.sources.tables import Feeds, read_table, write_table

__all__ = ["RAW_SCHEMAS", "Feeds", "read_table", "write_table"]
