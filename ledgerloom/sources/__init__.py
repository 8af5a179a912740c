"""Schemas and readers of the operational tables."""

from ledgerloom.sources.schemas import (ALL_TABLES, OPERATIONAL_TABLES, SCHEMAS,
                                        SNAPSHOT_TABLES, column_rules)
from ledgerloom.sources.tables import Tables, read_table, table_path

__all__ = ["ALL_TABLES", "OPERATIONAL_TABLES", "SCHEMAS", "SNAPSHOT_TABLES", "Tables",
           "column_rules", "read_table", "table_path"]
