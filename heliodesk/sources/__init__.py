"""Sources: the seven source tables from Parquet, a catalog or a database connection."""

from heliodesk.sources.tables import (
    MissingColumnError,
    Tables,
    conform,
    load_tables,
    read_table,
    scan_tables,
    tables_from_frames,
)

__all__ = [
    "MissingColumnError",
    "Tables",
    "conform",
    "load_tables",
    "read_table",
    "scan_tables",
    "tables_from_frames",
]
