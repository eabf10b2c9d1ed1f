"""Reading and writing tables: declared-schema scans, CSV, staging copies, ingest jobs."""

from tillpoint.sources.tables import read_raw, table_path

__all__ = ["read_raw", "table_path"]
