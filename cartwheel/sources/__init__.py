"""Readers and writers for the user-record, catalog and taxonomy tables."""

from cartwheel.sources.tables import (
    CATALOG_SCHEMA,
    CATEGORY_MAP_SCHEMA,
    USER_RECORDS_SCHEMA,
    read_catalog_json,
    read_catalog_lines,
    read_category_map,
    read_table,
    read_user_records,
    scan_parquet,
    table_path,
)
from cartwheel.sources.sinks import write_jsonl, write_table

__all__ = [
    "CATALOG_SCHEMA",
    "CATEGORY_MAP_SCHEMA",
    "USER_RECORDS_SCHEMA",
    "read_catalog_json",
    "read_catalog_lines",
    "read_category_map",
    "read_table",
    "read_user_records",
    "scan_parquet",
    "table_path",
    "write_jsonl",
    "write_table",
]
