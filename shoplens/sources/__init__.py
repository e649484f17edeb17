"""Readers and writers of the shop's raw exports and published tables."""

from shoplens.sources.raw import (
    DEFAULT_VALUES,
    RAW_SCHEMAS,
    RAW_TABLES,
    REQUIRED_COLUMNS,
    TABLE_KEYS,
    MissingColumnsError,
    RawTables,
    conform,
    normalize_column_name,
    normalize_columns,
    read_raw,
    read_raw_tables,
    require_columns,
    table_path,
    with_default_columns,
    write_table,
)

__all__ = [
    "DEFAULT_VALUES", "RAW_SCHEMAS", "RAW_TABLES", "REQUIRED_COLUMNS", "TABLE_KEYS", "MissingColumnsError",
    "RawTables", "conform", "normalize_column_name", "normalize_columns", "read_raw", "read_raw_tables",
    "require_columns", "table_path", "with_default_columns", "write_table",
]
