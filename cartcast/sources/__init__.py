"""Sources and sinks: table readers, delivered-file ingest, table loads and exports."""

from cartcast.sources.tables import (
    CATALOG_SCHEMA,
    EVENT_COLUMNS,
    LOG_COLUMNS,
    LOG_SCHEMA,
    RAW_LINES_SCHEMA,
    REGION_RULES_SCHEMA,
    read_catalog,
    read_log,
    read_raw_lines,
    read_region_rules,
    table_path,
)

__all__ = [
    "CATALOG_SCHEMA",
    "EVENT_COLUMNS",
    "LOG_COLUMNS",
    "LOG_SCHEMA",
    "RAW_LINES_SCHEMA",
    "REGION_RULES_SCHEMA",
    "read_catalog",
    "read_log",
    "read_raw_lines",
    "read_region_rules",
    "table_path",
]
