"""Readers of the exports (requests, inventory, roster, report listings) and table storage."""

from roomtally.sources.current_table import load_current_requests
from roomtally.sources.requests import (
    REQUEST_EXPORT_SCHEMA,
    check_headers,
    current_requests,
    header_report,
    missing_columns,
    read_export_csv,
    valid_exports,
    with_export_date,
)
from roomtally.sources.tables import load_table, table_path

__all__ = [
    "REQUEST_EXPORT_SCHEMA",
    "check_headers",
    "current_requests",
    "header_report",
    "load_current_requests",
    "load_table",
    "missing_columns",
    "read_export_csv",
    "table_path",
    "valid_exports",
    "with_export_date",
]
