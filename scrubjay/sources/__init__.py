"""Readers, writers and row identity for the raw exports and cleaned tables."""

from scrubjay.sources.storage import (
    cut_lineage,
    job_dir,
    latest_version,
    read_latest,
    work_root,
    write_and_read,
    write_table,
)
from scrubjay.sources.tables import (
    CUSTOMERS,
    DIALLING,
    NOTES,
    ORDERS,
    RAW_SCHEMAS,
    REGIONS,
    read_order_stream,
    read_raw_csv,
    read_table,
    table_path,
    with_row_id,
)

__all__ = [
    "CUSTOMERS", "DIALLING", "NOTES", "ORDERS", "RAW_SCHEMAS", "REGIONS", "cut_lineage",
    "job_dir", "latest_version", "read_latest", "read_order_stream", "read_raw_csv",
    "read_table", "table_path", "with_row_id", "work_root", "write_and_read", "write_table",
]
