"""Readers and writers: landed tables, the document store, cursors and logs."""

from trendmark.sources.store import (
    Workspace,
    merge_documents,
    overwrite_daily_keys,
    path_exists,
    read_cursors,
    read_daily,
    read_store,
    replace_feed_cursors,
    scratch_root,
    write_cursors,
    write_daily,
    write_run_partition,
    write_store,
)
from trendmark.sources.tables import read_table, scan_readings, typed_readings

__all__ = [
    "Workspace",
    "merge_documents",
    "overwrite_daily_keys",
    "path_exists",
    "read_cursors",
    "read_daily",
    "read_store",
    "read_table",
    "replace_feed_cursors",
    "scan_readings",
    "scratch_root",
    "typed_readings",
    "write_cursors",
    "write_daily",
    "write_run_partition",
    "write_store",
]
