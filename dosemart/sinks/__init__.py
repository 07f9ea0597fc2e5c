"""Sinks: versioned table replacement, dated archives and CSV export."""

from dosemart.sinks.tables import Warehouse, archive_snapshots, read_csv, write_csv

__all__ = ["Warehouse", "archive_snapshots", "read_csv", "write_csv"]
