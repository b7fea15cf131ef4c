"""Where results go: snapshots, delimited text and day-partitioned tables."""

from gridlens.sinks.files import export_csv, read_csv, snapshot

__all__ = ["export_csv", "read_csv", "snapshot"]
