"""Readers of the warehouse sources and the snapshot store (tables and days)."""

from fieldops.sources.warehouse import SchemaMismatch, Sources, load_sources, scan_source
from fieldops.sources.store import MissingDay, SnapshotStore

__all__ = [
    "MissingDay",
    "SchemaMismatch",
    "SnapshotStore",
    "Sources",
    "load_sources",
    "scan_source",
]
