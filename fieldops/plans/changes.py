"""Collapse of the order change feed to one version per order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fieldops.operators.merge import latest_by


def last_write_wins(changes: DataFrame) -> DataFrame:
    """Per order, the whole last delivered change (greatest ``change_id``), NULLs kept."""
    return latest_by(changes, ("so",), ("change_id",))


def latest_order_state(changes: DataFrame) -> DataFrame:
    """Per order, the whole most recently observed change; a late delivery never wins over newer state."""
    return latest_by(changes, ("so",), ("observed_at", "change_id"))
