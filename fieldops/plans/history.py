"""The full history of every order, from its change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldops.functions.temporal import utc_date
from fieldops.operators.branches import ORDER_COLUMNS
from fieldops.operators.merge import latest_by

STATE_COLUMNS = tuple(c for c in ORDER_COLUMNS if c != "so")


def _without_repeats(rows: DataFrame, *keys: str) -> DataFrame:
    """The rows whose state differs from the one before, within ``keys`` and by ``observed_at``."""
    before = F.lag("_state").over(Window.partitionBy(*keys).orderBy("observed_at"))
    # A state is never NULL itself, so the first row always differs.
    return rows.withColumn("_before", before).where(~F.col("_state").eqNullSafe(F.col("_before"))).drop("_before")


def order_history(changes: DataFrame) -> DataFrame:
    """Which state held from when to when: one row per order and period.

    A state is all an order's columns besides its number; missing values are equal.  Of changes that were
    observed at the same instant, the one with the greatest ``change_id`` counts.  Adjacent equal states are
    one period, and a state that returns starts a new one.  ``valid_to`` is the start of the order's next
    period, or NULL for the one that still holds.

    Repeats are dropped within each day first.  So an order that changes all the time leaves few rows to
    the last step, which needs all its periods together.
    """
    latest = latest_by(changes, ("so", "observed_at"), ("change_id",))
    states = latest.select("so", "observed_at", utc_date("observed_at").alias("_day"), F.struct(*STATE_COLUMNS).alias("_state"))
    periods = _without_repeats(_without_repeats(states, "so", "_day"), "so")
    following = F.lead("observed_at").over(Window.partitionBy("so").orderBy("observed_at"))
    return periods.select("so", F.col("observed_at").alias("valid_from"), following.alias("valid_to"), "_state.*")
