"""Bring stored worklist orders up to date with what happened to them after their snapshot day.

A day's refresh takes up only orders opened on that day, so an order that is finished, cancelled or
given to another technician later keeps its old state in the snapshot.  ``catch_up_snapshots``
copies the columns that change over an order's life from its current state into every day that
holds the order.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.session import checkpoint_root
from fieldops.sources.store import SnapshotStore

#: What changes over an order's life; all other columns keep what the snapshot recorded.
FOLLOWED_COLUMNS = ("tecnico", "empresa", "status_os", "data_agendamento", "data_finalizacao_os")


def moved_on(stored: DataFrame, current: DataFrame) -> DataFrame:
    """``snapshot_date``, ``so`` and the current followed columns of stored orders that differ in any.

    ``current`` holds one row per ``so``.  NULL equals NULL and differs from every value; text is
    compared exactly.  Stored orders that ``current`` lacks are up to date.
    """
    now = current.select(F.col("so").alias("_so"), *[F.col(c).alias(f"_{c}") for c in FOLLOWED_COLUMNS])
    differs = reduce(or_, [~F.col(c).eqNullSafe(F.col(f"_{c}")) for c in FOLLOWED_COLUMNS])
    found = stored.select("snapshot_date", "so", *FOLLOWED_COLUMNS).join(now, F.col("so") == F.col("_so"))
    return found.where(differs).select("snapshot_date", "so", *[f"_{c}" for c in FOLLOWED_COLUMNS])


def catch_up_snapshots(store: SnapshotStore, current: DataFrame) -> None:
    """Give every stored order the followed columns of its ``current`` state, NULLs included.

    Annotations and all other columns stay, no row is added or removed, and only days with an order
    that moved on are written again.  The comparison reads seven columns of the store; whole rows are
    read for the written days alone.  Repeating it changes nothing.
    """
    checkpoint_root(store.spark)
    changed = moved_on(store.worklist(), current).checkpoint()
    days = store.days_in(changed)
    if not days:
        return
    rows = store.table_days("worklist", days)
    joined = rows.join(changed.withColumn("_moved", F.lit(True)), ["snapshot_date", "so"], "left")
    store.write_days(joined.select(*[
        F.when(F.col("_moved"), F.col(f"_{c}")).otherwise(F.col(c)).alias(c) if c in FOLLOWED_COLUMNS else F.col(c)
        for c in rows.columns
    ]))
