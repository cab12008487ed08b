"""Keep daily snapshots current from the stream of order changes.

Each change stands for its order as a service-order row observed on the UTC date of
``observed_at``.  A change qualifies when it yields worklist rows for that day (so orders
opened on an earlier day are ignored).  Each micro-batch merges its qualifying changes into
their days exactly as a refresh does; per (day, order) the change with the greatest
``change_id`` wins, also across batches: the store keeps the winning ``change_id`` of each row
in ``change_marks`` and older changes never overwrite newer ones.  Later non-qualifying
changes never remove or alter a stored row.

The store itself is the state, so no watermark or state store is needed.  ``foreachBatch`` is
at-least-once; a replayed batch recomputes the same rows and rewrites the same days, so the
result is unchanged.  Run one writer per store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldops.functions.temporal import opened_date, utc_date
from fieldops.operators.branches import ORDER_COLUMNS
from fieldops.operators.merge import latest_by
from fieldops.plans.refresh import merge_days, stored_rows, validated
from fieldops.plans.worklist import repair_rows
from fieldops.schemas import SOURCE_SCHEMAS
from fieldops.sources.store import SnapshotStore
from fieldops.sources.warehouse import Sources, stream_location


def merge_changes(changes: DataFrame, sources: Sources, store: SnapshotStore, suffix: str) -> None:
    """Merge one batch of order changes into the days they were observed on."""
    batch = changes.dropDuplicates(["change_id"]).select(
        *ORDER_COLUMNS, "change_id", utc_date("observed_at").alias("_day")
    )
    orders = batch.where(opened_date("data_abertura_os") == F.col("_day"))
    rows = repair_rows(sources.with_orders(orders), suffix, prune=True, carry=("change_id", "_day"))
    incoming = validated(stored_rows(rows.drop("_day"), order=("change_id",)))
    marks = store.table_days("change_marks", store.days_in(incoming))
    prior = marks.select("snapshot_date", "so", F.col("change_id").alias("_mark"))
    newer = (
        incoming.join(prior, ["snapshot_date", "so"], "left")
        .where(F.col("_mark").isNull() | (F.col("change_id") > F.col("_mark")))
        .drop("_mark")
    )
    newer_days = store.days_in(newer)
    if not newer_days:
        return
    store.open_days(newer_days)
    store.write_days(merge_days(store, newer, newer_days))
    updated = latest_by(
        marks.where(F.col("snapshot_date").isin(newer_days)).unionByName(
            newer.select("so", "change_id", "snapshot_date")
        ),
        ("snapshot_date", "so"),
        ("change_id",),
    )
    store.write_change_marks(updated)


def start_refresh_stream(
    spark: SparkSession,
    changes_path: str,
    sources: Callable[[], Sources],
    store: SnapshotStore,
    checkpoint_location: str,
    suffix: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over the order changes at ``changes_path``, a Parquet file or folder.

    ``sources`` is called for every batch, so tickets and plans that land while the stream runs are
    found by the orders that come after them.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS["order_changes"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(stream_location(changes_path))
    writer = (
        stream.writeStream.foreachBatch(lambda batch, _epoch: merge_changes(batch, sources(), store, suffix))
        .option("checkpointLocation", checkpoint_location)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
