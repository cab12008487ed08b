"""Apply analysts' edits as a stream and publish a change feed of committed edits.

Each micro-batch annotates the store with its edits (comment log first, then the edited days
of the worklist) and only then appends one feed record per edit to the ``feed`` table, which
consumers read with ``readStream``.  Feed records carry ``seq``; a redelivered edit or a
replayed batch finds its ``seq`` already in the feed of its day and is not appended again.
Edits must arrive in ``seq`` order across batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldops.plans.annotations import annotate_unique, unique_edits
from fieldops.schemas import FEED_SCHEMA, SOURCE_SCHEMAS
from fieldops.sources.store import SnapshotStore
from fieldops.sources.warehouse import stream_location


def merge_edits(edits: DataFrame, store: SnapshotStore) -> None:
    """Annotate the store with one batch of edits, then publish their feed records."""
    rows = unique_edits(edits)
    annotate_unique(store, rows)
    feed = rows.select(
        "seq", "ordem_servico", F.col("comentario").alias("comment"), "analisado", "usuario",
        "snapshot_date",
    )
    published = store.table_days("feed", store.days_in(feed)).select("snapshot_date", "seq")
    store.append_feed(feed.join(published, ["snapshot_date", "seq"], "left_anti"))


def start_annotation_feed(
    spark: SparkSession,
    edits_path: str,
    store: SnapshotStore,
    checkpoint_location: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over the edits at ``edits_path``, a Parquet file or folder."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS["annotations"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = (
        reader.parquet(stream_location(edits_path))
        .writeStream.foreachBatch(lambda batch, _epoch: merge_edits(batch, store))
        .option("checkpointLocation", checkpoint_location)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_feed_stream(spark: SparkSession, store: SnapshotStore) -> DataFrame:
    """The feed as a stream, for consumers."""
    return spark.readStream.schema(FEED_SCHEMA).parquet(store.path("feed")).drop("snapshot_date")
