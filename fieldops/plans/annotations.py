"""Analysts' edits: the comment log, the annotation update and the comment history.

An edit names an order and carries the three annotation fields (reviewed flag, comment,
analyst); a field that is absent is NULL and is written as NULL.  An edit belongs to the UTC
date of its ``event_ts``.  Edits are identified by ``seq``: a redelivered edit has the same
``seq`` and is applied and logged once, so every step can be repeated safely.

``annotate`` first appends the new edits to the comment log of their days, then rewrites the
worklist of the days that were edited, each stored order taking the fields of its edit with
the greatest ``seq``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.functions.temporal import utc_date, utc_second
from fieldops.operators.merge import apply_annotations, latest_by
from fieldops.operators.sequencing import number_rows
from fieldops.schemas import ANNOTATION_COLUMNS
from fieldops.session import checkpoint_root
from fieldops.sources.store import SnapshotStore


def edit_rows(annotations: DataFrame) -> DataFrame:
    """One row per ``seq`` (redelivered copies dropped) with the edit's day in ``snapshot_date``."""
    return annotations.dropDuplicates(["seq"]).withColumn("snapshot_date", utc_date("event_ts"))


def unique_edits(edits: DataFrame) -> DataFrame:
    """``edit_rows`` computed once and checkpointed, for the several passes of an annotate run."""
    checkpoint_root(edits.sparkSession)
    return edit_rows(edits).checkpoint(eager=True)


def append_comments(edits: DataFrame) -> DataFrame:
    """Comment-log rows of edits: every edit, known order or not; the flag is not logged."""
    return _log_rows(edit_rows(edits))


def _log_rows(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.col("seq").alias("id"),
        "ordem_servico",
        "comentario",
        "usuario",
        utc_second("event_ts").alias("data_comentario"),
        "snapshot_date",
    )


def winning_edits(edits: DataFrame) -> DataFrame:
    """Per day and order, the fields of the edit with the greatest ``seq``."""
    return _winners(edit_rows(edits))


def _winners(rows: DataFrame) -> DataFrame:
    rows = rows.where(F.col("ordem_servico").isNotNull())
    chosen = latest_by(
        rows.select("snapshot_date", "ordem_servico", "seq", *ANNOTATION_COLUMNS),
        ("snapshot_date", "ordem_servico"),
        ("seq",),
    )
    return chosen


def log_edits(store: SnapshotStore, edits: DataFrame) -> None:
    """Open the edits' days and append the edits not yet in their days' comment log."""
    _log(store, edit_rows(edits))


def _log(store: SnapshotStore, rows: DataFrame) -> None:
    log = _log_rows(rows)
    days = store.days_in(log)
    store.open_days(days)
    logged = store.table_days("comment_log", days).select("snapshot_date", "id")
    store.append_comments(log.join(logged, ["snapshot_date", "id"], "left_anti"))


def annotate(store: SnapshotStore, edits: DataFrame) -> None:
    """Log every edit, then set the annotation of edited orders in the snapshot of the edit's day."""
    annotate_unique(store, unique_edits(edits))


def annotate_unique(store: SnapshotStore, rows: DataFrame) -> None:
    """``annotate`` for edits already reduced by ``edit_rows`` (one row per ``seq``)."""
    _log(store, rows)
    winners = _newest_logged(store, _winners(rows))
    current = store.table_days("worklist", store.days_in(winners))
    store.write_days(apply_annotations(current, winners))


def _newest_logged(store: SnapshotStore, winners: DataFrame) -> DataFrame:
    """The winners that no later edit of the same day and order in the comment log outdates.

    An older batch that is delivered again so leaves newer annotations alone.
    """
    log = store.table_days("comment_log", store.days_in(winners))
    newest = log.groupBy("snapshot_date", "ordem_servico").agg(F.max("id").alias("_newest"))
    return winners.join(newest, ["snapshot_date", "ordem_servico"]).where(F.col("seq") >= F.col("_newest")).drop("_newest")


def apply_day_edits(store: SnapshotStore, edits: DataFrame, day: dt.date) -> None:
    """Apply only the edits made on ``day`` to that day's worklist."""
    annotate(store, edits.where(utc_date("event_ts") == F.lit(day)))


def comment_history(log: DataFrame) -> DataFrame:
    """Each order's comments per day, newest first (same second: higher id first)."""
    rows = log.where(F.col("ordem_servico").isNotNull())
    numbered = number_rows(
        rows,
        [F.col("data_comentario").desc(), F.col("id").desc()],
        groups=("snapshot_date", "ordem_servico"),
    )
    return numbered.select(
        "snapshot_date", "ordem_servico", F.col("position").cast("int").alias("position"),
        "comentario", "usuario", "data_comentario",
    )


def newest_first(log: DataFrame) -> DataFrame:
    """The whole comment log numbered from newest to oldest (ties: higher id first)."""
    numbered = number_rows(log, [F.col("data_comentario").desc(), F.col("id").desc()])
    return numbered.select(
        F.col("position").cast("bigint").alias("position"), "id", "data_comentario", "ordem_servico"
    )


def comments_for_orders(log: DataFrame, orders: DataFrame, day: dt.date) -> DataFrame:
    """The day's logged comments of the given orders (column ``so``), exact match."""
    day_log = log.where(F.col("snapshot_date") == F.lit(day))
    keys = orders.select(F.col("so").alias("_so")).distinct()
    found = day_log.join(keys, day_log["ordem_servico"] == keys["_so"], "left_semi")
    return found.select("ordem_servico", "id", "comentario", "usuario", "data_comentario")


def comments_for_order(log: DataFrame, so: str, day: dt.date) -> DataFrame:
    """One order's logged comments of one day: comment, analyst and time."""
    return log.where(
        (F.col("snapshot_date") == F.lit(day)) & (F.col("ordem_servico") == F.lit(so))
    ).select("comentario", "usuario", "data_comentario", "id")


def order_comment_history(log: DataFrame, so: str, day: dt.date) -> DataFrame:
    """One order's comments of one day, newest first (same second: higher id first)."""
    return comments_for_order(log, so, day).orderBy(
        F.col("data_comentario").desc(), F.col("id").desc()
    )
