"""Refresh: merge the worklist into its daily snapshot without losing analysts' annotations.

A refresh builds the worklist rows of its days, turns them into stored rows (integer-text
codes, one whole row per order, default annotations) and merges them into the stored days:
new orders are inserted, the source columns of known orders are overwritten, a set annotation
is kept and nothing is deleted.  Only the refreshed days are rewritten.

A NULL order number or a code that is not integer text fails the refresh before anything is
written: the worklist is written first, by one job whose output is staged and committed only
when every task succeeded, and the day is registered as opened only after that commit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.functions.codes import int_code_text
from fieldops.operators.merge import default_annotations, latest_by, upsert_preserving
from fieldops.plans.worklist import repair_worklist, worklist_by_day
from fieldops.schemas import STORED_WORKLIST_SCHEMA
from fieldops.session import checkpoint_root
from fieldops.sources.store import SnapshotStore
from fieldops.sources.warehouse import Sources

STORED_COLUMNS = tuple(f.name for f in STORED_WORKLIST_SCHEMA.fields)


def normalize_codes(df: DataFrame) -> DataFrame:
    """``primaria`` and ``caixa`` as integer text, whatever their source type."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns(
        {
            "primaria": int_code_text("primaria", types["primaria"], "primaria"),
            "caixa": int_code_text("caixa", types["caixa"], "caixa"),
        }
    )


def stored_rows(worklist: DataFrame, day: str = "data_abertura_os", order: tuple[str, ...] = ()) -> DataFrame:
    """Worklist rows as stored rows of the day in column ``day``: one whole row per order.

    Codes are coerced on every row before the choice, so an invalid code anywhere fails the
    job.  Among rows of the same order the greatest ``order`` columns win, then the greatest
    row.
    """
    checked = worklist.withColumn(
        "so",
        F.when(F.col("so").isNull(), F.raise_error(F.lit("worklist row without an order number")).cast("string"))
        .otherwise(F.col("so")),
    )
    rows = normalize_codes(checked).withColumn("snapshot_date", F.col(day).cast("date"))
    keep = [c for c in STORED_COLUMNS if c in rows.columns] + [c for c in order if c not in STORED_COLUMNS]
    one = latest_by(rows.select(*keep), ("snapshot_date", "so"), order)
    return default_annotations(one).select(*STORED_COLUMNS, *[c for c in order if c not in STORED_COLUMNS])


def validated(incoming: DataFrame) -> DataFrame:
    """``incoming`` computed once and checkpointed, for callers that use it several times.

    Raises here if any row is invalid.
    """
    checkpoint_root(incoming.sparkSession)
    return incoming.checkpoint(eager=True)


def merge_days(store: SnapshotStore, incoming: DataFrame, days: list[dt.date]) -> DataFrame:
    """Stored rows of ``days`` merged with ``incoming`` (one row per day and order)."""
    current = store.table_days("worklist", days)
    return upsert_preserving(current, incoming.select(*STORED_COLUMNS))


def refresh_day(sources: Sources, store: SnapshotStore, run_date: dt.date, suffix: str) -> None:
    """Open ``run_date``, build its worklist and merge it into that day's snapshot."""
    incoming = stored_rows(repair_worklist(sources, run_date, suffix))
    store.write_days(merge_days(store, incoming, [run_date]))
    store.open_days([run_date])


def refresh_all_days(
    sources: Sources, store: SnapshotStore, first: dt.date, last: dt.date, suffix: str
) -> None:
    """Refresh every day from ``first`` to ``last`` in one job.

    An order belongs only to the day on which it was opened, so each day's rows equal a refresh
    of that day alone, and the span is built as one plan rather than one job per day.  Days
    with no qualifying order are opened and stay empty.
    """
    incoming = stored_rows(worklist_by_day(sources, first, last, suffix).drop("run_date"))
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    store.write_days(merge_days(store, incoming, days))
    store.open_span(first, last)
