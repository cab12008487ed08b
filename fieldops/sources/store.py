"""The snapshot store: date-partitioned Parquet tables of the worklist and its comment log.

Layout under the store folder (one partition per ``snapshot_date``)::

    worklist/      the day's worklist rows with their annotations, keyed by (snapshot_date, so)
    comment_log/   append-only log of analysts' edits, keyed by id
    days/          the registry of opened days (a day can be opened yet hold no rows)
    feed/          change feed of committed edits, read by consumers as a stream
    change_marks/  for each stored row, the order change that produced it (stream refresh)

Writes replace whole days with dynamic partition overwrite: only the days present in the
written DataFrame are replaced and every other day is left untouched.  Readers of single days
open only the folders of those days.  A dynamic overwrite stages its
output and swaps the days in at job commit, so a job may read the days it replaces; tasks that
are lost and re-run still read the old files.  The store allows one writer at a time.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldops.schemas import (
    CHANGE_MARK_SCHEMA,
    COMMENT_LOG_SCHEMA,
    DAYS_SCHEMA,
    FEED_SCHEMA,
    STORED_WORKLIST_SCHEMA,
)
from fieldops.session import checkpoint_root

TABLES: dict[str, T.StructType] = {
    "worklist": STORED_WORKLIST_SCHEMA,
    "comment_log": COMMENT_LOG_SCHEMA,
    "days": DAYS_SCHEMA,
    "feed": FEED_SCHEMA,
    "change_marks": CHANGE_MARK_SCHEMA,
}

#: Worklist rows that one file of a day holds, about.
ROWS_PER_FILE = 1_000_000


class MissingDay(LookupError):
    """The requested snapshot day was never opened."""


class SnapshotStore:
    """Date-partitioned worklist store rooted at ``root`` (any Hadoop-compatible path)."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return os.path.join(self.root, table) if "://" not in self.root else f"{self.root}/{table}"

    # -- reading -------------------------------------------------------------------------

    def table(self, name: str) -> DataFrame:
        """All rows of a stored table with its fixed schema; empty if nothing was written yet."""
        return self._read(name, self.path(name))

    def _read(self, name: str, location: str) -> DataFrame:
        schema = TABLES[name]
        try:
            return self.spark.read.schema(schema).option("basePath", self.path(name)).parquet(location)
        except AnalysisException as err:
            if getattr(err, "getCondition", lambda: None)() != "PATH_NOT_FOUND" and "PATH_NOT_FOUND" not in str(err):
                raise
            return self.spark.createDataFrame([], schema)

    def days_in(self, df: DataFrame, column: str = "snapshot_date") -> list[dt.date]:
        """The distinct days of ``df[column]``: one small value per day, used to prune partitions."""
        return sorted(r[0] for r in df.select(column).distinct().collect() if r[0] is not None)

    def table_days(self, name: str, days: Iterable[dt.date]) -> DataFrame:
        """Rows of a stored table on the given days only; no other day's files are even listed."""
        folders = ",".join(f"snapshot_date={day.isoformat()}" for day in sorted(set(days)))
        if not folders:
            return self.spark.createDataFrame([], TABLES[name])
        return self._read(name, f"{self.path(name)}/{{{folders}}}")

    def worklist(self) -> DataFrame:
        return self.table("worklist")

    def comment_log(self) -> DataFrame:
        return self.table("comment_log")

    def feed(self) -> DataFrame:
        return self.table("feed").drop("snapshot_date")

    def opened_days(self) -> DataFrame:
        return self.table("days").select("snapshot_date")

    def is_open(self, day: dt.date) -> bool:
        """Whether the day was opened: registered, or holding worklist rows.

        Writers store rows before registering their day, so a day with rows is open even when
        its registration was interrupted.
        """
        registered = self.table_days("days", [day]).limit(1).count() > 0
        return registered or self.read_day(day).limit(1).count() > 0

    def read_day(self, day: dt.date) -> DataFrame:
        """All worklist rows of one day."""
        return self.table_days("worklist", [day])

    def read_current_day(self, today: dt.date) -> DataFrame:
        """Today's whole worklist; opens the day first, so a new day reads as empty."""
        self.open_days([today])
        return self.read_day(today)

    def read_past_day(self, day: dt.date) -> DataFrame:
        """Rows of a past day's snapshot opened on that day; a day never opened is an error."""
        if not self.is_open(day):
            raise MissingDay(f"snapshot day {day.isoformat()} was never opened")
        return self.read_day(day).where(F.col("data_abertura_os") == F.lit(day))

    # -- writing -------------------------------------------------------------------------

    def _replace(self, name: str, df: DataFrame) -> None:
        (
            df.select(*[f.name for f in TABLES[name].fields])
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("snapshot_date")
            .parquet(self.path(name))
        )

    def _append(self, name: str, df: DataFrame) -> None:
        (
            df.select(*[f.name for f in TABLES[name].fields])
            .write.mode("append")
            .partitionBy("snapshot_date")
            .parquet(self.path(name))
        )

    def open_days(self, days: Iterable[dt.date] | DataFrame) -> None:
        """Register days as opened (idempotent).  ``days`` is dates or a ``snapshot_date`` column."""
        if isinstance(days, DataFrame):
            frame = days.select("snapshot_date").distinct()
        else:
            frame = self.spark.createDataFrame(
                [(d,) for d in sorted(set(days))], T.StructType([T.StructField("snapshot_date", T.DateType())])
            )
        self._replace("days", frame.withColumn("opened", F.lit(True)))

    def ensure_day(self, day: dt.date) -> None:
        """Open one day (idempotent): it then reads as empty rather than missing."""
        self.open_days([day])

    def open_span(self, first: dt.date, last: dt.date) -> None:
        """Register every day from ``first`` to ``last``."""
        span = self.spark.range((last - first).days + 1).select(
            F.date_add(F.lit(first), F.col("id").cast("int")).alias("snapshot_date")
        )
        self.open_days(span)

    def write_days(self, rows: DataFrame) -> None:
        """Replace the worklist of every day present in ``rows``; other days stay untouched.

        The rows are computed once, then dealt so that a day's number of files follows from its
        number of rows.  The broadcast counts are one row per day.
        """
        checkpoint_root(self.spark)
        rows = rows.checkpoint()
        files = rows.groupBy("snapshot_date").agg(F.ceil(F.count(F.lit(1)) / ROWS_PER_FILE).alias("_files"))
        dealt = rows.join(F.broadcast(files), "snapshot_date", "left").repartition(
            "snapshot_date", F.pmod(F.hash("so"), F.coalesce("_files", F.lit(1)))
        )
        self._replace("worklist", dealt)

    def write_day(self, rows: DataFrame) -> None:
        """Replace the worklist of the day(s) in ``rows``; same as ``write_days``."""
        self.write_days(rows)

    def append_comments(self, rows: DataFrame) -> None:
        self._append("comment_log", rows)

    def append_feed(self, rows: DataFrame) -> None:
        self._append("feed", rows)

    def write_change_marks(self, rows: DataFrame) -> None:
        """Replace the change marks of the days present in ``rows``."""
        self._replace("change_marks", rows)
