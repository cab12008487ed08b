"""Declared-schema reads of warehouse source tables.

Every source is read with its declared schema (``fieldops.schemas.SOURCE_SCHEMAS``).  The
stored schema of every file is compared with the declared one before any row is read: a missing
column or a column of another type is an error, never a silent NULL or a guessed type.  Rows are returned
exactly as stored, repeats included.  Column pruning and filters applied by callers reach the
Parquet scan, because the read is a plain ``spark.read`` followed by a projection.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fieldops.functions.temporal import opened_date
from fieldops.operators.filters import OPENED_DAY
from fieldops.schemas import SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or stores it with another type."""


def _same_type(stored: T.DataType, declared: T.DataType, files: bool) -> bool:
    if stored == declared:
        return True
    # A wall-clock timestamp in a file is inferred as TIMESTAMP when the session does not infer
    # TIMESTAMP_NTZ; files are then read with the declared type, and Spark refuses a column that
    # really holds UTC instants.
    return files and isinstance(stored, T.TimestampType) and isinstance(declared, T.TimestampNTZType)


def _check_schema(table: str, actual: T.StructType, declared: T.StructType, files: bool = True) -> None:
    stored = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif not _same_type(stored[field.name], field.dataType, files):
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


#: Files of a table whose footers one task reads.
FILES_TOGETHER = 100
#: Files (with the schema they were declared to have) that this process has found to be right.
_right_files: set[tuple[str, str]] = set()


def _footer_schemas(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The stored schema of each Parquet file as JSON, or NULL where Python can't open the file."""
    import pyarrow.fs
    import pyarrow.parquet
    from pyspark.sql.pandas.types import from_arrow_schema

    def stored(uri: str) -> str | None:
        try:
            files, path = pyarrow.fs.FileSystem.from_uri(uri)
            with files.open_input_file(path) as file:
                return from_arrow_schema(pyarrow.parquet.read_schema(file), prefer_timestamp_ntz=True).json()
        except Exception:  # a store or a type that only Spark knows; Spark then reads the footer
            return None

    for frame in frames:
        yield pd.DataFrame({"file": frame["file"], "stored": [stored(uri) for uri in frame["file"]]})


def _check_every_file(spark: SparkSession, table: str, df: DataFrame, declared: T.StructType) -> None:
    """Compare the schema of each Parquet file of ``df`` with the declared one, in a distributed job.

    Spark takes the schema of a table from one of its files, and a column that others lack would read
    as NULL.  A file is read once; later reads of the table check new files only.
    """
    wanted = declared.json()
    stored_files = df.inputFiles()
    files = [f for f in stored_files if (f, wanted) not in _right_files]
    if files and len(stored_files) > 1:
        listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(-(-len(files) // FILES_TOGETHER))
        for row in listed.mapInPandas(_footer_schemas, "file string, stored string").toLocalIterator():
            stored = T._parse_datatype_json_string(row.stored) if row.stored else spark.read.parquet(row.file).schema
            _check_schema(f"{table} ({row.file})", stored, declared)
    _right_files.update((f, wanted) for f in files)


def scan_source(
    spark: SparkSession,
    table: str,
    location: str | None = None,
    *,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    schema: T.StructType | None = None,
    with_day: bool = False,
) -> DataFrame:
    """Read one source table with its declared schema, every row and column as stored.

    ``location`` is a file path for file formats.  Every Parquet file there must have all columns.  With
    ``fmt="jdbc"``, times without a zone are read as such, and the options carry the
    connection (``url``, ``dbtable`` or ``query``, and optionally ``partitionColumn``,
    ``lowerBound``, ``upperBound``, ``numPartitions`` for a partitioned read); credentials
    are the caller's.  Partition columns of the storage are left out; ``with_day`` keeps the opening day of
    orders stored with ``store_orders_by_day``, by which the day filters skip files.
    """
    declared = schema or SOURCE_SCHEMAS[table]
    defaults = {"preferTimestampNTZ": "true"} if fmt == "jdbc" else {}
    reader = spark.read.format(fmt).options(**(defaults | (options or {})))
    if location is None:
        df = reader.load()
        _check_schema(table, df.schema, declared, files=False)
        return df.select(*[f.name for f in declared.fields])
    _check_schema(table, reader.load(location).schema, declared)
    df = reader.schema(declared).load(location)
    if fmt == "parquet":
        _check_every_file(spark, table, df, declared)
    kept = [OPENED_DAY] if with_day and OPENED_DAY in df.columns else []
    return df if len(df.columns) == len(declared) + len(kept) else df.select(*declared.fieldNames(), *kept)


def store_orders_by_day(orders: DataFrame, location: str) -> None:
    """Write service orders in one folder for each opening day, replacing what is there.

    One day's worklist then reads that day's files only.  A day's rows are dealt over several files if
    they are many; orders without an opening time have a folder of their own.
    """
    dealt = orders.withColumn(OPENED_DAY, opened_date("data_abertura_os")).hint("rebalance", OPENED_DAY)
    dealt.write.mode("overwrite").partitionBy(OPENED_DAY).parquet(location)


@dataclass(frozen=True)
class Sources:
    """The warehouse tables one worklist run reads."""

    service_orders: DataFrame
    tickets: DataFrame
    subscriber_plans: DataFrame
    prospect_plans: DataFrame
    prospect_accounts: DataFrame
    city_regions: DataFrame
    service_categories: DataFrame

    def with_orders(self, orders: DataFrame) -> "Sources":
        """The same dimensions with another set of service-order rows."""
        return Sources(
            orders, self.tickets, self.subscriber_plans, self.prospect_plans,
            self.prospect_accounts, self.city_regions, self.service_categories,
        )


def table_path(source_dir: str, table: str) -> str:
    """Location of a table stored as ``<source_dir>/<table>.parquet``."""
    return os.path.join(source_dir, f"{table}.parquet")


def stream_location(path: str) -> str:
    """A pattern that only ``path`` matches, be it a file or a folder.

    A file stream takes a plain path for a folder, and fails on a table that is a single file.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, source_dir: str, table: str, with_day: bool = False) -> DataFrame:
    """Declared-schema read of ``<source_dir>/<table>.parquet``."""
    return scan_source(spark, table, table_path(source_dir, table), with_day=with_day)


def load_sources(spark: SparkSession, source_dir: str) -> Sources:
    """Read the seven worklist inputs from a folder of Parquet tables."""
    return Sources(
        *[
            read_table(spark, source_dir, name, with_day=name == "service_orders")
            for name in (
                "service_orders", "tickets", "subscriber_plans", "prospect_plans",
                "prospect_accounts", "city_regions", "service_categories",
            )
        ]
    )
