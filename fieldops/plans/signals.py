"""Optical signal levels of the worklist's subscribers.

Each distinct non-blank login of the worklist is looked up once.  Replies either come from a
landed table of replies (one per login) or are fetched by a caller-supplied client with
``fetch_replies``, which runs the client inside the executors, one client per partition.  A
blank login (NULL, empty or white space only) gives ``N/A`` for both levels without a lookup;
a login without a reply is a failed lookup and gives ``N/A`` as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldops.functions.logins import is_blank
from fieldops.functions.signal import NOT_AVAILABLE, parse_signal_reply

REPLY_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("login", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# A client takes a login and returns (HTTP status or None on transport failure, reply body).
SignalClient = Callable[[str], tuple[int | None, str | None]]


def parse_signal(replies: DataFrame) -> DataFrame:
    """``login, onu_rx, olt_rx`` of each landed reply."""
    parsed = replies.select("login", parse_signal_reply("http_status", "body").alias("_levels"))
    return parsed.select("login", "_levels.onu_rx", "_levels.olt_rx")


def signal_lookup_logins(worklist: DataFrame, login_col: str = "final_login") -> DataFrame:
    """Distinct non-blank logins to look up, compared exactly (no trimming)."""
    return (
        worklist.where(~is_blank(login_col))
        .select(F.col(login_col).alias("login"))
        .distinct()
    )


def fetch_replies(logins: DataFrame, client_factory: Callable[[], SignalClient]) -> DataFrame:
    """Fetch one reply per login with a client built once per partition.

    A client that cannot be built raises, which fails the job; a failed request is the
    client's to report as a status of ``None``.
    """

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for batch in batches:
            rows = []
            for login in batch["login"].tolist():
                status, body = client(login)
                rows.append((login, status, body, pd.Timestamp.now(tz="UTC")))
            yield pd.DataFrame(rows, columns=["login", "http_status", "body", "fetched_at"]).astype(
                {"http_status": "Int32"}
            )

    return logins.select("login").mapInPandas(fetch, REPLY_TABLE_SCHEMA)


def enrich_signal(
    worklist: DataFrame,
    replies: DataFrame,
    login_col: str = "final_login",
    keep: tuple[str, ...] = ("so",),
) -> DataFrame:
    """``keep`` columns, the login and both signal levels for every worklist row."""
    needed = signal_lookup_logins(worklist, login_col)
    found = replies.join(needed, "login", "left_semi")
    levels = parse_signal(found).select(
        F.col("login").alias("_signal_login"), "onu_rx", "olt_rx"
    )
    joined = worklist.join(levels, worklist[login_col] == levels["_signal_login"], "left")
    blank = is_blank(F.col(login_col))
    na = F.lit(NOT_AVAILABLE)
    return joined.select(
        *keep,
        login_col,
        F.when(blank | F.col("_signal_login").isNull(), na).otherwise(F.col("onu_rx")).alias("onu_rx"),
        F.when(blank | F.col("_signal_login").isNull(), na).otherwise(F.col("olt_rx")).alias("olt_rx"),
    )
