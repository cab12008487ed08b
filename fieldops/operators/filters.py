"""Row filters of the worklist.  All compare exactly: no trimming, no case folding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The three raw order descriptions admitted as repairs, written as the order system spells them.
REPAIR_DESCRIPTIONS = (
    "Manutenção/Suporte - Moto Desk",
    "Manutenção / Suporte",
    "COP - Correção de Ativação",
)

# Order statuses that take an order off the worklist.
EXCLUDED_STATUSES = ("Cancelado", "Interrompido")

# Partition column of orders that are stored by the day on which they were opened.
OPENED_DAY = "opened_day"

SUBSCRIBER_SYSTEM = 3
PROSPECT_SYSTEM = 1


def opened_between(orders: DataFrame, first: dt.date, last: dt.date, column: str = "data_abertura_os") -> DataFrame:
    """Orders whose wall-clock opening time falls on a day from ``first`` to ``last``.

    Written as a half-open timestamp range, which reaches the Parquet scan as a pushed filter;
    Parquet doesn't skip row groups by wall-clock timestamps.  The bounds are dates cast to wall-clock
    midnights, so the session time zone never shifts them.  Of orders stored by opening day
    (``OPENED_DAY``), only the files of these days are read; the column itself is dropped.
    """
    if OPENED_DAY in orders.columns:
        orders = orders.where(F.col(OPENED_DAY).between(F.lit(first), F.lit(last))).drop(OPENED_DAY)
    start = F.lit(first).cast("timestamp_ntz")
    end = F.lit(last + dt.timedelta(days=1)).cast("timestamp_ntz")
    c = F.col(column)
    return orders.where((c >= start) & (c < end))


def opened_on(orders: DataFrame, run_date: dt.date, column: str = "data_abertura_os") -> DataFrame:
    """Orders opened on ``run_date``: 00:00:00 through 23:59:59.999999, never NULL."""
    return opened_between(orders, run_date, run_date, column)


def route_by_version(pairs: DataFrame, version: int) -> DataFrame:
    """Order-ticket pairs of one customer system; other and NULL versions are dropped."""
    return pairs.where(F.col("adminversion") == F.lit(version))


def plan_versions(plans: DataFrame, current: int = 1) -> DataFrame:
    """Current (``recente = 1``) or historical (``recente = 0``) plan rows."""
    return plans.where(F.col("recente") == F.lit(current))


def keep_repairs(df: DataFrame, descriptions: tuple[str, ...] = REPAIR_DESCRIPTIONS) -> DataFrame:
    """Rows whose raw ``descricao`` is one of the admitted repair descriptions."""
    return df.where(F.col("descricao").isin(*descriptions))


def require_login(df: DataFrame) -> DataFrame:
    """Rows with a final login; an empty or blank login is kept, only NULL is dropped."""
    return df.where(F.col("final_login").isNotNull())


def exclude_status(df: DataFrame, statuses: tuple[str, ...] = EXCLUDED_STATUSES) -> DataFrame:
    """Rows with a status that is not one of ``statuses``; NULL status is dropped too."""
    return df.where(F.col("status_os").isNotNull() & ~F.col("status_os").isin(*statuses))
