"""Exact-text label lookups (city -> region, description -> service category).

The lookup tables are small and fixed, but their size is still checked before they are
broadcast: a lookup with more rows than ``BROADCAST_ROW_LIMIT`` is joined by shuffle instead.
Unmatched or NULL keys get a NULL label; nothing is trimmed or case-folded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROW_LIMIT = 1_000_000


def at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows, counted where they lie."""
    return df.count() <= max_rows


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df`` unchanged."""
    return F.broadcast(df) if at_most(df, max_rows) else df


def unique_lookup(lookup: DataFrame, key: str, label: str) -> DataFrame:
    """One row per non-NULL key.  Repeated keys carry the same label, so any of them is right."""
    return (
        lookup.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(label).alias(label))
    )


def attach_label(
    df: DataFrame, column: str, lookup: DataFrame, key: str, label: str, output: str
) -> DataFrame:
    """Add ``output`` = the lookup label whose key equals ``df[column]`` exactly, else NULL."""
    table = unique_lookup(lookup, key, label).select(
        F.col(key).alias(f"_{output}_key"), F.col(label).alias(output)
    )
    # The raw row count bounds the number of distinct keys, and counting raw rows needs no
    # shuffle.
    if at_most(lookup.select(key), BROADCAST_ROW_LIMIT):
        table = F.broadcast(table)
    return df.join(table, df[column] == table[f"_{output}_key"], "left").drop(f"_{output}_key")


def map_region(df: DataFrame, city_regions: DataFrame, output: str = "Regional") -> DataFrame:
    """Label each row with the region of its ``cidade``."""
    return attach_label(df, "cidade", city_regions, "cidade", "regional", output)


def classify_service(
    df: DataFrame, service_categories: DataFrame, output: str = "descricao_os"
) -> DataFrame:
    """Label each row with the service category of its ``descricao``."""
    return attach_label(df, "descricao", service_categories, "descricao", "categoria", output)


def unknown_values(df: DataFrame, column: str, lookup: DataFrame, key: str) -> DataFrame:
    """Distinct values of ``df[column]`` that no lookup key equals (NULL included), with counts.

    The count is aggregated before the anti join, so a hot value is pre-aggregated on the
    map side and never lands whole on one task.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("orders"))
    keys = lookup.where(F.col(key).isNotNull()).select(F.col(key).alias("_lookup_key")).distinct()
    if at_most(lookup.select(key), BROADCAST_ROW_LIMIT):
        keys = F.broadcast(keys)
    return counts.join(keys, counts[column] == keys["_lookup_key"], "left_anti")
