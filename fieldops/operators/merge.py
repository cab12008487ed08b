"""Row selection and merges of keyed rows.

* ``latest_by`` keeps one whole row per key: the one with the greatest ordering columns, ties
  broken by the greatest row, so the choice never depends on partitioning or arrival order.
  It is an aggregation (``max`` of a row struct), pre-aggregated on the map side, so a key
  holding a large share of the rows never lands whole on one task.
* ``upsert_preserving`` merges incoming rows into stored rows: new keys are inserted, the
  source-owned columns are overwritten (NULLs included), an annotation is replaced only where
  the stored value is NULL, and nothing is deleted.
* ``apply_annotations`` sets the three annotation columns from the winning edit of each key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.schemas import ANNOTATION_COLUMNS

DEFAULT_ANNOTATION = {"analisado": False, "comentario": "", "usuario": ""}


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """One whole row per ``keys``: greatest ``order`` columns first, then the greatest row."""
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(
        *[F.col(c).alias(f"_order_{i}") for i, c in enumerate(order)],
        *[F.col(c) for c in others],
    )
    chosen = df.groupBy(*keys).agg(F.max(packed).alias("_winner"))
    return chosen.select(
        *[F.col(c) if c in keys else F.col(f"_winner.{c}").alias(c) for c in df.columns]
    )


def default_annotations(df: DataFrame) -> DataFrame:
    """Every row gets ``analisado = false``, ``comentario = ''`` and ``usuario = ''``."""
    return df.withColumns({c: F.lit(v) for c, v in DEFAULT_ANNOTATION.items()})


def upsert_preserving(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str] = ("snapshot_date", "so"),
    preserve: Sequence[str] = ANNOTATION_COLUMNS,
) -> DataFrame:
    """Merge ``incoming`` (unique per key) into ``stored`` (unique per key).

    Keys only in ``stored`` stay as they are; keys in ``incoming`` take its values for every
    column except ``preserve``, which keep a non-NULL stored value ('' and false count as set).
    """
    columns = stored.columns
    s = stored.select(*[F.col(c).alias(f"_s_{c}") for c in columns], F.lit(True).alias("_s_present"))
    i = incoming.select(*[F.col(c).alias(f"_i_{c}") for c in columns], F.lit(True).alias("_i_present"))
    cond = None
    for k in keys:
        term = s[f"_s_{k}"] == i[f"_i_{k}"]
        cond = term if cond is None else cond & term
    joined = s.join(i, cond, "full_outer")
    new = F.col("_i_present").isNotNull()
    out = []
    for c in columns:
        if c in keys:
            out.append(F.coalesce(f"_s_{c}", f"_i_{c}").alias(c))
        elif c in preserve:
            out.append(F.coalesce(f"_s_{c}", f"_i_{c}").alias(c))
        else:
            out.append(F.when(new, F.col(f"_i_{c}")).otherwise(F.col(f"_s_{c}")).alias(c))
    return joined.select(*out)


def apply_annotations(
    worklist: DataFrame,
    edits: DataFrame,
    keys: Sequence[str] = ("snapshot_date", "so"),
    edit_keys: Sequence[str] = ("snapshot_date", "ordem_servico"),
) -> DataFrame:
    """Set all three annotation columns from the matching edit (one per key), NULLs included.

    Rows without an edit keep their values; edits without a row change nothing.
    """
    e = edits.select(
        *[F.col(k).alias(f"_e_{j}") for j, k in enumerate(edit_keys)],
        *[F.col(c).alias(f"_e_{c}") for c in ANNOTATION_COLUMNS],
        F.lit(True).alias("_e_present"),
    )
    cond = None
    for j, k in enumerate(keys):
        term = worklist[k] == e[f"_e_{j}"]
        cond = term if cond is None else cond & term
    joined = worklist.join(e, cond, "left")
    edited = F.col("_e_present").isNotNull()
    return joined.select(
        *[
            F.when(edited, F.col(f"_e_{c}")).otherwise(F.col(c)).alias(c)
            if c in ANNOTATION_COLUMNS
            else F.col(c)
            for c in worklist.columns
        ]
    )
