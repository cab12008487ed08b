"""Subscriber-plan ranking: best current row, newest historical row, golden network record.

Each "one row per login" choice is an aggregation of a row struct whose leading fields are the
ranking keys (``max`` of the struct).  Unlike a window, the aggregation runs partially on the
map side, so a login holding a large share of the rows (NULL or ``''`` logins, say) is reduced
before the shuffle.  Struct order puts NULL first, which gives "latest update, NULL last".
Both choices come from one aggregation over the current and historical rows, so the plan
table is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACTIVE_STATUS = "ATIVO"
NETWORK_COLUMNS = ("dslam_projeto", "hostname", "primaria", "caixa")
COORDINATE_COLUMNS = ("cto_latitude", "cto_longitude")

CURRENT_COLUMNS = (
    "id_planos_usuarios", "status_plano_usuario", "ultima_atualizacao",
    *COORDINATE_COLUMNS, *NETWORK_COLUMNS,
)
HISTORY_COLUMNS = ("id_planos_usuarios", "ultima_atualizacao", *COORDINATE_COLUMNS, *NETWORK_COLUMNS)


def _current_key() -> Column:
    return F.struct(
        F.coalesce(F.col("status_plano_usuario") == F.lit(ACTIVE_STATUS), F.lit(False)).alias("_active"),
        F.col("ultima_atualizacao").alias("_updated"),
        *[F.col(c) for c in CURRENT_COLUMNS],
    )


def _history_key() -> Column:
    return F.struct(
        F.col("ultima_atualizacao").alias("_updated"),
        *[F.col(c) for c in HISTORY_COLUMNS],
    )


def _choose(plans: DataFrame) -> DataFrame:
    """Per login: ``cur`` = best current row, ``hist`` = newest historical row (or NULL)."""
    current = F.col("recente") == F.lit(1)
    historical = F.col("recente") == F.lit(0)
    return (
        plans.where(current | historical)
        .groupBy("login")
        .agg(
            F.max(F.when(current, _current_key())).alias("cur"),
            F.max(F.when(historical, _history_key())).alias("hist"),
        )
    )


def best_current_plan(plans: DataFrame) -> DataFrame:
    """One current row per login: ``ATIVO`` first, then latest update (NULL last), then greatest id."""
    chosen = plans.where(F.col("recente") == F.lit(1)).groupBy("login").agg(
        F.max(_current_key()).alias("cur")
    )
    return chosen.select("login", *[F.col(f"cur.{c}").alias(c) for c in CURRENT_COLUMNS])


def latest_historical_plan(plans: DataFrame) -> DataFrame:
    """Newest historical row per login, whatever its status (latest update, then greatest id)."""
    chosen = plans.where(F.col("recente") == F.lit(0)).groupBy("login").agg(
        F.max(_history_key()).alias("hist")
    )
    return chosen.select("login", *[F.col(f"hist.{c}").alias(c) for c in HISTORY_COLUMNS])


def _with_history(plans: DataFrame) -> DataFrame:
    """Chosen rows of logins with a current row; the NULL login never takes history."""
    chosen = _choose(plans).where(F.col("cur").isNotNull())
    return chosen.withColumn(
        "hist", F.when(F.col("login").isNotNull(), F.col("hist"))
    )


def join_plan_history(plans: DataFrame) -> DataFrame:
    """Each login's best current row beside its newest historical row (NULL when it has none)."""
    keep = ("id_planos_usuarios", *NETWORK_COLUMNS)
    return _with_history(plans).select(
        "login",
        *[F.col(f"cur.{c}").alias(c) for c in keep],
        *[F.col(f"hist.{c}").alias(f"hist_{c}") for c in keep],
    )


def plan_golden_record(plans: DataFrame) -> DataFrame:
    """One network record per login with a current row.

    The four network attributes take the current value, else the newest historical row's value
    (even when that is NULL too: older rows never fill).  Coordinates, status and update time
    are the current row's.
    """
    return _with_history(plans).select(
        "login",
        *[F.col(f"cur.{c}").alias(c) for c in COORDINATE_COLUMNS],
        *[F.coalesce(F.col(f"cur.{c}"), F.col(f"hist.{c}")).alias(c) for c in NETWORK_COLUMNS],
        F.col("cur.status_plano_usuario").alias("status_plano_usuario"),
        F.col("cur.ultima_atualizacao").alias("ultima_atualizacao"),
    )
