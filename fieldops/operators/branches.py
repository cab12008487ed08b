"""Joins that turn service orders into resolved worklist rows.

An order is paired with its ticket rows; the ticket's version names the customer system that
owns the contract (3 = subscriber system, 1 = prospect system).  Each system's branch adds the
terminal location, the two branches are aligned and stacked, and each row gets its final
subscriber login.  Every join here is an equi-join, and none deduplicates: a key present n
times multiplies the row n times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldops.functions.logins import synthesize_login
from fieldops.functions.temporal import opened_date, opened_time
from fieldops.operators.filters import PROSPECT_SYSTEM, SUBSCRIBER_SYSTEM, plan_versions, route_by_version
from fieldops.schemas import BRANCH_COLUMNS

ORDER_COLUMNS = (
    "so", "numero_protocolo", "tecnico", "empresa", "descricao", "status_os",
    "descricao_regiao", "cidade", "data_agendamento", "data_abertura_os", "data_finalizacao_os",
)

#: Number of join keys that rows without a contract id or a login are dealt over.
SPARE_KEYS = 10_000


def ticket_rows(tickets: DataFrame) -> DataFrame:
    """Ticket rows keyed by ticket number, with the columns both ticket joins need.

    Both joins use this same projection, so a plan that joins tickets twice shares one exchange.
    """
    return tickets.select(
        F.col("numero_protocolo").alias("_ticket"),
        F.col("id_cliente_contrato").alias("_ticket_contract"),
        F.col("adminversion").alias("_ticket_version"),
        F.col("primeiro_procedimento").alias("_ticket_cause"),
    )


def join_ticket(orders: DataFrame, tickets: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Each order paired with every ticket row of its ticket number; unmatched orders vanish.

    ``carry`` names extra order columns to keep beside the output (used by the change stream).
    """
    t = ticket_rows(tickets)
    pairs = orders.join(t, F.col("numero_protocolo") == F.col("_ticket"), "inner")
    return pairs.select(
        *ORDER_COLUMNS,
        F.col("_ticket_contract").alias("id_cliente_contrato"),
        F.col("_ticket_version").alias("adminversion"),
        *carry,
    )


def contract_key(pairs: DataFrame) -> Column:
    """The contract id as a text join key; rows without one get a spare key that matches nothing.

    The spare keys differ by order, so any share of rows without a contract is dealt over many
    partitions.  All contract joins use this same expression and so keep its partitioning.
    """
    spare = F.concat(F.lit("none-"), F.pmod(F.hash(pairs["so"]), F.lit(SPARE_KEYS)).cast("string"))
    return F.coalesce(pairs["id_cliente_contrato"].cast("string"), spare)


def _branch_layout(df: DataFrame, carry: tuple[str, ...]) -> DataFrame:
    return df.select(
        "so", "numero_protocolo", "id_cliente_contrato", "tecnico", "empresa", "descricao",
        "status_os", "descricao_regiao", "cidade", "id_cto", "cto_latitude", "cto_longitude",
        "data_agendamento",
        opened_date("data_abertura_os").alias("data_abertura_os"),
        opened_time("data_abertura_os").alias("hora_abertura_os"),
        "data_finalizacao_os", "adminversion", "login", *carry,
    )


def current_plan_rows(plans: DataFrame) -> DataFrame:
    """Current plan rows keyed by contract id, with the columns both plan joins need.

    Both joins use this same projection, so a plan that joins them twice shares one exchange.
    """
    return plan_versions(plans, 1).select(
        *[F.col(c).alias(f"_plan_{c}") for c in (
            "id_planos_usuarios", "id_adm", "id_cto", "cto_latitude", "cto_longitude", "login"
        )]
    )


def join_current_plan(pairs: DataFrame, plans: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Subscriber branch: version-3 pairs with login and location of the contract's current rows."""
    v3 = route_by_version(pairs, SUBSCRIBER_SYSTEM)
    cur = current_plan_rows(plans)
    joined = v3.join(cur, contract_key(v3) == cur["_plan_id_planos_usuarios"].cast("string"), "left")
    located = joined.select(
        *v3.columns,
        *[F.col(f"_plan_{c}").alias(c) for c in ("id_cto", "cto_latitude", "cto_longitude", "login")],
    )
    return _branch_layout(located, carry)


def join_prospect_plan(pairs: DataFrame, prospects: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Prospect branch: version-1 pairs with the prospect plan location; login is NULL."""
    v1 = route_by_version(pairs, PROSPECT_SYSTEM)
    p = prospects.select(
        F.col("id_prospeccao_plano").alias("_prospect_id"),
        F.col("cto_id").alias("id_cto"),
        F.col("latitude_cto").alias("cto_latitude"),
        F.col("longitude_cto").alias("cto_longitude"),
    )
    joined = v1.join(p, contract_key(v1) == p["_prospect_id"].cast("string"), "left").withColumn(
        "login", F.lit(None).cast("string")
    )
    return _branch_layout(joined, carry)


def union_systems(subscriber: DataFrame, prospect: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Both branches stacked, duplicates kept."""
    cols = (*BRANCH_COLUMNS, *carry)
    return subscriber.select(*cols).unionByName(prospect.select(*cols))


def resolve_login(
    base: DataFrame, accounts: DataFrame, suffix: str, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Add ``final_login``: the prospect account's synthesized login for version-1 rows, else the plan login.

    Only version-1 rows pair with prospect accounts; an account repeated n times gives n rows.
    """
    a = accounts.select(
        F.col("id_prospeccao_plano").alias("_account_contract"),
        synthesize_login("id_adm", suffix).alias("_account_login"),
    )
    cond = (contract_key(base) == a["_account_contract"].cast("string")) & (
        base["adminversion"] == F.lit(PROSPECT_SYSTEM)
    )
    joined = base.join(a, cond, "left")
    return joined.select(
        *BRANCH_COLUMNS, F.coalesce("_account_login", "login").alias("final_login"), *carry
    )


def join_secondary_login(resolved: DataFrame, plans: DataFrame, suffix: str) -> DataFrame:
    """Add ``final_login_2`` from the current plan rows of the contract id, whatever the version."""
    cur = current_plan_rows(plans)
    joined = resolved.join(cur, contract_key(resolved) == cur["_plan_id_planos_usuarios"].cast("string"), "left")
    return joined.select(
        *resolved.columns, synthesize_login("_plan_id_adm", suffix).alias("final_login_2")
    )


def join_network(resolved: DataFrame, golden: DataFrame) -> DataFrame:
    """Attach the golden network record whose login equals ``final_login`` (NULL never matches).

    Rows without a login get spare join keys, so that any share of them is dealt over many partitions.
    """
    g = golden.select(
        F.col("login").alias("_golden_login"), "dslam_projeto", "hostname", "primaria", "caixa",
        F.col("cto_latitude").alias("golden_cto_latitude"),
        F.col("cto_longitude").alias("golden_cto_longitude"),
    )
    login = resolved["final_login"]
    spare = F.pmod(F.hash(resolved["so"]), F.lit(SPARE_KEYS)).cast("string")
    joined = resolved.join(g, (F.coalesce(login, spare) == g["_golden_login"]) & login.isNotNull(), "left")
    return joined.drop("_golden_login")


def join_cause(resolved: DataFrame, tickets: DataFrame) -> DataFrame:
    """Attach ``causa`` from every ticket row of the row's ticket number (no version filter)."""
    t = ticket_rows(tickets)
    joined = resolved.join(t, F.col("numero_protocolo") == F.col("_ticket"), "left")
    return joined.select(*resolved.columns, F.col("_ticket_cause").alias("causa"))


def fill_from(df: DataFrame) -> DataFrame:
    """Golden coordinates where present, else the row's own, latitude and longitude separately."""
    return df.withColumns(
        {
            "cto_latitude": F.coalesce("golden_cto_latitude", "cto_latitude"),
            "cto_longitude": F.coalesce("golden_cto_longitude", "cto_longitude"),
        }
    )


def mask_by_version(df: DataFrame) -> DataFrame:
    """Route the contract id to ``id_planos_usuarios`` (v3) or ``contrato`` (v1); keep ``final_login_2`` for v3 only."""
    v = F.col("adminversion")
    return df.withColumns(
        {
            "id_planos_usuarios": F.when(v == F.lit(SUBSCRIBER_SYSTEM), F.col("id_cliente_contrato")),
            "contrato": F.when(v == F.lit(PROSPECT_SYSTEM), F.col("id_cliente_contrato")),
            "final_login_2": F.when(v == F.lit(SUBSCRIBER_SYSTEM), F.col("final_login_2")),
        }
    )
