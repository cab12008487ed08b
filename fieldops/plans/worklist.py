"""The repair worklist: repair orders of a day with login, network record, region and category.

Plan shape (all lazy, one Spark plan):

    service_orders -> date, repair and status filters (pushed to the scan)
      -> join tickets -> cause (tickets again, same partitioning) -> drop pairs without contract
      -> version-3 branch (current plans) + version-1 branch (prospect plans)
      -> union -> final login (prospect accounts) -> login filter
      -> secondary login (current plans) -> golden network record (by final login)
      -> contract routing, coordinates, region and category labels (broadcast lookups)

The two branches and the account and secondary-login joins all join on the contract id, so
after the first contract exchange the rows stay partitioned by it (the union keeps the
partitioning) and the later contract joins shuffle only their dimension side.

For a single day the dimension tables are first cut down to the keys that day needs
(``prune_dimensions``): the ticket numbers of the day's orders, their contract ids and their
final logins.  The cut is a semi join whose key side is broadcast only after its size has been
checked, and shuffled otherwise; the golden record is then ranked over the plan rows of the
day's logins only, instead of over the whole plan table.  What is left of a day is checkpointed, so
each source table is read once, and the plan table once more for the golden record.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.operators.branches import (
    fill_from,
    join_cause,
    join_current_plan,
    join_network,
    join_prospect_plan,
    join_secondary_login,
    join_ticket,
    mask_by_version,
    resolve_login,
    union_systems,
)
from fieldops.operators.filters import (
    exclude_status,
    keep_repairs,
    opened_between,
    opened_on,
    require_login,
)
from fieldops.operators.lookups import at_most, classify_service, map_region
from fieldops.operators.ranking import plan_golden_record
from fieldops.schemas import WORKLIST_COLUMNS
from fieldops.session import checkpoint_root
from fieldops.sources.warehouse import Sources

# Key sets with more rows than this are joined by shuffle instead of broadcast (a million short
# keys is a broadcast of tens of megabytes).
KEY_BROADCAST_ROW_LIMIT = 1_000_000


def resolved_rows(
    sources: Sources,
    suffix: str,
    carry: tuple[str, ...] = (),
    with_cause: bool = False,
    require_contract: bool = False,
) -> DataFrame:
    """Base rows of both customer systems with their final login (no row filter).

    With ``with_cause`` the ticket's cause is attached right after the ticket join, while the
    rows are still partitioned by ticket number: the later joins are left joins on other keys,
    so the rows are the same as attaching it last, and one shuffle of the worklist rows is
    saved.
    """
    pairs = join_ticket(sources.service_orders, sources.tickets, carry)
    if require_contract:
        # A pair without a contract id never gets a login (both the plan login and the account
        # login are found by contract), so the login filter would drop it anyway.  Dropping it
        # here keeps its NULL key, possibly a large share of the rows, out of the four
        # contract-keyed joins, where it would all land in one partition.
        pairs = pairs.where(F.col("id_cliente_contrato").isNotNull())
    if with_cause:
        pairs = join_cause(pairs, sources.tickets)
        carry = (*carry, "causa")
    base = union_systems(
        join_current_plan(pairs, sources.subscriber_plans, carry),
        join_prospect_plan(pairs, sources.prospect_plans, carry),
        carry,
    )
    return resolve_login(base, sources.prospect_accounts, suffix, carry)


def label_rows(
    resolved: DataFrame,
    sources: Sources,
    suffix: str,
    golden: DataFrame | None = None,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Resolved rows in the 25-column worklist layout (``caixa`` keeps its source type)."""
    if golden is None:
        golden = plan_golden_record(sources.subscriber_plans)
    df = join_secondary_login(resolved, sources.subscriber_plans, suffix)
    df = join_network(df, golden)
    if "causa" not in resolved.columns:
        df = join_cause(df, sources.tickets)
    df = mask_by_version(fill_from(df))
    df = map_region(df, sources.city_regions)
    df = classify_service(df, sources.service_categories)
    return df.select(*WORKLIST_COLUMNS, *carry)


def day_key_set(df: DataFrame, column: str) -> tuple[DataFrame, bool]:
    """Distinct non-NULL values of ``column`` as a key set ``_key``, and whether it is small.

    The key set is computed once and checkpointed to the shared checkpoint folder, so every
    join that uses it reads the same small files, a lost executor cannot change it, and nothing
    stays pinned in executor memory (a stream computes new key sets every batch).  Its row
    count is checked once: within the limit it is marked for broadcast, beyond it the semi
    joins that use it shuffle instead.
    """
    keys = df.select(F.col(column).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    checkpoint_root(df.sparkSession)
    keys = keys.checkpoint(eager=True)
    small = at_most(keys, KEY_BROADCAST_ROW_LIMIT)
    return (F.broadcast(keys) if small else keys), small


def day_keys(df: DataFrame, column: str) -> DataFrame:
    """The key set of ``day_key_set``, marked for broadcast when small."""
    return day_key_set(df, column)[0]


def semi_join_keys(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` is among the ``keys`` of ``day_keys``."""
    return df.join(keys, df[column] == keys["_key"], "left_semi")


def prune_dimensions(sources: Sources) -> Sources:
    """Dimension rows reachable from ``sources.service_orders`` (a day's orders); same results.

    The day's ticket numbers and contract ids are materialised once as small key sets; each
    dimension is then scanned once and filtered by a broadcast semi join, so no dimension
    table is shuffled for a single day.  The day's tickets and plans are joined several times, so these
    few rows are kept.
    """
    tickets = semi_join_keys(
        sources.tickets, "numero_protocolo", day_keys(sources.service_orders, "numero_protocolo")
    ).checkpoint()
    contracts = day_keys(tickets, "id_cliente_contrato")
    return replace(
        sources,
        tickets=tickets,
        subscriber_plans=semi_join_keys(sources.subscriber_plans, "id_planos_usuarios", contracts).checkpoint(),
        prospect_plans=semi_join_keys(sources.prospect_plans, "id_prospeccao_plano", contracts),
        prospect_accounts=semi_join_keys(sources.prospect_accounts, "id_prospeccao_plano", contracts),
    )


def repair_filters(orders: DataFrame) -> DataFrame:
    """Repair descriptions only, without cancelled, interrupted or status-less orders."""
    return exclude_status(keep_repairs(orders))


def repair_rows(
    sources: Sources,
    suffix: str,
    *,
    prune: bool,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Worklist rows of the (already date-filtered) orders in ``sources``."""
    orders = repair_filters(sources.service_orders)
    if prune:
        checkpoint_root(orders.sparkSession)
        orders = orders.checkpoint()
    full = sources.with_orders(orders)
    dims = prune_dimensions(full) if prune else full
    resolved = require_login(
        resolved_rows(dims, suffix, carry, with_cause=True, require_contract=True)
    )
    if prune:
        resolved = resolved.checkpoint()
        logins, few = day_key_set(resolved, "final_login")
        golden = plan_golden_record(semi_join_keys(sources.subscriber_plans, "login", logins))
        if few:
            # One golden row per login of the day, and their number was just checked: the
            # broadcast is bounded, and a login shared by many orders cannot skew the join.
            golden = F.broadcast(golden)
    else:
        golden = plan_golden_record(sources.subscriber_plans)
    return label_rows(resolved, dims, suffix, golden, carry)


def repair_worklist(sources: Sources, run_date: dt.date, suffix: str, prune: bool = True) -> DataFrame:
    """The run date's repair worklist (repeats kept: fan-out of repeated keys is preserved)."""
    day = sources.with_orders(opened_on(sources.service_orders, run_date))
    return repair_rows(day, suffix, prune=prune)


def worklist_columns(sources: Sources, suffix: str) -> DataFrame:
    """Every resolved row of every order in the worklist layout, before any row filter."""
    return label_rows(resolved_rows(sources, suffix, with_cause=True), sources, suffix)


def worklist_by_day(sources: Sources, first: dt.date, last: dt.date, suffix: str) -> DataFrame:
    """The repair worklists of every run date from ``first`` to ``last`` with a ``run_date`` column.

    One plan for the whole span: each order can only belong to the run date on which it was
    opened, so the span's worklists are the worklist rows of the span's orders.
    """
    span = sources.with_orders(opened_between(sources.service_orders, first, last))
    rows = repair_rows(span, suffix, prune=False)
    return rows.withColumn("run_date", F.col("data_abertura_os"))
