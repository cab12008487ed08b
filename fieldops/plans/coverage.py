"""Orders that the worklist misses or can't place on the map, and what can be said about them."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.functions.texts import fold
from fieldops.operators.branches import ORDER_COLUMNS, fill_from, join_network
from fieldops.operators.filters import (
    EXCLUDED_STATUSES, PROSPECT_SYSTEM, REPAIR_DESCRIPTIONS, SUBSCRIBER_SYSTEM, opened_between, require_login,
)
from fieldops.operators.ranking import plan_golden_record
from fieldops.plans.worklist import repair_filters, resolved_rows
from fieldops.sources.warehouse import Sources

#: What an order must have to reach a worklist, in the order in which it is asked.
STEPS = ("opening", "description", "status", "ticket", "version", "login")


def _like_repairs(orders: DataFrame) -> DataFrame:
    """Orders whose description is a repair's if case, accents and white space don't count."""
    repairs = {fold(text).replace(" ", "") for text in REPAIR_DESCRIPTIONS}

    @F.pandas_udf("boolean")
    def alike(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: fold(text).replace(" ", "") in repairs).astype(bool)

    known = orders.select("descricao").where("descricao IS NOT NULL").distinct().where(alike("descricao"))
    return orders.join(known, "descricao", "left_semi")


def missing_repairs(sources: Sources, first: dt.date, last: dt.date, suffix: str) -> DataFrame:
    """Live repair orders that are on no worklist of the span: ``so, opened_at, reason``.

    Orders without an opening time and misspelt repairs are included.  ``reason`` names the first of
    ``STEPS`` that none of the order's rows passes, among those that passed the steps before.
    """
    orders = sources.service_orders
    span = opened_between(orders, first, last).select(*ORDER_COLUMNS).union(orders.where("data_abertura_os IS NULL").select(*ORDER_COLUMNS))
    live = span.where(F.col("status_os").isNull() | ~F.col("status_os").isin(*EXCLUDED_STATUSES))
    rows = _like_repairs(live).select("so", "numero_protocolo", "descricao", "status_os", "data_abertura_os").distinct()

    known = F.coalesce(F.col("adminversion").isin(SUBSCRIBER_SYSTEM, PROSPECT_SYSTEM), F.lit(False))
    tickets = sources.tickets.groupBy("numero_protocolo").agg(F.max(known).alias("_known"))
    # The login depends on the ticket alone.
    resolved = resolved_rows(sources.with_orders(repair_filters(opened_between(orders, first, last))), suffix, require_contract=True)
    logins = require_login(resolved).select("numero_protocolo", F.lit(True).alias("_login")).distinct()
    passed = (
        F.when(F.col("data_abertura_os").isNull(), 0).when(~F.col("descricao").isin(*REPAIR_DESCRIPTIONS), 1)
        .when(F.col("status_os").isNull(), 2).when(F.col("_known").isNull(), 3).when(~F.col("_known"), 4)
        .when(F.col("_login").isNull(), 5).otherwise(len(STEPS))
    )
    judged = rows.join(tickets, "numero_protocolo", "left").join(logins, "numero_protocolo", "left")
    orders_ = judged.groupBy("so").agg(F.min("data_abertura_os").alias("opened_at"), F.max(passed).alias("_passed"))
    reason = F.element_at(F.array(*map(F.lit, STEPS)), F.col("_passed") + 1)
    return orders_.where(F.col("_passed") < len(STEPS)).select("so", "opened_at", reason.alias("reason"))


def _known_place(rows: DataFrame, version: int, contract: str, terminal: str, latitude: str, longitude: str) -> DataFrame:
    """Each contract's terminal and coordinates, once; NaN becomes NULL."""
    number = lambda c: F.when(~F.isnan(c), F.col(c))
    return rows.where(F.col(terminal).isNotNull()).groupBy(F.col(contract).alias("_contract"), F.col(terminal).alias("id_cto")).agg(
        F.max(number(latitude)).alias("_latitude"), F.max(number(longitude)).alias("_longitude")
    ).withColumn("adminversion", F.lit(version))


def locate_orders(sources: Sources, first: dt.date, last: dt.date, suffix: str) -> DataFrame:
    """A place for every worklist order without one: ``so, adminversion, id_cto, latitude, longitude, contracts``.

    One row per order and fibre terminal.  The place is the median of what all contracts of that terminal
    record, latitude and longitude apart; ``contracts`` tells how many record either.  The two customer
    systems number terminals independently.  An order without a terminal, or whose terminal nobody
    locates, has 0 contracts and no place.
    """
    repairs = sources.with_orders(repair_filters(opened_between(sources.service_orders, first, last)))
    resolved = require_login(resolved_rows(repairs, suffix, require_contract=True))
    rows = fill_from(join_network(resolved, plan_golden_record(sources.subscriber_plans)))
    located = F.coalesce(~F.isnan("cto_latitude") & ~F.isnan("cto_longitude"), F.lit(False)) & F.col("cto_latitude").isNotNull() & F.col("cto_longitude").isNotNull()
    lost = rows.groupBy("so").agg(F.max(located).alias("_located"), F.collect_set(F.struct("adminversion", "id_cto")).alias("_terminals"))
    terminals = lost.where(~F.col("_located")).select("so", F.explode("_terminals").alias("_t")).select("so", "_t.*")

    wanted = terminals.select("adminversion", "id_cto").distinct()
    places = _known_place(
        sources.subscriber_plans, SUBSCRIBER_SYSTEM, "id_planos_usuarios", "id_cto", "cto_latitude", "cto_longitude"
    ).union(_known_place(sources.prospect_plans, PROSPECT_SYSTEM, "id_prospeccao_plano", "cto_id", "latitude_cto", "longitude_cto"))
    medians = places.join(wanted, ["adminversion", "id_cto"], "left_semi").groupBy("adminversion", "id_cto").agg(
        F.median("_latitude").alias("latitude"), F.median("_longitude").alias("longitude"),
        F.count(F.coalesce("_latitude", "_longitude")).alias("contracts"),
    )
    return terminals.join(medians, ["adminversion", "id_cto"], "left").select(
        "so", "adminversion", "id_cto", "latitude", "longitude", F.coalesce("contracts", F.lit(0)).cast("long").alias("contracts")
    )
