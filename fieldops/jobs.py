"""Job entry points: each takes a SparkSession and a folder of source tables.

Every function here reads the source tables it needs from ``source_dir``
(``<source_dir>/<table>.parquet``) with their declared schemas and returns the job's result
as a DataFrame.  Jobs that write the snapshot store build it in a new folder under the
session's shared checkpoint folder (``spark.checkpoint.dir``) unless a store is passed.

The run parameters default to the example configuration below; pass others per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.functions.codes import int_code_text
from fieldops.functions.logins import is_blank
from fieldops.functions.logins import synthesize_login as login_of_account
from fieldops.functions.temporal import opened_date as opened_date_expr
from fieldops.functions.temporal import opened_time as opened_time_expr
from fieldops.operators import branches, filters, lookups, ranking
from fieldops.operators.merge import default_annotations as default_annotations_op
from fieldops.plans import annotations as notes
from fieldops.plans import (
    catch_up, changes, cities, coverage, export, history, incidents, quality, refresh, reports, signals, worklist,
)
from fieldops.session import scratch_path
from fieldops.sources.store import SnapshotStore
from fieldops.sources.warehouse import Sources, load_sources, read_table, table_path
from fieldops.streaming.annotation_feed import start_annotation_feed
from fieldops.streaming.refresh_stream import start_refresh_stream

# Example configuration: the run date, the backfill span, a past day to read back, and the
# suffix that turns an account number into a subscriber login.
RUN_DATE = dt.date(2024, 1, 15)
SPAN_FIRST = dt.date(2024, 1, 1)
SPAN_LAST = dt.date(2024, 1, 31)
PAST_DAY = dt.date(2024, 1, 10)
LOGIN_SUFFIX = ".1@example.com"


def _sources(spark: SparkSession, source_dir: str) -> Sources:
    return load_sources(spark, source_dir)


def new_store(spark: SparkSession) -> SnapshotStore:
    """An empty snapshot store in a new folder under the shared checkpoint folder."""
    return SnapshotStore(spark, scratch_path(spark, "fieldops-store"))


# -- sources, filters and joins -------------------------------------------------------------


def scan_source(spark: SparkSession, source_dir: str, table: str = "tickets") -> DataFrame:
    """Every row of one source table in its declared schema."""
    return read_table(spark, source_dir, table)


def opened_on(spark: SparkSession, source_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Service orders opened on the run date (wall-clock date of the opening time)."""
    return filters.opened_on(read_table(spark, source_dir, "service_orders", with_day=True), run_date)


def keep_repairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Service orders whose raw description is one of the admitted repair descriptions."""
    return filters.keep_repairs(read_table(spark, source_dir, "service_orders"))


def exclude_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Service orders that are not cancelled or interrupted and have a status."""
    return filters.exclude_status(read_table(spark, source_dir, "service_orders"))


def plan_versions(spark: SparkSession, source_dir: str, current: int = 1) -> DataFrame:
    """Current (``current=1``) or historical (``current=0``) subscriber plan rows."""
    return filters.plan_versions(read_table(spark, source_dir, "subscriber_plans"), current)


def _pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return branches.join_ticket(
        read_table(spark, source_dir, "service_orders"), read_table(spark, source_dir, "tickets")
    )


def join_ticket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every service order paired with each ticket row of its ticket number."""
    return _pairs(spark, source_dir)


def route_by_version(spark: SparkSession, source_dir: str, version: int = 3) -> DataFrame:
    """Order-ticket pairs of one customer system (3 subscriber, 1 prospect)."""
    return filters.route_by_version(_pairs(spark, source_dir), version)


def join_current_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscriber-system branch: login and terminal location of current plan rows."""
    return branches.join_current_plan(
        _pairs(spark, source_dir), read_table(spark, source_dir, "subscriber_plans")
    )


def join_prospect_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prospect-system branch: terminal location of prospect plans, same layout."""
    return branches.join_prospect_plan(
        _pairs(spark, source_dir), read_table(spark, source_dir, "prospect_plans")
    )


def union_systems(spark: SparkSession, source_dir: str) -> DataFrame:
    """Base rows of both customer systems, duplicates kept."""
    return branches.union_systems(
        join_current_plan(spark, source_dir), join_prospect_plan(spark, source_dir)
    )


def _resolved(spark: SparkSession, source_dir: str, suffix: str) -> DataFrame:
    return worklist.resolved_rows(_sources(spark, source_dir), suffix)


def resolve_login(spark: SparkSession, source_dir: str, suffix: str = LOGIN_SUFFIX) -> DataFrame:
    """Base rows with their final subscriber login."""
    return _resolved(spark, source_dir, suffix)


def require_login(spark: SparkSession, source_dir: str, suffix: str = LOGIN_SUFFIX) -> DataFrame:
    """Resolved base rows that have a final login."""
    return filters.require_login(_resolved(spark, source_dir, suffix))


def join_secondary_login(spark: SparkSession, source_dir: str, suffix: str = LOGIN_SUFFIX) -> DataFrame:
    """Resolved rows with the secondary login of the contract's current plan rows."""
    return branches.join_secondary_login(
        _resolved(spark, source_dir, suffix), read_table(spark, source_dir, "subscriber_plans"), suffix
    )


def join_network(spark: SparkSession, source_dir: str, suffix: str = LOGIN_SUFFIX) -> DataFrame:
    """Resolved rows with the golden network record of their final login."""
    golden = ranking.plan_golden_record(read_table(spark, source_dir, "subscriber_plans"))
    return branches.join_network(_resolved(spark, source_dir, suffix), golden)


def join_cause(spark: SparkSession, source_dir: str, suffix: str = LOGIN_SUFFIX) -> DataFrame:
    """Resolved rows with the first reported cause of each ticket row."""
    return branches.join_cause(_resolved(spark, source_dir, suffix), read_table(spark, source_dir, "tickets"))


def fill_from(spark: SparkSession, source_dir: str, suffix: str = LOGIN_SUFFIX) -> DataFrame:
    """Golden coordinates where present, else the row's own, column by column."""
    filled = branches.fill_from(join_network(spark, source_dir, suffix))
    return filled.select("so", "final_login", "cto_latitude", "cto_longitude")


def mask_by_version(spark: SparkSession, source_dir: str, suffix: str = LOGIN_SUFFIX) -> DataFrame:
    """Contract id and secondary login routed to the owning system's columns."""
    masked = branches.mask_by_version(join_secondary_login(spark, source_dir, suffix))
    return masked.select(
        "so", "adminversion", "id_cliente_contrato", "id_planos_usuarios", "contrato", "final_login_2"
    )


# -- plan ranking ---------------------------------------------------------------------------


def best_current_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current plan row per login: active first, then newest, then greatest id."""
    return ranking.best_current_plan(read_table(spark, source_dir, "subscriber_plans"))


def latest_historical_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest historical plan row per login."""
    return ranking.latest_historical_plan(read_table(spark, source_dir, "subscriber_plans"))


def join_plan_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each login's best current plan row beside its newest historical row."""
    return ranking.join_plan_history(read_table(spark, source_dir, "subscriber_plans"))


def plan_golden_record(spark: SparkSession, source_dir: str) -> DataFrame:
    """One network record per login, back-filled one level from history."""
    return ranking.plan_golden_record(read_table(spark, source_dir, "subscriber_plans"))


def normalize_int_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Golden records' feeder and box codes as integer text; invalid text fails the job."""
    golden = plan_golden_record(spark, source_dir)
    types = {f.name: f.dataType for f in golden.schema.fields}
    return golden.select(
        "login",
        int_code_text("primaria", types["primaria"], "primaria").alias("primaria"),
        int_code_text("caixa", types["caixa"], "caixa").alias("caixa"),
    )


# -- column functions -----------------------------------------------------------------------


def opened_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar date on which each service order was opened."""
    orders = read_table(spark, source_dir, "service_orders")
    return orders.select("so", opened_date_expr("data_abertura_os").alias("data_abertura_os"))


def opened_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time of day of each order's opening, as HH:mm:ss.SSS text."""
    orders = read_table(spark, source_dir, "service_orders")
    return orders.select("so", opened_time_expr("data_abertura_os").alias("hora_abertura_os"))


def synthesize_login(spark: SparkSession, source_dir: str, suffix: str = LOGIN_SUFFIX) -> DataFrame:
    """Subscriber login of each prospect account, from its account number."""
    accounts = read_table(spark, source_dir, "prospect_accounts")
    return accounts.select(
        "id_prospeccao_plano", "id_adm", login_of_account("id_adm", suffix).alias("login_adm")
    )


def is_blank_login(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each plan login is NULL, empty or white space only."""
    plans = read_table(spark, source_dir, "subscriber_plans")
    return plans.select("id_planos_usuarios", "login", is_blank("login").alias("blank"))


def map_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Region of each service order's city, by exact spelling."""
    orders = read_table(spark, source_dir, "service_orders")
    labelled = lookups.map_region(orders, read_table(spark, source_dir, "city_regions"))
    return labelled.select("so", "cidade", "Regional")


def classify_service(spark: SparkSession, source_dir: str) -> DataFrame:
    """Service category of each service order's description, by exact text."""
    orders = read_table(spark, source_dir, "service_orders")
    labelled = lookups.classify_service(orders, read_table(spark, source_dir, "service_categories"))
    return labelled.select("so", "descricao", "descricao_os")


def parse_signal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both optical signal levels of each landed status reply."""
    return signals.parse_signal(read_table(spark, source_dir, "signal_responses"))


# -- worklist -------------------------------------------------------------------------------


def repair_worklist(
    spark: SparkSession, source_dir: str, run_date: dt.date = RUN_DATE, suffix: str = LOGIN_SUFFIX
) -> DataFrame:
    """The run date's repair worklist."""
    return worklist.repair_worklist(_sources(spark, source_dir), run_date, suffix)


def worklist_columns(spark: SparkSession, source_dir: str, suffix: str = LOGIN_SUFFIX) -> DataFrame:
    """Every resolved row in the worklist layout, before the row filters."""
    return worklist.worklist_columns(_sources(spark, source_dir), suffix)


def worklist_by_day(
    spark: SparkSession,
    source_dir: str,
    first: dt.date = SPAN_FIRST,
    last: dt.date = SPAN_LAST,
    suffix: str = LOGIN_SUFFIX,
) -> DataFrame:
    """The repair worklists of every day of the span, with their run date."""
    return worklist.worklist_by_day(_sources(spark, source_dir), first, last, suffix)


def temporal_to_text(spark: SparkSession, source_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """The run date's worklist date and time columns rendered as text."""
    rows = export.temporal_to_text(repair_worklist(spark, source_dir, run_date))
    return rows.select("so", *export.TEMPORAL_COLUMNS)


def default_annotations(spark: SparkSession, source_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """The default annotation of every worklist row of the run date."""
    rows = default_annotations_op(repair_worklist(spark, source_dir, run_date))
    return rows.select("so", "analisado", "comentario", "usuario")


def unmapped_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """City spellings the region lookup does not know, with order counts."""
    return quality.unmapped_cities(
        read_table(spark, source_dir, "service_orders"), read_table(spark, source_dir, "city_regions")
    )


def propose_city_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """A region for each city spelling without one, from the closest known spelling."""
    return cities.propose_city_regions(
        unmapped_cities(spark, source_dir), read_table(spark, source_dir, "city_regions")
    )


def unclassified_descriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Descriptions the category lookup does not know, with order counts."""
    return quality.unclassified_descriptions(
        read_table(spark, source_dir, "service_orders"),
        read_table(spark, source_dir, "service_categories"),
    )


# -- change feed ----------------------------------------------------------------------------


def last_write_wins(spark: SparkSession, source_dir: str) -> DataFrame:
    """The last delivered change of each order."""
    return changes.last_write_wins(read_table(spark, source_dir, "order_changes"))


def latest_order_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most recently observed change of each order."""
    return changes.latest_order_state(read_table(spark, source_dir, "order_changes"))


def order_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every state of every order, with the time from which and until which it held."""
    return history.order_history(read_table(spark, source_dir, "order_changes"))


# -- snapshot store -------------------------------------------------------------------------


def refreshed_store(
    spark: SparkSession, source_dir: str, run_date: dt.date = RUN_DATE, store: SnapshotStore | None = None
) -> SnapshotStore:
    """A store holding the refresh of ``run_date``."""
    store = store or new_store(spark)
    refresh.refresh_day(_sources(spark, source_dir), store, run_date, LOGIN_SUFFIX)
    return store


def backfilled_store(spark: SparkSession, source_dir: str, store: SnapshotStore | None = None) -> SnapshotStore:
    """A store holding the refresh of every day of the span."""
    store = store or new_store(spark)
    refresh.refresh_all_days(_sources(spark, source_dir), store, SPAN_FIRST, SPAN_LAST, LOGIN_SUFFIX)
    return store


def refresh_day(spark: SparkSession, source_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Refresh ``run_date`` into a new store and return that day's stored rows."""
    return refreshed_store(spark, source_dir, run_date).read_day(run_date)


def refresh_all_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill every day of the span into a new store and return all stored rows."""
    return backfilled_store(spark, source_dir).worklist()


def read_current_day(spark: SparkSession, source_dir: str, today: dt.date = RUN_DATE) -> DataFrame:
    """Refresh today, apply today's edits, then read today's snapshot."""
    store = refreshed_store(spark, source_dir, today)
    notes.apply_day_edits(store, read_table(spark, source_dir, "annotations"), today)
    return store.read_current_day(today)


def read_past_day(spark: SparkSession, source_dir: str, day: dt.date = PAST_DAY) -> DataFrame:
    """Backfill the span and read one past day, restricted to orders opened that day."""
    return backfilled_store(spark, source_dir).read_past_day(day)


def export_json_records(spark: SparkSession, source_dir: str, day: dt.date = PAST_DAY) -> DataFrame:
    """A past day's snapshot as one JSON object per row, NULL fields kept."""
    return export.export_json_records(read_past_day(spark, source_dir, day))


def annotate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill the span, apply every edit, and return all stored rows."""
    store = backfilled_store(spark, source_dir)
    notes.annotate(store, read_table(spark, source_dir, "annotations"))
    return store.worklist()


def apply_annotations(spark: SparkSession, source_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Refresh ``run_date``, apply that day's edits, and return the day's rows."""
    store = refreshed_store(spark, source_dir, run_date)
    notes.apply_day_edits(store, read_table(spark, source_dir, "annotations"), run_date)
    return store.read_day(run_date)


def review_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill the span, apply every edit, and report review progress per day and region."""
    return reports.review_progress(annotate(spark, source_dir))


def append_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Comment-log rows of every edit, one per sequence number."""
    return notes.append_comments(read_table(spark, source_dir, "annotations"))


def comment_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's comments per day, newest first, with positions."""
    return notes.comment_history(append_comments(spark, source_dir))


def newest_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole comment log numbered from newest to oldest."""
    return notes.newest_first(append_comments(spark, source_dir))


def comments_for_order(spark: SparkSession, source_dir: str, day: dt.date = RUN_DATE) -> DataFrame:
    """The day's logged comments of the orders in that day's refreshed worklist."""
    day_rows = refresh.stored_rows(repair_worklist(spark, source_dir, day))
    return notes.comments_for_orders(append_comments(spark, source_dir), day_rows, day)


def _stored_day(spark: SparkSession, source_dir: str, run_date: dt.date) -> DataFrame:
    """The rows a refresh of ``run_date`` stores in an empty store, computed once (checkpointed)."""
    return refresh.validated(refresh.stored_rows(repair_worklist(spark, source_dir, run_date)))


def signal_lookup_logins(spark: SparkSession, source_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Distinct non-blank logins of the run date's stored worklist to look up."""
    return signals.signal_lookup_logins(_stored_day(spark, source_dir, run_date))


def enrich_signal(spark: SparkSession, source_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Both signal levels for every stored worklist row of the run date."""
    return signals.enrich_signal(
        _stored_day(spark, source_dir, run_date), read_table(spark, source_dir, "signal_responses")
    )


def signal_health_by_region(spark: SparkSession, source_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Signal levels of the run date's stored worklist summarised per region."""
    day = _stored_day(spark, source_dir, run_date)
    enriched = signals.enrich_signal(day, read_table(spark, source_dir, "signal_responses"))
    return reports.signal_health_by_region(enriched, day)


def repeat_repairs(
    spark: SparkSession,
    source_dir: str,
    first: dt.date = SPAN_FIRST,
    last: dt.date = SPAN_LAST,
    suffix: str = LOGIN_SUFFIX,
) -> DataFrame:
    """Repair orders of the span whose subscriber had repair orders in the 30 days before."""
    earlier = first - dt.timedelta(days=30)
    found = reports.repeat_repairs(worklist_by_day(spark, source_dir, earlier, last, suffix), 30)
    return found.where(F.col("data_abertura_os") >= F.lit(first))


def technician_workload(
    spark: SparkSession,
    source_dir: str,
    first: dt.date = SPAN_FIRST,
    last: dt.date = SPAN_LAST,
    suffix: str = LOGIN_SUFFIX,
) -> DataFrame:
    """Repair orders of the span per day, contractor and technician, and how many are finished."""
    return reports.technician_workload(worklist_by_day(spark, source_dir, first, last, suffix))


def outage_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bursts of repair orders from several subscribers behind one access device."""
    return incidents.outage_incidents(worklist_by_day(spark, source_dir))


def repair_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long repairs take per region and cause, orders still waiting included."""
    return reports.repair_times(worklist_by_day(spark, source_dir))


def faulty_boxes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distribution boxes with the chance that so many of their subscribers need repairs."""
    return reports.faulty_boxes(plan_golden_record(spark, source_dir), worklist_by_day(spark, source_dir))


def missing_repairs(
    spark: SparkSession, source_dir: str, first: dt.date = SPAN_FIRST, last: dt.date = SPAN_LAST
) -> DataFrame:
    """Live repair orders of the span that reach no worklist, and the step at which they drop out."""
    return coverage.missing_repairs(_sources(spark, source_dir), first, last, LOGIN_SUFFIX)


def locate_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """A location for orders without one, from other contracts on the same fibre terminal."""
    return coverage.locate_orders(_sources(spark, source_dir), SPAN_FIRST, SPAN_LAST, LOGIN_SUFFIX)


def unreviewed_backlog(
    spark: SparkSession, source_dir: str, as_of: dt.date = SPAN_LAST, days: int = 7
) -> DataFrame:
    """Backfill the span, apply every edit, and list the orders that still wait for a review."""
    return reports.unreviewed_backlog(annotate(spark, source_dir), as_of, days)


# -- streams --------------------------------------------------------------------------------


def streamed_store(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None, store: SnapshotStore | None = None
) -> SnapshotStore:
    """A store kept by the order-change stream, run to the end of its input."""
    store = store or new_store(spark)
    query = start_refresh_stream(
        spark, table_path(source_dir, "order_changes"), lambda: _sources(spark, source_dir), store,
        scratch_path(spark, "fieldops-refresh-stream"), LOGIN_SUFFIX,
        max_files_per_trigger=max_files_per_trigger,
    )
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return store


def stream_refresh(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the order-change stream to the end of its input into a new store; return the store's rows."""
    return streamed_store(spark, source_dir, max_files_per_trigger).worklist()


def stream_annotation_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill the span, run the edit stream to the end of its input, and return the feed."""
    store = backfilled_store(spark, source_dir)
    query = start_annotation_feed(
        spark, table_path(source_dir, "annotations"), store, scratch_path(spark, "fieldops-feed-stream"),
    )
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return store.feed()


def outdated_snapshot_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the order-change stream and list stored orders that have since moved on in the source."""
    return reports.outdated_snapshot_orders(
        stream_refresh(spark, source_dir), latest_order_state(spark, source_dir)
    )


def catch_up_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the order-change stream, apply every edit, then bring all stored orders up to date."""
    store = streamed_store(spark, source_dir)
    notes.annotate(store, read_table(spark, source_dir, "annotations"))
    catch_up.catch_up_snapshots(store, latest_order_state(spark, source_dir))
    return store.worklist()
