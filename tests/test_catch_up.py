"""Stored orders take up what happened to them later."""

from __future__ import annotations

import datetime as dt
import os

from fieldops import jobs
from fieldops.plans import reports
from fieldops.plans.catch_up import FOLLOWED_COLUMNS, catch_up_snapshots
from fieldops.schemas import STORED_WORKLIST_SCHEMA
from fieldops.sources.store import SnapshotStore

FIRST, SECOND, THIRD = (dt.date(2024, 1, d) for d in (10, 11, 12))
NOON = dt.datetime(2024, 1, 13, 12)


def stored_row(day, so, **values):
    row = {"so": so, "snapshot_date": day, "tecnico": "t", "status_os": "Aberto", "comentario": "seen", "cidade": "x"}
    row.update(values)
    return tuple(row.get(f.name) for f in STORED_WORKLIST_SCHEMA.fields)


def current_rows(spark, rows):
    return spark.createDataFrame(
        rows, "so string, tecnico string, empresa string, status_os string, data_agendamento timestamp_ntz, "
        "data_finalizacao_os timestamp_ntz, cidade string"
    )


def files_of(store, day):
    folder = os.path.join(store.path("worklist"), f"snapshot_date={day}")
    return sorted(os.listdir(folder))


def test_orders_move_on_in_every_day_that_holds_them(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "store"))
    rows = [
        stored_row(FIRST, "a", analisado=True), stored_row(SECOND, "a"), stored_row(FIRST, "A"),
        stored_row(SECOND, "gone", analisado=None, comentario=None), stored_row(THIRD, "same"), stored_row(THIRD, "unknown"),
    ]
    store.write_days(spark.createDataFrame(rows, STORED_WORKLIST_SCHEMA))
    before = {(r.snapshot_date, r.so): r.asDict() for r in store.worklist().collect()}
    third = files_of(store, THIRD)
    current = current_rows(spark, [
        ("a", None, "E", "Finalizado", None, NOON, "y"), ("gone", "t", None, "Cancelado", NOON, None, "y"),
        ("same", "t", None, "Aberto", None, None, "y"), ("never stored", "t", None, "Aberto", None, None, "y"),
    ])
    catch_up_snapshots(store, current)

    finished = {"tecnico": None, "empresa": "E", "status_os": "Finalizado", "data_finalizacao_os": NOON}
    before[FIRST, "a"].update(finished)
    before[SECOND, "a"].update(finished)
    before[SECOND, "gone"].update(status_os="Cancelado", data_agendamento=NOON)
    assert {(r.snapshot_date, r.so): r.asDict() for r in store.worklist().collect()} == before
    assert files_of(store, THIRD) == third

    written = {day: files_of(store, day) for day in (FIRST, SECOND)}
    catch_up_snapshots(store, current)
    assert {day: files_of(store, day) for day in (FIRST, SECOND)} == written


def test_an_empty_store_stays_empty(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "store"))
    catch_up_snapshots(store, current_rows(spark, [("a", "t", None, "Aberto", None, None, "y")]))
    assert store.worklist().count() == 0


def test_nothing_is_outdated_afterwards(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    store = jobs.streamed_store(spark, source)
    current = jobs.latest_order_state(spark, source)
    kept = [c for c in store.worklist().columns if c not in FOLLOWED_COLUMNS]
    before = sorted(store.worklist().select(*kept).collect(), key=repr)
    assert reports.outdated_snapshot_orders(store.worklist(), current).count() > 0
    catch_up_snapshots(store, current)
    assert reports.outdated_snapshot_orders(store.worklist(), current).count() == 0
    assert sorted(store.worklist().select(*kept).collect(), key=repr) == before
