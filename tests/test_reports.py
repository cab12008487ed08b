"""Reports on small rows made up here."""

from __future__ import annotations

import datetime as dt
import os

from fieldops import jobs
from fieldops.plans import reports

DAY = dt.date(2024, 1, 10)
NOON = dt.datetime(2024, 1, 11, 12)


def test_technician_workload_counts_each_order_once(spark):
    rows = [
        (DAY, "A", "t1", "1", None), (DAY, "A", "t1", "1", NOON), (DAY, "A", "t1", "2", None),
        (DAY, "A", "T1", "2", NOON), (DAY, None, None, "3", None), (DAY, None, None, "3", None),
    ]
    df = spark.createDataFrame(
        rows, "run_date date, empresa string, tecnico string, so string, data_finalizacao_os timestamp_ntz"
    )
    got = {tuple(r) for r in reports.technician_workload(df).collect()}
    assert got == {(DAY, "A", "t1", 2, 1), (DAY, "A", "T1", 1, 1), (DAY, None, None, 1, 0)}


def test_unreviewed_backlog_is_numbered_from_the_oldest(spark):
    later = DAY + dt.timedelta(days=1)
    rows = [
        (later, "1", False, ""), (DAY, "b", None, None), (DAY, "B", False, "seen"), (DAY, "c", True, ""),
        (later + dt.timedelta(days=1), "2", False, ""),
    ]
    df = spark.createDataFrame(rows, "snapshot_date date, so string, analisado boolean, comentario string")
    for name in ("Regional", "empresa", "tecnico", "usuario"):
        df = df.selectExpr("*", f"'x' AS {name}")
    got = reports.unreviewed_backlog(df, later + dt.timedelta(days=7), 7).collect()
    assert sorted((r.position, r.so, r.days_waiting, r.comentario) for r in got) == [
        (1, "B", 8, "seen"), (2, "b", 8, None), (3, "1", 7, "")
    ]
    assert reports.unreviewed_backlog(df.limit(0), DAY).count() == 0


def test_outdated_orders_differ_in_status_or_finish(spark):
    state = "so string, status_os string, data_finalizacao_os timestamp_ntz"
    stored = spark.createDataFrame(
        [("same", None, None), ("status", "Aberto", None), ("finish", "Aberto", None), ("unknown", "x", None)], state
    ).selectExpr("*", "date'2024-01-10' AS snapshot_date")
    current = spark.createDataFrame(
        [("same", None, None), ("status", None, None), ("finish", "Aberto", NOON)], state
    ).selectExpr("*", "timestamp'2024-01-12 00:00:00' AS observed_at")
    got = reports.outdated_snapshot_orders(stored, current).collect()
    assert {(r.so, r.stored_status, r.current_status, r.current_finish) for r in got} == {
        ("status", "Aberto", None, None), ("finish", "Aberto", "Aberto", NOON)
    }


def test_report_jobs_cover_the_tables(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    days = jobs.worklist_by_day(spark, source).select("run_date", "empresa", "tecnico", "so").distinct()
    assert sum(r.orders for r in jobs.technician_workload(spark, source).collect()) == days.count() > 0
    backlog = jobs.unreviewed_backlog(spark, source).collect()
    assert sorted(r.position for r in backlog) == list(range(1, len(backlog) + 1)) and backlog
    assert max(r.snapshot_date for r in backlog) <= dt.date(2024, 1, 24)
    outdated = jobs.outdated_snapshot_orders(spark, source).collect()
    assert all((r.stored_status, r.stored_finish) != (r.current_status, r.current_finish) for r in outdated)
