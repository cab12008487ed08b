"""Physical plans: pushed filters, no Python row functions, no cartesian products."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql.classic.dataframe import DataFrame

from fieldops import jobs
from fieldops.plans.worklist import repair_worklist
from fieldops.sources.warehouse import load_sources, store_orders_by_day

DAY = dt.date(2024, 1, 15)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_worklist_has_no_row_functions_or_cross_joins(spark, data_root):
    plan = _plan(jobs.repair_worklist(spark, os.path.join(data_root, "sf0.01"), DAY))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan


def test_one_day_reads_only_its_own_files(spark, data_root, tmp_path):
    """The files of all other days are made unreadable once their schemas are known."""
    source = os.path.join(data_root, "sf0.01")
    for table in ("tickets", "subscriber_plans", "prospect_plans", "prospect_accounts", "city_regions", "service_categories"):
        os.symlink(os.path.join(source, f"{table}.parquet"), tmp_path / f"{table}.parquet")
    stored = tmp_path / "service_orders.parquet"
    store_orders_by_day(jobs.scan_source(spark, source, "service_orders"), str(stored))
    assert jobs.scan_source(spark, str(tmp_path), "service_orders").count() == jobs.scan_source(spark, source, "service_orders").count()
    rows = lambda df: sorted(map(repr, df.collect()))
    orders, worklist = (rows(job(spark, source, DAY)) for job in (jobs.opened_on, jobs.repair_worklist))
    sources = load_sources(spark, str(tmp_path))
    opened = jobs.opened_on(spark, str(tmp_path), DAY)
    for path in stored.glob("opened_day=*/*.parquet"):
        if f"={DAY}" not in str(path):
            path.write_bytes(b"not a table")
    assert rows(opened) == orders and rows(repair_worklist(sources, DAY, jobs.LOGIN_SUFFIX)) == worklist


def test_one_day_scans_tickets_once(spark, data_root, monkeypatch):
    """Every plan that runs eagerly ends in a checkpoint; none but one of them reads the tickets."""
    plans = []
    checkpoint = DataFrame.checkpoint
    monkeypatch.setattr(DataFrame, "checkpoint", lambda df, eager=True: plans.append(df) or checkpoint(df, eager))
    plans.append(jobs.repair_worklist(spark, os.path.join(data_root, "sf0.01"), DAY))
    lines = [line for df in plans for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines()]
    scans = sum("Relation [" in line and "primeiro_procedimento" in line for line in lines)
    assert scans == 1


def test_worklist_reads_only_needed_columns(spark, data_root):
    df = jobs.map_region(spark, os.path.join(data_root, "sf0.01"))
    text = df._jdf.queryExecution().toString()
    scan = [line for line in text.splitlines() if "FileScan parquet" in line and "service_orders" in line][0]
    assert "ReadSchema: struct<so:string,cidade:string>" in scan


def test_ranking_is_an_aggregation_not_a_window(spark, data_root):
    plan = _plan(jobs.plan_golden_record(spark, os.path.join(data_root, "sf0.01")))
    assert "partial_max" in plan
    assert "Window" not in plan


def test_repeat_repairs_looks_back_before_the_span(spark, data_root):
    import datetime as dt

    from fieldops import jobs

    source, first = f"{data_root}/sf0.01", dt.date(2024, 1, 20)
    whole = [tuple(r) for r in jobs.repeat_repairs(spark, source).collect() if r.data_abertura_os >= first]
    assert whole and sorted(whole) == sorted(tuple(r) for r in jobs.repeat_repairs(spark, source, first=first).collect())


def test_opening_time_ignores_the_session_time_zone(spark):
    from fieldops.functions.temporal import opened_time, timestamp_text

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:  # clocks went forward at that midnight
        row = spark.sql("SELECT timestamp_ntz'2018-11-04 00:30:00.5' AS t").select(opened_time("t"), timestamp_text("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == ("00:30:00.500", "2018-11-04 00:30:00.500000")
