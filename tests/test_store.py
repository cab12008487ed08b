"""Snapshot store: refresh, merge, annotate, read back, comment history."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fieldops.plans import annotations as notes
from fieldops.plans.refresh import refresh_all_days, refresh_day
from fieldops.schemas import STORED_WORKLIST_SCHEMA
from fieldops.sources.store import MissingDay, SnapshotStore
from tests.builders import sources, table

RUN = dt.date(2024, 1, 15)
DAY_BEFORE = dt.date(2024, 1, 14)
SUFFIX = ".1@example.com"
REPAIR = "Manutenção / Suporte"


def order(so, day=RUN, **kw):
    row = {"so": so, "numero_protocolo": "P" + so, "descricao": REPAIR, "status_os": "Aberto",
           "tecnico": "tech " + so, "data_abertura_os": dt.datetime.combine(day, dt.time(9, 30))}
    row.update(kw)
    return row


def world(spark, orders, primaria="07"):
    tickets = [{"numero_protocolo": o["numero_protocolo"], "id_cliente_contrato": i, "adminversion": 3}
               for i, o in enumerate(orders)]
    plans = [{"id_planos_usuarios": i, "id_adm": 100 + i, "login": f"u{i}", "recente": 1,
              "status_plano_usuario": "ATIVO", "primaria": primaria, "caixa": 3.9}
             for i in range(len(orders))]
    return sources(spark, service_orders=orders, tickets=tickets, subscriber_plans=plans)


def rows_by_so(df):
    return {r.so: r.asDict() for r in df.collect()}


@pytest.fixture
def store(spark, tmp_path):
    return SnapshotStore(spark, str(tmp_path / "store"))


def edit(seq, so, comment="c", flag=True, user="ana", ts=None):
    ts = ts or dt.datetime(2024, 1, 15, 12, 0, seq % 60, tzinfo=dt.timezone.utc)
    return {"seq": seq, "event_ts": ts, "ordem_servico": so, "comentario": comment,
            "analisado": flag, "usuario": user}


def test_refresh_stores_one_coerced_row_per_order_with_defaults(spark, store):
    refresh_day(world(spark, [order("A"), order("B")]), store, RUN, SUFFIX)
    rows = rows_by_so(store.read_day(RUN))
    assert set(rows) == {"A", "B"}
    for r in rows.values():
        assert (r["primaria"], r["caixa"]) == ("7", "3")
        assert (r["analisado"], r["comentario"], r["usuario"]) == (False, "", "")
        assert r["snapshot_date"] == RUN


def test_refresh_twice_equals_once_and_other_days_stay(spark, store):
    src = world(spark, [order("A"), order("B"), order("Y", day=DAY_BEFORE)])
    refresh_day(src, store, DAY_BEFORE, SUFFIX)
    before = rows_by_so(store.read_day(DAY_BEFORE))
    refresh_day(src, store, RUN, SUFFIX)
    once = rows_by_so(store.read_day(RUN))
    refresh_day(src, store, RUN, SUFFIX)
    assert rows_by_so(store.read_day(RUN)) == once
    assert rows_by_so(store.read_day(DAY_BEFORE)) == before == rows_by_so(store.read_past_day(DAY_BEFORE))
    assert store.worklist().groupBy("snapshot_date", "so").count().where("count > 1").count() == 0


def test_merge_keeps_annotations_and_never_deletes(spark, store):
    refresh_day(world(spark, [order("A"), order("B"), order("C")]), store, RUN, SUFFIX)
    edits = table(spark, "annotations", [
        edit(1, "A", "first", True, "ana"),
        edit(2, "A", None, False, None),
        edit(3, "B", "looked", True, "bia"),
        edit(4, "X", "unknown order"),
        edit(3, "B", "looked", True, "bia"),
    ])
    notes.annotate(store, edits)
    annotated = rows_by_so(store.read_day(RUN))
    assert (annotated["A"]["analisado"], annotated["A"]["comentario"], annotated["A"]["usuario"]) == (False, None, None)
    assert (annotated["B"]["analisado"], annotated["B"]["comentario"], annotated["B"]["usuario"]) == (True, "looked", "bia")
    assert annotated["C"]["comentario"] == ""
    notes.annotate(store, edits)
    assert rows_by_so(store.read_day(RUN)) == annotated
    assert sorted(r.id for r in store.comment_log().collect()) == [1, 2, 3, 4]
    later = [order("A", tecnico=None), order("B", status_os="Cancelado"), order("C")]
    refresh_day(world(spark, later), store, RUN, SUFFIX)
    after = rows_by_so(store.read_day(RUN))
    assert after["A"]["tecnico"] is None
    assert (after["A"]["analisado"], after["A"]["comentario"], after["A"]["usuario"]) == (False, "", "")
    assert after["B"]["status_os"] == "Aberto" and after["B"]["comentario"] == "looked"


def test_edits_only_touch_rows_of_their_day(spark, store):
    src = world(spark, [order("A"), order("Y", day=DAY_BEFORE)])
    refresh_all_days(src, store, DAY_BEFORE, RUN, SUFFIX)
    notes.annotate(store, table(spark, "annotations", [edit(1, "Y"), edit(2, "A ")]))
    rows = {(r.snapshot_date, r.so): r.comentario for r in store.worklist().collect()}
    assert rows == {(DAY_BEFORE, "Y"): "", (RUN, "A"): ""}


def test_missing_day_and_empty_day(spark, store):
    with pytest.raises(MissingDay):
        store.read_past_day(dt.date(2024, 1, 10))
    assert store.read_current_day(dt.date(2024, 1, 10)).count() == 0
    assert store.read_past_day(dt.date(2024, 1, 10)).count() == 0


def test_invalid_code_fails_before_any_write(spark, store):
    with pytest.raises(Exception, match="not integer text"):
        refresh_day(world(spark, [order("A")], primaria="3.0"), store, RUN, SUFFIX)
    assert store.opened_days().count() == 0
    assert store.worklist().count() == 0


def test_span_refresh_equals_single_days(spark, tmp_path):
    src = world(spark, [order("A"), order("B", day=DAY_BEFORE), order("C", day=dt.date(2024, 1, 13))])
    span = SnapshotStore(spark, str(tmp_path / "span"))
    refresh_all_days(src, span, dt.date(2024, 1, 12), RUN, SUFFIX)
    single = SnapshotStore(spark, str(tmp_path / "single"))
    for day in (dt.date(2024, 1, 12), dt.date(2024, 1, 13), DAY_BEFORE, RUN):
        refresh_day(src, single, day, SUFFIX)
    assert sorted(map(tuple, span.worklist().collect())) == sorted(map(tuple, single.worklist().collect()))
    assert span.is_open(dt.date(2024, 1, 12)) and span.read_past_day(dt.date(2024, 1, 12)).count() == 0


def test_comment_history_orders_same_second_by_id(spark):
    same = dt.datetime(2024, 1, 15, 10, 0, 0, tzinfo=dt.timezone.utc)
    edits = table(spark, "annotations", [
        edit(5, "A", ts=same), edit(9, "A", ts=same.replace(microsecond=500)),
        edit(7, "A", ts=same.replace(minute=1)), edit(8, None), edit(6, "B", ts=same),
    ])
    log = notes.append_comments(edits)
    history = [(r.ordem_servico, r.position, r.comentario) for r in
               notes.comment_history(log).orderBy("ordem_servico", "position").collect()]
    assert [(o, p) for o, p, _ in history] == [("A", 1), ("A", 2), ("A", 3), ("B", 1)]
    ids = [r.id for r in notes.newest_first(log).orderBy("position").collect()]
    assert ids == [8, 7, 9, 6, 5]
    assert log.where(F.col("id") == 9).first().data_comentario == same.replace(tzinfo=None)


def test_review_progress_counts_match_rows(spark, store):
    from fieldops.plans.reports import review_progress

    refresh_day(world(spark, [order("A"), order("B"), order("C")]), store, RUN, SUFFIX)
    notes.annotate(store, table(spark, "annotations", [
        edit(1, "A", "ok", True), edit(2, "B", "  ", True), edit(3, "C", None, False),
    ]))
    rows = store.worklist().collect()
    report = review_progress(store.worklist()).collect()
    assert len(report) == 1
    r = report[0]
    assert (r.snapshot_date, r.Regional) == (RUN, None)
    assert r.orders == len(rows) == 3
    assert r.reviewed == sum(1 for x in rows if x.analisado) == 2
    assert r.commented == 1


def test_json_export_round_trips_every_column(spark, store):
    import json

    from fieldops.plans.export import export_json_records

    refresh_day(world(spark, [order("A", cidade="São José", data_finalizacao_os=None),
                              order("B", data_agendamento=dt.datetime(2024, 1, 16, 7, 0, 0, 120))]),
                store, RUN, SUFFIX)
    day = store.read_past_day(RUN)
    stored = {r.so: r.asDict() for r in day.collect()}
    exported = [json.loads(r.json) for r in export_json_records(day).collect()]
    assert len(exported) == len(stored) == 2
    for obj in exported:
        row = stored[obj["so"]]
        assert set(obj) == set(row) - {"snapshot_date"}
        for key, value in obj.items():
            expected = row[key]
            if key == "data_abertura_os":
                expected = expected.isoformat()
            elif key in ("data_agendamento", "data_finalizacao_os") and expected is not None:
                expected = expected.isoformat(sep=" ")
            assert value == expected, key
    assert {o["so"]: o["cidade"] for o in exported}["A"] == "São José"


def test_edit_with_every_field_absent_then_refresh(spark, store):
    src = world(spark, [order("A")])
    refresh_day(src, store, RUN, SUFFIX)
    notes.annotate(store, table(spark, "annotations", [edit(1, "A", None, None, None)]))
    row = store.read_day(RUN).first()
    assert (row.analisado, row.comentario, row.usuario) == (None, None, None)
    refresh_day(src, store, RUN, SUFFIX)
    row = store.read_day(RUN).first()
    assert (row.analisado, row.comentario, row.usuario) == (False, "", "")


def test_single_order_comment_lookup(spark, store):
    same = dt.datetime(2024, 1, 15, 10, 0, 0, tzinfo=dt.timezone.utc)
    notes.log_edits(store, table(spark, "annotations", [
        edit(5, "A", "older", ts=same), edit(9, "A", "same second", ts=same.replace(microsecond=7)),
        edit(6, "B", "other order", ts=same),
        edit(7, "A", "other day", ts=same + dt.timedelta(days=1)),
    ]))
    store.ensure_day(RUN)
    rows = notes.order_comment_history(store.comment_log(), "A", RUN).collect()
    assert [r.comentario for r in rows] == ["same second", "older"]


def test_repeat_repairs_matches_brute_force(spark):
    import random

    from fieldops.plans.reports import repeat_repairs

    rng = random.Random(5)
    rows = []
    for i in range(400):
        # A hot login holds about a third of the orders; repeats of an order are common.
        login = rng.choice(["hot", "hot", "", None, " "] + [f"u{k}" for k in range(8)])
        day = dt.date(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 60))
        so = f"S{i}"
        for _ in range(rng.choice([1, 1, 2])):
            rows.append((so, login, day))
    df = spark.createDataFrame(rows, "so string, final_login string, data_abertura_os date")
    got = {r.so: r.prior_repairs for r in repeat_repairs(df, 30).collect()}
    distinct = {(so, login, day) for so, login, day in rows if login is not None and login.strip()}
    want = {}
    for so, login, day in distinct:
        n = sum(1 for _, l2, d2 in distinct if l2 == login and 1 <= (day - d2).days <= 30)
        if n:
            want[so] = n
    assert got == want


def test_files_of_a_day_follow_its_rows_and_other_days_are_not_listed(spark, store, monkeypatch):
    monkeypatch.setattr("fieldops.sources.store.ROWS_PER_FILE", 100)
    days = {RUN: 250, RUN + dt.timedelta(days=1): 3}
    rows = table_of_days(spark, days).repartition(16)
    store.write_days(rows)
    for day, count in days.items():
        read = store.read_day(day)
        assert read.count() == count
        files = read.inputFiles()
        assert 1 <= len(files) <= -(-count // 100)
        assert all(f"snapshot_date={day}" in f for f in files)
    assert store.table_days("worklist", []).count() == 0
    assert store.table_days("worklist", [RUN, dt.date(1999, 1, 1)]).count() == 250


def table_of_days(spark, days):
    rows = [(f"S{i}", day) for day, count in days.items() for i in range(count)]
    frame = spark.createDataFrame(rows, "so string, snapshot_date date")
    return frame.select(*[
        F.col(f.name) if f.name in frame.columns else F.lit(None).cast(f.dataType).alias(f.name)
        for f in STORED_WORKLIST_SCHEMA.fields
    ])
