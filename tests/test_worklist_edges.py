"""Edge cases of the worklist plan on hand-built rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fieldops.operators import ranking
from fieldops.plans.refresh import stored_rows
from fieldops.plans.worklist import repair_worklist, resolved_rows, worklist_columns
from tests.builders import sources

RUN = dt.date(2024, 1, 15)
SUFFIX = ".1@example.com"
REPAIR = "Manutenção / Suporte"
T0 = dt.datetime(2024, 1, 15, 8, 5, 0, 120999)


def order(so, ticket, **kw):
    row = {"so": so, "numero_protocolo": ticket, "descricao": REPAIR, "status_os": "Aberto",
           "data_abertura_os": T0, "cidade": "Campinas"}
    row.update(kw)
    return row


def plan(pid, login, recente=1, **kw):
    row = {"id_planos_usuarios": pid, "id_adm": pid * 10, "login": login, "recente": recente,
           "status_plano_usuario": "ATIVO", "ultima_atualizacao": dt.datetime(2024, 1, 1)}
    row.update(kw)
    return row


def run(spark, prune=True, **tables):
    return repair_worklist(sources(spark, **tables), RUN, SUFFIX, prune=prune).collect()


@pytest.fixture(params=[True, False], ids=["pruned", "full"])
def prune(request):
    return request.param


def test_opening_day_boundaries(spark, prune):
    orders = [
        order("A", "P1", data_abertura_os=dt.datetime(2024, 1, 15, 0, 0, 0)),
        order("B", "P1", data_abertura_os=dt.datetime(2024, 1, 15, 23, 59, 59, 999999)),
        order("C", "P1", data_abertura_os=dt.datetime(2024, 1, 16, 0, 0, 0)),
        order("D", "P1", data_abertura_os=None),
    ]
    rows = run(spark, prune, service_orders=orders,
               tickets=[{"numero_protocolo": "P1", "id_cliente_contrato": 1, "adminversion": 3}],
               subscriber_plans=[plan(1, "u1")])
    assert sorted(r.so for r in rows) == ["A", "B"]
    assert {r.hora_abertura_os for r in rows} == {"00:00:00.000", "23:59:59.999"}


def test_ticket_and_version_routing(spark, prune):
    orders = [order("NOTICKET", "P0"), order("V2", "P2"), order("VNULL", "P3"), order("V3", "P4")]
    tickets = [
        {"numero_protocolo": "P2", "id_cliente_contrato": 1, "adminversion": 2},
        {"numero_protocolo": "P3", "id_cliente_contrato": 1, "adminversion": None},
        {"numero_protocolo": "P4", "id_cliente_contrato": 1, "adminversion": 3},
    ]
    rows = run(spark, prune, service_orders=orders, tickets=tickets, subscriber_plans=[plan(1, "u1")])
    assert [r.so for r in rows] == ["V3"]


def test_only_historical_contract_has_no_login(spark, prune):
    rows = run(spark, prune, service_orders=[order("A", "P1")],
               tickets=[{"numero_protocolo": "P1", "id_cliente_contrato": 1, "adminversion": 3}],
               subscriber_plans=[plan(1, "u1", recente=0)])
    assert rows == []


def test_prospect_contract_without_plan_row_keeps_golden_coordinates(spark, prune):
    rows = run(
        spark, prune,
        service_orders=[order("A", "P1")],
        tickets=[{"numero_protocolo": "P1", "id_cliente_contrato": 7, "adminversion": 1}],
        prospect_accounts=[{"id_prospeccao_plano": 7, "id_adm": 55}],
        subscriber_plans=[plan(99, "55" + SUFFIX, cto_latitude=-22.5, cto_longitude=None)],
    )
    assert len(rows) == 1
    r = rows[0]
    assert r.final_login == "55" + SUFFIX and r.contrato == 7 and r.id_planos_usuarios is None
    assert r.cto_latitude == -22.5 and r.cto_longitude is None
    assert r.final_login_2 is None


def test_subscriber_contract_ignores_prospect_account(spark, prune):
    rows = run(
        spark, prune,
        service_orders=[order("A", "P1")],
        tickets=[{"numero_protocolo": "P1", "id_cliente_contrato": 7, "adminversion": 3}],
        prospect_accounts=[{"id_prospeccao_plano": 7, "id_adm": 55}],
        subscriber_plans=[plan(7, "own-login")],
    )
    assert [r.final_login for r in rows] == ["own-login"]
    assert rows[0].final_login_2 == "70" + SUFFIX


def test_prospect_id_colliding_with_plans_multiplies_rows(spark, prune):
    src = dict(
        service_orders=[order("A", "P1")],
        tickets=[{"numero_protocolo": "P1", "id_cliente_contrato": 7, "adminversion": 1}],
        prospect_accounts=[{"id_prospeccao_plano": 7, "id_adm": 55}],
        subscriber_plans=[plan(7, "x"), plan(7, "x")],
    )
    rows = run(spark, prune, **src)
    assert len(rows) == 2 and all(r.final_login_2 is None for r in rows)
    stored = stored_rows(repair_worklist(sources(spark, **src), RUN, SUFFIX, prune=prune)).collect()
    assert len(stored) == 1


def test_repeated_ticket_gives_square_fan_out(spark, prune):
    ticket = {"numero_protocolo": "P1", "id_cliente_contrato": 1, "adminversion": 3,
              "primeiro_procedimento": "Sem sinal"}
    src = dict(service_orders=[order("A", "P1")], tickets=[ticket, ticket],
               subscriber_plans=[plan(1, "u1")])
    assert len(run(spark, prune, **src)) == 4
    stored = stored_rows(repair_worklist(sources(spark, **src), RUN, SUFFIX, prune=prune)).collect()
    assert len(stored) == 1 and stored[0].causa == "Sem sinal"


def test_filters_on_description_login_and_status(spark, prune):
    orders = [
        order("EXT", "P1", descricao="Mudança de Ponto Externa GPON"),
        order("EMPTY", "P2"),
        order("NULLSTATUS", "P1", status_os=None),
        order("LOWER", "P1", status_os="cancelado"),
        order("CANCEL", "P1", status_os="Cancelado"),
        order("SPACE", "P1", descricao=REPAIR + " "),
    ]
    tickets = [
        {"numero_protocolo": "P1", "id_cliente_contrato": 1, "adminversion": 3},
        {"numero_protocolo": "P2", "id_cliente_contrato": 2, "adminversion": 3},
    ]
    rows = run(spark, prune, service_orders=orders, tickets=tickets,
               subscriber_plans=[plan(1, "u1"), plan(2, "")],
               service_categories=[{"descricao": "Mudança de Ponto Externa GPON", "categoria": "Reparo"},
                                   {"descricao": REPAIR, "categoria": "Reparo"}])
    assert sorted(r.so for r in rows) == ["EMPTY", "LOWER"]
    assert {r.descricao_os for r in rows} == {"Reparo"}
    assert [r.final_login for r in rows if r.so == "EMPTY"] == [""]


def test_region_and_category_match_exact_text(spark):
    orders = [
        order("1", "P1", cidade="Jaú", descricao="Instalação  Cabo Metálico"),
        order("2", "P1", cidade="Jau", descricao="Retirada de Roteador - Inadimplência "),
        order("3", "P1", cidade="JAU", descricao="Instalação Cabo Metálico"),
        order("4", "P1", cidade=None, descricao=None),
    ]
    src = sources(
        spark,
        service_orders=orders,
        tickets=[{"numero_protocolo": "P1", "id_cliente_contrato": 1, "adminversion": 3}],
        subscriber_plans=[plan(1, "u1")],
        city_regions=[{"cidade": "Jaú", "regional": "Centro"}, {"cidade": "Jau", "regional": "Centro"},
                      {"cidade": "Jau", "regional": "Centro"}],
        service_categories=[{"descricao": "Instalação  Cabo Metálico", "categoria": "Instalação"},
                            {"descricao": "Retirada de Roteador - Inadimplência ", "categoria": "Retirada"}],
    )
    rows = {r.so: r for r in worklist_columns(src, SUFFIX).collect()}
    assert [rows[k].Regional for k in "1234"] == ["Centro", "Centro", None, None]
    assert [rows[k].descricao_os for k in "1234"] == ["Instalação", "Retirada", None, None]


def test_best_current_plan_prefers_active_then_newest(spark):
    plans = [
        plan(1, "a", status_plano_usuario="ATIVO", ultima_atualizacao=dt.datetime(2023, 1, 1)),
        plan(2, "a", status_plano_usuario="INATIVO", ultima_atualizacao=dt.datetime(2024, 1, 1)),
        plan(3, "b", status_plano_usuario="ATIVO", ultima_atualizacao=None),
        plan(4, "b", status_plano_usuario="ATIVO", ultima_atualizacao=dt.datetime(2020, 1, 1)),
        plan(5, "c", status_plano_usuario=None, ultima_atualizacao=dt.datetime(2024, 1, 1)),
        plan(6, "c", status_plano_usuario="ativo", ultima_atualizacao=dt.datetime(2023, 1, 1)),
        plan(7, None), plan(8, None),
    ]
    best = {r.login: r.id_planos_usuarios for r in ranking.best_current_plan(
        sources(spark, subscriber_plans=plans).subscriber_plans).collect()}
    assert best == {"a": 1, "b": 4, "c": 5, None: 8}


def test_golden_record_back_fills_one_level(spark):
    plans = [
        plan(1, "a", hostname=None, dslam_projeto=None, cto_latitude=None, caixa=float("nan")),
        plan(2, "a", recente=0, hostname=None, dslam_projeto="p2", cto_latitude=-20.0,
             ultima_atualizacao=dt.datetime(2023, 6, 1)),
        plan(3, "a", recente=0, hostname="old", dslam_projeto="p3",
             ultima_atualizacao=dt.datetime(2022, 1, 1)),
        plan(4, "hist-only", recente=0, hostname="h"),
        plan(5, None, hostname=None), plan(6, None, recente=0, hostname="never"),
    ]
    golden = {r.login: r for r in ranking.plan_golden_record(
        sources(spark, subscriber_plans=plans).subscriber_plans).collect()}
    assert set(golden) == {"a", None}
    a = golden["a"]
    assert a.hostname is None and a.dslam_projeto == "p2" and a.cto_latitude is None
    assert math.isnan(a.caixa)
    assert golden[None].hostname is None


def test_run_date_does_not_depend_on_session_zone(spark):
    orders = [order("A", "P1", data_abertura_os=dt.datetime(2024, 1, 15, 0, 0)),
              order("B", "P1", data_abertura_os=dt.datetime(2024, 1, 15, 23, 59, 59)),
              order("C", "P1", data_abertura_os=dt.datetime(2024, 1, 14, 23, 0))]
    tables = dict(service_orders=orders,
                  tickets=[{"numero_protocolo": "P1", "id_cliente_contrato": 1, "adminversion": 3}],
                  subscriber_plans=[plan(1, "u1")])
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        rows = run(spark, True, **tables)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(r.so for r in rows) == ["A", "B"]


def test_ticket_without_contract_never_reaches_the_worklist(spark, prune):
    tickets = [
        {"numero_protocolo": "P1", "id_cliente_contrato": None, "adminversion": 3},
        {"numero_protocolo": "P2", "id_cliente_contrato": None, "adminversion": 1},
        {"numero_protocolo": "P3", "id_cliente_contrato": 1, "adminversion": 3},
    ]
    rows = run(spark, prune, service_orders=[order("A", "P1"), order("B", "P2"), order("C", "P3")],
               tickets=tickets, subscriber_plans=[plan(1, "u1")],
               prospect_accounts=[{"id_prospeccao_plano": None, "id_adm": 5}])
    assert [r.so for r in rows] == ["C"]
    unfiltered = worklist_columns(sources(spark, service_orders=[order("A", "P1")], tickets=tickets[:1]), SUFFIX)
    assert [(r.so, r.final_login) for r in unfiltered.collect()] == [("A", None)]


def test_golden_record_with_a_hot_login_matches_brute_force(spark):
    import random

    rng = random.Random(3)
    rows = []
    for i in range(1500):
        # About a third of the rows share one login; the empty login is hot as well.
        login = rng.choice(["hot"] * 5 + ["", None] * 2 + [f"u{rng.randint(0, 40)}"] * 8)
        rows.append(plan(i, login, recente=rng.choice([0, 1, 1, 2, None]),
                         status_plano_usuario=rng.choice(["ATIVO", "INATIVO", None, "ativo"]),
                         ultima_atualizacao=rng.choice([None, dt.datetime(2024, 1, rng.randint(1, 9))]),
                         hostname=rng.choice([None, f"h{i}"]), dslam_projeto=rng.choice([None, f"p{i}"])))
    df = sources(spark, subscriber_plans=rows).subscriber_plans.repartition(6)
    got = {r.login: (r.hostname, r.dslam_projeto) for r in ranking.plan_golden_record(df).collect()}

    def newest(r):
        return (r["ultima_atualizacao"] is not None, r["ultima_atualizacao"] or dt.datetime.min,
                r["id_planos_usuarios"])

    want = {}
    for login in {r["login"] for r in rows}:
        cur = [r for r in rows if r["login"] == login and r["recente"] == 1]
        if not cur:
            continue
        best = max(cur, key=lambda r: (r["status_plano_usuario"] == "ATIVO", *newest(r)))
        hist = [r for r in rows if r["login"] == login and r["recente"] == 0] if login is not None else []
        back = max(hist, key=newest) if hist else {"hostname": None, "dslam_projeto": None}
        want[login] = (best["hostname"] if best["hostname"] is not None else back["hostname"],
                       best["dslam_projeto"] if best["dslam_projeto"] is not None else back["dslam_projeto"])
    assert got == want


def test_orders_without_contract_are_dealt_over_all_partitions(spark):
    orders = [order(f"S{i}", f"P{i}") for i in range(400)]
    tickets = [
        {"numero_protocolo": f"P{i}", "id_cliente_contrato": i if i % 2 else None, "adminversion": 3}
        for i in range(400)
    ]
    tables = sources(spark, service_orders=orders, tickets=tickets, subscriber_plans=[plan(i, f"u{i}") for i in range(400)])
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        rows = resolved_rows(tables, SUFFIX).select("so", "final_login", F.spark_partition_id().alias("part")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert {r.so: r.final_login for r in rows} == {f"S{i}": f"u{i}" if i % 2 else None for i in range(400)}
    assert max(Counter(r.part for r in rows).values()) < 100
