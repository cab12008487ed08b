"""Signal enrichment: one lookup per distinct non-blank login, N/A fallbacks."""

from __future__ import annotations

import pytest

from fieldops.plans.signals import enrich_signal, fetch_replies, signal_lookup_logins


@pytest.fixture
def worklist(spark):
    rows = [("A", "u1"), ("B", "u1"), ("C", " "), ("D", None), ("E", ""), ("F", "unknown"), ("G", "u2")]
    return spark.createDataFrame(rows, "so string, final_login string")


@pytest.fixture
def replies(spark):
    rows = [
        ("u1", 200, '{"result":{"onu_rx":-20.10,"olt_rx":-24.00}}'),
        ("u2", 404, "not found"),
        (" ", 200, '{"result":{"onu_rx":1,"olt_rx":2}}'),
    ]
    return spark.createDataFrame(rows, "login string, http_status int, body string")


def test_enrich_with_landed_replies(worklist, replies):
    got = {r.so: (r.final_login, r.onu_rx, r.olt_rx) for r in enrich_signal(worklist, replies).collect()}
    assert got == {
        "A": ("u1", "-20.10", "-24.00"),
        "B": ("u1", "-20.10", "-24.00"),
        "C": (" ", "N/A", "N/A"),
        "D": (None, "N/A", "N/A"),
        "E": ("", "N/A", "N/A"),
        "F": ("unknown", "N/A", "N/A"),
        "G": ("u2", "N/A", "N/A"),
    }


def test_lookup_logins_are_distinct_and_not_blank(worklist):
    assert sorted(r.login for r in signal_lookup_logins(worklist).collect()) == ["u1", "u2", "unknown"]


def _stub_client():
    # Made-up replies standing in for the signal service.
    def call(login):
        if login == "u2":
            return None, None
        return 200, '{"result":{"onu_rx":"-19.5","olt_rx":-23.00}}'

    return call


def test_fetch_replies_once_per_login(worklist, replies):
    fetched = fetch_replies(signal_lookup_logins(worklist), _stub_client)
    assert fetched.count() == 3
    got = {r.so: (r.onu_rx, r.olt_rx) for r in enrich_signal(worklist, fetched).collect()}
    assert got["A"] == ("-19.5", "-23.00") and got["G"] == ("N/A", "N/A") and got["C"] == ("N/A", "N/A")


def test_client_set_up_failure_fails_the_job(worklist):
    def broken_factory():
        raise ConnectionError("cannot open the status session")

    with pytest.raises(Exception, match="cannot open the status session"):
        fetch_replies(signal_lookup_logins(worklist), broken_factory).collect()


def test_signal_health_by_region(spark):
    import datetime as dt
    import statistics

    from fieldops.plans.reports import signal_health_by_region

    day = dt.date(2024, 1, 15)
    regions = spark.createDataFrame(
        [("A", day, "R1"), ("B", day, "R1"), ("C", day, "R1"), ("D", day, None), ("E", day, "R2")],
        "so string, snapshot_date date, Regional string",
    )
    enriched = spark.createDataFrame(
        [("A", "-20.50", "-24.00"), ("B", "-22.00", "-26.00"), ("C", "N/A", "N/A"),
         ("D", "-19", "x"), ("E", "-18.25", "-25.5")],
        "so string, onu_rx string, olt_rx string",
    )
    got = {r.Regional: r for r in signal_health_by_region(enriched, regions).collect()}
    assert (got["R1"].orders, got["R1"].with_signal) == (3, 2)
    assert got["R1"].median_onu_rx in (-22.0, -20.5)
    assert got["R1"].median_onu_rx == statistics.median_low([-20.5, -22.0])
    assert (got[None].orders, got[None].with_signal) == (1, 0)
    assert got["R2"].median_olt_rx == -25.5


def test_odd_replies_do_not_fail_the_job(spark):
    """The replies are made up: very deep nesting, half a character pair, and a plain one."""
    from fieldops.functions.signal import parse_signal_reply

    deep = '{"result": {"onu_rx": ' + "[" * 200_000 + "]" * 200_000 + "}}"
    half = '{"result": {"onu_rx": "a\\ud800", "olt_rx": -20.50}}'
    rows = spark.createDataFrame([(0, deep), (1, half), (2, '{"result": {"onu_rx": 1.0}}')], "n int, body string")
    status = rows.selectExpr("n", "200 AS status", "body")
    got = {r.n: tuple(r.x) for r in status.select("n", parse_signal_reply("status", "body").alias("x")).collect()}
    assert got == {0: ("N/A", "N/A"), 1: ("a\ufffd", "-20.50"), 2: ("1.0", "N/A")}
