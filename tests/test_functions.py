"""Column functions: integer codes, blank logins, signal replies, dates and times."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldops.functions.codes import int_code_text
from fieldops.functions.logins import is_blank, synthesize_login
from fieldops.functions.signal import parse_reply
from fieldops.functions.temporal import opened_time, timestamp_text, utc_date, utc_second
from fieldops.plans.signals import parse_signal


def test_integer_text_codes(spark):
    df = spark.createDataFrame([("07",), (" -3 ",), ("+12",), (None,)], "code string")
    out = [r[0] for r in df.select(int_code_text("code", T.StringType())).collect()]
    assert out == ["7", "-3", "12", None]


@pytest.mark.parametrize("bad", ["3.0", "A1", ""])
def test_non_integer_text_fails(spark, bad):
    df = spark.createDataFrame([("5",), (bad,)], "code string")
    with pytest.raises(Exception, match="not integer text"):
        df.select(int_code_text("code", T.StringType(), "primaria")).collect()


def test_fractional_codes_truncate_toward_zero(spark):
    df = spark.createDataFrame([(3.9,), (-2.5,), (float("nan"),), (None,), (15.0,)], "code double")
    out = [r[0] for r in df.select(int_code_text("code", T.DoubleType())).collect()]
    assert out == ["3", "-2", None, None, "15"]


def test_blank_logins(spark):
    values = [None, "", "   ", "\t", "\n\r", "  ", "\x1c", " a ", "x", "​"]
    df = spark.createDataFrame([(v,) for v in values], "login string")
    out = [r[0] for r in df.select(is_blank("login")).collect()]
    assert out == [True, True, True, True, True, True, True, False, False, False]
    assert out == [v is None or v.strip() == "" for v in values]


def test_synthesized_login_keeps_null(spark):
    df = spark.createDataFrame([(55,), (None,), (-3,)], "id_adm bigint")
    out = [r[0] for r in df.select(synthesize_login("id_adm", ".1@example.com")).collect()]
    assert out == ["55.1@example.com", None, "-3.1@example.com"]


def test_opened_time_truncates_to_milliseconds(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 15, 8, 5, 0, 120999),), (dt.datetime(2024, 1, 15),), (None,)],
        "t timestamp_ntz",
    )
    out = [r[0] for r in df.select(opened_time("t")).collect()]
    assert out == ["08:05:00.120", "00:00:00.000", None]


def test_timestamp_text_shows_fraction_only_when_present(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 15, 8, 5, 0, 120),), (dt.datetime(2024, 1, 15, 8, 5),), (None,)],
        "t timestamp_ntz",
    )
    out = [r[0] for r in df.select(timestamp_text("t")).collect()]
    assert out == ["2024-01-15 08:05:00.000120", "2024-01-15 08:05:00", None]


def test_utc_day_and_second_ignore_session_zone(spark):
    instant = dt.datetime(2024, 1, 15, 23, 30, 5, 999999, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(instant,)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        row = df.select(utc_date("t").alias("d"), F.unix_micros(utc_second("t")).alias("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.d == dt.date(2024, 1, 15)
    assert row.s == int(instant.replace(microsecond=0).timestamp()) * 1_000_000


REPLIES = [
    (200, '{"result":{"onu_rx":-20.50,"olt_rx":"-25.10","x":1}}', ("-20.50", "-25.10")),
    (200, '{"result":{"onu_rx":null}}', (None, "N/A")),
    (200, '{"result":{"olt_rx":-1.5E+2}}', ("N/A", "-1.5E+2")),
    (200, '{"result":null}', ("N/A", "N/A")),
    (200, '{"result":[1,2]}', ("N/A", "N/A")),
    (200, "{}", ("N/A", "N/A")),
    (200, '{"result":{"onu_rx":-2', ("N/A", "N/A")),
    (200, "<html>Erro</html>", ("N/A", "N/A")),
    (200, '{"result":{"onu_rx":NaN,"olt_rx":"-1"}}', ("N/A", "N/A")),
    (200, '  {"result":{"onu_rx":"-3","olt_rx":{"a":[1,2.50]}}} ', ("-3", '{"a":[1,2.50]}')),
    (200, None, ("N/A", "N/A")),
    (500, '{"result":{"onu_rx":"-1"}}', ("N/A", "N/A")),
    (None, None, ("N/A", "N/A")),
]


@pytest.mark.parametrize("status,body,expected", REPLIES)
def test_parse_reply(status, body, expected):
    assert parse_reply(status, body) == expected


def test_parse_signal_in_spark_matches_row_parser(spark):
    rows = [(f"l{i}", s, b) for i, (s, b, _) in enumerate(REPLIES)]
    df = spark.createDataFrame(rows, "login string, http_status int, body string")
    got = {r.login: (r.onu_rx, r.olt_rx) for r in parse_signal(df).collect()}
    assert got == {f"l{i}": e for i, (_, _, e) in enumerate(REPLIES)}
