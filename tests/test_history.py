"""Order history and outage incidents on rows made up here."""

from __future__ import annotations

import datetime as dt
import random

from fieldops.plans.history import order_history
from fieldops.plans.incidents import outage_incidents
from tests.builders import table

START = dt.datetime(2024, 1, 30, 22, tzinfo=dt.timezone.utc)


def _plain_history(changes):
    """Periods by going through each order's changes one by one."""
    latest = {}
    for so, at, number, status, finish in changes:
        if (so, at) not in latest or latest[so, at][0] < number:
            latest[so, at] = number, (status, finish)
    periods, now = [], {}
    for (so, at), (_, state) in sorted(latest.items()):
        if so not in now or periods[now[so]][3] != state:
            if so in now:
                periods[now[so]][2] = at
            now[so] = len(periods)
            periods.append([so, at, None, state])
    return sorted(map(repr, periods))


def _history(spark, changes):
    rows = [
        {"so": so, "observed_at": at, "change_id": number, "status_os": status, "data_finalizacao_os": finish}
        for so, at, number, status, finish in changes
    ]
    got = order_history(table(spark, "order_changes", rows).repartition(3)).collect()
    utc = lambda t: t and t.replace(tzinfo=dt.timezone.utc)
    return sorted(repr([r.so, utc(r.valid_from), utc(r.valid_to), (r.status_os, r.data_finalizacao_os)]) for r in got)


def test_a_state_that_returns_a_late_arrival_and_equal_times(spark):
    hour = dt.timedelta(hours=1)
    changes = [
        ("a", START, 1, "open", None), ("a", START + hour, 2, None, None), ("a", START + 3 * hour, 3, "open", None),
        ("a", START + 2 * hour, 9, None, None),  # arrives last, and changes nothing
        ("a", START + 4 * hour, 5, "x", None), ("a", START + 4 * hour, 6, "open", None),  # only the later one counts
        ("A", START, 7, None, None), ("A", START, 7, None, None),
    ]
    got = _history(spark, changes)
    assert got == _plain_history(changes) and len(got) == 4


def test_random_histories_equal_a_plain_version(spark):
    rng = random.Random(3)
    changes = []
    for number in range(3000):
        at = START + dt.timedelta(hours=rng.randrange(120))
        finish = rng.choice([None, None, dt.datetime(2024, 2, 1)])
        changes.append((rng.choice("abcdefgh"), at, number, rng.choice(["open", "Open", None]), finish))
    changes += rng.sample(changes, 100)
    rng.shuffle(changes)
    assert _history(spark, changes) == _plain_history(changes)
    assert _history(spark, []) == []


def _incidents(spark, rows):
    schema = "hostname string, data_abertura_os date, hora_abertura_os string, so string, final_login string"
    made = [
        (host, at.date(), at.strftime("%H:%M:%S.%f")[:12], so, login) for host, at, so, login in rows
    ]
    return sorted(tuple(r) for r in outage_incidents(spark.createDataFrame(made, schema).repartition(3)).collect())


def test_incidents_end_after_a_pause_of_more_than_the_gap(spark):
    at = dt.datetime(2024, 1, 10, 22, 30)
    hour, tick = dt.timedelta(hours=1), dt.timedelta(milliseconds=1)
    rows = [
        ("h", at, "1", "a"), ("h", at, "1", "a"), ("h", at + hour, "2", "b"),  # exactly an hour: the same incident
        ("h", at + 2 * hour, "3", "b"),  # after midnight
        ("h", at + 3 * hour + tick, "4", "c"), ("h", at + 4 * hour, "5", "d"),  # a millisecond more: a new one
        ("H", at, "6", "a"), ("H", at, "7", "a"),  # one subscriber
        (" ", at, "8", "a"), (" ", at, "9", "b"), ("n", at, "10", None), ("n", at, "11", "\t"), ("n", at, "12", "x"),
    ]
    assert _incidents(spark, rows) == [
        ("h", at, at + 2 * hour, 3, 2), ("h", at + 3 * hour + tick, at + 4 * hour, 2, 2)
    ]
    assert _incidents(spark, []) == []


def test_random_incidents_equal_a_plain_version(spark):
    rng = random.Random(4)
    rows = []
    for number in range(2000):  # one device has most orders
        at = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=rng.randrange(20 * 1440))
        rows.append(("hot" if number % 3 else f"h{number % 50}", at, str(number % 1900), f"l{rng.randrange(40)}"))
    want = []
    for host in {r[0] for r in rows}:
        groups, last = [], None
        for _, at, so, login in sorted(r for r in rows if r[0] == host):
            if last is None or at - last > dt.timedelta(hours=1):
                groups.append([])
            groups[-1].append((at, so, login))
            last = at
        for g in groups:
            orders, logins = len({x[1] for x in g}), len({x[2] for x in g})
            if orders > 1 and logins > 1:
                want.append((host, g[0][0], g[-1][0], orders, logins))
    assert _incidents(spark, rows) == sorted(want)
