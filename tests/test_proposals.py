"""City proposals and box statistics against plain versions."""

from __future__ import annotations

import math
import os
import random

import pytest

from fieldops import jobs
from fieldops.functions.texts import fold
from fieldops.plans.cities import KnownSpellings, edit_distance, propose_city_regions
from fieldops.plans.reports import chance_of_at_least


def _plain(text, known):
    distances = {k: edit_distance(fold(text), fold(k)) for k in known}
    least = min(distances.values())
    closest = [k for k, d in distances.items() if d == least]
    regions = {known[k] for k in closest}
    return min(closest), least, regions.pop() if len(regions) == 1 else None


def test_edit_distance():
    assert [edit_distance(*p.split(",")) for p in ("kitten,sitting", ",abc", "a,", "ab,ba", "x,x")] == [3, 3, 1, 2, 0]
    assert fold("  SÃO  Páulo\n") == "sao paulo"


def test_all_spellings_of_the_tables_equal_brute_force(spark, data_root):
    for name in ("sf0.01", "odd"):
        source = os.path.join(data_root, name)
        known = {r.cidade: r.regional for r in jobs.scan_source(spark, source, "city_regions").collect()}
        got = jobs.propose_city_regions(spark, source).collect()
        unknown = {r.cidade: r.orders for r in jobs.unmapped_cities(spark, source).collect() if (r.cidade or "").strip()}
        assert {r.cidade: r.orders for r in got} == unknown and len(got) == len(unknown)
        assert all((r.closest, r.distance, r.Regional) == _plain(r.cidade, known) for r in got)


def test_random_spellings_equal_brute_force():
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abÀç é", k=rng.randrange(1, 8)))
    known = {word(): rng.choice("XY") for _ in range(60)}
    index = KnownSpellings(known)
    for text in [word() for _ in range(300)] + ["zzzzzzzzzzzz", "文字"]:
        assert index.nearest(text) == _plain(text, known)


def test_an_empty_lookup_proposes_nothing(spark):
    unknown = spark.createDataFrame([("x", 2), (" ", 1), (None, 1)], "cidade string, orders long")
    lookup = spark.createDataFrame([], "cidade string, regional string")
    assert [tuple(r) for r in propose_city_regions(unknown, lookup).collect()] == [("x", 2, None, None, None)]


def test_chance_equals_the_sum_of_binomial_terms():
    for n in (1, 5, 40, 300):
        for p in (0.01, 0.3, 0.9):
            for k in {0, 1, n // 3, n}:
                want = math.fsum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k, n + 1))
                assert chance_of_at_least(k, n, p) == pytest.approx(want, rel=1e-9)
    assert chance_of_at_least(10**6 // 2, 10**6, 0.5) == pytest.approx(0.5004, abs=1e-4)
    assert [chance_of_at_least(1, 2, p) for p in (0.0, 1.0)] == [0.0, 1.0]


def test_boxes_count_every_active_subscriber(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    boxes = jobs.faulty_boxes(spark, source).collect()
    golden = [
        r for r in jobs.plan_golden_record(spark, source).collect()
        if r.status_plano_usuario == "ATIVO" and r.hostname is not None and (r.login or "").strip()
    ]
    hit = {r.final_login for r in jobs.worklist_by_day(spark, source).select("final_login").distinct().collect()}
    assert sum(b.subscribers for b in boxes) == len(golden) and sum(b.affected for b in boxes) == sum(r.login in hit for r in golden)
    assert len({(b.hostname, b.primaria, b.caixa) for b in boxes}) == len(boxes)
    share = sum(b.affected for b in boxes) / len(golden)
    assert all(b.chance == pytest.approx(chance_of_at_least(b.affected, b.subscribers, share)) for b in boxes)
