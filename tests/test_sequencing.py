"""Row numbering in a total order, checked against a brute-force sort."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fieldops.operators.sequencing import number_rows


def _rows(n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot group holds about a third of the rows; ties in the timestamp are common.
        group = "hot" if rng.random() < 0.34 else rng.choice(["g1", "g2", "g3", None, "g4 "])
        rows.append((i, group, rng.randint(0, 50)))
    return rows


def test_grouped_positions_match_sorting(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id bigint, grp string, ts int").repartition(5)
    got = {r.id: r.position for r in number_rows(df, [F.col("ts").desc(), F.col("id").desc()], ("grp",)).collect()}
    want = {}
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    for members in groups.values():
        for pos, row in enumerate(sorted(members, key=lambda r: (-r[2], -r[0])), start=1):
            want[row[0]] = pos
    assert got == want


def test_global_positions_match_sorting(spark):
    rows = _rows(seed=11)
    df = spark.createDataFrame(rows, "id bigint, grp string, ts int").repartition(7)
    got = {r.id: r.position for r in number_rows(df, [F.col("ts").desc(), F.col("id").desc()]).collect()}
    ordered = sorted(rows, key=lambda r: (-r[2], -r[0]))
    assert got == {row[0]: pos for pos, row in enumerate(ordered, start=1)}
