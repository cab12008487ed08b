"""Whitening against numpy's eigendecomposition, on random rows made up here."""

from __future__ import annotations

import numpy as np
import pytest

from fieldops.llm import whitening

SCHEMA = "vec_id long, vector array<long>, component string, n string"


def _table(spark, rows):
    return spark.createDataFrame([(i, v, "x", "y") for i, v in rows], SCHEMA).repartition(20)


def test_rank_one_updates_give_the_spectrum():
    rng = np.random.default_rng(5)
    for n, width in ((3, 8), (40, 8), (300, 24)):
        vectors = rng.normal(size=(n, width)) * rng.choice([1e-3, 1.0, 1e3], width)
        vectors[:, 0] = 0
        vectors[1] = vectors[0]
        d, axes = np.zeros(width), np.eye(width)
        for vector in vectors:
            d, axes = whitening.add_vector(d, axes, vector)
        scatter = vectors.T @ vectors
        assert np.allclose(d, np.linalg.eigvalsh(scatter), atol=1e-12 * d[-1])
        assert np.allclose(axes.T @ axes, np.eye(width), atol=1e-10)
        assert np.allclose(axes * d @ axes.T, scatter, atol=1e-11 * d[-1])


def test_whitening_equals_a_plain_version(spark):
    rng = np.random.default_rng(6)
    x = np.floor(rng.normal(size=(900, 12)) * np.arange(5, 65, 5)).astype(int) + 1_000_000
    x[:, 11] = x[:, 0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(0, x[0].tolist()), (None, x[1].tolist()), (950, None), (951, x[2, :9].tolist())]
    got = whitening.whiten(_table(spark, rows), 5, fill=1_000_000).collect()
    short = np.append(x[2, :9], [1_000_000] * 3)
    fit = np.unique(np.vstack([x, short]), axis=0)
    n, total = len(fit), fit.sum(axis=0)
    covariance = np.cov(fit.T, bias=True)
    e, axes = np.linalg.eigh(covariance)
    want = (x - total / n) @ axes[:, ::-1][:, :5] / np.sqrt(e[::-1][:5])
    assert len(got) == 903 * 5 and {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-9
    found = np.zeros((900, 5))
    for r in got:
        if r.vec_id is not None and r.vec_id < 900:
            found[r.vec_id, r.component - 1] = r.whitened
            assert r.deviation == sum((n * int(a) - int(b)) ** 2 for a, b in zip(x[r.vec_id], total))
            assert r.explained == pytest.approx(e[::-1][r.component - 1] / e.sum(), rel=1e-9)
    assert np.allclose(np.abs(found), np.abs(want), atol=1e-8)


def test_tables_without_variance_give_no_rows(spark):
    assert whitening.whiten(_table(spark, [])).count() == 0
    assert whitening.whiten(_table(spark, [(1, None), (2, [])])).count() == 0
    assert whitening.whiten(_table(spark, [(1, [5, 6]), (2, [5, 6])])).count() == 0
    line = whitening.whiten(_table(spark, [(1, [5, 6]), (2, [7, 6])])).collect()
    assert sorted((r.component, abs(r.whitened)) for r in line) == [(1, 1.0), (1, 1.0)]
    large = whitening.whiten(_table(spark, [(1, [2**39]), (2, [0])])).collect()
    assert [r.deviation for r in large] == [None, None] or all(r.deviation == 2**78 for r in large)
