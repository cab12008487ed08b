"""Source comparison against a plain version in whole numbers, on texts made up here."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np

from fieldops.llm import divergence

SCHEMA = "text string, lang string, source string, term string, count string"


def _plain(rows, least, top):
    documents, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        documents[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
        groups[lang or ""].add(source or "")
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= least]

        def shares(c):
            size = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 2) // (size + 2 * len(kept)) for t in kept}

        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(sum((counts[lang, s] for s in sources), Counter()))
        far = lambda a, b: (a - b) ** 2 // (a + b)
        for s in sources:
            pairs = sorted((-sum(far(p[s][t], p[o][t]) for t in kept), o.encode(), o) for o in sources - {s})
            terms = sorted((-far(p[s][t], q[t]), t.encode(), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t])
            out |= {(lang, s, "pair", o, -v, i + 1) for i, (v, _, o) in enumerate(pairs)}
            out |= {(lang, s, "term", t, -v, i + 1) for i, (v, _, t) in enumerate(terms[:top])}
    return out


def test_comparison_equals_a_plain_version(spark):
    rng = np.random.default_rng(9)
    pool = [*"aBcdefgh", "é", "É", "ßa", "one", "One2two", "文字", "rare1", "-"]
    rows = []
    for i in range(500):
        weights = rng.dirichlet(np.full(len(pool), 0.3))
        text = None if i % 50 == 0 else " ".join(rng.choice(pool, rng.integers(0, 12), p=weights))
        rows.append((text, ["en", "de", None][i % 3], [None, "", "s1", "s2", "S2", "é"][rng.integers(6)]))
    rows += [("", "fr", "a"), ("only one", "fr", "b"), ("???", "en", "no terms")] + [rows[1]] * 5
    documents = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(4)
    for least, top in ((10, 3), (40, 10)):
        got = [tuple(r) for r in divergence.compare_sources(documents, least, top).collect()]
        assert len(got) == len(set(got)) and set(got) == _plain(rows, least, top)
    assert divergence.compare_sources(documents.limit(0)).count() == 0


def test_counts_are_summed_over_many_slices(spark, monkeypatch):
    monkeypatch.setattr(divergence, "ROWS_TOGETHER", 3)
    rows = [("a b c d " * 40_000, "en", s) for s in "xxyyz"]
    got = divergence.source_vectors(spark.createDataFrame(rows, "text string, lang string, source string"), 5).collect()
    assert {(r.source, r.term, r["count"], r.total) for r in got} == {
        (s, t, 40_000 * n, 200_000) for s, n in (("x", 2), ("y", 2), ("z", 1)) for t in "abcd"
    }
