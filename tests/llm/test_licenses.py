"""License scans against a plain version that compares every block, on texts made up here."""

from __future__ import annotations

import re

import numpy as np

from fieldops.llm import licenses

SCHEMA = "doc_id long, text string, n_words string, phrases string"
PHRASES = {"mit license": "mit", "general public license": "gpl"}
NOTICES = {"free to use copy and share free of charge": "free", "all rights reserved": "reserved"}


def _plain(text, containment):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    phrases = []
    for phrase, label in PHRASES.items():
        p = phrase.split()
        phrases += [(i, label) for i in range(len(words)) if words[i : i + len(p)] == p]
    notices = set()
    for notice, label in NOTICES.items():
        n = notice.split()
        shares = [len(set(n) & set(words[i : i + len(n)])) / len(set(n)) for i in range(len(words))]
        if max(shares, default=0) >= containment:
            notices.add((label, max(shares)))
    return len(words), sorted(phrases), notices


def test_scan_equals_a_plain_version(spark):
    rng = np.random.default_rng(8)
    pool = "mit license general public gnu free to use copy and share of charge all rights reserved é1 x y z".split()
    texts = [None, "", "license", "MIT-License mit  LICENSE.", "Mit\nlicense mit", "free copy share charge of use and", "ÉMIT license"]
    texts += [" ".join(rng.choice(pool, rng.integers(1, 60))).title() for _ in range(400)]
    texts.append("general public license " * 3000)
    documents = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    for containment in (0.6, 0.8, 1.0):
        got = licenses.find_licenses(documents, PHRASES, NOTICES, containment).collect()
        assert len(got) == len(texts)
        for r in got:
            best = {}
            for b in r.notices:
                best[b.label] = max(best.get(b.label, 0), b.containment)
            assert (r.n_words, sorted((p.start, p.label) for p in r.phrases), set(best.items())) == _plain(texts[r.doc_id], containment)


def test_empty_tables_and_no_templates(spark):
    documents = spark.createDataFrame([(1, "mit license", "", "")], SCHEMA)
    assert licenses.find_licenses(documents.limit(0)).count() == 0
    row = licenses.find_licenses(documents, {}, {}).first()
    assert (row.n_words, row.phrases, row.notices) == (2, [], [])
