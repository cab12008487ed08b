"""The corpus operators against plain versions, on small rows made up here, odd ones included."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fieldops.llm import (
    fingerprints, mixing, near_duplicates, packing, personal_data, repeated_passages, sharding,
    token_counts, toxicity, vector_search,
)
from fieldops.llm.text_bytes import Texts

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, range string, key string, place string, "
    "copies string, text_md5 string, _id string, _row string, _spans string"
)
WORDS = [f"w{i}ord" for i in range(400)]


def _documents(spark, rows):
    """Rows of ``(doc_id, text, source)``, with extra columns named like those used inside."""
    full = [(i, t, "en", s, None if t is None else len(t), *"stuvwxyz") for i, t, s in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows():
    long_text = " ".join(WORDS)
    changed = " ".join([*WORDS[:200], "changed", *WORDS[201:]])
    return [
        (1, long_text, "b"), (2, long_text, "a"), (3, changed, "a"), (4, None, None), (5, "", "c"),
        (None, "no id  two spaces\n\n\tand é accents", "b"), (7, "short", "a"), (7, "short", "a"),
        (8, " ".join(WORDS[::-1]) * 3, "b"), (11, "KİŞİ. İYİ! ŞEHİR", "b"), (9, "!!! ???", "a"), (10, "<|endoftext|> x" * 5 + " ", None),
    ]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return _documents(spark, rows)


@pytest.fixture(scope="module")
def empty(spark):
    return _documents(spark, [])


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _tokenizer(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(_file(name))


def test_token_counts_equal_the_library(documents, empty, rows):
    tokenizer = _tokenizer("byte_bpe_50k.json")
    want = sorted((len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for _, t, _ in rows)
    got = token_counts.with_token_counts(documents, _file("byte_bpe_50k.json")).collect()
    assert sorted((r.n_bytes, r.n_tokens) for r in got) == want
    assert token_counts.with_token_counts(empty, _file("byte_bpe_50k.json")).count() == 0


def test_chunks_are_spliced_without_changing_the_count():
    tokenizer = _tokenizer("byte_bpe_50k.json")
    text = " ".join(WORDS) + "z" * 900 + " q<|endoftext|>" * 40 + " " * 300 + "end"
    for chunk, overlap in ((400, 30), (1000, 64)):
        assert token_counts.count_in_chunks(tokenizer, text, chunk, overlap) == len(tokenizer.encode(text).ids)


def test_mix_reaches_its_targets(spark, empty):
    rows = [(i, " ".join(["word"] * (1 + i % 7)), "abc"[i % 3] if i % 4 else None) for i in range(400)]
    got = mixing.mix_sources(_documents(spark, rows)).collect()
    assert len(got) == 400 and all(r.taken in (0, r.size, 2 * r.size) for r in got)
    sizes = {r.source_size: (r.target, sum(x.taken for x in got if x.source_size == r.source_size)) for r in got}
    assert sum(t for t, _ in sizes.values()) == pytest.approx(1.5 * sum(sizes))
    assert all(t <= 2 * size and abs(t - taken) <= 7 for size, (t, taken) in sizes.items())
    assert sorted(got) == sorted(mixing.mix_sources(_documents(spark, rows[::-1])).collect())
    assert mixing.mix_sources(empty).count() == 0
    drawn = mixing.draw_mix(_documents(spark, rows))
    assert drawn.columns == _documents(spark, []).columns and drawn.count() == sum(r.copies for r in got)


def _plain_targets(sizes, weights=(5, 2, 1), share=1.5):
    """Targets by handing out what is left, again and again, to the sources below their limit."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left = dict.fromkeys(names, 0.0), share * sum(sizes.values())
    while left > 1e-9 and (free := [s for s in names if target[s] < 2 * sizes[s] - 1e-9]):
        part, left = left / sum(weight[s] for s in free), 0.0
        for s in free:
            target[s] += part * weight[s]
            left += max(0.0, target[s] - 2 * sizes[s])
            target[s] = min(target[s], 2.0 * sizes[s])
    return target


def test_one_very_long_document_does_not_upset_the_targets(spark):
    rows = [(1000 * s + i, "word " * (5000 if i == 0 else 10), f"s{s:02d}") for s in range(18) for i in range(300)]
    got = mixing.mix_sources(_documents(spark, rows)).collect()
    taken = Counter()
    for r in got:
        taken[r.doc_id // 1000] += r.taken
    want = dict(enumerate(_plain_targets({f"s{s:02d}": 7990 for s in range(18)}).values()))
    assert {r.doc_id // 1000: r.target for r in got} == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 10 for s in want), (taken, want)


def test_packing_keeps_every_token_once(documents, empty, rows):
    tokenizer = _tokenizer("word_bpe_49k.json")
    pieces = packing.token_pieces(documents, _file("word_bpe_49k.json"), capacity=64)
    got = packing.pack_pieces(pieces, capacity=64).collect()
    want = []
    for _, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        want += [zlib.crc32(np.array(ids[i : i + 64], "<u4").tobytes()) for i in range(0, len(ids), 64)]
    assert sorted(r.ids_crc32 for r in got) == sorted(want)
    ends = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64
    assert packing.pack_pieces(packing.token_pieces(empty, _file("word_bpe_49k.json"))).count() == 0


def test_fingerprints_of_edited_and_next_texts(documents, empty, rows):
    got = fingerprints.compare_with_next(documents, rows_per_range=3).collect()
    ordered = [t or "" for i, t, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))]
    edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(ordered, ordered[1:] + ordered[:1])]
    assert sorted(r.edited_sha256 for r in got) == sorted(hashlib.sha256(t.encode()).hexdigest() for t in edited)
    by_id = {r.doc_id: r for r in got}
    assert by_id[1].fingerprint == by_id[2].fingerprint and by_id[1].near_next == 1.0
    assert fingerprints.compare_with_next(empty).count() == 0


def test_all_fingerprints_within_the_radius_are_found(spark):
    rng = np.random.default_rng(3)
    base = int.from_bytes(rng.bytes(16), "big")
    prints = [base] + [base ^ sum(1 << int(b) for b in rng.choice(128, n, replace=False)) for n in (1, 2, 3, 4, 3)]
    table = spark.createDataFrame([(f"{p:032x}",) for p in prints], "fingerprint string")
    want = {tuple(sorted((f"{a:032x}", f"{b:032x}"))) for a in prints for b in prints if 0 < (a ^ b).bit_count() <= 3}
    assert {(r.a, r.b) for r in fingerprints.fingerprints_within(table, 3).collect()} == want


def test_near_duplicates_share_a_class(documents, empty):
    got = near_duplicates.near_duplicate_classes(documents).collect()
    assert {r.doc_id: r.class_id for r in got} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, None: None, 7: 7, 8: 8, 9: 9, 10: 10, 11: 11}
    kept = near_duplicates.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 7, 8, 9, 10, 11]
    assert near_duplicates.near_duplicate_classes(empty).count() == 0


def test_near_duplicates_with_a_common_passage_equal_brute_force(spark):
    """Unlike texts that share half their words fill the same buckets; no class may be lost there."""
    rng = np.random.default_rng(4)
    texts = []
    for _ in range(60):
        base = [*WORDS[:90], *rng.choice(WORDS[90:], 60)]
        for _ in range(3):
            words = list(base)
            words[rng.integers(150)] = "changed"
            texts.append(" ".join(words))
    runs = []
    for text in texts:
        words, seen = text.split(), Counter()
        found = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        runs.append({(run, seen.update([run]) or seen[run]) for run in found})
    classes = list(range(len(texts)))
    for i, a in enumerate(runs):
        for j, b in enumerate(runs[:i]):
            if len(a & b) >= 0.8 * len(a | b) and classes[i] != classes[j]:
                low, high = sorted((classes[i], classes[j]))
                classes = [low if c == high else c for c in classes]
    got = near_duplicates.near_duplicate_classes(_documents(spark, [(i, t, "a") for i, t in enumerate(texts)]))
    assert {r.doc_id: r.class_id for r in got.collect()} == dict(enumerate(classes))


def test_near_duplicates_are_found_among_unlike_texts_of_one_template(spark):
    """All texts share 85 of 100 runs (similarity 0.74); only the two of a pair share 91 (0.83)."""
    texts = []
    for i in range(400):
        own = [f"own{i}x{k}" for k in range(15)]
        texts += [" ".join([*WORDS[:89], *own]), " ".join([*WORDS[:89], *own[:6], *(f"end{i}x{k}" for k in range(9))])]
    got = near_duplicates.near_duplicate_classes(_documents(spark, [(i, t, "a") for i, t in enumerate(texts)]))
    assert {r.doc_id: r.class_id for r in got.collect()} == {i: i - i % 2 for i in range(800)}


def test_long_texts_that_share_a_few_runs_by_chance_are_not_compared(spark):
    """Of texts with 3,000 runs, similar ones share at least 61 of their first runs."""
    rows = []
    for a, shared in ((1, 5), (3, 60), (5, 61)):
        rows += [(100 * a + k, i, k, 3_000, i, [0] * 8) for i in (a, a + 1) for k in range(shared)]
    runs = spark.createDataFrame(rows, "run long, id long, place int, size int, class long, signature array<long>")
    assert near_duplicates._all_pairs(runs.repartition("run")).collect() == [(5, 6)]


def test_signatures_that_differ_in_a_sign_bit_are_near(spark):
    """Two bits differ, one of them the highest of its number."""
    rows = [(k, i, k, 40, i, [bits] + [0] * 7) for i, bits in ((1, 0), (2, 1 - 2**63)) for k in range(8)]
    runs = spark.createDataFrame(rows, "run long, id long, place int, size int, class long, signature array<long>")
    assert near_duplicates._all_pairs(runs.repartition("run")).collect() == [(1, 2)]


def test_parts_of_long_texts_tell_similar_from_unlike():
    rng = np.random.default_rng(3)
    for size in (200, 257, 300, 513, 640, 5_000):
        for kept, similar in ((0.8, True), (0.5, False)):
            whole = rng.integers(0, 2**64, size, dtype=np.uint64)
            # The smaller text has no runs of its own, so this is the similarity.
            runs = np.append(whole, whole[: int(np.ceil(kept * size))])
            owner = np.repeat([0, 1], [size, len(runs) - size])
            count, part, _, hashes = near_duplicates.parts(owner, runs, 2)
            bits = near_duplicates.signatures(part, hashes, int(count.sum()))
            found = [hashes[part == k] for k in range(count.sum())]
            near = []
            for a in range(count[0]):
                for b in range(count[0], count.sum()):
                    shared, both = len(np.intersect1d(found[a], found[b])), len(found[a]) + len(found[b])
                    if shared:
                        allowed = (1 - 2 * near_duplicates.SHARED_PART) * both + 1e-9
                        near.append(np.bitwise_count(bits[a] ^ bits[b]).sum() <= allowed)
                        assert near[-1] or shared < near_duplicates.SHARED_PART * both
            assert any(near) == similar


def test_near_duplicates_of_long_texts_share_enough_of_their_first_runs(spark):
    """A copy with every 50th word changed (similarity 0.82) is found, whatever runs come first."""
    rng = np.random.default_rng(8)
    texts = []
    for _ in range(10):
        words = [f"w{n}" for n in rng.integers(0, 400, 3_000)]
        texts += [" ".join(words), " ".join("changed" if k % 50 == 25 else w for k, w in enumerate(words))]
    got = near_duplicates.near_duplicate_classes(_documents(spark, [(i, t, "a") for i, t in enumerate(texts)]))
    assert {r.doc_id: r.class_id for r in got.collect()} == {i: i - i % 2 for i in range(20)}


def test_texts_are_found_by_marks_of_their_keys(spark, documents, monkeypatch):
    expected = near_duplicates.near_duplicate_classes(documents).collect()
    monkeypatch.setattr(near_duplicates, "KEYS_TO_SEND", 1)
    assert Counter(near_duplicates.near_duplicate_classes(documents).collect()) == Counter(expected)


def test_a_copy_without_its_first_fifth_is_similar():
    for n in range(5, 200, 5):
        runs = np.arange(n, dtype=np.uint64)
        assert near_duplicates.alignment_similarity(runs, runs[n // 5 :]) == 0.8


def test_repeated_passages_equal_brute_force(spark, documents, empty, rows):
    got = repeated_passages.cut_repeats(documents).collect()
    seen, want = set(), []
    for _, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = [True] * 100
            seen.add(data[i : i + 100])
        want.append(bytes(b for b, g in zip(data, gone) if not g))
    assert sorted(bytes(r.text) for r in got) == sorted(want)
    assert repeated_passages.cut_repeats(empty).count() == 0


def test_toxicity_grades_unseen_texts(spark, empty):
    """The insults are made-up words, one mild and one severe."""
    rng = np.random.default_rng(1)
    text = lambda grade: " ".join([*rng.choice(WORDS, 30), *[["", "mildslur", "badslur"][grade]]])
    grades = [i % 3 for i in range(300)]
    training = _documents(spark, [(i, text(g), "a") for i, g in enumerate(grades)])
    labels = spark.createDataFrame(list(enumerate(grades)), "doc_id long, grade int")
    model = toxicity.train(training, labels)
    unseen = _documents(spark, [(i, text(i % 3), "a") for i in range(60)] + [(60, None, None)])
    got = {r.doc_id: r for r in toxicity.grade_documents(unseen, model).collect()}
    assert all(got[i].toxic == (i % 3 > 0) for i in range(60)) and not got[60].toxic
    assert np.mean([got[i].grade == i % 3 for i in range(60)]) > 0.9
    assert toxicity.without_toxic(unseen, model).count() == 21
    assert not toxicity.grade_documents(unseen, toxicity.train(empty, labels)).where("toxic").count()


def test_shards_are_even_and_stable():
    names = [f"s{i}" for i in range(10)]
    table = sharding.lookup_table(names, 1009)
    assert set(np.bincount(table)) <= {100, 101}
    fewer = sharding.lookup_table(names[:9], 1009)
    assert sum(a != b for a, b in zip(table, fewer) if a != 9) < 250


def test_every_row_gets_a_shard(documents, empty):
    got = sharding.assign_shards(documents, ["a", "b"], table_size=101).collect()
    assert len(got) == 12 and all(r.shard in "ab" for r in got)
    assert sharding.assign_shards(empty, ["a", "b"], table_size=101).count() == 0


def test_personal_data_by_format_and_by_label(spark, empty):
    """All addresses, numbers and passwords here are made up."""
    rows = [(i, f"login password={i:018x}abcdef ok", "a") for i in range(5)]
    rows += [
        (10, "mail a.b@example.com, ip 10.0.0.256 and 10.0.0.1, +1 (555) 010-9999, card 4111 1111 1111 1111", "a"),
        (11, "password=hunter22", "a"), (12, "version: 2.0.123456", "a"), (13, None, None),
    ]
    documents = _documents(spark, rows)
    got = {r.doc_id: [s.kind for s in r.spans] for r in personal_data.find_personal_data(documents).collect()}
    assert got[10] == ["email", "ip", "card", "phone"] and got[11] == ["secret"] and not got[12] and not got[13]
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(documents).collect()}
    assert masked[11] == "password=<secret>" and masked[13] is None
    assert personal_data.find_personal_data(empty).count() == 0
    assert personal_data.find_formats("0" * 5000 + "1.2.3.4 1.2.3.0256") == [(1, 0, 5007)]


def test_learned_labels_find_planted_secrets(spark):
    """Keys, passwords and tokens are made up; a third of each label's are seeds, which teach the label."""
    rng = np.random.default_rng(12)
    forms = ['{"password": "%s"}', "token=%s", "the pin is %s today", "api key := '%s'"]
    rows, planted = [], set()
    for i in range(240):
        value = f"{rng.integers(16**15, 16**16 - 1, dtype=np.uint64):016x}a" if i % 3 == 0 else f"x{i}yz{i}w"
        rows.append((i, f"log line {i} " + forms[i % 4] % value, "a"))
        planted.add(i)
    rows += [(1000 + i, f"order number: {i}00123 in room{i:04d}", "a") for i in range(200)]
    found = {r.doc_id for r in personal_data.find_personal_data(_documents(spark, rows)).collect() if r.spans}
    assert len(found & planted) >= 0.9 * len(planted) and not found - planted


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 16)).round(3)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5001, [float("nan")] * 16), (None, rows[0][1]), rows[0]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    table = table.select("vec_id", vector_search.quantise(F.col("embedding")).alias("vector"))
    got = vector_search.top_k(table, table.where("vec_id % 50 = 0")).collect()
    whole = np.floor(vectors * 256)
    want = set()
    for q in range(0, 3000, 50):
        best = sorted((-s, i) for i, s in enumerate(whole @ whole[q]) if i != q)[:5]
        want |= {(q, rank + 1, i, int(-s)) for rank, (s, i) in enumerate(best)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_vector_search_sends_no_queries_through_the_driver(spark, monkeypatch, capsys):
    """With many shards, copies of the queries for each of them would fill the driver's memory."""
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 20)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 2)
    rng = np.random.default_rng(9)
    vectors = rng.integers(-9, 9, (300, 4))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<long>")
    found = vector_search.top_k(table, table.where("vec_id % 50 = 0"))
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in found.collect()}
    for q in range(0, 300, 50):
        best = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5]
        assert [got[q, rank] for rank in range(1, 6)] == [(i, -s) for s, i in best]
    found.explain()
    plan = capsys.readouterr().out
    assert "Broadcast" not in plan and "Generate" not in plan


def test_large_components_give_exact_scores():
    vectors = np.array([[3_000_001, 2_999_999], [2_999_999, 3_000_001], [3_000_001, 3_000_000], [5, 7]]) * 100
    ids = np.arange(4)
    got = vector_search.best_in_shard(vectors, ids, vectors, ids, 2)
    exact = [[sum(int(a) * int(b) for a, b in zip(v, w)) for w in vectors] for v in vectors]
    want = [(q, i, -s) for q in range(4) for s, i in sorted((-exact[q][i], i) for i in range(4) if i != q)[:2]]
    assert got == want


def test_texts_of_a_sliced_column():
    texts = Texts(pa.array(["skip", "one two", None, "three"]).slice(1))
    starts, ends, owner = texts.words()
    assert [texts.data[s:e].tobytes() for s, e in zip(starts, ends)] == [b"one", b"two", b"three"]
    assert owner.tolist() == [0, 0, 2]
