"""Find near-duplicate documents with Order MinHash, and verify them by alignment.

A text is read as its runs of five words.  A run that occurs again is labelled with how often it
came before, so every labelled run stands once in a text.  For each of several hash functions, the
sketch of a text takes the least few labelled runs *in text order*; two texts agree in a sketch only
if they share those runs and their order, which follows edit similarity.

Texts that agree in a sketch are candidates.  Each is compared with the least text of its bucket,
never with all others there.  That joins most classes, but two similar texts may both be unlike the
texts that lead their buckets, or share no bucket.  So an exact search follows for pairs of texts
from different classes: runs are put in one order for all texts, rare ones first, and two similar
texts always share some of the first runs of both (prefix filter).  Texts are first compared with the
least edited ones that share such a run, which joins large groups.  That is done again for texts of classes
still apart, so that few pairs are left of a large group.  Then all texts still apart are compared, unless
they share too few of these runs or signatures of their runs show that they differ too much.

A signature of fixed size says little about a long text, so the exact search reads long texts in
parts.  A run's hash alone tells its part, so equal runs of two texts fall into parts of the same
number.  If two texts are similar, then so are their parts of at least one number: were all of them
too unlike, the texts would be.

Candidates are aligned: the similarity of two texts is the number of labelled runs they have in
common, in the same order, divided by all that they have.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldops.llm.components import connected_components
from fieldops.llm.text_bytes import Texts, mix64, slices
from fieldops.session import checkpoint_root

WORDS = 5
SIMILARITY = 0.8
#: Similar texts share at least this part of the runs of both, counted together.
SHARED_PART = SIMILARITY / (1 + SIMILARITY)
SKETCHES = 16
RUNS_IN_SKETCH = 3
#: About so many texts are read to learn which runs are frequent, and how often a run must occur there.
SAMPLED_TEXTS = 20_000
FREQUENT = 3
#: So many leaders are compared with each text before all pairs still apart are.
LEADERS = 2
#: For so many runs that a text has, a similar one must share one more of its first runs.  Long texts
#: that are unlike share a few by chance.
RUNS_FOR_ONE_MORE = 50
#: A part of a text has about half so many runs to so many.
RUNS_IN_PART = 256
#: Pairs of texts that the exact search looks at together.
PAIRS_TOGETHER = 1 << 18
#: Bits of a part's signature.
BITS = 512
#: So many keys of texts are sent to all tasks that read the documents.  For more, as many numbers
#: are sent whose bits mark the keys.
KEYS_TO_SEND = 200_000
#: Members of a bucket's comparison that one task reads along with a copy of the least text.
MEMBERS_TOGETHER = 1_000

_FACTORS = mix64(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)


def labelled_runs(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every labelled run of ``WORDS`` words, in text order.

    A text with fewer words has one run of them all; one without words counts as a single run,
    which only an equal text shares.
    """
    starts, ends, owner = texts.words()
    words = texts.hash_spans(starts, ends)
    count = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(count) - count
    heads = np.flatnonzero(np.arange(len(owner)) - np.repeat(first, count) <= np.repeat(np.maximum(count - WORDS, 0), count))
    factor = np.uint64(0x9E3779B97F4A7C15)
    behind = np.append(words, np.ones(WORDS, dtype=np.uint64))
    runs = np.zeros(len(words), dtype=np.uint64)
    for step in range(WORDS):
        runs = runs * factor + behind[step : step + len(words)]
    for at in first[(count > 0) & (count < WORDS)]:  # the words of the next text don't count
        runs[at] = 0
        for word in np.append(words[at : at + count[owner[at]]], np.ones(WORDS, dtype=np.uint64))[:WORDS]:
            runs[at : at + 1] = runs[at : at + 1] * factor + word
    runs = runs[heads]
    owner = owner[heads]
    bare = np.flatnonzero(count == 0)
    if len(bare):
        whole = texts.hash_spans(texts.offsets[bare], texts.offsets[bare + 1], lower=False)
        at = np.searchsorted(owner, bare)
        owner, runs = np.insert(owner, at, bare), np.insert(runs, at, whole)
    # Number equal runs of a text in the order in which they come.
    same = mix64(runs + mix64(owner.astype(np.uint64)))
    ranked = np.sort(same)
    again = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
    label = np.zeros(len(runs), dtype=np.uint64)
    if len(again):
        at = np.flatnonzero(again[np.minimum(np.searchsorted(again, same), len(again) - 1)] == same)
        at = at[np.argsort(same[at], kind="stable")]
        new = np.flatnonzero(np.append(True, same[at[1:]] != same[at[:-1]]))
        label[at] = np.arange(len(at)) - np.repeat(new, np.diff(np.append(new, len(at))))
    return owner, mix64(runs + label * np.uint64(0xD1342543DE82EF95))


def parts(owner: np.ndarray, runs: np.ndarray, n: int) -> tuple[np.ndarray, ...]:
    """Deal the runs of ``n`` texts to parts: the number of parts of each text, and part, place in ``runs`` and hash of every run.

    Parts are numbered through all texts.  Texts are halved as often as their size asks for.  A similar
    text that is smaller may be halved once less; where that can be, a text has the parts of both ways.
    Runs of texts halved differently never have equal hashes.
    """
    size = np.bincount(owner, minlength=n)
    limits = RUNS_IN_PART << np.arange(32)
    halved = np.searchsorted(limits, size)
    less = np.searchsorted(limits, np.ceil(SIMILARITY * size - 1e-9))
    count = (1 << halved) + np.where(less < halved, 1 << less, 0)
    first = np.cumsum(count) - count
    again = np.flatnonzero((less < halved)[owner])
    times = np.append(halved[owner], less[owner[again]])
    start = np.append(first[owner], (first + (1 << halved))[owner[again]])
    place = np.append(np.arange(len(runs)), again)
    runs = runs[place]
    part = start + ((runs >> np.uint64(32)).astype(np.int64) & ((1 << times) - 1))
    return count, part, place, np.where(times > 0, mix64(runs + times.astype(np.uint64)), runs)


def part_ids(ids: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An id for each part of the texts with these ids, and its number in its text.  The first has the text's."""
    number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    own = np.repeat(ids, count).view(np.uint64)
    return np.where(number > 0, mix64(own + mix64(number.astype(np.uint64))), own).view(np.int64), number


def signatures(owner: np.ndarray, runs: np.ndarray, n: int) -> np.ndarray:
    """One row of ``BITS`` bits, as 64-bit numbers, for each of ``n`` parts.

    A bit tells whether an odd number of the part's runs fall on it.  Two parts differ in at least as
    many runs as their signatures differ in bits.
    """
    # Small numbers are sorted much faster.
    order = np.argsort(owner.astype(np.uint16) if n < 1 << 16 else owner, kind="stable")
    owner, runs = owner[order], runs[order]
    out = np.empty((n, BITS // 64), dtype=np.uint64)
    for first in range(0, n, 1_000):
        last = min(n, first + 1_000)
        here = slice(*np.searchsorted(owner, [first, last]))
        places = (owner[here] - first) * BITS + (runs[here] >> np.uint64(20)).astype(np.int64) % BITS
        odd = (np.bincount(places, minlength=(last - first) * BITS) & 1).astype(np.uint8)
        out[first:last] = np.packbits(odd).view(np.uint64).reshape(last - first, -1)
    return out


def sketches(owner: np.ndarray, runs: np.ndarray, n: int) -> np.ndarray:
    """One row of ``SKETCHES`` hashes for each of ``n`` texts."""
    # Spare runs that lose against all others stand behind each text, for texts with few runs.
    ends = np.searchsorted(owner, np.arange(n), side="right")
    spare = np.repeat(ends, RUNS_IN_SKETCH)
    owner = np.insert(owner, spare, np.repeat(np.arange(n), RUNS_IN_SKETCH))
    runs = np.insert(runs, spare, 0)
    is_spare = np.flatnonzero(runs == 0)
    last = np.uint64(2**64 - 1) - np.arange(1, len(is_spare) + 1, dtype=np.uint64) % np.uint64(RUNS_IN_SKETCH)
    heads = np.searchsorted(owner, np.arange(n))
    out = np.empty((n, SKETCHES), dtype=np.uint64)
    for i, factor in enumerate(_FACTORS):
        values = runs * factor
        values[is_spare] = last
        places = []
        left = values.copy()
        for _ in range(RUNS_IN_SKETCH):
            least = np.minimum.reduceat(left, heads)
            found = np.flatnonzero(left == least[owner])
            found = found[np.searchsorted(owner[found], np.arange(n))]
            places.append(found)
            left[found] = np.uint64(2**64 - 1)
        key = np.full(n, i, dtype=np.uint64)
        for at in np.sort(np.stack(places), axis=0):
            key = mix64(key * np.uint64(0x9E3779B97F4A7C15) + values[at])
        out[:, i] = key
    return out


def alignment_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Runs that two texts share in the same order, divided by all their runs; 0 if under ``least``.

    Texts that are similar enough can't be shifted against each other by more than the runs they
    may differ in, so only pairs of places in that band are aligned.
    """
    smaller, larger = sorted((len(a), len(b)))
    if smaller < least * larger:
        return 0.0
    # The small term keeps whole numbers whole, where the product falls just below them.
    band = int((1 - least) / (1 + least) * (len(a) + len(b)) + 1e-9)
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(at_a - at_b) <= band
    places = at_b[near][np.argsort(at_a[near])]
    if len(places) < least * larger:
        return 0.0
    common = len(places)
    if np.any(places[1:] < places[:-1]):  # the longest rising subsequence
        tails: list[int] = []
        for place in places.tolist():
            at = bisect_left(tails, place)
            tails[at : at + 1] = [place]
        common = len(tails)
    similarity = common / (len(a) + len(b) - common)
    return similarity if similarity >= least else 0.0


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``a, b``, keys of texts) whose texts are similar.

    ``b`` is read row by row behind the text of ``a``.  A text with very many partners is copied,
    so that its partners can be read by several tasks.
    """
    groups = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / MEMBERS_TOGETHER).cast("int").alias("groups"))
    members = pairs.join(groups.hint("merge"), "a").select(
        F.col("b").alias("key"), "a", F.pmod(F.hash("b"), "groups").alias("group"), F.lit(True).alias("member")
    )
    heads = groups.select(
        F.col("a").alias("key"), "a", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group"),
        F.lit(False).alias("member"),
    )
    sent = (
        texts.join(members.union(heads).hint("merge"), "key").select("a", "group", "member", "key", "text")
        .repartition("a", "group").sortWithinPartitions("a", "group", "member")
    )

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, runs_of_head = None, None
        for part in slices(batches):
            owner, runs = labelled_runs(Texts(part.column("text")))
            each = np.split(runs, np.searchsorted(owner, np.arange(1, part.num_rows)))
            found = []
            for a, member, key, own in zip(part.column("a").to_pylist(), part.column("member").to_pylist(), part.column("key").to_pylist(), each):
                if not member:
                    head, runs_of_head = a, own
                elif a == head and alignment_similarity(runs_of_head, own):
                    found.append((a, key))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*found)], names=["a", "b"])

    return sent.mapInArrow(align, "a string, b string").distinct()


def _runs_once(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``id`` of the texts, and text number and hash of their runs, without the copies in one task."""
    seen: set[int] = set()
    for part in slices(batches):
        ids = part.column("id").to_pylist()
        new = []
        for at, text_id in enumerate(ids):
            if text_id not in seen:
                seen.add(text_id)
                new.append(at)
        if new:
            part = part.take(pa.array(new))
            yield part.column("id").to_numpy(), *labelled_runs(Texts(part.column("text")))


def _frequent_runs(keyed: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs that occur often in a sample of the texts, sorted, and how often."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, found in _runs_once(batches):
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["run"])

    sample = keyed.where(F.pmod("id", F.lit(max(1, n // SAMPLED_TEXTS))) == 0).select("id", "text")
    counted = sample.mapInArrow(runs, "run long").groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    found = counted.where(F.col("n") >= FREQUENT).toArrow()
    runs_, times = found.column("run").to_numpy().view(np.uint64), found.column("n").to_numpy()
    order = np.argsort(runs_)
    return runs_[order], times[order]


def _in_order(owner: np.ndarray, often: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """The places of the runs by text, then from rare to frequent, then by hash."""
    often = np.minimum(often, (1 << 15) - 1)
    # One number for each run is sorted much faster than three; only where it ties, all three are.
    one = (owner.astype(np.uint64) << np.uint64(48)) | (often.astype(np.uint64) << np.uint64(33)) | (runs >> np.uint64(31))
    order = np.argsort(one)
    if owner.max() >> 16 or np.any(one[order[1:]] == one[order[:-1]]):
        return np.lexsort((runs, often, owner))
    return order


def _least_shared(size: np.ndarray) -> np.ndarray:
    """How many of the first runs of a text with ``size`` runs a similar text has, if it isn't smaller."""
    return 1 + size // RUNS_FOR_ONE_MORE


def _first_runs(keyed: DataFrame, n: int) -> DataFrame:
    """The first runs of every part of a text, rare ones first: ``run, id, part, place, size``.

    ``id`` is that of the part, and ``part`` its number in the text.  Parts of similarity ``SIMILARITY``
    share at least that share of the runs of each, so among those listed here they share as many as
    ``_least_shared`` tells for the smaller part.  That holds for any order of the runs; rare ones make
    few candidates.  Runs of a single text are left out.
    """
    frequent, times = _frequent_runs(keyed, n)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, owner, runs in _runs_once(batches):
            often = np.zeros(len(runs), dtype=np.int64)
            if len(frequent):
                at = np.minimum(np.searchsorted(frequent, runs), len(frequent) - 1)
                often = np.where(frequent[at] == runs, times[at], 0)
            parts_of_text, part, at, runs = parts(owner, runs, len(ids))
            order = _in_order(part, often[at], runs)
            owner, runs = part[order], runs[order]
            ids, number = part_ids(ids, parts_of_text)
            count = np.bincount(owner, minlength=len(ids))
            place, size = np.arange(len(owner)) - (np.cumsum(count) - count)[owner], count[owner]
            kept = place < size - np.ceil(SIMILARITY * size - 1e-9) + _least_shared(size)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(runs[kept].view(np.int64)), pa.array(ids[owner[kept]]), pa.array(number[owner[kept]].astype(np.int32)),
                    pa.array(place[kept].astype(np.int32)), pa.array(size[kept].astype(np.int32)),
                ],
                names=["run", "id", "part", "place", "size"],
            )

    found = keyed.select("id", "text").mapInArrow(first, "run long, id long, part int, place int, size int")
    return _mixed(found, "id").dropDuplicates(["run", "id"])


def _mixed(runs: DataFrame, column: str) -> DataFrame:
    """The rows whose run stands with several values of ``column``."""
    same = Window.partitionBy("run")
    ends = runs.withColumn("_first", F.min(column).over(same)).withColumn("_last", F.max(column).over(same))
    return ends.where("_first <> _last").drop("_first", "_last")


def _pairs_of_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of ids from different classes, once for each run that they share and by which they may be similar.

    ``least`` is the number of such runs that similar texts of their sizes share.  Rows come sorted by
    run, then class.  Behind each of these runs, both texts must have enough runs left.
    """
    names = ("run", "class", "id", "place", "size", "signature")

    def pairs(rows: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        run, group, ids, place, size, bits = rows
        new_run = np.append(run[1:] != run[:-1], True)
        new_class = new_run | np.append(group[1:] != group[:-1], True)
        ends = [np.flatnonzero(new)[np.cumsum(new) - new] + 1 for new in (new_class, new_run)]
        partners = ends[1] - ends[0]
        done = np.cumsum(partners)
        total = int(done[-1])
        for begin in range(0, total, PAIRS_TOGETHER):
            number = np.arange(begin, min(total, begin + PAIRS_TOGETHER))
            a = np.searchsorted(done, number, side="right")
            b = ends[0][a] + number - (done - partners)[a]
            left = np.minimum(size[a] - place[a], size[b] - place[b])
            least = _least_shared(np.minimum(size[a], size[b]))
            near = left + least - 1 >= SHARED_PART * (size[a] + size[b]) - 1e-9
            a, b, least = a[near], b[near], least[near]
            # Similar texts differ in few runs, and so in few bits.
            near = np.bitwise_count(bits[a] ^ bits[b]).sum(axis=1) <= (1 - 2 * SHARED_PART) * (size[a] + size[b]) + 1e-9
            if near.any():
                a, b = ids[a[near]], ids[b[near]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(least[near].astype(np.int32))],
                    names=["a", "b", "least"],
                )

    waiting: list[list[np.ndarray]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [batch.column(name).to_numpy() for name in names[:-1]]
        # Bits are counted right only in unsigned numbers.
        rows.append(batch.column("signature").flatten().to_numpy().view(np.uint64).reshape(batch.num_rows, -1))
        # The last run of a batch may go on in the next one.
        cut = int(np.searchsorted(rows[0], rows[0][-1]))
        if waiting and (cut or waiting[-1][0][-1] != rows[0][0]):
            waiting.append([c[:cut] for c in rows])
            yield from pairs([np.concatenate(c) for c in zip(*waiting)])
            waiting = []
        elif cut:
            yield from pairs([c[:cut] for c in rows])
        waiting.append([c[cut:] for c in rows])
    if waiting:
        yield from pairs([np.concatenate(c) for c in zip(*waiting)])


def _runs_of_classes(first_runs: DataFrame, names: DataFrame, classes: DataFrame) -> DataFrame:
    """``first_runs`` with the ``class`` of each text, where a run stands in several classes."""
    named = names.join(classes.select(F.col("id").alias("key"), "component").hint("merge"), "key", "left").select(
        "id", "signature", F.xxhash64(F.coalesce("component", "key")).alias("class")
    )
    return _mixed(first_runs.join(named.hint("merge"), "id"), "class")


def _pairs_with_leaders(runs: DataFrame) -> DataFrame:
    """Pairs of ids (``a, b``) from different classes: each text with the least edited of those that share its first runs.

    Runs that only one text of a family has are rare, so they stand first there.  The text with the
    fewest runs before a shared one is nearest to what the family has in common.  The first part of a
    text stands for all of it.
    """
    leader = F.min(F.struct("place", F.xxhash64("id").alias("order"), "id", "size", "class")).over(Window.partitionBy("run"))
    # Behind a shared run, both texts must have enough runs left.
    left = F.least(F.col("size") - F.col("place"), F.col("leader.size") - F.col("leader.place"))
    near = left >= SHARED_PART * (F.col("size") + F.col("leader.size")) - 1e-9
    led = runs.where("part = 0").withColumn("leader", leader).where("class <> leader.class").where(near).groupBy("id", F.col("leader.id").alias("other")).agg(
        F.min("leader.place").alias("place")
    )
    first = F.slice(F.sort_array(F.collect_list(F.struct("place", F.xxhash64("other").alias("order"), "other"))), 1, LEADERS)
    pairs = led.groupBy("id").agg(first.alias("leaders")).select("id", F.explode("leaders.other").alias("other"))
    return pairs.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def _all_pairs(runs: DataFrame) -> DataFrame:
    """All pairs of ids (``a, b``) from different classes that may be similar."""
    found = runs.sortWithinPartitions("run", "class").mapInArrow(_pairs_of_classes, "a long, b long, least int")
    shared = found.groupBy("a", "b", "least").agg(F.count(F.lit(1)).alias("n"))
    return shared.where("n >= least").select("a", "b")


def _with_keys(pairs: DataFrame, names: DataFrame) -> DataFrame:
    """The keys of the texts whose parts are paired."""
    for end in ("a", "b"):
        name = names.select(F.col("id").alias(end), F.col("key").alias(f"_{end}"))
        pairs = pairs.join(name.hint("merge"), end).drop(end).withColumnRenamed(f"_{end}", end)
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _texts_of(pairs: DataFrame, keyed: DataFrame, distinct: DataFrame) -> DataFrame:
    """``key, text`` of the texts in ``pairs``.

    Of several copies, the row with the least id is read.  The keys are sent to the documents, so that
    these are not shuffled for them.  Of very many keys only marks are sent; the few other documents
    that have the same marks are then shuffled along with those asked for.
    """
    wanted = pairs.select(F.col("a").alias("key")).union(pairs.select(F.col("b").alias("key"))).distinct()
    chosen = distinct.join(wanted.hint("merge"), "key").select(F.xxhash64("key", "first_id").alias("_row")).checkpoint()
    rows = keyed.select("key", "text", F.xxhash64("key", "doc_id").alias("_row"))
    if chosen.count() <= KEYS_TO_SEND:
        return rows.join(F.broadcast(chosen), "_row", "left_semi").select("key", "text")
    number, bit = F.pmod("_row", F.lit(KEYS_TO_SEND)), F.expr("shiftleft(1L, cast(shiftrightunsigned(_row, 58) AS int))")
    marks = chosen.groupBy(number.alias("_number")).agg(F.bit_or(bit).alias("_bits"))
    marked = rows.join(F.broadcast(marks), (number == F.col("_number")) & (F.col("_bits").bitwiseAND(bit) != 0), "left_semi")
    return marked.join(chosen.hint("merge"), "_row", "left_semi").select("key", "text")


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """``doc_id, class_id, class_size, kept`` for every row.

    Documents with equal or similar texts are in one class, also through others between them.
    ``class_id`` is the least ``doc_id`` of the class, ``class_size`` its number of rows, and
    ``kept`` marks the rows with that id and the text that comes first there.  Null and empty texts
    are equal.  If all ids of a class are null, so is its ``class_id``.
    """
    return _classes(documents).select("doc_id", "class_id", "class_size", "kept")


def _classes(documents: DataFrame) -> DataFrame:
    checkpoint_root(documents.sparkSession)
    keyed = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.md5("text"))
    keyed = keyed.withColumn("id", F.xxhash64("key"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            owner, runs = labelled_runs(Texts(part.column("text")))
            count, part_of_run, _, runs_of_parts = parts(owner, runs, part.num_rows)
            ends = np.append(0, np.cumsum(count))
            columns = (
                (np.arange(part.num_rows + 1) * SKETCHES, sketches(owner, runs, part.num_rows)),
                (ends, part_ids(part.column("id").to_numpy(), count)[0]),
                (ends * (BITS // 64), signatures(part_of_run, runs_of_parts, int(ends[-1]))),
            )
            lists = [pa.ListArray.from_arrays(at.astype(np.int32), rows.view(np.int64).ravel()) for at, rows in columns]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("key"), *lists], names=["doc_id", "key", "sketches", "parts", "signatures"])

    schema = "doc_id long, key string, sketches array<long>, parts array<long>, signatures array<long>"
    sketched = keyed.select("doc_id", "key", "id", "text").mapInArrow(sketch, schema).checkpoint()
    # Equal texts are taken together before anything else; one row stands for them.
    of_text = [F.first(name).alias(name) for name in ("sketches", "parts", "signatures")]
    distinct = sketched.groupBy("key").agg(F.min("doc_id").alias("first_id"), *of_text)
    buckets = distinct.select("key", F.explode("sketches").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("key").alias("a"), F.max("key").alias("_last")).where("a <> _last")
    agreeing = buckets.join(shared.hint("merge"), "bucket").where("key <> a").groupBy(F.col("key").alias("b")).agg(F.min("a").alias("a"))

    # Large groups are joined by comparing with leaders first; then all pairs still apart are tried.
    signature = F.slice("signatures", F.col("part") * (BITS // 64) + 1, BITS // 64).alias("signature")
    names = distinct.select("key", "signatures", F.posexplode("parts").alias("part", "id")).select("id", "part", "key", signature).checkpoint()
    first_runs = _first_runs(keyed, names.where("part = 0").count()).checkpoint()
    led = _with_keys(_pairs_with_leaders(first_runs.withColumn("class", F.col("id"))), names)
    pairs = agreeing.select("a", "b").union(led).distinct().checkpoint()
    links = _verified(pairs, _texts_of(pairs, keyed, distinct)).checkpoint()
    runs = _runs_of_classes(first_runs, names, connected_components(links))
    pairs = _with_keys(_pairs_with_leaders(runs), names).checkpoint()
    links = links.union(_verified(pairs, _texts_of(pairs, keyed, distinct))).checkpoint()
    apart = _all_pairs(_runs_of_classes(first_runs, names, connected_components(links)))
    pairs = _with_keys(apart, names).checkpoint()
    classes = connected_components(links.union(_verified(pairs, _texts_of(pairs, keyed, distinct))))

    rows = sketched.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    rows = rows.join(classes.hint("merge"), rows["key"] == classes["id"], "left").select(
        "key", "first_id", "n", F.coalesce("component", "key").alias("class")
    ).checkpoint()
    facts = rows.groupBy("class").agg(
        F.min(F.struct(F.col("first_id").isNull().alias("none"), "first_id", "key")).alias("least"), F.sum("n").alias("class_size")
    )
    of_text = rows.join(facts.hint("merge"), "class").select(
        "key", F.col("least.first_id").alias("class_id"), "class_size", (F.col("key") == F.col("least.key")).alias("_leads")
    )
    kept = F.col("_leads") & F.col("doc_id").eqNullSafe(F.col("class_id"))
    return sketched.select("doc_id", "key").join(of_text.hint("merge"), "key").withColumn("kept", kept)


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One row of every class of near-duplicates, with all its columns.

    It is the row with the least ``doc_id``; of rows with equal ids and texts, any one.
    """
    kept = _classes(documents).where("kept").select(F.xxhash64("key", "doc_id").alias("_id"), "key").distinct()
    # As one column, the row can't clash with the names used here.
    keyed = documents.select(F.struct("*").alias("_row"), F.md5(F.coalesce("text", F.lit(""))).alias("_key"), "doc_id")
    keyed = keyed.select("_row", "_key", F.xxhash64("_key", "doc_id").alias("_this"))
    chosen = keyed.join(kept, (F.col("_this") == F.col("_id")) & (F.col("_key") == F.col("key")), "left_semi")
    return chosen.dropDuplicates(["_key", "_this"]).select("_row.*")
