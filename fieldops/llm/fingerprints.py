"""SimHash fingerprints of documents, and a search for all fingerprints within a Hamming radius.

The terms of a text are its pairs of neighbouring words.  Each term has a 128-bit hash and votes,
with a weight that grows with how often it occurs, for or against every bit.  Texts that share many
terms get fingerprints that differ in few bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldops.llm.text_bytes import SLICE_BYTES, Texts, mix64, slices

BITS = 128
_HEX = BITS // 4


def fingerprint_texts(texts: Texts) -> np.ndarray:
    """One row of ``BITS / 8`` bytes for each text.

    Words are runs of letters and digits, without regard to ASCII case.  A single word is a term by
    itself.  A text without words is hashed whole; the empty text has all bits clear.
    """
    starts, ends, owner = texts.words()
    words = texts.hash_spans(starts, ends)
    paired = owner[1:] == owner[:-1]
    terms = mix64(words[:-1][paired] * np.uint64(3) + words[1:][paired])
    per_text = np.bincount(owner, minlength=len(texts))
    single = per_text[owner] == 1
    bare = np.flatnonzero((per_text == 0) & (np.diff(texts.offsets) > 0))
    whole = texts.hash_spans(texts.offsets[bare], texts.offsets[bare + 1], lower=False)
    terms = np.concatenate([terms, words[single], whole])
    owner = np.concatenate([owner[1:][paired], owner[single], bare])

    order = np.lexsort((terms, owner))
    terms, owner = terms[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])])[: len(terms)])
    times = np.diff(np.append(first, len(terms)))
    terms, owner = terms[first], owner[first]
    weights = (1 + np.log2(times)).astype(np.float32)

    votes = np.zeros((len(texts), BITS), dtype=np.float32)
    if len(terms):
        hashes = np.stack([terms, mix64(terms + np.uint64(0x5851F42D4C957F2D))], axis=1)
        bits = np.unpackbits(hashes.view(np.uint8), axis=1).astype(np.float32)
        bits = (bits * 2 - 1) * weights[:, None]
        heads = np.flatnonzero(np.diff(owner, prepend=-1))
        votes[owner[heads]] = np.add.reduceat(bits, heads, axis=0)
    return np.packbits(votes > 0, axis=1)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated cosine of the terms of two texts, from 0 (unrelated) to 1 (same fingerprint)."""
    apart = np.bitwise_count(a ^ b).sum(axis=1)
    return np.where(apart == 0, 1.0, np.maximum(0.0, np.cos(np.pi * apart / BITS)))


def _hex(prints: np.ndarray) -> list[str]:
    return [p.tobytes().hex() for p in prints]


def _texts(values: list[str]) -> Texts:
    return Texts(pa.array(values, pa.large_string()))


def fingerprint(documents: DataFrame) -> DataFrame:
    """``doc_id, fingerprint`` of every row; the fingerprint is a string of 32 hex digits.

    Equal texts have equal fingerprints; a null text counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            prints = _hex(fingerprint_texts(Texts(part.column("text"))))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(prints)], names=["doc_id", "fingerprint"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint string")


def fingerprints_within(prints: DataFrame, radius: int = 3, blocks: int | None = None) -> DataFrame:
    """All pairs of different fingerprints at most ``radius`` bits apart: ``a, b, distance``.

    ``prints`` has a column ``fingerprint``.  Equal fingerprints are taken together first, so the
    result has one row for two fingerprints however many documents share them; ``a < b``.

    The fingerprint is cut into ``blocks``.  Two that differ in ``radius`` bits agree in all but
    ``radius`` blocks, so for each choice of the others there is a table keyed by those blocks.
    """
    blocks = blocks or radius + 2
    if not 0 <= radius < blocks <= _HEX:
        raise ValueError("more blocks than the radius are needed, and at most one for each hex digit")
    cuts = [_HEX * i // blocks for i in range(blocks + 1)]
    block = lambda i: F.substring("fingerprint", cuts[i] + 1, cuts[i + 1] - cuts[i])
    tables = [
        F.struct(F.lit(n).alias("table"), F.concat(*[block(i) for i in kept]).alias("key"))
        for n, kept in enumerate(combinations(range(blocks), blocks - radius))
    ]
    keyed = (
        prints.where("fingerprint IS NOT NULL").select("fingerprint").distinct()
        .select("fingerprint", F.explode(F.array(*tables)).alias("t")).select("fingerprint", "t.*")
    )

    def part(side: str, at: int) -> Column:
        return F.conv(F.substring(F.col(side), at + 1, 8), 16, 10).cast("long")

    apart = sum((F.bit_count(part("a", at).bitwiseXOR(part("b", at))) for at in range(0, _HEX, 8)), F.lit(0))
    left, right = keyed.withColumnRenamed("fingerprint", "a"), keyed.withColumnRenamed("fingerprint", "b")
    return (
        left.join(right, ["table", "key"]).where("a < b")
        .select("a", "b", apart.alias("distance")).where(F.col("distance") <= radius).distinct()
    )


def _number_below(value: Column, bounds: list[int], strict: bool) -> Column:
    """How many of the sorted ``bounds`` are below (or also equal to) ``value``, by halving."""
    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        left = value <= bounds[mid] if strict else value < bounds[mid]
        return F.when(left, search(lo, mid)).otherwise(search(mid + 1, hi))

    return F.when(value.isNull(), F.lit(0)).otherwise(search(0, len(bounds)))


def compare_with_next(documents: DataFrame, rows_per_range: int = 5_000, max_ranges: int = 4_096) -> DataFrame:
    """Fingerprint every text, an edited copy of it, and the text of the next document.

    The edited copy has the last half of the characters replaced by as many from the start of the
    next document (all, if it has fewer), in ascending order of ``doc_id``; the first document
    follows the last.  Null ids come first, and rows with one id follow each other by text.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next``; the last two are the likeness of the fingerprint to the other two.  A null text
    counts as empty, and an empty table gives an empty result.

    Each text is moved once, into its range of ids.  The first document of a range is also sent to
    the range before, where it follows the last one.  Ranges are read in order, row by row.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    facts = rows.agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first"), F.count("doc_id").alias("ids")).first()
    ranges = min(max_ranges, -(-facts["n"] // rows_per_range))
    bounds: list[int] = []
    if ranges > 1 and facts["ids"]:
        steps = [i / ranges for i in range(1, ranges)]
        found = rows.agg(F.percentile_approx("doc_id", steps, 100 * ranges).alias("b")).first()["b"]
        bounds = sorted(set(found) - {facts["first"]})
    own = _number_below(F.col("doc_id"), bounds, strict=False)
    before = _number_below(F.col("doc_id"), bounds, strict=True)
    is_first = F.col("doc_id").isNull() if facts["ids"] < facts["n"] else F.col("doc_id") == F.lit(facts["first"])
    places = F.array(
        F.struct(own.alias("range"), F.lit(False).alias("follows")),
        F.struct(F.when(is_first, F.lit(len(bounds))).when(before < own, before).alias("range"), F.lit(True).alias("follows")),
    )
    ordered = (
        rows.withColumn("_place", F.explode(F.filter(places, lambda p: p["range"].isNotNull())))
        .select("_place.*", "doc_id", "text").repartition("range")
        .sortWithinPartitions("range", "follows", F.col("doc_id").asc_nulls_first(), "text")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        size = 0
        for batch in slices(batches):
            for row in zip(*[batch.column(c).to_pylist() for c in ("range", "follows", "doc_id", "text")]):
                waiting.append(row)
                size += len(row[3])
                if size >= SLICE_BYTES:
                    yield _compared(waiting)
                    waiting, size = waiting[-1:], len(waiting[-1][3])
        if len(waiting) > 1:
            yield _compared(waiting)

    return ordered.mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double",
    )


def _compared(rows: list[tuple]) -> pa.RecordBatch:
    """Results of the rows that have their successor behind them in ``rows``."""
    at = [i for i, (a, b) in enumerate(zip(rows, rows[1:])) if not a[1] and a[0] == b[0]]
    edited = []
    for i in at:
        text, half = rows[i][3], len(rows[i][3]) // 2
        edited.append(text[: len(text) - half] + rows[i + 1][3][:half])
    prints = fingerprint_texts(_texts([r[3] for r in rows]))
    changed = fingerprint_texts(_texts(edited)) if edited else prints[:0]
    at_ = np.array(at, dtype=np.int64)
    return pa.RecordBatch.from_arrays(
        [
            pa.array([rows[i][2] for i in at], pa.int64()), pa.array([len(rows[i][3]) for i in at], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            pa.array(_hex(prints[at_]), pa.string()), pa.array(_hex(changed), pa.string()),
            pa.array(likeness(prints[at_], changed), pa.float64()), pa.array(likeness(prints[at_], prints[at_ + 1]), pa.float64()),
        ],
        names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
    )
