"""Remove every passage of 100 bytes or more that already stands earlier in the corpus.

Comparing every window of 100 bytes with every other would need a row for each byte of the corpus.
Instead, each window names an anchor: the short string in it whose hash is least.  Equal windows
name the same anchor at the same place, so only windows around anchors that occur twice matter.

1. Anchors are grouped by their string and by everything a window around them can reach.  Where all
   of that stands earlier too, the windows of the anchor are repeats, all at once.
2. What is left are the places where a repeated passage begins or ends, or differs.  There, the
   windows themselves are compared.
3. The repeats of a document are cut from its text.

Hot passages are sorted, not gathered: no step holds all occurrences of a passage in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldops.llm.text_bytes import Texts, mix64, slices
from fieldops.operators.sequencing import number_rows
from fieldops.session import checkpoint_root

LENGTH = 100
ANCHOR = 28
#: Anchors with more different surroundings than this have their windows sorted by Spark.
COMPARED_TOGETHER = 10_000


def anchors(texts: Texts) -> dict[str, np.ndarray]:
    """The anchors of all windows of ``LENGTH`` bytes, each with the run of windows that name it.

    ``text`` is the number of the text; ``first`` and ``last`` are the starts of the run's windows in
    that text; ``anchor`` hashes the anchor string and ``around`` all that its windows can reach.
    """
    data, offsets = texts.data, texts.offsets
    n = len(data)
    none = np.zeros(0, dtype=np.int64)
    if n < LENGTH:
        return {"text": none, "first": none, "last": none, "anchor": none, "around": none}
    places = np.arange(n - ANCHOR + 1)
    hashes = texts.hash_spans(places, places + ANCHOR, lower=False)
    # The place fills the low bits, so that of equal strings in a window the last one is named.
    bits = np.uint64(int(n).bit_length())
    low = (np.uint64(1) << bits) - np.uint64(1)
    least = (hashes & ~low) | (low - places.astype(np.uint64))
    width, wanted = 1, LENGTH - ANCHOR + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    named = (low - (least & low)).astype(np.int64)
    # Windows that run over the end of their text don't exist.
    inside = np.zeros(len(named) + 1, dtype=np.int32)
    ends = np.maximum(offsets[1:] - LENGTH + 1, offsets[:-1])
    np.add.at(inside, np.minimum(offsets[:-1], len(named)), 1)
    np.add.at(inside, np.minimum(ends, len(named)), -1)
    starts = np.flatnonzero(np.cumsum(inside[:-1]) > 0)
    if not len(starts):
        return {"text": none, "first": none, "last": none, "anchor": none, "around": none}
    named = named[starts]
    new = np.flatnonzero(np.concatenate([[True], (named[1:] != named[:-1]) | (starts[1:] != starts[:-1] + 1)]))
    at, first, last = named[new], starts[new], starts[np.append(new[1:], len(starts)) - 1]
    text = np.searchsorted(offsets, first, side="right") - 1
    left = np.maximum(offsets[text], at - (LENGTH - ANCHOR))
    right = np.minimum(offsets[text + 1], at + LENGTH)
    around = mix64(texts.hash_spans(left, right, lower=False) + ((at - left) * LENGTH * 2 + right - at).astype(np.uint64))
    return {
        "text": text, "first": first - offsets[text], "last": last - offsets[text],
        "anchor": hashes[at].view(np.int64), "around": around.view(np.int64),
    }


def _ordered(documents: DataFrame) -> DataFrame:
    """``place, doc_id, text``: a different place for every row, by ``doc_id``."""
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ids = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("doc_id").alias("ids")).first()
    if ids["rows"] == ids["ids"]:
        return rows.select(F.col("doc_id").alias("place"), "doc_id", "text")
    return number_rows(rows, [F.col("doc_id").asc_nulls_first(), F.col("text")], name="place")


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pack = zstandard.ZstdCompressor(level=1).compress
    for part in slices(batches):
        packed = pa.array([pack(t) for t in part.column("text").cast(pa.binary()).to_pylist()], pa.binary())
        yield part.set_column(part.schema.get_field_index("text"), "text", packed)


def _decompressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor().decompress
    for part in slices(batches):
        whole = pa.array([unpack(t) for t in part.column("text").to_pylist()], pa.large_binary())
        yield part.set_column(part.schema.get_field_index("text"), "text", whole)


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes that each run of windows covers: ``anchor, place, start, text``."""
    for part in _decompressed(batches):
        runs = part.column("runs")
        owner = np.repeat(np.arange(part.num_rows), np.diff(runs.offsets.to_numpy()))
        first, last, anchor = runs.flatten().flatten()
        texts = part.column("text").to_pylist()
        covered = [texts[o][f : l + LENGTH] for o, f, l in zip(owner.tolist(), first.to_pylist(), last.to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [anchor, part.column("place").take(pa.array(owner)), first, pa.array(covered, pa.binary())],
            names=["anchor", "place", "start", "text"],
        )


def _windows(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, place, start and hash of every window in the given surroundings."""
    texts = Texts(part.column("text"))
    size = np.diff(texts.offsets) - LENGTH + 1
    within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    at = np.repeat(texts.offsets[:-1], size) + within
    anchor, place, start = (np.repeat(part.column(c).to_numpy(), size) for c in ("anchor", "place", "start"))
    return anchor, place, start + within, texts.hash_spans(at, at + LENGTH, lower=False).view(np.int64)


def _all_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        columns = zip(_windows(part), (pa.int64(), pa.int64(), pa.int32(), pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], names=["anchor", "place", "start", "window"])


def _later_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``place, start`` of all windows but the first of each kind; the input is sorted by anchor."""
    held: list[pa.RecordBatch] = []

    def compare(part: pa.RecordBatch) -> pa.RecordBatch:
        anchor, place, start, window = _windows(part)
        order = np.lexsort((start, place, window, anchor))
        anchor, window = anchor[order], window[order]
        again = order[1:][(anchor[1:] == anchor[:-1]) & (window[1:] == window[:-1])]
        return pa.RecordBatch.from_arrays([pa.array(place[again]), pa.array(start[again], pa.int32())], names=["place", "start"])

    for part in slices(batches):
        last = part.column("anchor")[part.num_rows - 1]
        # The last anchor may go on in the next slice.
        border = int(np.searchsorted(part.column("anchor").to_numpy(), last.as_py()))
        if border:
            yield compare(pa.concat_batches([*held, part.slice(0, border)]))
            held = []
        held.append(part.slice(border))
    if held:
        yield compare(pa.concat_batches(held))


def cut_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id, text, n_bytes, n_removed, n_spans`` with the repeated passages cut from each text.

    A byte goes if a string of ``LENGTH`` bytes that covers it also starts earlier: in a document
    with a smaller ``doc_id``, or further left in the same one.  Strings are judged on the input,
    not on what is left of it.  ``text`` is binary, as a cut may fall inside a character;
    ``n_spans`` counts the runs of removed bytes.  A null text counts as empty.  Rows without an id
    come first, and rows with equal ids follow each other by text.
    """
    checkpoint_root(documents.sparkSession)
    rows = _ordered(documents)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = anchors(Texts(part.column("text")))
            place = part.column("place").take(pa.array(found.pop("text")))
            yield pa.RecordBatch.from_arrays(
                [place, *[pa.array(found[c], t) for c, t in (("first", pa.int32()), ("last", pa.int32()), ("anchor", pa.int64()), ("around", pa.int64()))]],
                names=["place", "first", "last", "anchor", "around"],
            )

    found = rows.select("place", "text").mapInArrow(find, "place long, first int, last int, anchor long, around long")
    same = Window.partitionBy("anchor", "around").orderBy("place", "first")
    group = Window.partitionBy("anchor")
    repeated = (
        found.withColumn("_turn", F.row_number().over(same))
        .withColumn("_differ", F.min("around").over(group) != F.max("around").over(group))
        .withColumn("_rows", F.count(F.lit(1)).over(group))
        .where("_turn > 1 OR _differ")
        .select("place", "first", "last", (F.col("_turn") > 1).alias("repeat"), "anchor", "_rows")
        .checkpoint()
    )

    # Windows around the first anchor with its surroundings, where others differ in part.  Both
    # joins with the texts read the same columns, so that Spark moves the texts only once.
    texts = rows.select("place", "doc_id", "text").mapInArrow(_compress, "place long, doc_id long, text binary")
    open_runs = repeated.where("NOT repeat")

    def surroundings(runs: DataFrame) -> DataFrame:
        of_text = runs.groupBy("place").agg(F.collect_list(F.struct("first", "last", "anchor")).alias("runs"))
        return texts.join(of_text, "place").select("place", "doc_id", "text", "runs").mapInArrow(
            _surroundings, "anchor long, place long, start int, text binary"
        )

    few = surroundings(open_runs.where(F.col("_rows") <= COMPARED_TOGETHER))
    many = surroundings(open_runs.where(F.col("_rows") > COMPARED_TOGETHER))
    equal = Window.partitionBy("window", "anchor").orderBy("place", "start")
    later = (
        few.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_later_windows, "place long, start int")
        .union(
            many.mapInArrow(_all_windows, "anchor long, place long, start int, window long")
            .withColumn("_turn", F.row_number().over(equal)).where("_turn > 1").select("place", "start")
        )
        .select("place", F.col("start").alias("first"), F.col("start").alias("last"))
    )
    cuts = (
        repeated.where("repeat").select("place", "first", "last").union(later)
        .groupBy("place").agg(F.collect_list(F.struct("first", "last")).alias("cuts"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _decompressed(batches):
            texts = Texts(part.column("text"))
            kept, removed, spans = [], [], []
            for row, ranges in enumerate(part.column("cuts")):
                data = texts.data[texts.offsets[row] : texts.offsets[row + 1]]
                if not ranges.is_valid:
                    kept.append(data.tobytes())
                    removed.append(0)
                    spans.append(0)
                    continue
                first, last = (c.to_numpy() for c in ranges.values.flatten())
                depth = np.zeros(len(data) + 1, dtype=np.int64)
                np.add.at(depth, first, 1)
                np.add.at(depth, last + LENGTH, -1)
                gone = np.cumsum(depth[:-1]) > 0
                kept.append(data[~gone].tobytes())
                removed.append(int(gone.sum()))
                spans.append(int((np.diff(gone.astype(np.int8), prepend=0) > 0).sum()))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"), pa.array(kept, pa.binary()), pa.array(np.diff(texts.offsets), pa.int64()),
                    pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                ],
                names=["doc_id", "text", "n_bytes", "n_removed", "n_spans"],
            )

    return texts.join(cuts, "place", "left").select("place", "doc_id", "text", "cuts").mapInArrow(
        cut, "doc_id long, text binary, n_bytes long, n_removed long, n_spans long"
    )
