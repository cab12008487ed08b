"""Pack tokenised documents into as few fixed-length training sequences as possible.

Documents longer than a sequence are cut; everything else stays whole.  The packing itself is
planned on a histogram of piece lengths, which has at most one entry for each length however large
the corpus is:

* Pieces above a third of a sequence fit at most twice into one.  The longest is matched with the
  longest partner that still fits.
* Shorter pieces then go, longest first, where they leave the smallest gap.

The plan says which numbered pieces of each length go where, so every piece finds its place from
its length and its number among the pieces of that length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from fieldops.llm.text_bytes import slices
from fieldops.session import checkpoint_root

CAPACITY = 2048
#: Words after which a worker forgets the ids it has seen.
MEMO_WORDS = 1_000_000
_PUNCTUATION = ".,;:!?|%&*#$()"
#: Pieces of one length that are numbered together.
NUMBERED_ROWS = 500_000


class WordIds(dict):
    """Token ids of the key as bytes (unsigned 32-bit, little-endian), computed on first use."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__({"": b""})
        self.tokenizer = tokenizer

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MEMO_WORDS:
            self.clear()
            self[""] = b""
        if "<|" not in word:  # may be part of a special token, which must stay whole
            # Tokens span neither line breaks nor the border of a word and its punctuation.
            lines = word.split("\n")
            if len(lines) > 1:
                return b"".join([self[line] for line in lines])
            bare = word.rstrip(_PUNCTUATION)
            # A letter that is several in lower case ends in an accent, which stays with what follows.
            if bare and bare != word and bare[-1].isalnum() and len(bare[-1].lower()) == 1:
                return self[bare] + self[word[len(bare) :]]
            if word.isascii() and not word.islower() and word != word.lower():
                return self[word.lower()]
        ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()
        if len(word) <= 64:
            self[word] = ids
        return ids


@lru_cache(maxsize=2)
def _word_ids(tokenizer_file: str) -> WordIds:
    return WordIds(Tokenizer.from_file(tokenizer_file))


def token_pieces(
    documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = 0, keep_ids: bool = False
) -> DataFrame:
    """Token ids of every document, cut to ``capacity``: ``doc_id, piece, start, length, ids_crc32``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file, at the same path on every machine, whose
    tokens are lower-case words, numbers or punctuation, without white space.  Each document is followed by
    ``end_id``.  A null text counts as empty and gives one piece with that id alone.  With
    ``keep_ids``, a column ``ids`` holds the ids.  Every input row is cut by itself.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = _word_ids(tokenizer_file)
        end = np.array([end_id], dtype="<u4").tobytes()
        for part in slices(batches):
            rows = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), pc.fill_null(part.column("text"), "").to_pylist()):
                ids = b"".join(map(memo.__getitem__, text.split(" "))) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    cut = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(cut) // 4, zlib.crc32(cut), cut))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            if keep_ids:
                columns.append(pa.array([np.frombuffer(r[5], "<u4").astype(np.int32) for r in rows], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    names = [c.split()[0] for c in schema.split(", ")]
    return documents.select("doc_id", "text").mapInArrow(encode, schema)


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: ``(length, first_number, per_sequence, sequence, offset)``.

    ``counts`` is the number of pieces by length.  Pieces of a length are numbered from 0.  From
    ``first_number`` on, each sequence from ``sequence`` on takes ``per_sequence`` of them, side by
    side from ``offset``.  The plan has at most a few entries for each length.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    if left and not 0 < min(left) <= max(left) <= capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    placed: dict[int, int] = defaultdict(int)
    plan, sequences = [], 0
    #: Sequences that can take more, by the room they have: (first sequence, how many).
    open_runs: dict[int, list[tuple[int, int]]] = defaultdict(list)
    gaps: list[int] = []

    def put(length: int, number: int, per_sequence: int, sequence: int, offset: int) -> None:
        plan.append((length, placed[length], per_sequence, sequence, offset))
        placed[length] += number
        left[length] -= number
        if not left[length]:
            del left[length]

    def keep(gap: int, sequence: int, number: int) -> None:
        if gap and number:
            if not open_runs[gap]:
                insort(gaps, gap)
            open_runs[gap].append((sequence, number))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        longest = large[-1]
        fits = bisect_left(large, capacity - longest + 1) - 1
        if fits == len(large) - 1 and left[longest] == 1:
            fits -= 1  # the last piece of its length is no partner of itself
        partner = large[fits] if fits >= 0 else 0
        number = left[longest] if not partner else left[longest] // 2 if partner == longest else min(left[longest], left[partner])
        if partner == longest:
            put(longest, 2 * number, 2, sequences, 0)
        else:
            put(longest, number, 1, sequences, 0)
            if partner:
                put(partner, number, 1, sequences, longest)
        keep(capacity - longest - partner, sequences, number)
        sequences += number
        large = [n for n in large if n in left]

    for length in sorted(left, reverse=True):
        while length in left:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                gap, sequence = capacity, sequences
                number = -(-left[length] // (capacity // length))
                sequences += number
            else:
                gap = gaps[at]
                sequence, number = open_runs[gap].pop()
                if not open_runs[gap]:
                    del gaps[at]
            per_sequence = min(gap // length, left[length])
            filled = min(number, left[length] // per_sequence)
            put(length, filled * per_sequence, per_sequence, sequence, capacity - gap)
            keep(gap - per_sequence * length, sequence, filled)
            keep(gap, sequence + filled, number - filled)
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id, piece, start, length``.

    The offsets of a sequence run from 0 without gaps or overlaps.  Nothing is dropped or cut, and
    an empty table stays empty.  Only the number of pieces by length is brought together.
    """
    checkpoint_root(pieces.sparkSession)
    pieces = pieces.checkpoint()
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = sorted(plan_sequences(counts, capacity))
    lengths, firsts, per_sequence, sequences, offsets = (np.array(c, dtype=np.int64) for c in (zip(*plan) if plan else [()] * 5))
    keys = lengths * (1 << 48) + firsts

    # A frequent length is numbered in several groups, each after those before it.
    groups = max(1, *[-(-n // NUMBERED_ROWS) for n in counts.values()], 16 if counts else 1)
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = grouped.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece", "start", *[c for c in ["ids_crc32"] if c in pieces.columns])
    numbered = grouped.withColumn("_within", F.row_number().over(within) - 1).join(sizes, ["length", "_group"])

    place_type = T.StructType([T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    @F.pandas_udf(place_type)
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        length, number = length.to_numpy(), number.to_numpy()
        at = np.searchsorted(keys, length * (1 << 48) + number, side="right") - 1
        turn = number - firsts[at]
        return pd.DataFrame({
            "sequence_id": sequences[at] + turn // per_sequence[at],
            "offset": offsets[at] + turn % per_sequence[at] * length,
        })

    placed = numbered.withColumn("_place", place("length", F.col("_before") + F.col("_within")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")
