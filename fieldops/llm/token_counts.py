"""Token counts of whole documents, as the tokenizer library itself gives them.

Ordinary documents are counted piece by piece.  A piece ends where a single space stands between
two other characters: no token of a byte-level BPE with the usual word pattern reaches over such a
place, so the counts of the pieces add up to the count of the text.  Counts of pieces already seen
are remembered.

Huge documents are encoded in overlapping chunks with offsets.  Two neighbouring chunks are
spliced at a word start that both have, away from both edges.  The word pattern looks only ahead,
so from a common word start on, both chunks split the text alike.  When an overlap has no such
place, it is widened, in the end up to the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from fieldops.llm.text_bytes import slices

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 256
#: Entries after which a worker forgets the pieces it has seen.
MEMO_PIECES = 1_500_000

_TWO_SPACES = re.compile(r"\s\s")
_PIECE_BREAK = re.compile(r"(?<=\S) (?=\S)")


class PieceCounts(dict):
    """Token count of a space followed by the key, computed on first use."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, piece: str) -> int:
        if len(self) >= MEMO_PIECES:
            self.clear()
        n = len(self.tokenizer.encode(" " + piece, add_special_tokens=False))
        if len(piece) <= 64:
            self[piece] = n
        return n


class Chunk:
    """An encoded part of a text: the first tokens of its words and where they stand."""

    def __init__(self, tokenizer: Tokenizer, text: str, start: int, end: int):
        self.start, self.end = start, min(end, len(text))
        encoding = tokenizer.encode(text[self.start : self.end], add_special_tokens=False)
        self.n_tokens = len(encoding)
        words = np.array([-1 if w is None else w for w in encoding.word_ids], dtype=np.int64)
        first = np.flatnonzero(np.diff(words, prepend=-2) != 0)
        places = np.array(encoding.offsets, dtype=np.int64).reshape(-1, 2)[first, 0] + self.start
        # Offsets leave out leading spaces; tokens that are spaces only may share a place.
        solid = np.array([p < self.end and not text[p].isspace() for p in places], dtype=bool)
        self.tokens, self.places = first[solid], places[solid]


def splice_point(left: Chunk, right: Chunk, margin: int) -> tuple[int, int] | None:
    """Token numbers in both chunks of the last word start that both have, or None.

    Places within ``margin`` of the edge of either chunk don't count: a special token cut there
    would be read as ordinary text.
    """
    common, in_left, in_right = np.intersect1d(left.places, right.places, return_indices=True)
    safe = np.flatnonzero((common >= right.start + margin) & (common <= left.end - margin))
    if not len(safe):
        return None
    return int(left.tokens[in_left[safe[-1]]]), int(right.tokens[in_right[safe[-1]]])


def count_in_chunks(
    tokenizer: Tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS
) -> int:
    """Token count of a text from overlapping chunks, equal to the count of the text in one go."""
    margin = 1 + max([len(t.content) for t in tokenizer.get_added_tokens_decoder().values()], default=0)
    total, left, used = 0, Chunk(tokenizer, text, 0, chunk), 0
    while left.end < len(text):
        width = overlap
        point = None
        while point is None and width < left.end - left.start:
            right = Chunk(tokenizer, text, left.end - width, left.end - width + max(chunk, 2 * width))
            point = splice_point(left, right, margin)
            if point is not None and point[0] < used:
                point = None
            width *= 2
        if point is None:
            # No common word start even over the whole chunk: encode from its start, further on.
            longer = Chunk(tokenizer, text, left.start, left.start + 2 * (left.end - left.start))
            left = longer
            continue
        total += point[0] - used
        left, used = right, point[1]
    return total + left.n_tokens - used


def count_tokens(tokenizer: Tokenizer, memo: PieceCounts, text: str) -> int:
    """Token count of one text: piece by piece, or in chunks if it is huge."""
    if len(text) > CHUNK_CHARS:
        return count_in_chunks(tokenizer, text)
    pieces = (_PIECE_BREAK.split if _TWO_SPACES.search(text) else lambda t: t.split(" "))(text)
    if pieces[0] == "" or pieces[-1] == "":  # a space at an edge of the text
        pieces = _PIECE_BREAK.split(text)
    first = len(tokenizer.encode(pieces[0], add_special_tokens=False))
    return first + sum(map(memo.__getitem__, pieces[1:]))


@lru_cache(maxsize=2)
def _load(path: str) -> tuple[Tokenizer, PieceCounts]:
    tokenizer = Tokenizer.from_file(path)
    return tokenizer, PieceCounts(tokenizer)


def with_token_counts(documents: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """Count the tokens of every document: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file of a byte-level BPE, at the same path on
    every machine.  Begin and end tokens are not added; special strings in a text are read as
    the library reads them.  A null text counts as empty (0 tokens).  Every input row gives one
    row, repeated rows and null ids included; other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, memo = _load(tokenizer_file)
        for part in slices(batches):
            texts = pc.fill_null(part.column("text"), "")
            tokens = pa.array([count_tokens(tokenizer, memo, t) for t in texts.to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), tokens, pc.greater(tokens, limit)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    schema = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    return documents.select("doc_id", "text").mapInArrow(count, schema)
