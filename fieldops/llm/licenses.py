"""Find license notices in texts by an exact set-similarity join with known notices.

A template is the wording of a notice.  The text blocks compared with it are all runs of as many words
as the template has; a block matches if it holds at least a given part of the template's different
words (containment).  No block is compared word by word unless it can match:

* Words are put in one order for the whole corpus, rare ones first.  A matching block holds one of the
  first words of the template in that order (prefix filter), so only blocks around these are tried.
* Enough words of templates must stand near (length filter), and enough that come later in the order
  than the first one found (positional filter).

A phrase is a template whose words must all be there, one after another.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.llm.text_bytes import Texts, slices

CONTAINMENT = 0.8

#: Short phrases that name a license, and the license they name.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: The usual wording of license notices, and the license that each grants.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files to deal in the software without restriction": "mit",
    "licensed under the apache license version 2 0": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
    "public license": "gpl",
    "this work is licensed under the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution license": "cc-by",
    "licensed under cc by nc": "cc-by-nc",
    "all rights reserved": "reserved",
}

_BLOCK = pa.struct([("label", pa.string()), ("start", pa.int64()), ("words", pa.int64()), ("containment", pa.float64())])


def _hashes(text: str) -> np.ndarray:
    texts = Texts(pa.array([text]))
    starts, ends, _ = texts.words()
    return texts.hash_spans(starts, ends)


@dataclass(frozen=True)
class _Template:
    label: str
    words: np.ndarray  #: places in the vocabulary, in the order of the text
    ordered: np.ndarray  #: the different ones, rare ones first
    least: int  #: so many of them must be in a block
    phrase: bool


def _starts_to_try(template: _Template, known: np.ndarray, at: list[np.ndarray], rank: np.ndarray) -> np.ndarray:
    """First words of all blocks that may match, by the three filters.

    ``known`` has the places of all words that any template has and ``at`` those of each such word.
    """
    length = len(template.words)
    found = []
    for word in template.ordered[: len(template.ordered) - template.least + 1]:
        places = at[word]
        near = np.searchsorted(known, places + length) - np.searchsorted(known, places - length + 1)
        places = places[near >= template.least]
        # A block whose first word in the order is an earlier one is found by that one's places.
        later = np.zeros(len(places), dtype=np.int64)
        for other in template.ordered[rank[template.ordered] >= rank[word]]:
            later += np.searchsorted(at[other], places + length) > np.searchsorted(at[other], places - length + 1)
        found.append(places[later >= template.least])
    # Blocks that hold one of these places, each once.
    places = np.unique(np.concatenate(found))
    before = np.minimum(np.diff(places, prepend=-length), length)
    ends = np.cumsum(before)
    return np.repeat(places, before) - (np.repeat(ends, before) - 1 - np.arange(before.sum()))


def find_licenses(
    documents: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """License phrases and notices in every text: ``doc_id, n_words, phrases, notices``.

    Words are runs of ASCII letters, ASCII digits and non-ASCII characters; upper and lower case of
    ASCII letters are equal.  Both lists hold ``label, start, words, containment``.  ``phrases`` has every
    place where a phrase stands.  ``notices`` has every stretch of matching blocks, with the highest
    containment among them; words are numbered from 0.  A text shorter than a template is one block.

    Null and empty texts have no words and empty lists.  Every row gets a result, repeated rows too, and
    other columns are ignored.
    """
    wordings = [(text, label, True) for text, label in phrases.items()] + [(text, label, False) for text, label in notices.items()]
    hashed = [_hashes(text) for text, _, _ in wordings]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashed]))
    rank = _places_by_frequency(documents, vocabulary)
    templates = []
    for (_, label, phrase), words in zip(wordings, hashed):
        words = np.searchsorted(vocabulary, words)
        different = np.unique(words)
        least = len(different) if phrase else int(np.ceil(containment * len(different) - 1e-9))
        templates.append(_Template(label, words, different[np.argsort(rank[different])], max(least, 1), phrase))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = Texts(part.column("text"))
            word, place, count = _known_words(texts, vocabulary)
            lists = _matches(templates, rank, word, place, count)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(count), *lists], names=["doc_id", "n_words", "phrases", "notices"])

    block = "array<struct<label:string,start:long,words:long,containment:double>>"
    return documents.select("doc_id", "text").mapInArrow(search, f"doc_id long, n_words long, phrases {block}, notices {block}")


def _known_words(texts: Texts, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vocabulary number and place of the words that templates have, and how many words each text has."""
    starts, ends, owner = texts.words()
    hashes = texts.hash_spans(starts, ends)
    count = np.bincount(owner, minlength=len(texts)).astype(np.int64)
    if not len(vocabulary):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), count
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    place = np.flatnonzero(vocabulary[at] == hashes)
    return at[place], place, count


def _places_by_frequency(documents: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """The place of every word of the templates in the order of the corpus, rare ones first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), dtype=np.int64)
        for part in slices(batches):
            total += np.bincount(_known_words(Texts(part.column("text")), vocabulary)[0], minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array([total])], names=["counts"])

    counted = documents.select("text").mapInArrow(count, "counts array<long>").select(F.posexplode("counts").alias("word", "n"))
    times = np.zeros(len(vocabulary), dtype=np.int64)
    for row in counted.groupBy("word").agg(F.sum("n").alias("n")).collect():  # one row for each word of the templates
        times[row.word] = row.n
    rank = np.empty(len(vocabulary), dtype=np.int64)
    rank[np.lexsort((vocabulary, times))] = np.arange(len(vocabulary))
    return rank


def _matches(
    templates: Sequence[_Template], rank: np.ndarray, word: np.ndarray, place: np.ndarray, count: np.ndarray
) -> list[pa.Array]:
    """The lists of phrases and of notices of each text."""
    order = np.argsort(word, kind="stable")
    at = np.split(place[order], np.searchsorted(word[order], np.arange(1, len(rank)))) if len(rank) else []
    ends = np.cumsum(count)
    found: dict[bool, list] = {True: [], False: []}
    for template in templates:
        length = len(template.words)
        start = _starts_to_try(template, place, at, rank)
        start = start[(start >= 0) & (start < (ends[-1] if len(ends) else 0))]
        if not len(start):
            continue
        text = np.searchsorted(ends, start, side="right")
        end = np.minimum(start + length, ends[text])
        held = np.zeros(len(start), dtype=np.int64)
        for one in template.ordered:
            held += np.searchsorted(at[one], end) > np.searchsorted(at[one], start)
        good = held >= template.least
        if template.phrase:
            for i, one in enumerate(template.words):
                here = np.searchsorted(at[one], start + i)
                good &= (start + i < end) & (here < len(at[one])) & (at[one][np.minimum(here, len(at[one]) - 1)] == start + i)
        start, end, text, held = start[good], end[good], text[good], held[good]
        if not len(start):
            continue
        # Blocks that overlap in one text are one notice; each place of a phrase counts.
        new = np.flatnonzero(np.append(True, template.phrase | (text[1:] != text[:-1]) | (start[1:] > end[:-1])))
        last = np.append(new[1:], len(start)) - 1
        share = np.maximum.reduceat(held, new) / len(template.ordered)
        first = start[new] - (ends - count)[text[new]]
        found[template.phrase].append((text[new], first, end[last] - start[new], share, np.full(len(new), template.label, dtype=object)))
    lists = []
    for rows in found.values():
        text, first, words, share, label = (np.concatenate(c) for c in zip(*rows)) if rows else (np.zeros(0, np.int64),) * 5
        order = np.lexsort((first, text))
        values = pa.StructArray.from_arrays(
            [pa.array(label[order], pa.string()) if rows else pa.array([], pa.string()), pa.array(first[order]), pa.array(words[order]), pa.array(share[order].astype(float))],
            fields=list(_BLOCK),
        )
        offsets = np.append(0, np.cumsum(np.bincount(text, minlength=len(count)))).astype(np.int32)
        lists.append(pa.ListArray.from_arrays(pa.array(offsets), values))
    return lists
