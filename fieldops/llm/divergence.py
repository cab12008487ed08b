"""Audit how much the sources of each language differ in their words.

Each language has a vocabulary: the terms that stand in enough of its documents, however many there
are.  A document becomes a sparse vector of its terms' counts; the vectors of a source are summed, first
inside each task.  Sources are then compared by a chi-square-like distance of their smoothed term shares,
in whole numbers, so that the result is the same to the last digit in every run.

Only terms that two sources share are looked at pair by pair.  What a source's other terms add depends
on their counts alone, so it is summed over counts, not terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldops.llm.text_bytes import IS_LETTER, LOWER, Texts, slices
from fieldops.operators.lookups import checked_broadcast
from fieldops.session import checkpoint_root

#: A task sums the counts of so many rows before it passes them on.
ROWS_TOGETHER = 1_500_000
_COUNTS = "lang string, term string, sources array<string>, counts array<long>, documents long"


def _term_counts(part: pa.RecordBatch) -> pa.Table:
    """Occurrences and documents of every term in each language and source of some rows."""
    texts = Texts(part.column("text"))
    starts, ends, owner = texts.words(IS_LETTER)
    hashes = texts.hash_spans(starts, ends)
    # The text of each different term is read once.
    _, first, term = np.unique(hashes, return_index=True, return_inverse=True)
    length = (ends - starts)[first]
    offsets = np.append(0, np.cumsum(length))
    letters = LOWER[texts.data[np.repeat(starts[first] - offsets[:-1], length) + np.arange(offsets[-1])]]
    words = pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters))
    # One entry for each document and term: the document's sparse vector.
    entry, count = np.unique(owner * max(len(first), 1) + term, return_counts=True)
    row, term = np.divmod(entry, max(len(first), 1))
    return pa.table({
        "lang": part.column("lang").take(pa.array(row)), "source": part.column("source").take(pa.array(row)),
        "term": words.take(pa.array(term)), "count": pa.array(count.astype(np.int64)),
        "documents": pa.array(np.ones(len(entry), dtype=np.int64)),
    })


def _summed(tables: list[pa.Table]) -> pa.Table:
    summed = pa.concat_tables(tables).group_by(["lang", "source", "term"], use_threads=False).aggregate([("count", "sum"), ("documents", "sum")])
    return summed.rename_columns({"count_sum": "count", "documents_sum": "documents"})


def _by_term(counts: pa.Table) -> Iterator[pa.RecordBatch]:
    """One row for each language and term, with the lists of its sources and their counts."""
    listed = counts.group_by(["lang", "term"], use_threads=False).aggregate([("source", "list"), ("count", "list"), ("documents", "sum")])
    listed = listed.select(["lang", "term", "source_list", "count_list", "documents_sum"])
    yield from listed.rename_columns(["lang", "term", "sources", "counts", "documents"]).combine_chunks().to_batches(max_chunksize=20_000)


def source_vectors(documents: DataFrame, least_documents: int = 10) -> DataFrame:
    """``lang, source, term, count, total``: the summed vectors of all sources over the kept terms.

    ``total`` is the term's count in the whole language.  A term is kept if it stands in at least
    ``least_documents`` documents of the language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.Table] = []
        for part in slices(batches):
            waiting.append(_term_counts(part))
            if sum(t.num_rows for t in waiting) > ROWS_TOGETHER:
                waiting = [_summed(waiting)]
                if waiting[0].num_rows > ROWS_TOGETHER / 2:
                    yield from _by_term(waiting.pop())
        if waiting:
            yield from _by_term(_summed(waiting))

    # All that follows needs the rows of a term together, so they are dealt once.
    whole = Window.partitionBy("lang", "term")
    counted = documents.mapInArrow(count, _COUNTS).repartition("lang", "term")
    kept = counted.withColumn("_documents", F.sum("documents").over(whole)).where(F.col("_documents") >= least_documents)
    each = kept.select("lang", "term", F.explode(F.arrays_zip("sources", "counts")).alias("_x"))
    vectors = each.groupBy("lang", "term", F.col("_x.sources").alias("source")).agg(F.sum("_x.counts").alias("count"))
    return vectors.select("lang", "source", "term", "count", F.sum("count").over(whole).alias("total"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in billionths, rounded down, plus 1; null without any term."""
    whole = F.nullif(total + 2 * terms, F.lit(0))
    # Long division by three digits at a time, as a billion times the count may not fit a long.
    rest, share = (count + 2) % whole, _whole_division(count + 2, whole)
    for _ in range(3):
        share = share * 1000 + _whole_division(rest * 1000, whole)
        rest = rest * 1000 % whole
    return 1 + share


def _whole_division(a: Column, b: Column) -> Column:
    """``a / b`` rounded down, exactly, for whole numbers that aren't negative."""
    return F.call_function("div", a, b)


def _distance(p: Column, q: Column) -> Column:
    return _whole_division((p - q) * (p - q), p + q)


def compare_sources(documents: DataFrame, least_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """How far every source is from the others of its language: ``lang, source, part, item, value, rank``.

    * Part ``pair``: ``item`` is another source and ``value`` the distance of the two, over all kept terms.
    * Part ``term``: ``item`` is a term that is more frequent in the source than in its language, and
      ``value`` what it adds to the distance between the two; the ``top_terms`` largest are listed.

    ``rank`` counts from the largest value; ties are in code point order.  A null text, language or
    source counts as an empty one.  Terms are runs of ASCII letters and non-ASCII characters, with ASCII
    letters in lower case.  A source whose documents hold no kept term is compared all the same.  An empty
    table gives an empty result, repeated rows count each, and other columns are ignored.
    """
    checkpoint_root(documents.sparkSession)
    named = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    vectors = source_vectors(named, least_documents).checkpoint()

    kept = vectors.groupBy("lang", "term").agg(F.first("total").alias("total"))
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("total").alias("lang_size"))
    sizes = vectors.groupBy("lang", "source").agg(F.sum("count").alias("size"))
    groups = named.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.select(
        "lang", "source", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("size", "terms", "lang_size")]
    ).withColumn("none", _share(F.lit(0), F.col("size"), F.col("terms"))).checkpoint()
    small = checked_broadcast(groups)

    shares = vectors.join(small, ["lang", "source"]).select(
        "lang", "source", "term", "count", "none", _share(F.col("count"), F.col("size"), F.col("terms")).alias("p"),
        _share(F.col("total"), F.col("lang_size"), F.col("terms")).alias("q"),
    ).checkpoint()
    above = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _distance(F.col("p"), F.col("q")).alias("value"))

    other = small.select("lang", F.col("source").alias("item"), F.col("none").alias("other_none"), "terms")
    # Every term as if it stood in neither source, ...
    neither = _distance(F.col("none"), F.col("other_none"))
    pairs = groups.select("lang", "source", "none").join(other, "lang").where("source <> item")
    base = pairs.select("lang", "source", "item", F.coalesce(F.col("terms") * neither, F.lit(0)).alias("value"))
    # ... then what changes for those that stand in one of them, ...
    alike = shares.groupBy("lang", "source", "none", "p").agg(F.count(F.lit(1)).alias("n"))
    single = alike.join(other, "lang").where("source <> item").groupBy("lang", "source", "item").agg(
        F.sum(F.col("n") * (_distance(F.col("p"), F.col("other_none")) - neither)).alias("value")
    ).checkpoint()
    # ... and for those that stand in both.
    there = shares.select("lang", "term", F.col("source").alias("item"), F.col("none").alias("other_none"), F.col("p").alias("other_p"))
    p, other_p = F.col("p"), F.col("other_p")
    change = _distance(p, other_p) - _distance(p, F.col("other_none")) - _distance(F.col("none"), other_p) + neither
    shared = shares.join(there, ["lang", "term"]).where("source < item").groupBy("lang", "source", "item").agg(
        F.sum(change).alias("value")
    ).checkpoint()
    parts = [base, *(x for half in (single, shared) for x in (half, half.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")))]
    distances = reduce(DataFrame.union, parts).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    def ranked(rows: DataFrame) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item"))
        return rows.withColumn("rank", place).select("lang", "source", "part", "item", "value", "rank")

    return ranked(distances.withColumn("part", F.lit("pair"))).union(ranked(above).where(F.col("rank") <= top_terms))
