"""Exact top-k search by inner product over integer vectors, with MaxScore pruning.

The vectors are dealt into shards.  A dimension of the vectors plays the part of a query term, and
its column in a shard the part of a posting list.  For each block of queries, the dimensions are
split by the most they can still add to a score: the essential ones are summed for all vectors of
the shard; the others are probed only for vectors that can still reach the k-th best score so far.
The shards' best are merged into the final ranking.  Pruning never changes the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a shard, and queries in a block: the sizes of what one task holds.
SHARD_ROWS = 16_384
QUERY_ROWS = 1_024
#: Blocks of queries that a task compares with its shards.
BLOCKS_TOGETHER = 32
_SLICE = 4_096


def quantise(embedding: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component, or null if a component is null or not finite."""
    usable = F.forall(
        embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )
    return F.when(usable, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Rows of equal width; a vector that is shorter counts as having zeros there."""
    out = np.zeros((len(vectors), width), dtype=np.int64)
    out[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = vectors.flatten().to_numpy()
    return out


def best_in_shard(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> list[tuple[int, int, int]]:
    """The ``k`` best ``(query_id, vec_id, score)`` of each query among ``vectors``.

    Ties go to the smaller id.  A query is not its own partner.  All numbers are whole.  They are counted
    as floats or doubles, which is faster, if all scores are exact that way.
    """
    most = float(np.abs(queries.astype(float)).max(axis=0, initial=0) @ np.abs(vectors.astype(float)).max(axis=0, initial=0))
    slack = 0.0
    if most < 2**53:
        exact = np.float32 if most < 2**24 else np.float64
        queries, vectors = queries.astype(exact), vectors.astype(exact)
    else:
        slack = most / 2**50  # bounds are still compared as doubles
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    # The most that each dimension can add to a query's score in this shard.
    bounds = np.maximum(queries * vectors.max(axis=0), queries * vectors.min(axis=0))
    by_weight = np.argsort(-np.abs(bounds).sum(axis=0), kind="stable")
    queries, vectors, bounds = queries[:, by_weight], vectors[:, by_weight], bounds[:, by_weight]
    rest = np.concatenate([np.cumsum(bounds[:, ::-1], axis=1)[:, ::-1], np.zeros((len(queries), 1), bounds.dtype)], axis=1)
    best: list[list[tuple[float, int]]] = [[] for _ in queries]
    least = np.full(len(queries), -np.inf, dtype=float if slack else queries.dtype)
    for first in range(0, len(ids), _SLICE):
        part, part_ids = vectors[first : first + _SLICE], ids[first : first + _SLICE]
        # Non-essential dimensions: what they can add at most is under half of the score to beat.
        known = least[np.isfinite(least)]
        enough = rest[np.isfinite(least)].max(axis=0) <= max(known.min() / 2, 0) if len(known) == len(least) else [False]
        split = int(np.argmax(enough)) if np.any(enough) else queries.shape[1]
        partial = queries[:, :split] @ part[:, :split].T
        for q, i in _rows(partial + rest[:, split : split + 1] >= least[:, None]):
            scores = partial[q, i] + part[i, split:] @ queries[q, split:]
            near = (part_ids[i] != query_ids[q]) & (scores >= least[q])
            scores, partners = scores[near], part_ids[i][near]
            if len(scores) > k:  # the best of this part, with all that tie with the last of them
                near = scores >= np.partition(scores, -k)[-k]
                scores, partners = scores[near], partners[near]
            found = [(-s, int(v)) for s, v in zip(scores, partners)]
            best[q] = sorted(best[q] + found)[:k]
            if len(best[q]) == k:
                least[q] = -best[q][-1][0] - slack
    return [(int(query_ids[q]), v, int(-s)) for q, top in enumerate(best) for s, v in top]


def _rows(mask: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    for q in np.flatnonzero(mask.any(axis=1)):
        yield int(q), np.flatnonzero(mask[q])


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best partners of every query: ``query_id, rank, vec_id, score``.

    Both tables hold ``vec_id`` and ``vector`` (whole numbers).  Rows with a null id or vector take
    no part.  Ties go to the smaller ``vec_id``; a query never finds its own id, and repeated rows
    count once.  With fewer than ``k`` partners, all are returned.  Every block of queries meets every
    shard, and each such pair is one piece of work, of the same size however large the tables are.  Tasks
    read both from the shuffled tables, so no copies of the queries are made for the shards.
    """
    def packed(df: DataFrame, rows: int, name: str) -> tuple[DataFrame, int]:
        usable = df.where("vec_id IS NOT NULL AND vector IS NOT NULL").select("vec_id", "vector").distinct()
        blocks = max(1, -(-usable.count() // rows))
        dealt = usable.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
        return dealt.agg(F.collect_list(F.struct("vec_id", "vector")).alias(name)).select(name), blocks

    shards, _ = packed(vectors, SHARD_ROWS, "rows")
    blocks, n_blocks = packed(queries, QUERY_ROWS, "queries")
    work = shards.hint("shuffle_replicate_nl").crossJoin(blocks.coalesce(-(-n_blocks // BLOCKS_TOGETHER)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, asked in zip(batch.column("rows"), batch.column("queries")):
                there, wanted = rows.values, asked.values
                width = max(pc.max(pc.list_value_length(part.field("vector"))).as_py() for part in (there, wanted))
                found = best_in_shard(
                    _matrix(wanted.field("vector"), width), wanted.field("vec_id").to_numpy(),
                    _matrix(there.field("vector"), width), there.field("vec_id").to_numpy(), k,
                )
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, pa.int64()) for column in zip(*found)], names=["query_id", "vec_id", "score"]
                    )

    found = work.mapInArrow(search, "query_id long, vec_id long, score long")
    # At most k rows for each query and shard.
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
