"""Connected components of a graph given by its links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.session import checkpoint_root

#: A task joins its links in memory until it holds so many nodes; then it starts anew.
NODES_TOGETHER = 250_000


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id, root`` for the ends of one task's links: the least id that its links connect each with."""
    above: dict = {}

    def root(node):
        while above[node] != node:
            above[node] = above[above[node]]
            node = above[node]
        return node

    def roots() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(above)), pa.array([root(n) for n in above])], names=["id", "root"])

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            above.setdefault(a, a)
            above.setdefault(b, b)
            low, high = sorted((root(a), root(b)))
            above[high] = low
        if len(above) > NODES_TOGETHER:
            yield roots()
            above.clear()
    if above:
        yield roots()


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every end of a link (``a, b``, text); a component is named by its least id.

    Each task first joins what its own links connect.  A node that got several names this way links
    them; mostly few such links are left, and these are joined by passing on names.
    """
    checkpoint_root(links.sparkSession)
    dealt = links.select("a", "b").repartition(F.xxhash64("a", "b"))
    stars = dealt.mapInArrow(_joined, "id string, root string").checkpoint()
    names = stars.groupBy("id").agg(F.min("root").alias("name"), F.max("root").alias("other")).checkpoint()
    if not names.where("name <> other").limit(1).count():
        return names.select("id", F.col("name").alias("component"))
    left = stars.join(names.where("name <> other").hint("merge"), "id").where("root <> name")
    joined = _pass_on_names(left.select(F.col("name").alias("a"), F.col("root").alias("b")))
    return names.join(joined.withColumnRenamed("id", "name").hint("merge"), "name", "left").select(
        "id", F.coalesce("component", "name").alias("component")
    )


def _pass_on_names(links: DataFrame) -> DataFrame:
    """The same for links of any shape.

    In each turn a node takes the least name among its neighbours, then the name of the node it is
    named after.  Long chains halve with every turn.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct().checkpoint()
    names = both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")).checkpoint()
    while True:
        near = (
            both.join(names.hint("merge"), both["b"] == names["id"]).groupBy("a").agg(F.min("component").alias("near"))
        )
        pulled = names.join(near.hint("merge"), names["id"] == near["a"]).select(
            "id", F.least("component", "near").alias("next"), F.col("component").alias("before")
        )
        of_name = pulled.select(F.col("id").alias("_id"), F.col("next").alias("_next"))
        jumped = pulled.join(of_name.hint("merge"), pulled["next"] == of_name["_id"]).select(
            "id", F.least("next", "_next").alias("component"), "before"
        ).checkpoint()
        changed = jumped.where("component <> before").limit(1).count()
        names = jumped.select("id", "component")
        if not changed:
            return names
