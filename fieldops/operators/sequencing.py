"""Positions of rows in a total order, computed without sending a group to one task.

``row_number()`` over a window puts every row of a partition key in one task, and a global
order puts the whole table there.  Here the rows are range-partitioned by (group, order) --
range partitioning splits a hot group over many tasks -- and each row's position is its offset
inside its range partition plus the number of rows of the same group in earlier partitions.
The sorted rows are checkpointed first, so the partition assignment used by both steps is the
same even when a stage has to be recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldops.session import checkpoint_root


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    groups: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add ``name`` = 1-based position of each row within ``groups`` by ``order``.

    ``order`` must be a strict total order within a group (end it with a unique column).
    """
    checkpoint_root(df.sparkSession)
    sort_keys = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    ranged = (
        df.orderBy(*sort_keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    stats = ranged.groupBy("_part", *groups).agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    # ``stats`` has one row per (range partition, group) present in it: at most the number of
    # groups plus the number of partitions.  Without groups this window sees one row per
    # partition, so it is bounded by the partition count, not by the data.
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    stats = stats.select(
        *[F.col(c).alias(f"_s{c}") for c in ("_part", *groups)], "_first", "_before"
    )
    cond = ranged["_part"] == stats["_s_part"]
    for g in groups:
        cond = cond & ranged[g].eqNullSafe(stats[f"_s{g}"])
    joined = ranged.join(stats, cond, "inner")
    position = F.col("_before") + (F.col("_row") - F.col("_first")) + F.lit(1)
    return joined.select(*df.columns, position.alias(name))
