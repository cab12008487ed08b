"""Place documents on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime size.  The shards
take turns, each claiming its next free slot, until the table is full.  Each shard then owns the
same number of slots, give or take one, and when a shard joins or leaves, few slots of the others
change hands.  A document's key hashes to a slot, and a broadcast of the table places it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The shard number of every slot.  ``size`` is a prime well above the number of shards."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > size:
        raise ValueError("shards must be distinct, at least one and at most as many as slots")
    if size < 3 or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be a prime above 2")
    places, steps = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        places.append(int.from_bytes(digest[:8], "little") % size)
        steps.append(int.from_bytes(digest[8:16], "little") % (size - 1) + 1)
    table, filled = [-1] * size, 0
    while filled < size:
        for shard, step in enumerate(steps):
            slot = places[shard]
            while table[slot] >= 0:
                slot = (slot + step) % size
            table[slot] = shard
            places[shard] = (slot + step) % size
            filled += 1
            if filled == size:
                break
    return table


def assign_shards(
    documents: DataFrame, shards: Sequence[str], key: str = "doc_id", table_size: int = TABLE_SIZE
) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row; columns of those names are replaced.

    Equal keys go to one shard; null keys count as equal.  The broadcast table has ``table_size``
    rows, whatever the number of documents.  Rows are neither moved nor dropped.
    """
    table = documents.sparkSession.createDataFrame(
        pd.DataFrame({"slot": range(table_size), "shard": [shards[i] for i in lookup_table(shards, table_size)]}),
        "slot long, shard string",
    )
    slotted = documents.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(table_size)))
    return slotted.join(F.broadcast(table), "slot").select(*slotted.columns, "shard")
