"""Placement of rows on shards through a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a prime-sized
table. The shards take turns, each claiming the first free slot of its order,
until the table is full. Shards so hold equal shares (within one slot), and
adding or removing a shard moves few slots. A row's slot is its key's hash
modulo the table size, so placement takes constant time.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash
from pyspark.sql import DataFrame, functions as F

TABLE_SIZE = 65_537


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> np.ndarray:
    """The index of the shard that owns each slot. ``size`` must be prime and
    larger than the number of shards."""
    if not 0 < len(shards) < size or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be a prime above the number of shards")
    if len(set(shards)) < len(shards):
        raise ValueError("shard names must differ")
    start = [xxhash.xxh64_intdigest(s, 1) % size for s in shards]
    step = [xxhash.xxh64_intdigest(s, 2) % (size - 1) + 1 for s in shards]
    table = np.full(size, -1, np.int32)
    filled = 0
    while True:
        for shard in range(len(shards)):
            while table[start[shard]] >= 0:
                start[shard] = (start[shard] + step[shard]) % size
            table[start[shard]] = shard
            filled += 1
            if filled == size:
                return table


def assign_shards(rows: DataFrame, key_cols: Sequence[str], shards: Sequence[str],
                  size: int = TABLE_SIZE) -> DataFrame:
    """All rows and columns, plus the columns slot (int) and shard (string).

    Rows with equal keys share a shard; null is a key value like any other.
    Where one key may hold a large part of the rows, add a column that differs
    within it to ``key_cols``. Existing columns named slot or shard are
    replaced. The broadcast table has ``size`` rows, whatever the input.
    """
    names = [str(s) for s in shards]
    table = rows.sparkSession.createDataFrame(
        [(slot, names[shard]) for slot, shard in enumerate(lookup_table(names, size).tolist())],
        "slot int, shard string")
    return (rows.drop("shard")
            .withColumn("slot", F.pmod(F.xxhash64(*key_cols), F.lit(size)).cast("int"))
            .join(F.broadcast(table), "slot")
            .select(*[c for c in rows.columns if c not in ("slot", "shard")], "slot", "shard"))
