"""Even and stable placement of documents on shards through a lookup table.

The table has a prime number of slots.  Every shard has its own order of preference over all
slots, and the shards take turns claiming their next free one, so their shares differ by at
most one slot.  When a shard is added or removed, few slots of the others change hands.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chordstats.llm.common import table

#: Prime, and over a hundred times the number of shards, so that shares are even.
SLOTS = 65_537
SHARDS = tuple(f"shard-{i:04d}" for i in range(256))


def lookup_table(shards: tuple[str, ...], slots: int = SLOTS) -> list[int]:
    """For each slot the position in ``shards`` of the shard that owns it."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct, at least one and no more than the slots")
    starts = [xxhash.xxh64_intdigest(name, 1) % slots for name in shards]
    strides = [xxhash.xxh64_intdigest(name, 2) % (slots - 1) + 1 for name in shards]
    owner, free = [-1] * slots, slots
    while free:
        for shard, stride in enumerate(strides):
            slot = starts[shard]
            while owner[slot] >= 0:
                slot = (slot + stride) % slots
            owner[slot], starts[shard] = shard, (slot + stride) % slots
            free -= 1
            if not free:
                break
    return owner


def place_on_shards(rows: DataFrame, key: str, shards: tuple[str, ...] = SHARDS, slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` to the key column; equal keys share a shard, null keys too.

    Only the lookup table is broadcast, which has a fixed number of rows.
    """
    owner = lookup_table(shards, slots)
    claims = rows.sparkSession.createDataFrame(
        pa.table({"slot": pa.array(range(slots), pa.int64()), "shard": [shards[i] for i in owner]}))
    slot = F.pmod(F.xxhash64(key), F.lit(slots).cast("long"))
    return rows.select(key, slot.alias("slot")).join(F.broadcast(claims), "slot").select(key, "slot", "shard")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of every document."""
    return place_on_shards(table(spark, data_dir, "documents"), "doc_id")
