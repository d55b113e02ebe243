"""Assign documents to shards with Maglev consistent hashing (Eisenbud et al. 2016).

Each shard has its own preference list over the slots of a prime-sized lookup table, and the shards take
turns claiming their most preferred free slot. Shards of equal weight therefore differ by at most one slot, and
adding or removing a shard moves few documents between the others. The table depends only on the shard
names and weights, and assigning documents needs only built-in SQL functions.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, pmod, posexplode, split, xxhash64

from stayrisk.functions.sql import literal_at

DEFAULT_SLOTS = 65_537

# Limits the broadcast table size while allowing 100 slots for each of 40,000 shards.
MAX_SLOTS = 1 << 22


@dataclass(frozen=True)
class ShardLookupTable:
    """Slot-to-shard mapping, where ``owners[slot]`` is the shard's index in ``names``."""

    names: tuple[str, ...]
    owners: tuple[int, ...]

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return the lookup table as a DataFrame with ``slot`` and ``shard`` columns."""
        owners_col = split(lit(",".join(map(str, self.owners))), ",")
        slots_df = spark.range(0, 1, 1, 1).select(
            posexplode(owners_col).alias("slot", "owner")
        )
        return slots_df.selectExpr(
            "slot", f"{literal_at(self.names, 'int(owner)')} AS shard"
        )


def make_uniform_shards(num_shards: int) -> dict[str, float]:
    """Return ``num_shards`` equally weighted shards, with names that stay stable as more are added."""
    return {f"shard-{i:05d}": 1.0 for i in range(num_shards)}


def build_lookup_table(
    weights: Mapping[str, float], slots: int = DEFAULT_SLOTS
) -> ShardLookupTable:
    """Build the lookup table, allocating slots to each named shard in proportion to its weight.

    Keep ``slots`` fixed when the shards change, and at least 100 times the number of shards.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "There must be a shard, and every weight must be positive and finite."
        )
    if not max(2, len(weights)) <= slots <= MAX_SLOTS or any(
        slots % n == 0 for n in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(
            f"The table size must be a prime between the number of shards and {MAX_SLOTS}, not {slots}."
        )
    names = tuple(sorted(weights))
    preferences = [_preferences(name, slots) for name in names]
    heap = [(0.0, shard_idx, 0) for shard_idx in range(len(names))]
    owners = [-1] * slots
    for _ in range(slots):
        _, shard_idx, num_assigned = heap[0]
        owners[next(slot for slot in preferences[shard_idx] if owners[slot] < 0)] = (
            shard_idx
        )
        heapq.heapreplace(
            heap,
            (
                (num_assigned + 1) / weights[names[shard_idx]],
                shard_idx,
                num_assigned + 1,
            ),
        )
    return ShardLookupTable(names, tuple(owners))


def with_shards(
    rows: DataFrame, table: ShardLookupTable, key: str = "doc_id"
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns without a shuffle, replacing any existing columns with those names.

    Only the key's string value is hashed, so a skewed source or duplicate cluster is spread evenly. Rows with
    equal keys share a slot, as do all rows with a null key.
    """
    slot_col = pmod(xxhash64(col(key).cast("string")), lit(len(table.owners))).cast(
        "int"
    )
    return (
        rows.withColumn("slot", slot_col)
        .drop("shard")
        .join(broadcast(table.frame(rows.sparkSession)), "slot")
    )


def write_shards(
    rows: DataFrame, table: ShardLookupTable, path: str, key: str = "doc_id"
) -> DataFrame:
    """Write the rows to a new directory as Parquet partitioned by shard, and return them read back from it.

    Files are sorted by slot, which interleaves the sources. Spark splits a large shard across several tasks and
    files. Empty shards get no partition directory.
    """
    sharded_df = with_shards(rows, table, key)
    sharded_df.hint("rebalance", "shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)
    return rows.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _preferences(shard_name: str, slots: int) -> Iterator[int]:
    """Iterate over slots in the shard's preference order. Any step visits every slot because ``slots`` is prime."""
    digest = hashlib.sha256(shard_name.encode()).digest()
    offset = int.from_bytes(digest[:16]) % slots
    step = int.from_bytes(digest[16:]) % (slots - 1) + 1
    return (slot % slots for slot in itertools.count(offset, step))
