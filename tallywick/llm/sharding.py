"""Sharding with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table, and shards claim
their next free slot in round-robin order. This distributes slots as evenly as possible, and adding
or removing a shard reassigns few slots among the others. Each row is assigned to the shard that
owns the slot its key hashes to.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import count, cycle, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64
from xxhash import xxh64_intdigest

SLOTS = 65_537
MAX_SLOTS = 2**21


def build_lookup_table(shards: Iterable[int], slots: int = SLOTS) -> list[int]:
    """Return the shard that owns each slot. Listing a shard n times gives it a weight of n.

    The order of ``shards`` does not matter. Use at least 100 slots per entry in ``shards``.
    """
    sorted_shards = sorted(shards)
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % k == 0 for k in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(f"slots must be a prime of at most {MAX_SLOTS}.")
    if not 0 < len(sorted_shards) <= slots:
        raise ValueError("There must be at least one shard, and a slot for each.")
    permutations = {shard: _slot_permutation(shard, slots) for shard in sorted_shards}
    slot_to_shard: dict[int, int] = {}
    for shard in islice(cycle(sorted_shards), slots):
        slot_to_shard[
            next(slot for slot in permutations[shard] if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(slots)]


def assign_shards(
    df: DataFrame, shards: Iterable[int], key: str = "doc_id", slots: int = SLOTS
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns, replacing existing columns of those names.

    Rows with equal keys share a shard, as do rows with a null key. No shuffle is needed: the lookup
    table is broadcast, and its size depends only on ``slots``.
    """
    lookup_table = pa.table(
        {
            "slot": pa.array(range(slots), pa.int32()),
            "shard": pa.array(build_lookup_table(shards, slots), pa.int32()),
        }
    )
    slotted_df = df.withColumn("slot", pmod(xxhash64(key), lit(slots)).cast("int"))
    return slotted_df.drop("shard").join(
        broadcast(df.sparkSession.createDataFrame(lookup_table)), "slot"
    )


def write_shards(
    df: DataFrame,
    path: str,
    shards: Iterable[int],
    key: str = "doc_id",
    slots: int = SLOTS,
) -> DataFrame:
    """Write :func:`assign_shards` output to a new ``path``, partitioned by shard, and read it back.

    Large shards are written by multiple tasks, so a skewed key does not become a bottleneck.
    """
    sharded_df = assign_shards(df, shards, key, slots)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _slot_permutation(shard: int, slots: int) -> Iterator[int]:
    shard_key = str(shard).encode()
    offset = xxh64_intdigest(shard_key, 0) % slots
    stride = xxh64_intdigest(shard_key, 1) % (slots - 1) + 1
    return (position % slots for position in count(offset, stride))
