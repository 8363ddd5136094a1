"""Assign documents to shards with Maglev consistent hashing (Eisenbud et al., NSDI 2016).

Shards own equal shares of the lookup table, to within one slot, and adding or removing a shard remaps few other slots.
"""

from collections.abc import Sequence
from itertools import count, cycle, islice
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillhouse.llm.frames import get_unused_column_name

MAX_SLOTS = 1 << 22


def build_lookup_table(
    shards: int | Sequence[int], min_slots: int = 65_537
) -> list[int]:
    """Build the slot-to-shard lookup table, whose size is the smallest prime that is at least `min_slots`.

    `shards` is a shard count or a sequence of shard ids. Each shard probes slots with its own offset and step,
    which visits every slot because the size is prime. Shards claim their next free slot in round-robin order.
    Keep `min_slots` fixed when shards change, and at about 100 per shard to balance shards to within 1%.
    """
    shards = sorted(set(range(shards) if isinstance(shards, int) else shards))
    if not 0 < len(shards) <= min_slots <= MAX_SLOTS:
        raise ValueError(
            f"there must be a shard, a slot for every shard, and at most {MAX_SLOTS} slots"
        )
    size = next(
        n
        for n in count(max(min_slots, 2))
        if all(n % divisor for divisor in range(2, isqrt(n) + 1))
    )
    next_slot = {
        shard: xxh3_64_intdigest(f"start {shard}".encode()) % size for shard in shards
    }
    step = {
        shard: xxh3_64_intdigest(f"step {shard}".encode()) % (size - 1) + 1
        for shard in shards
    }
    table = [None] * size
    for shard in islice(cycle(shards), size):
        while table[next_slot[shard]] is not None:
            next_slot[shard] = (next_slot[shard] + step[shard]) % size
        table[next_slot[shard]] = shard
    return table


def assign_shards(
    documents: DataFrame,
    shards: int | Sequence[int] = 64,
    *,
    key: str = "doc_id",
    min_slots: int = 65_537,
) -> DataFrame:
    """Add a `shard` column by hashing `key` into the lookup table, which is broadcast to avoid a shuffle.

    All rows are preserved, regardless of their text. Rows with equal keys share a shard, as do all with a null key.
    An existing `shard` column is replaced, and all other columns are preserved.
    """
    table = build_lookup_table(shards, min_slots)
    slot_col = get_unused_column_name(documents, "slot")
    shard_col = get_unused_column_name(documents, "owner")
    lookup = pa.table(
        {
            slot_col: pa.array(range(len(table)), pa.int64()),
            shard_col: pa.array(table, pa.int32()),
        }
    )
    hashed = documents.withColumn(
        slot_col, F.pmod(F.xxhash64(F.col(key).cast("string")), len(table))
    )
    joined = hashed.join(
        F.broadcast(documents.sparkSession.createDataFrame(lookup)), slot_col
    )
    return joined.withColumn("shard", F.col(shard_col)).drop(slot_col, shard_col)


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the output of `assign_shards` as Parquet partitioned by shard. Large shards are split across tasks."""
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        str(output_dir)
    )
