"""Shard rows evenly with consistent hashing, so few move when a shard is added or removed.

Implements the lookup table of Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load
Balancer" (2016). The table size is a parameter and does not depend on the data. Rows are assigned
using built-in functions only.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, posexplode, xxhash64

from navmill.errors import InputError
from navmill.llm.columns import columns_except, typed_literal

TABLE_SIZE = 65_537
# Maximum size of the broadcast lookup table. Enough for 10,000 shards with 100 slots each.
MAX_TABLE_SIZE = 1_048_573


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % factor for factor in range(2, math.isqrt(number) + 1)
    )


def _slot_permutation(shard: int, size: int) -> Iterator[int]:
    """Return the shard's slot preference order. ``size`` is prime, so any stride hits all slots."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:16], "big") % size
    stride = int.from_bytes(digest[16:], "big") % (size - 1) + 1
    return ((offset + i * stride) % size for i in range(size))


def build_lookup_table(
    shards: int | Sequence[int], size: int = TABLE_SIZE
) -> list[int]:
    """Build the slot-to-shard table, giving each shard its preferred free slot in round-robin order.

    ``shards`` is a shard count or a sequence of shard ids. Slot counts differ by at most one.
    """
    shard_ids = sorted(set(range(shards) if isinstance(shards, int) else shards))
    if not (size <= MAX_TABLE_SIZE and _is_prime(size)):
        raise InputError(
            f"The table size must be a prime up to {MAX_TABLE_SIZE}, not {size}"
        )
    if not 1 <= len(shard_ids) <= size:
        raise InputError(
            f"A table of {size} slots cannot serve {len(shard_ids)} shards"
        )
    shard_by_slot: dict[int, int] = {}
    round_robin = cycle(
        [(shard, _slot_permutation(shard, size)) for shard in shard_ids]
    )
    for shard, slots in islice(round_robin, size):
        shard_by_slot[next(slot for slot in slots if slot not in shard_by_slot)] = shard
    return [shard_by_slot[slot] for slot in range(size)]


def assign_shards(
    df: DataFrame,
    shards: int | Sequence[int],
    keys: Sequence[str] = ("doc_id",),
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns without a shuffle, replacing any of the same names.

    Assignment depends only on ``keys`` cast to strings, so duplicate rows share a shard and null is
    a valid key. Other columns, including texts of any length, pass through without being inspected.
    Empty input produces empty output.
    """
    shard_by_slot = typed_literal(build_lookup_table(shards, table_size), "array<int>")
    lookup = df.sparkSession.range(1).select(
        posexplode(shard_by_slot).alias("slot", "shard")
    )
    key_hash = xxhash64(*(col(name).cast("string") for name in keys))
    other_cols = columns_except(df, lookup.columns)
    with_slot = df.select(
        *other_cols, pmod(key_hash, lit(table_size)).cast("int").alias("slot")
    )
    return with_slot.join(broadcast(lookup), "slot", "left").select(
        *other_cols, "slot", "shard"
    )


def write_shards(
    df: DataFrame,
    folder: str,
    shards: int | Sequence[int],
    keys: Sequence[str] = ("doc_id",),
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Write the output of :func:`assign_shards` to ``<folder>/shard=<n>`` and read it back.

    The folder must not exist yet. Large shards are split across tasks, so a hot key does not cause
    a straggler.
    """
    sharded = assign_shards(df, shards, keys, table_size)
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
    return df.sparkSession.read.schema(sharded.schema).parquet(folder)
