"""Sharding by consistent hashing with a permutation-filled lookup table (Eisenbud et al., "Maglev", NSDI 2016).

Slot counts per shard differ by at most one, and adding or removing a shard remaps few keys between the other shards.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import count, cycle, islice
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from maltlake.functions.columns import as_column
from maltlake.llm.columns import make_unique_column_name
from maltlake.session import create_small_dataframe

DEFAULT_SLOTS = 65_537

# Caps the broadcast size while still allowing 100 slots per shard for 20,000 shards.
MAX_SLOTS = 1 << 21


def make_shard_names(n_shards: int) -> list[str]:
    """Return ``n_shards`` sequential shard names. Existing names are stable when more shards are added."""
    return [f"shard-{index:05d}" for index in range(n_shards)]


def build_lookup_table(
    shards: Iterable[str], min_slots: int = DEFAULT_SLOTS
) -> list[str]:
    """Build the slot-to-shard lookup table, sized to the smallest prime that is at least ``min_slots``.

    Each shard's preference list is ``offset, offset + skip, ...``, with both values hashed from its name. Because
    the size is prime, the list covers every slot. Shards claim their next free slot in round-robin order. Input
    order and duplicates are ignored. Keep ``min_slots`` fixed when shards change, or all keys are remapped.
    """
    names = sorted(set(shards))
    size = next(
        n
        for n in count(max(min_slots, 2))
        if all(n % factor for factor in range(2, isqrt(n) + 1))
    )
    if not 0 < len(names) <= size <= MAX_SLOTS:
        raise ValueError(
            f"a table needs a shard, a slot for each shard and at most {MAX_SLOTS} slots"
        )
    next_slot = {name: xxh64_intdigest(name.encode(), seed=1) % size for name in names}
    skips = {
        name: xxh64_intdigest(name.encode(), seed=2) % (size - 1) + 1 for name in names
    }
    shard_by_slot: dict[int, str] = {}
    for name in islice(cycle(names), size):
        while next_slot[name] in shard_by_slot:
            next_slot[name] = (next_slot[name] + skips[name]) % size
        shard_by_slot[next_slot[name]] = name
    return [shard_by_slot[slot] for slot in range(size)]


def assign_shards(
    df: DataFrame, lookup_table: Sequence[str], key: Column | str = "doc_id"
) -> DataFrame:
    """Add the ``slot`` that each row's ``key`` hashes to and the corresponding ``shard``, without a shuffle.

    Keys are hashed as strings, so widening their type does not remap them. Equal keys share a shard, as do null keys.
    All rows are preserved, including duplicates. Existing ``slot`` and ``shard`` columns are replaced.
    """
    if not 0 < len(lookup_table) <= MAX_SLOTS:
        raise ValueError(f"a table has from 1 to {MAX_SLOTS} slots")
    slot_col = make_unique_column_name(df, "table_slot")
    shard_col = make_unique_column_name(df, "table_shard")
    lookup_df = create_small_dataframe(
        df.sparkSession, enumerate(lookup_table), f"{slot_col} long, {shard_col} string"
    )
    key_slot = F.pmod(
        F.xxhash64(as_column(key).cast("string")), F.lit(len(lookup_table))
    )
    joined_df = df.join(F.broadcast(lookup_df), key_slot == F.col(slot_col), "left")
    return joined_df.withColumns(
        {"slot": F.col(slot_col), "shard": F.col(shard_col)}
    ).drop(slot_col, shard_col)


def write_shards(
    df: DataFrame,
    lookup_table: Sequence[str],
    output_dir: str,
    key: Column | str = "doc_id",
) -> DataFrame:
    """Write Parquet partitioned as ``shard=<name>`` to the new ``output_dir``, and return the data read back.

    A shard too large for one task (e.g. due to a hot key) is written by several tasks. Empty input writes no shards.
    """
    sharded_df = assign_shards(df, lookup_table, key)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        output_dir, compression="zstd"
    )
    return df.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)
