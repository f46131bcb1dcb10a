from collections import Counter

import pytest

from maltlake.llm.sharding import (
    assign_shards,
    build_lookup_table,
    make_shard_names,
    write_shards,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_physical_plan, table


def test_lookup_table_is_prime_sized_balanced_and_order_independent():
    lookup_table = build_lookup_table(make_shard_names(7), min_slots=1000)
    assert len(lookup_table) == 1009
    assert sorted(Counter(lookup_table).values()) == [144] * 6 + [145]
    assert (
        build_lookup_table(make_shard_names(7)[::-1] * 2, min_slots=1000)
        == lookup_table
    )


def test_adding_shard_rebalances_with_minimal_slot_reassignment():
    before = build_lookup_table(make_shard_names(50))
    after = build_lookup_table(make_shard_names(51))
    moved_to_new_shard = Counter(
        new == "shard-00050"
        for old, new in zip(before, after, strict=True)
        if old != new
    )
    assert moved_to_new_shard[True] == len(after) // 51
    assert moved_to_new_shard[False] < 0.01 * len(after)


@pytest.mark.parametrize(("shards", "slots"), [(0, 100), (20, 10), (1, 10**7)])
def test_rejects_invalid_shard_or_slot_counts(shards, slots):
    with pytest.raises(ValueError, match="a table needs"):
        build_lookup_table(make_shard_names(shards), slots)


def test_assigns_shards_evenly_without_hash_shuffle(spark, capsys):
    lookup_table = build_lookup_table(make_shard_names(8), 1000)
    df = spark.range(20_000)
    sharded = assign_shards(df, lookup_table, "id")
    assert all(
        lookup_table[slot] == shard
        for slot, shard in to_multiset(sharded, "slot", "shard")
    )
    assert all(
        abs(count - 2500) < 200 for count in to_multiset(sharded, "shard").values()
    )
    assert to_multiset(
        assign_shards(df.select(df["id"].cast("int")), lookup_table, "id")
    ) == to_multiset(sharded)
    assert "hashpartitioning" not in get_physical_plan(sharded, capsys)


def test_write_shards_preserves_all_rows(spark, tmp_path):
    docs = documents(spark, [*EDGE_CASE_TEXTS, "long " * 200_000]).union(
        table(spark, DOCUMENT_SCHEMA, [(None, "a", None)] * 2)
    )
    docs = with_conflicting_columns(docs, "shard", "table_slot")
    lookup_table = build_lookup_table(make_shard_names(3), 100)
    written = write_shards(docs, lookup_table, str(tmp_path / "shards"))
    assert to_multiset(written, "doc_id", "text", "table_slot") == to_multiset(
        docs, "doc_id", "text", "table_slot"
    )
    assert to_multiset(written, "doc_id", "shard") == to_multiset(
        assign_shards(docs, lookup_table), "doc_id", "shard"
    )
    assert sorted(path.name for path in tmp_path.glob("shards/shard=*")) == [
        f"shard={name}" for name in make_shard_names(3)
    ]
