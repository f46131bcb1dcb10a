import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from maltlake.errors import LakeError
from maltlake.jobs.current import BreweryHistory, CurrentDirectory, CurrentGold
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    DAY_4,
    to_multiset,
    entry,
    read_files,
    records,
    table,
)


def test_older_batch_does_not_overwrite_newer_version(spark, tmp_path):
    newer_df = records(
        spark,
        [
            entry("first", id="a", batch=DAY_2, phone="1"),
            entry("last", id="a", batch=DAY_2),
        ],
    )
    older_df = records(
        spark,
        [entry("old", id="a", phone="2"), entry("vanished", id="b"), entry("no id")],
    )
    assert CurrentDirectory(spark, tmp_path).merge(newer_df) == [DAY_2]
    reopened_directory = CurrentDirectory(spark, tmp_path)
    assert reopened_directory.merge(older_df.union(newer_df)) == [DAY_1]
    assert reopened_directory.merge(older_df) == []
    assert to_multiset(
        reopened_directory.read(),
        "name",
        "phone",
        "first_batch",
        "last_batch",
        "active",
    ) == {
        ("last", None, DAY_1, DAY_2, True): 1,
        ("vanished", None, DAY_1, DAY_1, False): 1,
    }


def test_directory_merges_late_rows_and_skips_unchanged_batch(spark, tmp_path):
    df = records(
        spark,
        [
            entry("late", id="b"),
            entry("late but read first", id="a"),
            entry("on time", id="a"),
        ],
    )
    directory = CurrentDirectory(spark, tmp_path)
    directory.merge(df.filter("record_id = 2"))
    assert directory.merge(df.filter("record_id < 2")) == [DAY_1]
    assert to_multiset(directory.read(), "id", "name") == {
        ("a", "on time"): 1,
        ("b", "late"): 1,
    }
    files_before = read_files(directory.table.root)
    assert directory.merge(df.filter("record_id < 2").repartition(2)) == []
    assert read_files(directory.table.root) == files_before


def test_late_row_fills_gap_in_history(spark, tmp_path):
    days = [DAY_1, DAY_2, DAY_3, DAY_4]
    entries = [entry("same", id="a", batch=day) for day in days] + [
        entry(str(day), id="b", batch=day) for day in days
    ]
    snapshots_df = records(spark, entries)
    history = BreweryHistory(spark, tmp_path)
    history.extend(snapshots_df.filter("record_id <> 2"))
    assert history.extend(snapshots_df) == [DAY_3, DAY_4]
    assert sorted(
        to_multiset(
            history.read(), "id", "period_no", "valid_from", "valid_to"
        ).elements()
    ) == [
        ("a", 1, DAY_1, None),
        ("b", 1, DAY_1, DAY_2),
        ("b", 2, DAY_2, DAY_3),
        ("b", 3, DAY_3, DAY_4),
        ("b", 4, DAY_4, None),
    ]
    assert history.extend(snapshots_df) == []
    with pytest.raises(LakeError, match="needs whole batches"):
        history.extend(snapshots_df.filter("record_id = 3"))


def test_incremental_history_matches_full_load(spark, tmp_path):
    rng = random.Random(2)
    days = [DAY_1, DAY_2, DAY_3, DAY_4]
    names = {
        (day, str(n)): rng.choice(["A", "A", "", None])
        for day in days
        for n in rng.sample(range(40), 30)
    }
    snapshots_df = records(
        spark,
        [
            entry(name, id=brewery_id, batch=day)
            for (day, brewery_id), name in names.items()
        ],
    )
    full_history = BreweryHistory(spark, tmp_path / "once")
    incremental_history = BreweryHistory(spark, tmp_path / "steps")
    full_history.extend(snapshots_df)
    for day in days:
        files_before = read_files(incremental_history.table.root)
        assert incremental_history.extend(
            snapshots_df.filter(F.col("batch") <= day)
        ) == [day]
        assert (
            files_before.items() <= read_files(incremental_history.table.root).items()
        )
    assert to_multiset(incremental_history.read()) == to_multiset(full_history.read())
    expected_day_2 = {
        (brewery_id, name): 1
        for (day, brewery_id), name in names.items()
        if day == DAY_2
    }
    assert (
        to_multiset(incremental_history.as_of(DAY_2 + timedelta(days=3)), "id", "name")
        == expected_day_2
    )


def test_history_rejects_out_of_order_batch(spark, tmp_path):
    history = BreweryHistory(spark, tmp_path)
    history.extend(records(spark, [entry("A", id="a", batch=DAY_2)]))
    with pytest.raises(LakeError, match="too late"):
        history.extend(records(spark, [entry("A", id="a")]))


def test_current_gold_merges_batches_into_catalog_table(spark, lake, tmp_path):
    def publish(day, counts):
        rows = [
            {"batch": day, "city": city, "count": count}
            for city, count in counts.items()
        ]
        lake.gold.publish(table(spark, lake.gold.schema.toDDL(), rows), day)

    current_gold = CurrentGold(spark, tmp_path / "current", "dashboard")
    publish(DAY_1, {None: 1, "changed": 1, "vanished": 1})
    assert current_gold.merge(lake.gold) == {
        DAY_1: {"inserted": 3, "updated": 0, "deleted": 0}
    }
    publish(DAY_2, {None: 1, "changed": 2, "new": 1})
    assert current_gold.merge(lake.gold) == {
        DAY_2: {"inserted": 1, "updated": 1, "deleted": 1}
    }
    assert current_gold.merge(lake.gold) == {}
    dashboard_df = spark.sql("SELECT city, count, changed_batch FROM dashboard")
    assert to_multiset(dashboard_df) == {
        (None, 1, DAY_1): 1,
        ("changed", 2, DAY_2): 1,
        ("new", 1, DAY_2): 1,
    }
    publish(DAY_1, {None: 5, "changed": 2})
    assert list(current_gold.merge(lake.gold)) == [DAY_1, DAY_2]
    restated_rows = to_multiset(
        spark.table("dashboard"), "city", "count", "changed_batch"
    )
    assert restated_rows == {
        (None, 1, DAY_2): 1,
        ("changed", 2, DAY_1): 1,
        ("new", 1, DAY_2): 1,
    }

    publish(DAY_3, {})
    publish(DAY_4, {})
    assert [
        changes["deleted"] for changes in current_gold.merge(lake.gold).values()
    ] == [3, 0]
    assert spark.table("dashboard").collect() == []
