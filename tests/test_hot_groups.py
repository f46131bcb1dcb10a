"""Tests for operators that replace whole-group window functions and for plans that mitigate data skew."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from maltlake.operators.joins import salted_join
from maltlake.operators.mappings import join_mappings
from maltlake.operators.ranking import (
    compute_group_medians,
    partition_by_range,
    with_row_number,
    with_adjacent_value,
)
from maltlake.plans import gold, history, mappings, silver
from tests.support import to_multiset, get_physical_plan, table

SKEWED_ROWS = [
    (key, n)
    for key, size in (("hot", 900), (None, 50), ("", 1))
    for n in reversed(range(size))
]


def spark_without_coalescing(spark):
    """Return a session with AQE partition coalescing disabled, so small shuffles still span multiple tasks."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def spark_without_broadcast_joins(spark):
    """Return a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_salted_join_distributes_hot_key_and_preserves_rows(spark):
    session = spark_without_broadcast_joins(spark)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(6000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, F.col("id") % 500)
    )
    key_counts_df = df.groupBy("key").count()
    joined_df = salted_join(df, key_counts_df, key_counts_df, slice_rows=50)
    assert to_multiset(joined_df, "id", "count") == {
        (row_id, 3000 if row_id % 2 else 12): 1 for row_id in range(6000)
    }
    assert max(to_multiset(joined_df.select(F.spark_partition_id())).values()) < 3000


def test_mapping_join_uses_aqe_skew_join_when_not_broadcast(spark, capsys):
    session = spark_without_broadcast_joins(spark)
    session.conf.set("spark.sql.shuffle.partitions", "40")
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "4k")
    skewed_city = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).cast("string")
    )
    mapping_df = session.range(1000).select(
        *(F.col("id").cast("string").alias(name) for name in ("city", "city_norm"))
    )
    joined_df = join_mappings(
        session.range(60_000).withColumn("city", skewed_city), {"city": mapping_df}
    )
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df, capsys)


def test_rows_are_numbered_across_partitions(spark):
    df = table(spark_without_coalescing(spark), "key string, n int", SKEWED_ROWS)
    assert to_multiset(with_row_number(df, ["key"], ["n"], "number")) == {
        (key, n, n): 1 for key, n in SKEWED_ROWS
    }


@pytest.mark.parametrize(("following", "step"), [(False, -1), (True, 1)])
def test_lag_and_lead_values_cross_partition_boundaries(spark, following, step):
    partitioned_df = partition_by_range(
        table(spark_without_coalescing(spark), "key string, n int", SKEWED_ROWS),
        ["key", "n"],
    )
    assert partitioned_df.filter("key = 'hot'").select("_range").distinct().count() > 2
    actual_df = with_adjacent_value(
        partitioned_df, ["key"], "n", "n", "other", following
    )
    expected = {
        (key, n, n + step if (key, n + step) in SKEWED_ROWS else None): 1
        for key, n in SKEWED_ROWS
    }
    assert to_multiset(actual_df, "key", "n", "other") == expected


@pytest.mark.parametrize("accuracy", [10, 100, 50_000])
def test_medians_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(13)
    groups = {
        size: [rng.gauss(0, 1) for _ in range(size)]
        for size in (*range(1, 30), 2000, 2001)
    }
    df = table(
        spark,
        "key int, value double",
        [(key, value) for key, values in groups.items() for value in values],
    )
    actual = dict(
        compute_group_medians(
            df.repartition(4), ["key"], ["value"], accuracy=accuracy
        ).collect()
    )
    assert actual == pytest.approx(
        {key: statistics.median(values) for key, values in groups.items()}, abs=1e-12
    )


@pytest.mark.parametrize(
    "plan", [history.type_transitions, gold.top_cities_per_country]
)
def test_window_group_limit_is_applied_before_shuffle(spark, data_dir, capsys, plan):
    physical_plan = get_physical_plan(plan(spark, data_dir / "sf0.001"), capsys)
    assert "WindowGroupLimit" in physical_plan and "Partial" in physical_plan


@pytest.mark.parametrize(
    "plan", [mappings.normalize_names, silver.conform_records, gold.resolve_run_day]
)
def test_row_level_transforms_avoid_python_udfs_and_shuffles(
    spark, data_dir, capsys, plan
):
    physical_plan = get_physical_plan(plan(spark, data_dir / "sf0.001"), capsys)
    assert "Python" not in physical_plan and "Exchange" not in physical_plan


def test_mapping_lookup_respects_broadcast_threshold(spark, data_dir, capsys):
    no_broadcast_session = spark_without_broadcast_joins(spark)
    broadcast_df, shuffled_df = (
        mappings.lookup_dimensions(session, data_dir / "sf0.001")
        for session in (spark, no_broadcast_session)
    )
    assert "Broadcast" in get_physical_plan(broadcast_df, capsys)
    assert "Broadcast" not in get_physical_plan(shuffled_df, capsys)
    assert to_multiset(broadcast_df) == to_multiset(shuffled_df)
