import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from maltlake.errors import LakeError
from maltlake.jobs.chain import run_days
from maltlake.jobs.gold import build_gold, build_scheduled_gold
from maltlake.jobs.maintenance import deduplicate_batches
from maltlake.jobs.release import release_batches, served_batch
from maltlake.jobs.reports import Status
from tests.support import (
    RUN_CONTEXT_SCHEMA,
    DAY_1,
    DAY_2,
    DAY_3,
    DAY_4,
    SILVER_FACT_SCHEMA,
    NOON,
    entry,
    make_fact_row,
    land,
    local,
    table,
)

GOLD_TYPES = {
    "country": "string",
    "state": "string",
    "city": "string",
    "brewery_type": "string",
    "count": "int64",
}


def read_gold_table(lake, day):
    """Read a gold table without Spark, validate its schema and return (city, count) pairs."""
    gold_table = pq.read_table(
        local(lake.gold.root) / f"batch={day}" / "total.parquet", partitioning=None
    )
    assert {field.name: str(field.type) for field in gold_table.schema} == GOLD_TYPES
    return [(row["city"], row["count"]) for row in gold_table.to_pylist()]


def test_counts_are_sorted_descending_and_overwritten_on_rerun(spark, lake):
    cities = ["a", None, None, "", "", "", *"zzzz"]
    lake.fact.replace(
        table(
            spark,
            SILVER_FACT_SCHEMA,
            [make_fact_row("A", city=city) for city in cities],
        ),
        DAY_1,
    )
    [report] = build_gold(spark, DAY_1, lake.fact.root, lake.gold.root)
    assert (report.records, report.groups) == (10, 4)
    assert read_gold_table(lake, DAY_1) == [("z", 4), ("", 3), (None, 2), ("a", 1)]

    lake.fact.replace(table(spark, SILVER_FACT_SCHEMA, [make_fact_row("A")]), DAY_1)
    build_gold(spark, DAY_1, lake.fact.root, lake.gold.root)
    assert read_gold_table(lake, DAY_1) == [("campinas", 1)]


def test_gold_build_fails_until_batch_is_deduplicated(spark, lake):
    lake.fact.replace(
        table(spark, SILVER_FACT_SCHEMA, [make_fact_row("A")] * 2), DAY_1, ready=False
    )
    [report] = build_gold(spark, DAY_1, lake.fact.root, lake.gold.root)
    assert (
        report.status,
        "not marked ready" in report.reason,
        lake.gold.batches(),
    ) == (Status.FAILED, True, [])
    deduplicate_batches(spark, DAY_1, lake.fact.root)
    build_gold(spark, DAY_1, lake.fact.root, lake.gold.root)
    assert read_gold_table(lake, DAY_1) == [("campinas", 1)]


def test_truncated_batch_is_held_and_not_used_as_baseline(spark, lake):
    def write_batch(day, brewery_count, ready=True):
        lake.fact.replace(
            table(
                spark,
                SILVER_FACT_SCHEMA,
                [make_fact_row(str(n), day) for n in range(brewery_count)],
            ),
            day,
            ready=ready,
        )

    for day, brewery_count in ((DAY_1, 10), (DAY_2, 7), (DAY_3, 7)):
        write_batch(day, brewery_count)
    write_batch(DAY_4, 8, ready=False)
    assert [report.status for report in release_batches(spark, lake.root)] == [
        "built",
        "held",
        "held",
        "failed",
    ]
    assert (lake.gold.batches(), served_batch(lake.gold)) == ([DAY_1], DAY_1)

    lake.fact.mark_ready(DAY_4)
    release_batches(spark, lake.root)
    assert (served_batch(lake.gold, DAY_3), served_batch(lake.gold)) == (DAY_1, DAY_4)

    write_batch(DAY_4, 1)
    assert "1 breweries are under 4/5" in release_batches(spark, lake.root)[-1].reason
    assert (lake.gold.batches(), len(lake.fact.batches())) == ([DAY_1], 4)


def test_key_columns_are_validated_unless_batch_is_empty(spark, lake):
    for day, values in ((DAY_1, []), (DAY_2, [1])):
        local(lake.fact.path(day)).mkdir(parents=True)
        pq.write_table(
            pa.table({"other": pa.array(values, pa.int64())}),
            local(lake.fact.path(day)) / "0.parquet",
        )
    reports = build_gold(spark, [DAY_1, DAY_3], lake.fact.root, lake.gold.root)
    assert [report.status for report in reports] == [Status.EMPTY, Status.EMPTY]
    assert read_gold_table(lake, DAY_1) == read_gold_table(lake, DAY_3) == []
    with pytest.raises(LakeError, match="batch=2026-01-11 lacks"):
        build_gold(spark, DAY_2, lake.fact.root, lake.gold.root)


def test_failed_day_publishes_nothing_and_empty_day_publishes_empty_table(spark, lake):
    land(lake, DAY_1, [entry("A"), entry("A"), entry("a")])
    land(lake, DAY_2, [entry("A")], "[1]")
    land(lake, DAY_3, [])
    run_days(spark, [DAY_1, DAY_2, DAY_3], lake.root)
    assert lake.gold.batches() == [DAY_1, DAY_3]
    assert (read_gold_table(lake, DAY_1), read_gold_table(lake, DAY_3)) == (
        [("campinas", 2)],
        [],
    )


def test_scheduled_gold_writes_one_table_per_day_and_escapes_partition_paths(
    spark, lake
):
    lake.fact.replace(table(spark, SILVER_FACT_SCHEMA, [make_fact_row("A")]), DAY_1)
    contexts = [
        {"started_at": NOON, "ds": day}
        for day in (None, str(DAY_1), str(DAY_2), "/../a-b-..")
    ]
    runs_df = build_scheduled_gold(
        table(spark, RUN_CONTEXT_SCHEMA, contexts), lake.fact.root, lake.gold.root
    )
    assert sorted(runs_df.collect()) == [
        ("/../a-b-..", 1, 0, 0),
        (str(DAY_1), 2, 1, 1),
        (str(DAY_2), 1, 0, 0),
    ]
    assert read_gold_table(lake, DAY_1) == [("campinas", 1)]
    assert read_gold_table(lake, DAY_2) == read_gold_table(lake, "%2F..%2Fa-b-..") == []
