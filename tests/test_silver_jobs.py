import math
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from maltlake.errors import LakeError
from maltlake.jobs.maintenance import (
    compact_batches,
    deduplicate_batches,
    get_partition_stats,
)
from maltlake.jobs.reports import Status
from maltlake.jobs.silver import FactOptions, backfill, build_silver
from maltlake.operators.dedup import keep_most_complete
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    DAY_4,
    SILVER_FACT_SCHEMA,
    to_multiset,
    entry,
    make_fact_row,
    read_files,
    land,
    local,
    table,
)

PAGES = [
    [entry("A"), entry(None), entry("B", country="Россия")],
    [entry("A", city="CAMPINAS", phone="007")],
]


def test_build_report_row_counts_reconcile(spark, lake):
    land(lake, DAY_1, *PAGES)
    [report] = build_silver(spark, DAY_1, lake.root, FactOptions(files_per_group=1))
    assert (
        report.files,
        report.records,
        report.rejected,
        report.removed,
        report.stored,
    ) == (2, 4, 1, 1, 2)
    stored_rows = to_multiset(lake.fact.read(), "name", "country", "phone", "part")
    assert stored_rows == {("A", "brasil", "007", "1"): 1, ("B", "", None, "0"): 1}
    assert lake.fact.is_ready(DAY_1)


def test_extra_fields_are_preserved_and_count_towards_completeness(spark, lake):
    land(lake, DAY_1, [entry("A"), entry("A", rating=4.5)])
    build_silver(spark, DAY_1, lake.root, FactOptions(extra_fields=["rating"]))
    assert to_multiset(lake.fact.read(), "name", "rating") == {("A", "4.5"): 1}


def test_undeclared_keys_are_detected_and_count_towards_completeness(spark, lake):
    land(
        lake,
        DAY_1,
        [
            entry("A", phone="1", rating=None),
            entry("A", rating=4.5, Name=[1], part="own"),
        ],
    )
    land(lake, DAY_2, [entry("B", verified=True)])
    for day in (DAY_1, DAY_2):
        build_silver(spark, day, lake.root, FactOptions(keep_undeclared=True))
    assert to_multiset(
        lake.fact.read(),
        "name",
        "phone",
        "part",
        "rating",
        "key__name",
        "key_part",
        "verified",
    ) == {
        ("A", None, "0", "4.5", "[1]", "own", None): 1,
        ("B", None, "0", None, None, None, "true"): 1,
    }


def test_rerun_overwrites_batch_only_on_success(spark, lake):
    days = [DAY_1, DAY_2, DAY_3, DAY_4]
    lake.fact.replace(
        table(
            spark,
            SILVER_FACT_SCHEMA,
            [make_fact_row("old", day, country="gone") for day in days],
        ),
        days,
    )
    files_before = [read_files(lake.fact.path(day)) for day in days[1:]]
    land(lake, DAY_1, [entry("new")])
    land(lake, DAY_2, [entry("new")], "")
    land(lake, DAY_3, [{"name": "placeless"}])
    reports = build_silver(spark, days, lake.root)
    assert [report.status for report in reports] == [
        Status.BUILT,
        Status.FAILED,
        Status.FAILED,
        Status.EMPTY,
    ]
    assert "'city'" in reports[2].reason
    assert [path.name for path in local(lake.fact.path(DAY_1)).glob("country=*")] == [
        "country=brasil"
    ]
    assert [read_files(lake.fact.path(day)) for day in days[1:]] == files_before


def test_backfill_builds_only_incomplete_batches(spark, lake):
    lake.fact.replace(
        table(spark, SILVER_FACT_SCHEMA, [make_fact_row("finished")]), DAY_1
    )
    lake.fact.replace(
        table(spark, SILVER_FACT_SCHEMA, [make_fact_row("half", DAY_3)]),
        DAY_3,
        ready=False,
    )
    for day, page in (
        (DAY_1, [entry("unused")]),
        (DAY_2, "<html>"),
        (DAY_3, [entry("whole")]),
    ):
        land(lake, day, page)
    assert [report.status for report in backfill(spark, lake.root)] == [
        Status.KEPT,
        Status.FAILED,
        Status.BUILT,
    ]
    files_before = read_files(lake.fact.root)
    assert [report.status for report in backfill(spark, lake.root)] == [
        Status.KEPT,
        Status.FAILED,
        Status.KEPT,
    ]
    assert read_files(lake.fact.root) == files_before
    assert to_multiset(lake.fact.read(), "name") == {("finished",): 1, ("whole",): 1}


def test_deduplication_keeps_most_complete_row_intact(spark):
    rng = random.Random(1)
    field_values = {
        "phone": [None, "", "1"],
        "street": [None, "a", "b"],
        "latitude": [None, math.nan, 1.0],
    }
    rows = [
        make_fact_row(
            rng.choice([None, "", *"abcdefgh"]),
            id=f"{i:03d}",
            part=rng.choice(["20", "100"]),
        )
        | {field: rng.choice(values) for field, values in field_values.items()}
        for i in range(60)
    ]
    expected_id_by_name = {}
    for row in sorted(
        rows,
        key=lambda row: (
            sum(row[field] in (None, math.nan) for field in field_values),
            row["part"],
        ),
    ):
        expected_id_by_name.setdefault(row["name"], row["id"])
    deduplicated_df = keep_most_complete(
        table(spark, SILVER_FACT_SCHEMA, rows).repartition(3), ties=["part"]
    )
    assert to_multiset(deduplicated_df, "name", "id") == dict.fromkeys(
        expected_id_by_name.items(), 1
    )
    assert to_multiset(
        keep_most_complete(deduplicated_df, ties=["part"])
    ) == to_multiset(deduplicated_df)


def test_deduplication_warns_when_only_key_columns_exist(spark, caplog):
    assert (
        keep_most_complete(
            table(spark, "name string", [("A",), ("A",), (None,), (None,)]), ["name"]
        ).count()
        == 2
    )
    assert "No column is left to measure completeness" in caplog.text


def test_deduplication_removes_emptied_partitions_and_preserves_other_batches(
    spark, lake
):
    rows = [
        make_fact_row("A", part="10", phone="1"),
        make_fact_row("A"),
        make_fact_row("B", DAY_2),
        make_fact_row("B", DAY_2),
    ]
    pq.write_to_dataset(
        pa.Table.from_pylist(rows),
        local(lake.fact.root),
        ["batch", "country", "state", "part"],
    )
    day_2_files = read_files(lake.fact.path(DAY_2))
    report, missing_batch_report = deduplicate_batches(
        spark, [DAY_1, DAY_3], lake.fact.root
    )
    assert (
        report.records,
        report.stored,
        report.removed,
        missing_batch_report.status,
    ) == (2, 1, 1, Status.EMPTY)
    assert to_multiset(lake.fact.read(DAY_1), "part", "phone") == {("10", "1"): 1}
    assert len(list(local(lake.fact.path(DAY_1)).rglob("*.parquet"))) == 1
    assert read_files(lake.fact.path(DAY_2)) == day_2_files
    assert lake.fact.row_counts([DAY_1, DAY_2]) == {DAY_1: 1, DAY_2: 2}


def test_deduplication_error_reports_batch_and_missing_columns(spark, lake):
    lake.fact.replace(
        table(spark, SILVER_FACT_SCHEMA, [make_fact_row("A")]).drop("city"), DAY_1
    )
    with pytest.raises(
        LakeError, match=r"batch=2026-01-04 lacks the columns \['city'\]"
    ):
        deduplicate_batches(spark, DAY_1, lake.fact.root)


def test_compaction_merges_small_files_and_splits_skewed_partition(spark, lake):
    df = table(
        spark,
        SILVER_FACT_SCHEMA,
        [
            make_fact_row(str(n), state="hot" if n % 4 else f"s{n % 24}")
            for n in range(400)
        ],
    )
    lake.fact.replace(df.repartition(4), DAY_1, ready=False, shuffle=False)
    compact_batches(spark, DAY_1, lake.fact.root, rows_per_file=20)
    partition_dirs = local(lake.fact.path(DAY_1)).glob("*/state=*")
    file_counts = {
        partition_dir.name: len(list(partition_dir.glob("*.parquet")))
        for partition_dir in partition_dirs
    }
    assert {
        f"state={row['state']}": row["file_count"]
        for row in get_partition_stats(lake.fact).collect()
    } == file_counts
    assert file_counts.pop("state=hot") > 1
    assert list(file_counts.values()) == [1] * 6
    assert to_multiset(lake.fact.read()) == to_multiset(df)
    assert not lake.fact.is_ready(DAY_1)
