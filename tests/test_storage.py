import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from maltlake.errors import LakeError
from maltlake.jobs.gold import build_gold
from maltlake.jobs.maintenance import compact_batches, deduplicate_batches
from maltlake.storage import files, trees
from maltlake.storage.batches import normalize_days
from maltlake.storage.scratch import checkpoint, materialize, get_checkpoint_folder
from tests.support import (
    DAY_1,
    DAY_2,
    SILVER_FACT_SCHEMA,
    SimulatedCrash,
    to_multiset,
    make_fact_row,
    read_files,
    local,
    get_physical_plan,
    inject_crash_at_rename,
    table,
)


@pytest.fixture(params=["in the job", "in tasks"])
def anywhere(request, monkeypatch):
    """Run a test twice: with file operations on the driver (few files) and in Spark tasks (many files)."""
    if request.param == "in tasks":
        monkeypatch.setattr(trees, "MAX_FILES_WITHOUT_TASKS", 0)


def write_fact_file(lake, row, *extra_partition_cols):
    pq.write_to_dataset(
        pa.Table.from_pylist([row]),
        local(lake.fact.root),
        ["batch", "country", "state", *extra_partition_cols],
    )


def test_partition_values_round_trip(spark, lake):
    values = [None, "", " ", "07", "7", "1e3", "a/b", "a=b%20", "é", "x" * 500]
    values += ["__empty__", "__HIVE_DEFAULT_PARTITION__"]
    df = table(
        spark,
        SILVER_FACT_SCHEMA,
        [
            make_fact_row("A", country=value, state=value, part="010")
            for value in values
        ],
    )
    assert lake.fact.replace(df, DAY_1) == {DAY_1: len(values)}
    assert lake.fact.read().dtypes == df.dtypes
    assert to_multiset(lake.fact.read()) == to_multiset(df)
    for value in (None, "", "07", "a/b"):
        assert to_multiset(lake.fact.read_country(DAY_1, value), "state") == {
            (value,): 1
        }


def test_read_country_prunes_partitions_and_columns(spark, lake, capsys):
    rows = [
        make_fact_row("A"),
        make_fact_row("B", country="zembla"),
        make_fact_row("C", DAY_2),
    ]
    lake.fact.replace(table(spark, SILVER_FACT_SCHEMA, rows), [DAY_1, DAY_2])
    for partition_dir in (
        lake.fact.path(DAY_2),
        f"{lake.fact.path(DAY_1)}/country=zembla",
    ):
        for path in local(partition_dir).rglob("*.parquet"):
            path.write_text("damaged on purpose")
    pruned_df = lake.fact.read_country(DAY_1, "brasil").select("name")
    assert pruned_df.collect() == [("A",)]
    assert "ReadSchema: struct<name:string>" in get_physical_plan(pruned_df, capsys)


def test_missing_batch_reads_as_empty_dataframe(spark, lake):
    assert lake.fact.read(DAY_1).collect() == []
    assert lake.fact.read(DAY_1).dtypes == table(spark, SILVER_FACT_SCHEMA, []).dtypes


def test_reads_pyarrow_dataset_partitioned_by_part(lake):
    states = ["07", "", None, "a+b/c%"]
    arrow_table = pa.Table.from_pylist(
        [make_fact_row("A", str(DAY_1), state=state, part="10") for state in states]
    )
    pq.write_to_dataset(
        arrow_table, local(lake.fact.root), ["batch", "country", "state", "part"]
    )
    assert to_multiset(lake.fact.read(), "batch", "state", "part") == {
        (DAY_1, state, "10"): 1 for state in states
    }


@pytest.mark.usefixtures("anywhere")
def test_compaction_and_deduplication_preserve_merged_schema(spark, lake):
    for row in (
        make_fact_row("A"),
        make_fact_row("A", phone="1"),
        make_fact_row("B", rating="5"),
    ):
        write_fact_file(lake, row)
    compact_batches(spark, DAY_1, lake.fact.root)
    most_complete_rows = {("A", "1", None): 1, ("B", None, "5"): 1}
    assert to_multiset(
        lake.fact.read(), "name", "phone", "rating"
    ) == most_complete_rows | {("A", None, None): 1}
    deduplicate_batches(spark, DAY_1, lake.fact.root)
    assert (
        to_multiset(lake.fact.read(), "name", "phone", "rating") == most_complete_rows
    )


def test_reads_files_with_mixed_partition_layouts(lake):
    write_fact_file(lake, make_fact_row("A", part="10"), "part")
    write_fact_file(lake, make_fact_row("B", part="20"))
    assert to_multiset(lake.fact.read(), "name", "part") == {
        ("A", "10"): 1,
        ("B", "20"): 1,
    }


def test_build_gold_reads_each_parquet_footer_once(lake, monkeypatch):
    for name in "AB":
        write_fact_file(lake, make_fact_row(name))
    lake.fact.mark_ready(DAY_1)
    opened_files = []
    read_footer = files.parquet_schema
    monkeypatch.setattr(
        files,
        "parquet_schema",
        lambda file: opened_files.append(file) or read_footer(file),
    )
    (report,) = build_gold(lake.spark, DAY_1, lake.fact.root, lake.gold.root)
    assert report.records == 2
    assert sorted(opened_files) == sorted(files.walk(lake.fact.root))


def test_rejects_dropped_columns_and_conflicting_column_types(lake):
    write_fact_file(lake, make_fact_row("A", rating="5"))
    with pytest.raises(LakeError, match=r"lack the stored columns \['rating'\]"):
        lake.fact.replace(lake.fact.read().drop("rating"), DAY_1, keep_columns=True)
    write_fact_file(lake, make_fact_row("B", rating=5))
    with pytest.raises(LakeError, match="rating both as"):
        lake.fact.read()


@pytest.mark.usefixtures("anywhere")
def test_append_adds_rows_to_existing_batch(spark, lake):
    lake.fact.replace(table(spark, SILVER_FACT_SCHEMA, [make_fact_row("first")]), DAY_1)
    for _ in range(2):
        lake.fact.append(
            table(
                spark,
                SILVER_FACT_SCHEMA,
                [make_fact_row("second"), make_fact_row("third", state="other")],
            ),
            "late",
        )
    assert to_multiset(lake.fact.read(), "name") == {
        ("first",): 1,
        ("second",): 1,
        ("third",): 1,
    }


@pytest.mark.usefixtures("anywhere")
def test_move_folder_moves_files_individually_on_object_stores(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "FLAT_STORES", ("local",))
    contents = {"a/b/1": b"1", "a/2": b"2", "_READY": b""}
    root = tmp_path.as_uri()
    for name, content in contents.items():
        files.write_bytes(f"{root}/from/{name}", content)
    trees.move_folder(spark, f"{root}/from", f"{root}/to")
    assert (read_files(f"{root}/from"), read_files(f"{root}/to")) == ({}, contents)


@pytest.mark.parametrize("rename", range(4))
def test_batch_replace_is_atomic_on_crash(spark, lake, monkeypatch, rename):
    old_df = table(
        spark,
        SILVER_FACT_SCHEMA,
        [make_fact_row("old"), make_fact_row("old", state="other")],
    )
    new_df = table(spark, SILVER_FACT_SCHEMA, [make_fact_row("new")])
    lake.fact.replace(old_df, DAY_1)
    inject_crash_at_rename(monkeypatch, rename)
    with pytest.raises(SimulatedCrash):
        lake.fact.replace(new_df, DAY_1)
    assert to_multiset(lake.fact.read()) in (to_multiset(old_df), to_multiset(new_df))
    lake.fact.replace(new_df, DAY_1)
    assert to_multiset(lake.fact.read()) == to_multiset(new_df)


@pytest.mark.parametrize("rename", range(3))
def test_mapping_upsert_preserves_existing_entries_on_crash(
    spark, lake, monkeypatch, rename
):
    lake.mappings.save(
        "city", table(spark, "city string, city_norm string", [("Old", "o")])
    )
    updates_df = table(spark, "city string, city_norm string", [("New", "n")])
    inject_crash_at_rename(monkeypatch, rename)
    with pytest.raises(SimulatedCrash):
        lake.mappings.upsert("city", updates_df)
    assert ("Old", "o") in lake.mappings.read("city").collect()
    assert lake.mappings.upsert("city", updates_df) == 2


@pytest.mark.parametrize("rename", range(3))
def test_append_is_idempotent_after_crash(spark, lake, monkeypatch, rename):
    lake.fact.append(table(spark, SILVER_FACT_SCHEMA, [make_fact_row("first")]), "one")
    df = table(
        spark,
        SILVER_FACT_SCHEMA,
        [make_fact_row("second"), make_fact_row("third", DAY_2)],
    )
    inject_crash_at_rename(monkeypatch, rename)
    with pytest.raises(SimulatedCrash):
        lake.fact.append(df, "two")
    for _ in range(2):
        lake.fact.append(df, "two")
    assert to_multiset(lake.fact.read(), "name") == {
        ("first",): 1,
        ("second",): 1,
        ("third",): 1,
    }


def test_append_clears_ready_marker_unless_replayed(spark, lake):
    df = table(spark, SILVER_FACT_SCHEMA, [make_fact_row("A")])
    lake.fact.replace(df, DAY_1)
    lake.fact.append(df, "late")
    assert not lake.fact.is_ready(DAY_1)
    lake.fact.replace(df, DAY_1)
    lake.fact.append(df, "late")
    assert lake.fact.is_ready(DAY_1)


def test_write_failure_or_row_count_mismatch_preserves_existing_data(spark, lake):
    lake.fact.replace(table(spark, SILVER_FACT_SCHEMA, [make_fact_row("A")]), DAY_1)
    files_before = read_files(lake.fact.root)
    with pytest.raises(PySparkException):
        lake.fact.replace(
            lake.fact.read().withColumn("id", F.raise_error("name").cast("string")),
            DAY_1,
        )
    with pytest.raises(LakeError, match="1 rows instead of 2"):
        lake.fact.replace(lake.fact.read(), DAY_1, expected_rows={DAY_1: 2})
    assert read_files(lake.fact.root) == files_before


def test_native_spark_reader_returns_only_current_version(spark, lake):
    for name in ("old", "new"):
        lake.fact.replace(
            table(spark, SILVER_FACT_SCHEMA, [make_fact_row(name)]), DAY_1
        )
    assert to_multiset(spark.read.parquet(lake.fact.root), "name") == {("new",): 1}


def test_intermediate_results_are_written_to_checkpoint_folder(spark):
    assert all(
        path.startswith(get_checkpoint_folder(spark))
        for path in materialize(spark.range(3)).inputFiles()
    )
    assert checkpoint(spark.range(3)).count() == 3


def test_normalize_days_sorts_deduplicates_and_validates_dates():
    assert normalize_days([DAY_2, "2026-01-04", DAY_1]) == [DAY_1, DAY_2]
    with pytest.raises(LakeError, match="2026-02-30"):
        normalize_days("2026-02-30")
