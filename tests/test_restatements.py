"""Tests for late-arriving records and mapping corrections, including crash recovery."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from maltlake.jobs import restatement
from maltlake.jobs.corrections import CorrectableLake
from maltlake.jobs.restatement import Restatements
from maltlake.storage.lake import DataLake
from maltlake.storage.parquet import copy_excluding_rows
from tests.support import (
    DAY_1,
    DAY_2,
    NOON,
    MAPPING_UPDATE_SCHEMA,
    SimulatedCrash,
    to_multiset,
    entry,
    read_files,
    records,
    inject_crash_at_rename,
    table,
)

MAPPING_ENTRY_SCHEMA = "dimension string, original string, normalized string"


def test_late_records_restate_only_affected_batch(spark, lake, monkeypatch):
    on_time_records = [entry("A"), entry("B", batch=DAY_2)]
    late_records = [
        entry("A", phone="1"),
        entry("C"),
        entry("D", city="Other"),
        entry(None),
    ]
    loaded_at = F.when(F.col("record_id") < len(on_time_records), NOON).otherwise(
        NOON + timedelta(days=16)
    )
    records_df = records(spark, on_time_records + late_records).withColumn(
        "loaded_at", loaded_at
    )
    assert Restatements(lake).run(records_df, 1, until=NOON + timedelta(days=16)) == [
        DAY_1,
        DAY_2,
    ]
    day_2_files = [read_files(layer.path(DAY_2)) for layer in (lake.fact, lake.gold)]

    inject_crash_at_rename(monkeypatch, 0, below="gold_log/run=")
    with pytest.raises(SimulatedCrash):
        Restatements(lake).run(records_df, 2)
    restarted_job = Restatements(lake)
    assert restarted_job.run(records_df, 2) == [DAY_1]
    assert to_multiset(lake.fact.read(DAY_1), "name", "phone") == {
        ("A", "1"): 1,
        ("C", None): 1,
        ("D", None): 1,
    }
    assert sorted(
        restarted_job.changes().drop("country", "state", "brewery_type").collect()
    ) == [
        (DAY_1, "campinas", 1, 1, 0, False),
        (DAY_1, "campinas", 2, 2, 1, True),
        (DAY_1, "other", 2, 1, 0, True),
        (DAY_2, "campinas", 1, 1, 0, False),
    ]
    assert to_multiset(restarted_job.gold_as_of(1), "batch", "count") == {
        (DAY_1, 1): 1,
        (DAY_2, 1): 1,
    }
    assert to_multiset(restarted_job.gold_as_of(2)) == to_multiset(lake.gold.read())
    assert [
        read_files(layer.path(DAY_2)) for layer in (lake.fact, lake.gold)
    ] == day_2_files

    files_before_rerun = read_files(lake.root)
    assert restarted_job.run(records_df, 2) == restarted_job.run(records_df, 3) == []
    assert read_files(lake.root) == files_before_rerun


@pytest.mark.parametrize(("limit", "compared_rows"), [(10, 7), (1, 305)])
def test_late_records_are_deduplicated_against_matching_breweries_only(
    spark, tmp_path, monkeypatch, limit, compared_rows
):
    monkeypatch.setattr(restatement, "SMALL_FILE_BYTES", 0, raising=False)
    monkeypatch.setattr(restatement, "MAX_BROADCAST_BREWERIES", limit, raising=False)
    lake = DataLake(spark, tmp_path / "a lake+100%")
    on_time_records = [
        *(entry(f"N{i}", phone="1") for i in range(299)),
        entry("Alone", state="Bahia"),
    ]
    on_time_records += [entry("Calm", state="???"), entry(None)]
    late_records = [
        entry("N7", phone="2", street="s"),
        entry("N8"),
        entry("Alone", state="Bahia", phone="3"),
        entry("New"),
    ]
    records_df = records(spark, on_time_records + late_records).withColumn(
        "loaded_at", F.timestamp_seconds("record_id")
    )
    Restatements(lake).run(
        records_df.filter(F.col("record_id") < len(on_time_records)), 1
    )
    columns = lake.fact.read().columns
    dedup_input_counts = []
    deduplicate = restatement.keep_most_complete

    def count_and_deduplicate(df, **options):
        dedup_input_counts.append(df.count())
        return deduplicate(df, **options)

    monkeypatch.setattr(restatement, "keep_most_complete", count_and_deduplicate)
    inject_crash_at_rename(monkeypatch, 0, below="/fact/batch=")
    inject_crash_at_rename(monkeypatch, 0, below="gold_log/run=")
    for _ in range(2):
        with pytest.raises(SimulatedCrash):
            Restatements(lake).run(records_df, 2)
    assert dedup_input_counts == [compared_rows] * 2
    assert Restatements(lake).run(records_df, 2) == [DAY_1]

    expected = [(f"N{i}", "sao_paulo", "2" if i == 7 else "1") for i in range(299)]
    expected += [
        ("Alone", "bahia", "3"),
        ("Calm", "", None),
        ("New", "sao_paulo", None),
    ]
    assert to_multiset(lake.fact.read(), "name", "state", "phone") == dict.fromkeys(
        expected, 1
    )
    assert lake.fact.read().columns == columns
    restated_df = Restatements(lake).changes().filter("restated")
    assert to_multiset(restated_df, "state", "previous_count", "count") == {
        ("sao_paulo", 299, 300): 1
    }


def test_copy_excluding_rows_preserves_types_and_checksums(spark, tmp_path):
    df = spark.range(70_000, numPartitions=1).withColumn(
        "seen_at", F.timestamp_seconds("id")
    )
    df.write.parquet(str(tmp_path / "stored"))
    source_path = next((tmp_path / "stored").glob("*.parquet"))
    copy_path = tmp_path / "copy.parquet"
    excluded_indices = [69_999, 0, 65_536]
    assert (
        copy_excluding_rows(source_path.as_uri(), copy_path.as_uri(), excluded_indices)
        == 69_997
    )
    assert to_multiset(spark.read.parquet(str(copy_path))) == to_multiset(
        df.filter(~F.col("id").isin(excluded_indices))
    )

    # Flip one bit to simulate file corruption.
    corrupted_bytes = bytearray(copy_path.read_bytes())
    corrupted_bytes[1_000] ^= 1
    copy_path.write_bytes(corrupted_bytes)
    with pytest.raises(OSError, match="CRC"):
        copy_excluding_rows(
            copy_path.as_uri(), (tmp_path / "again.parquet").as_uri(), [1]
        )


def test_corrections_recover_rejects_and_split_former_duplicates(
    spark, lake, monkeypatch
):
    city_mappings = [
        ("city", "Campinas", "c"),
        ("city", "Campos", "c"),
        ("city", "Moved", "old"),
        ("city", "Calm", "calm"),
    ]
    other_mappings = [
        ("country", "Brasil", "br"),
        ("state", "São Paulo", "sp"),
        ("brewery_type", "Micro", "m"),
    ]
    lake.mappings.upsert_entries(
        table(spark, MAPPING_ENTRY_SCHEMA, city_mappings + other_mappings)
    )
    cities = ["Campinas", "Campos", "Moved", "Found", "Found", "Lost"]
    job = CorrectableLake(lake)
    job.load(
        records(
            spark,
            [
                *(entry("A", city=city) for city in cities),
                entry("A", city="Calm", batch=DAY_2),
            ],
        )
    )
    day_2_files = [
        read_files(layer.path(DAY_2)) for layer in (job.ledger, lake.fact, lake.gold)
    ]

    changes = [("Campos", "apart"), ("Moved", "new"), ("Found", "found")]
    updates_df = table(
        spark,
        MAPPING_UPDATE_SCHEMA,
        [
            (update_id, NOON, "city", *change)
            for update_id, change in enumerate(changes)
        ],
    )
    assert sorted(
        job.correct(updates_df)
        .select("city", "old_count", "new_count", "recovered")
        .collect()
    ) == [
        ("apart", 0, 1, 0),
        ("c", 1, 1, 0),
        ("calm", 1, 1, 0),
        ("found", 0, 1, 2),
        ("new", 0, 1, 0),
        ("old", 1, 0, 0),
    ]
    assert to_multiset(job.rejects(), "city", "reasons") == {
        ("Lost", "city:unmapped"): 1
    }
    files_before_rerun = read_files(lake.root)
    job.correct(updates_df)
    assert read_files(lake.root) == files_before_rerun

    final_update_df = table(
        spark, MAPPING_UPDATE_SCHEMA, [(9, NOON, "city", "Lost", "last")]
    )
    inject_crash_at_rename(monkeypatch, 0, below="/gold/")
    with pytest.raises(SimulatedCrash):
        job.correct(final_update_df)
    job.correct(final_update_df)
    assert to_multiset(lake.gold.read(DAY_1), "city") == {
        (city,): 1 for city in ("apart", "c", "found", "last", "new")
    }
    assert [
        read_files(layer.path(DAY_2)) for layer in (job.ledger, lake.fact, lake.gold)
    ] == day_2_files
