"""Streaming tests with out-of-order micro-batches and a crash between the sink write and the checkpoint commit."""

import json
import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from maltlake.jobs.maintenance import deduplicate_batches, get_partition_stats
from maltlake.jobs.restore import mapping_layer
from maltlake.operators.mapping_updates import UPDATE_SCHEMA, winning_updates
from maltlake.operators.mappings import union_mappings
from maltlake.sources.tables import read_table, stream_table
from maltlake.storage.mappings import MappingStore
from maltlake.storage.raw import INCOMPLETE_MARKER, restore_raw_layer
from maltlake.streaming.base import EpochLog
from maltlake.streaming.extraction import FetchErrorMonitor, RunCompletionTracker
from maltlake.streaming.mappings import MappingUpdateConsumer, SpellingTracker
from maltlake.streaming.silver import (
    GoldCountAggregator,
    RecordDeduplicator,
    PageIngestion,
    RecordRouter,
)
from tests.support import (
    RESPONSES_SCHEMA,
    DAY_1,
    DAY_2,
    SILVER_FACT_SCHEMA,
    NOON,
    SimulatedCrash,
    make_response_row,
    to_multiset,
    entry,
    make_fact_row,
    land,
    run_reference_sql,
    inject_crash_at_rename,
    table,
)


@pytest.fixture
def tables(data_dir):
    return data_dir / "sf0.01"


@pytest.fixture
def feed(spark, tables, tmp_path):
    """Return a function that runs a job on a table in three micro-batches, crashing and restarting on the second."""

    def run_with_restart(make_job, table_name):
        arrow_table = pq.read_table(tables / f"{table_name}.parquet")
        shuffled_indices = random.Random(11).sample(
            range(arrow_table.num_rows), arrow_table.num_rows
        )
        (tmp_path / f"{table_name}.parquet").mkdir()
        for file_index in range(3):
            pq.write_table(
                arrow_table.take(shuffled_indices[file_index::3]),
                tmp_path / f"{table_name}.parquet" / f"{file_index}.parquet",
            )
        stream_df = stream_table(spark, tmp_path, table_name, files_per_trigger=1)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            crash_after_epoch(make_job(), epoch=1).drain(stream_df)
        return make_job().drain(stream_df)

    return run_with_restart


def crash_after_epoch(job, epoch):
    original_store = job.store

    def store_and_crash(batch_df, current_epoch):
        original_store(batch_df, current_epoch)
        if current_epoch == epoch:
            raise RuntimeError("stopped for the test")

    job.store = store_and_crash
    return job


def test_spelling_tracker_matches_reference(spark, lake, tables, tmp_path, feed):
    mapping_layer(lake, tables)
    feed(
        lambda: SpellingTracker(spark, tmp_path / "job", lake.mappings),
        "brewery_records",
    )
    assert to_multiset(union_mappings(lake.mappings.read_all())) == to_multiset(
        run_reference_sql("stream_dimension_updates", tables)
    )


def test_mapping_updates_match_reference(spark, tables, tmp_path, feed):
    job = feed(
        lambda: MappingUpdateConsumer(spark, tmp_path / "job"), "mapping_updates"
    )
    assert to_multiset(job.entries.read()) == to_multiset(
        run_reference_sql("stream_mapping_upserts", tables)
    )


def test_deduplicated_records_match_reference(spark, tables, tmp_path, feed):
    job = feed(lambda: RecordDeduplicator(spark, tmp_path / "job"), "brewery_records")
    assert to_multiset(job.kept.read()) == to_multiset(
        run_reference_sql("stream_dedup_most_complete", tables)
    )


def test_gold_counts_match_reference(spark, tables, tmp_path, feed):
    job = feed(lambda: GoldCountAggregator(spark, tmp_path / "job"), "brewery_records")
    assert to_multiset(job.counts.read()) == to_multiset(
        run_reference_sql("stream_gold_counts", tables)
    )


def test_error_windows_match_reference(spark, tables, tmp_path, feed):
    job = feed(lambda: FetchErrorMonitor(spark, tmp_path / "job"), "api_responses")
    assert to_multiset(job.windows()) == to_multiset(
        run_reference_sql("stream_fetch_error_windows", tables)
    )


def test_each_record_is_routed_to_exactly_one_output(spark, tables, tmp_path, feed):
    schema = read_table(spark, tables, "brewery_records").schema
    job = feed(
        lambda: RecordRouter(
            spark, tmp_path / "job", MappingStore(spark, tables), schema
        ),
        "brewery_records",
    )
    expected = run_reference_sql("stream_lookup_and_reject", tables).to_pylist()
    assert to_multiset(job.accepted(), "record_id") == {
        (row["record_id"],): 1 for row in expected if row["accepted"]
    }
    assert to_multiset(job.rejected(), "record_id") == {
        (row["record_id"],): 1 for row in expected if not row["accepted"]
    }


def test_each_complete_run_is_signalled_once(spark, tables, tmp_path, feed):
    runs_df = read_table(spark, tables, "extract_runs")
    job = feed(
        lambda: RunCompletionTracker(spark, tmp_path / "job", runs_df), "api_responses"
    )
    expected = run_reference_sql("stream_run_completion", tables)
    assert to_multiset(job.progress()) == to_multiset(expected)
    assert to_multiset(job.signals.read(), "run_id") == {
        (row["run_id"],): 1 for row in expected.to_pylist() if row["attempt"]
    }


def test_each_page_file_is_ingested_once(spark, lake):
    land(lake, DAY_2, [entry("A"), entry(None)], [entry("A")], "<html>", "")
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        crash_after_epoch(PageIngestion(lake), epoch=0).catch_up(files_per_trigger=2)
    PageIngestion(lake).catch_up()
    land(lake, DAY_1, [entry("late")])
    job = PageIngestion(lake).catch_up()
    assert to_multiset(job.records(), "batch", "name") == {
        (DAY_2, "A"): 2,
        (DAY_1, "late"): 1,
    }
    assert sorted(job.unreadable_files().collect()) == [
        (DAY_2, f"breweries_page_00{page}.json") for page in (3, 4)
    ]
    [report] = deduplicate_batches(spark, DAY_2, lake.fact.root)
    assert (report.records, report.stored) == (2, 1)


def test_hidden_page_files_are_appended_to_existing_batch_once(
    spark, lake, monkeypatch
):
    lake.fact.replace(
        table(spark, SILVER_FACT_SCHEMA, [make_fact_row("stored")]), DAY_1
    )
    raw_dir = land(lake, DAY_1, [entry("A")])
    for name, content in (
        ("_b.json", [entry("B")]),
        (".c.json", [entry("C")]),
        ("_bad.json", {}),
    ):
        (raw_dir / name).write_text(json.dumps(content))
    with monkeypatch.context() as patch:
        inject_crash_at_rename(patch, 0, below="_deliveries/sweep")
        with pytest.raises(SimulatedCrash):
            PageIngestion(lake).catch_up()
    job = PageIngestion(lake).catch_up().sweep()
    assert to_multiset(job.records(), "name") == {("A",): 1, ("B",): 1, ("C",): 1}
    assert job.unreadable_files().collect() == [(DAY_1, "_bad.json")]


def test_ingestion_is_deferred_until_incomplete_extraction_is_rerun(spark, lake):
    (land(lake, DAY_1, [entry("first try")]) / INCOMPLETE_MARKER).touch()
    job = PageIngestion(lake).catch_up()
    assert job.records().collect() == job.unreadable_files().collect() == []
    assert job.waiting_files().collect() == [(DAY_1, "breweries_page_001.json")]

    pages = [
        (DAY_1, f"breweries_page_00{page}.json", json.dumps([entry(f"page {page}")]))
        for page in (1, 2)
    ]
    restore_raw_layer(
        table(spark, "run_date date, file_name string, content string", pages), lake.raw
    )
    assert to_multiset(job.catch_up().records(), "name") == {
        ("page 1",): 1,
        ("page 2",): 1,
    }
    assert job.waiting_files().collect() == []
    assert to_multiset(get_partition_stats(lake.fact), "row_count", "file_count") == {
        (2, 2): 1
    }


def test_running_stream_updates_window_on_late_response(spark, tmp_path):
    def append_responses(*responses):
        table(spark, RESPONSES_SCHEMA, responses).write.mode("append").parquet(
            str(tmp_path / "answers.parquet")
        )

    append_responses(
        make_response_row(1, 1, 1),
        make_response_row(1, 1, 2, requested_at=NOON + timedelta(days=30)),
    )
    job = FetchErrorMonitor(spark, tmp_path / "job")
    query = job.start(
        stream_table(spark, tmp_path, "answers"), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert (NOON, 1, 0, 10, False) in to_multiset(job.windows())
        append_responses(
            make_response_row(1, 1, 1), make_response_row(2, 1, 1, status=503)
        )
        query.processAllAvailable()
        assert (NOON, 2, 1, 10, True) in to_multiset(job.windows())
    finally:
        query.stop()


def test_epoch_log_snapshots_preserve_read_results(spark, tmp_path):
    log = EpochLog(spark, tmp_path, UPDATE_SCHEMA, winning_updates, snapshot_every=2)
    for epoch, (update_id, expected_id) in enumerate([(5, 5), (3, 3), (4, 3), (1, 1)]):
        log.append(
            table(spark, UPDATE_SCHEMA, [("city", "A", "a", NOON, update_id)]), epoch
        )
        assert to_multiset(log.read(), "update_id") == {(expected_id,): 1}
    assert all("_snapshots" in path for path in log.read().inputFiles())


def test_append_only_epoch_log_is_compacted(spark, tmp_path):
    log = EpochLog(spark, tmp_path, "id long", snapshot_every=2)
    for epoch in [*range(13), 12, 3]:
        log.append(spark.range(epoch, epoch + 1, numPartitions=1), epoch)
    assert to_multiset(log.read()) == {(epoch,): 1 for epoch in range(13)}
    assert len({path.rpartition("/")[0] for path in log.read().inputFiles()}) == 3
    assert len(list(tmp_path.glob("epoch=*"))) == 3
