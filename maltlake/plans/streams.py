"""Streaming queries that run until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maltlake.jobs.restore import mapping_layer, raw_layer, restore_lake
from maltlake.model import IDENTITY_FIELDS
from maltlake.operators.mappings import union_mappings, apply_mapped_values
from maltlake.sources.tables import read_table, stream_table
from maltlake.storage.mappings import MappingStore
from maltlake.storage.scratch import new_scratch_path
from maltlake.streaming.extraction import FetchErrorMonitor, RunCompletionTracker
from maltlake.streaming.mappings import MappingUpdateConsumer, SpellingTracker
from maltlake.streaming.silver import (
    GoldCountAggregator,
    RecordDeduplicator,
    PageIngestion,
    RecordRouter,
)


def stream_raw_to_silver(spark: SparkSession, tables: str) -> DataFrame:
    """Append records from incoming page files to the fact table, processing each file exactly once."""
    return PageIngestion(restore_lake(spark, tables, raw_layer)).catch_up().records()


def stream_dimension_updates(spark: SparkSession, tables: str) -> DataFrame:
    """Update the four dimension mapping tables as records arrive."""
    lake = restore_lake(spark, tables, mapping_layer)
    SpellingTracker(spark, new_scratch_path(spark), lake.mappings).drain(
        stream_table(spark, tables, "brewery_records")
    )
    return union_mappings(lake.mappings.read_all())


def stream_mapping_upserts(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert manual mapping updates as they arrive. A late-arriving update never overwrites a newer one."""
    consumer = MappingUpdateConsumer(spark, new_scratch_path(spark))
    return consumer.drain(stream_table(spark, tables, "mapping_updates")).entries.read()


def stream_dedup_most_complete(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate the stream, keeping the most complete record seen so far for each brewery."""
    deduplicator = RecordDeduplicator(spark, new_scratch_path(spark))
    return deduplicator.drain(
        stream_table(spark, tables, "brewery_records")
    ).kept.read()


def stream_gold_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Incrementally update each batch's brewery counts as records arrive."""
    aggregator = GoldCountAggregator(spark, new_scratch_path(spark))
    return aggregator.drain(
        stream_table(spark, tables, "brewery_records")
    ).counts.read()


def stream_lookup_and_reject(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the stored mappings to incoming records and route each to the accepted or rejected output."""
    stream_df = stream_table(spark, tables, "brewery_records")
    router = RecordRouter(
        spark, new_scratch_path(spark), MappingStore(spark, tables), stream_df.schema
    ).drain(stream_df)
    columns = ("record_id", "batch", *IDENTITY_FIELDS)
    accepted_df = router.accepted().select(*columns, F.lit(True).alias("accepted"))
    return accepted_df.unionByName(
        apply_mapped_values(router.rejected()).select(
            *columns, F.lit(False).alias("accepted")
        )
    )


def stream_fetch_error_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Count requests and failures in ten-minute windows, flagging windows with a high failure rate."""
    monitor = FetchErrorMonitor(spark, new_scratch_path(spark))
    return monitor.drain(stream_table(spark, tables, "api_responses")).windows()


def stream_run_completion(spark: SparkSession, tables: str) -> DataFrame:
    """Track API responses and mark each extraction run complete once all its pages have been fetched."""
    tracker = RunCompletionTracker(
        spark, new_scratch_path(spark), read_table(spark, tables, "extract_runs")
    )
    return tracker.drain(stream_table(spark, tables, "api_responses")).progress()
