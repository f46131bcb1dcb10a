"""Streaming jobs that load the silver and gold layers."""

from __future__ import annotations

import json
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from maltlake.model import DIMENSIONS, RECORD_FIELDS
from maltlake.operators.conform import identifiable
from maltlake.operators.counts import count_rows
from maltlake.operators.dedup import (
    BREWERY_KEY,
    LINEAGE_COLUMNS,
    score_completeness,
    select_survivors,
)
from maltlake.operators.mappings import (
    ACCEPTED,
    REJECTED,
    route_records,
    apply_mapped_values,
)
from maltlake.operators.pages import decode_pages, filter_record_rows, page_files
from maltlake.session import run_concurrently, empty_table, flat_map_rows
from maltlake.sources.raw import (
    day_folders,
    is_incomplete,
    list_pages,
    raw_days,
    read_pages,
    stream_pages,
)
from maltlake.storage import files, swap
from maltlake.storage.lake import DataLake
from maltlake.storage.mappings import MappingStore
from maltlake.storage.scratch import temporary_tables
from maltlake.storage.versions import CommitLog
from maltlake.streaming.base import EpochLog, StreamJob, deduplicate_stream

_GROUP_COLUMNS = ", ".join(f"{column} string" for column in DIMENSIONS)
_FILE_KEY = ["run_date", "folder", "file_name"]
_FILE_SCHEMA = "run_date date, folder string, file_name string"


class PageIngestion(StreamJob):
    """Appends records from raw page files to the fact table as they land, ingesting each file exactly once.

    Duplicates are retained with their source file and position; ``deduplicate_batches`` removes them and marks
    a batch ready once its day has ended. Unreadable files are quarantined without blocking their batch.
    Load a lake with either this stream or ``build_silver``, not both: neither tracks the files the other has read.

    Two kinds of file require a backfill with ``sweep``: those whose names Spark's file source ignores, and pages
    deferred from an incomplete extraction, which the source does not emit again after a restart completes it.
    """

    def __init__(self, lake: DataLake) -> None:
        super().__init__(lake.spark, f"{lake.root}/streams/page_ingestion")
        self.lake = lake
        self._unreadable = EpochLog(
            self.spark, f"{self.folder}/unreadable", _FILE_SCHEMA
        )
        self._deferred = EpochLog(self.spark, f"{self.folder}/deferred", _FILE_SCHEMA)
        self._sweeps = CommitLog(self.spark, f"{self.folder}/sweeps", _FILE_SCHEMA)
        self._unreadable_swept = EpochLog(
            self.spark, f"{self.folder}/unreadable_swept", _FILE_SCHEMA
        )

    def catch_up(self, files_per_trigger: int = 100_000) -> Self:
        """Ingest the files that have landed in the lake's raw layer since the last call."""
        return self.drain(
            stream_pages(self.spark, self.lake.raw, files_per_trigger)
        ).sweep()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return decode_pages(stream_df)

    def store(self, batch_df: DataFrame, epoch: int) -> None:
        query_id = json.loads(files.read_bytes(f"{self.checkpoint}/metadata"))["id"]
        with temporary_tables(self.spark) as materialize_temp:
            decoded_df = materialize_temp(batch_df)
            folders_df = decoded_df.select("folder").distinct()
            incomplete_df = flat_map_rows(
                folders_df,
                lambda folder: [(folder,)] * is_incomplete(folder),
                "folder string",
            )
            # Commit the deferred files first and read them back, so a replayed micro-batch defers the same files.
            self._deferred.append(
                decoded_df.join(incomplete_df, "folder", "semi")
                .select(_FILE_KEY)
                .distinct(),
                epoch,
            )
            ready_df = decoded_df.join(self._deferred.read(), _FILE_KEY, "anti")
            self._deliver(ready_df, query_id, epoch, self._unreadable)

    def sweep(self) -> Self:
        """Backfill pending files from complete folders. Call this periodically alongside a long-running stream.

        Each sweep commits its file manifest first, so an interrupted sweep resumes with the same files.
        """
        for sweep_id in self._sweeps.numbers()[-1:]:
            self._deliver_sweep(sweep_id)
        with temporary_tables(self.spark) as materialize_temp:
            files_df = materialize_temp(self._listed())
            ready_df = materialize_temp(
                self._waiting(files_df).join(files_df, _FILE_KEY, "semi")
            )
            if not ready_df.isEmpty():
                sweep_id = len(self._sweeps.numbers())
                self._sweeps.commit(sweep_id, ready_df)
                self._deliver_sweep(sweep_id)
        return self

    def records(self) -> DataFrame:
        """Return the fact rows ingested by this stream, each with its source file and position."""
        empty_lineage_df = empty_table(self.spark, "file_name string, position int")
        fact_df = self.lake.fact.read().unionByName(
            empty_lineage_df, allowMissingColumns=True
        )
        return fact_df.filter(F.col("file_name").isNotNull()).select(
            "batch", *empty_lineage_df.columns, *RECORD_FIELDS
        )

    def unreadable_files(self) -> DataFrame:
        """Return the quarantined files. Zero-byte files are found by listing, as the file source never emits them."""
        empty_files_df = self._listed().filter(F.col("length") == 0).select(_FILE_KEY)
        quarantined_df = (
            self._unreadable.read()
            .union(self._unreadable_swept.read())
            .union(empty_files_df)
            .distinct()
        )
        return quarantined_df.select(F.col("run_date").alias("batch"), "file_name")

    def waiting_files(self) -> DataFrame:
        """Return the files that are pending a sweep or the completion of their extraction."""
        return self._waiting(self._listed()).select(
            F.col("run_date").alias("batch"), "file_name"
        )

    def _listed(self) -> DataFrame:
        return page_files(
            list_pages(
                day_folders(
                    self.spark, self.lake.raw, raw_days(self.spark, self.lake.raw)
                )
            )
        )

    def _waiting(self, files_df: DataFrame) -> DataFrame:
        hidden_df = files_df.filter(F.col("file_name").rlike(r"\A[_.]")).select(
            _FILE_KEY
        )
        return hidden_df.union(self._deferred.read()).join(
            self._sweeps.read(self._sweeps.numbers()), _FILE_KEY, "anti"
        )

    def _deliver_sweep(self, sweep_id: int) -> None:
        if not swap.is_ready(self._sweeps.path(sweep_id)):
            with temporary_tables(self.spark) as materialize_temp:
                decoded_df = materialize_temp(
                    decode_pages(read_pages(self._sweeps.read([sweep_id])))
                )
                self._deliver(decoded_df, "sweep", sweep_id, self._unreadable_swept)
            swap.mark_ready(self._sweeps.path(sweep_id))

    def _deliver(
        self,
        decoded_df: DataFrame,
        source_id: str,
        commit_id: int,
        unreadable_log: EpochLog,
    ) -> None:
        """Append the files' records to the fact table as one ``part``, ``commit_id``, and log unreadable files."""
        lineage = {"batch": F.col("run_date"), "part": F.lit(str(commit_id))}
        records_df = (
            identifiable(filter_record_rows(decoded_df))
            .withColumns(lineage)
            .select(*LINEAGE_COLUMNS, *RECORD_FIELDS)
        )
        run_concurrently(
            self.spark,
            [
                lambda: self.lake.fact.append(records_df, f"{source_id}-{commit_id}"),
                lambda: unreadable_log.append(
                    decoded_df.filter(~F.col("readable")), commit_id
                ),
            ],
        )


class RecordRouter(StreamJob):
    """Applies the stored mappings to incoming records and routes each to the accepted or rejected output.

    Mappings are reloaded for every micro-batch, so corrections take effect without a restart.
    Both outputs are partitions of the same commit, so every record is written to exactly one of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        mappings: MappingStore,
        record_schema: StructType,
    ) -> None:
        super().__init__(spark, folder)
        self.mappings = mappings
        schema = self._route(empty_table(spark, record_schema)).schema
        self._routed = EpochLog(
            spark, f"{self.folder}/records", schema, partition_by=["output"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def store(self, batch_df: DataFrame, epoch: int) -> None:
        self._routed.append(self._route(batch_df), epoch)

    def accepted(self) -> DataFrame:
        """Return the records that are valid for the silver layer, with mapped values applied."""
        return apply_mapped_values(self._output(ACCEPTED)).drop("reasons")

    def rejected(self) -> DataFrame:
        """Return the rejected records with their raw values, any mapped values, and rejection ``reasons``."""
        return self._output(REJECTED)

    def _output(self, name: str) -> DataFrame:
        return self._routed.read().filter(F.col("output") == name).drop("output")

    def _route(self, records_df: DataFrame) -> DataFrame:
        return route_records(records_df, self.mappings.read_all())


class RecordDeduplicator(StreamJob):
    """Deduplicates by batch and brewery, keeping the most complete record so far and an occurrence count."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = f"batch date, name string, {_GROUP_COLUMNS}, record_id long, completeness int, copies long"
        self.kept = EpochLog(
            spark,
            f"{self.folder}/kept",
            schema,
            lambda df: select_survivors(df, F.max("copies")),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return select_survivors(score_completeness(stream_df))

    def store(self, batch_df: DataFrame, epoch: int) -> None:
        self.kept.append(batch_df, epoch)


class GoldCountAggregator(StreamJob):
    """Incrementally counts breweries by batch, locality and type as records arrive."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.counts = EpochLog(
            spark,
            f"{self.folder}/counts",
            f"batch date, {_GROUP_COLUMNS}, count long",
            _merge_counts,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(identifiable(stream_df).select(*BREWERY_KEY))

    def store(self, batch_df: DataFrame, epoch: int) -> None:
        self.counts.append(count_rows(batch_df), epoch)


def _merge_counts(increments: DataFrame) -> DataFrame:
    return increments.groupBy("batch", *DIMENSIONS).agg(F.sum("count").alias("count"))
