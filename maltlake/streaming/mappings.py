"""Streaming jobs that keep mappings up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from maltlake.operators.mapping_updates import UPDATE_SCHEMA, winning_updates
from maltlake.operators.mappings import build_normalized_entries, spellings
from maltlake.storage.mappings import MappingStore
from maltlake.streaming.base import EpochLog, StreamJob


class SpellingTracker(StreamJob):
    """Upserts the raw spellings from incoming records, with their normalized values, into the stored mappings.

    The mappings serve as the job's state. A mapping is rewritten only when a micro-batch changes it, which quickly
    becomes rare. Replaying a micro-batch is idempotent.
    """

    def __init__(
        self, spark: SparkSession, folder: str, mappings: MappingStore
    ) -> None:
        super().__init__(spark, folder)
        self.mappings = mappings

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return spellings(stream_df)

    def store(self, batch_df: DataFrame, epoch: int) -> None:
        self.mappings.upsert_entries(build_normalized_entries(batch_df))


class MappingUpdateConsumer(StreamJob):
    """Applies manual mapping updates as they arrive. Late or duplicate updates never overwrite newer ones."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.entries = EpochLog(
            spark, f"{self.folder}/entries", UPDATE_SCHEMA, winning_updates
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return winning_updates(stream_df)

    def store(self, batch_df: DataFrame, epoch: int) -> None:
        self.entries.append(batch_df, epoch)
