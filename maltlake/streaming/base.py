"""Shared streaming infrastructure: query startup and exactly-once micro-batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from maltlake.storage import files, swap
from maltlake.storage.versions import CommitLog

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = Lock()


class StreamJob(ABC):
    """Base class for a resumable streaming query that stores its checkpoint and tables in ``folder``."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)
        self.checkpoint = f"{self.folder}/checkpoint"

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def store(self, batch_df: DataFrame, epoch: int) -> None:
        """Write one micro-batch. Must be idempotent, since an epoch may be replayed after a restart."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``'1 minute'``, or with ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store)
        )
        with _use_rocksdb_state_store(self.spark):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )

    def drain(self, stream_df: DataFrame) -> Self:
        """Process all currently available input and block until the query terminates."""
        self.start(stream_df).awaitTermination()
        return self


class EpochLog:
    """A log-structured table with one folder per micro-batch, so only changes are written.

    ``merge`` combines a key's rows across epochs at read time; each epoch has at most one row per key.
    Every ``snapshot_every`` epochs, the log is compacted into a snapshot from which later reads start.

    With ``merge``, a snapshot contains the full table. Without it the table is append-only, and compaction is
    size-tiered in powers of two: n epochs are read from log(n) folders, and each row is rewritten log(n) times.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        snapshot_every: int = 50,
        partition_by: Sequence[str] = (),
    ) -> None:
        self._epochs = CommitLog(spark, root, schema, "epoch")
        self._snapshots = CommitLog(spark, f"{root}/_snapshots", schema, "epoch")
        self._merge = merge
        self._snapshot_every = snapshot_every
        self._partition_by = partition_by

    def append(self, batch_df: DataFrame, epoch: int) -> None:
        """Append a micro-batch unless its epoch was already committed before a restart."""
        if self._epochs.has(epoch) or epoch <= max(
            self._snapshots.numbers(), default=-1
        ):
            # The micro-batch must still be evaluated so that Spark commits the state for this epoch.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._epochs.commit(epoch, batch_df, self._partition_by)
        if (epoch + 1) % self._snapshot_every == 0 and epoch > max(
            self._snapshots.numbers(), default=-1
        ):
            self._compact(epoch)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the table as of the last committed micro-batch, optionally filtered to the keys in ``keys_df``."""
        snapshots, epochs = self._in_use()
        return self._combine(snapshots, epochs, keys_df)

    def _combine(
        self,
        snapshots: Sequence[int],
        epochs: Sequence[int],
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        df = self._epochs.read(epochs).unionByName(self._snapshots.read(snapshots))
        if keys_df is not None:
            df = df.join(keys_df, keys_df.columns, "semi")
        return (
            self._merge(df) if self._merge and len(epochs) + len(snapshots) > 1 else df
        )

    def _in_use(self) -> tuple[list[int], list[int]]:
        """Return the IDs of the snapshots and epochs that make up the current table."""
        snapshots = self._snapshots.latest_note().get("snapshots", [])
        return snapshots, [
            epoch
            for epoch in self._epochs.numbers()
            if epoch > max(snapshots, default=-1)
        ]

    def _compact(self, epoch: int) -> None:
        """Write a snapshot and archive the commits made obsolete by the previous one.

        Archiving lags by one compaction because readers may still have been using those commits.
        """
        snapshots, epochs = self._in_use()
        for commit_log, active_ids in (
            (self._snapshots, snapshots),
            (self._epochs, epochs),
        ):
            for commit_id in set(commit_log.numbers()) - set(active_ids):
                swap.withdraw(commit_log.path(commit_id))
        num_retained = (
            0 if self._merge else ((epoch + 1) // self._snapshot_every).bit_count() - 1
        )
        metadata = {"snapshots": [*snapshots[:num_retained], epoch]}
        self._snapshots.commit(
            epoch,
            self._combine(snapshots[num_retained:], epochs),
            self._partition_by,
            metadata,
        )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    A single ``dropDuplicates`` would shuffle every duplicate of a hot row to one task. To avoid that skew, rows are
    first deduplicated per input partition, so at most one copy per partition reaches the global deduplication.
    """
    partition_deduped_df = stream_df.withColumn(
        "_source", F.spark_partition_id()
    ).dropDuplicates()
    return partition_deduped_df.drop("_source").dropDuplicates()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the RocksDB state store defaults that the user has not overridden.

    Queries read these settings only at startup, and the lock ensures that they start one at a time.
    """
    with _query_start_lock:
        unset_keys = [
            key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
