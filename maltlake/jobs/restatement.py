"""Restate published batches to include late-arriving records."""

from __future__ import annotations

import logging
import operator
from collections.abc import Callable
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltlake.jobs.gold import build_gold
from maltlake.model import DETAIL_FIELDS, DIMENSIONS, RECORD_FIELDS
from maltlake.operators.conform import cast_fields, identifiable
from maltlake.operators.dedup import BREWERY_KEY, keep_most_complete
from maltlake.session import run_concurrently
from maltlake.storage.batches import LOCATION
from maltlake.storage.lake import DataLake
from maltlake.storage.scratch import temporary_tables
from maltlake.storage.versions import CommitLog

log = logging.getLogger(__name__)

_GROUP = ["batch", *DIMENSIONS]
_STORED = ["batch", "record_id", *RECORD_FIELDS]

# Maximum number of late brewery key hashes (8 bytes each) to broadcast. Above this, batches are deduplicated in full.
MAX_BROADCAST_BREWERIES = 1_000_000

# Files below this size are compacted with their partition's new rows, so that runs do not accumulate small files.
SMALL_FILE_BYTES = 128 * 1024


class Restatements:
    """Incrementally updates silver and gold from a growing table of records, and logs every published count.

    A run's log entry is committed last and stores each batch's record count and high-water mark. All earlier steps
    are idempotent, so an interrupted run can simply be retried.
    """

    def __init__(self, lake: DataLake) -> None:
        keys_ddl = ", ".join(f"{key} string" for key in DIMENSIONS)
        schema = f"batch date, {keys_ddl}, run_no int, count long, previous_count long, restated boolean"
        self.lake = lake
        self._log = CommitLog(lake.spark, f"{lake.root}/gold_log", schema, "run")

    def run(
        self, records: DataFrame, run_no: int, until: datetime | None = None
    ) -> list[date]:
        """Ingest records loaded since the last run and before ``until``, and return the affected batches.

        Run numbers must increase. A run that is already logged, or that finds no new records, is a no-op.
        """
        if run_no <= max(self._log.numbers(), default=0):
            return []
        eligible_df = (
            records if until is None else records.filter(F.col("loaded_at") < until)
        )
        progress = {
            date.fromisoformat(day): state
            for day, state in self._log.latest_note().items()
        }
        batch_stats = (
            eligible_df.groupBy("batch")
            .agg(F.count("*"), F.max(F.unix_micros("loaded_at")))
            .collect()
        )
        pending = {
            day: (count, last_loaded)
            for day, count, last_loaded in sorted(batch_stats)
            if count > progress.get(day, {}).get("records", 0)
        }
        if not pending:
            return []

        watermarks = {
            day: F.timestamp_micros(F.lit(progress[day]["last_loaded"]))
            for day in pending
            if day in progress
        }
        batch_filters = (
            (F.col("batch") == day)
            & (F.col("loaded_at") >= watermarks[day] if day in watermarks else True)
            for day in pending
        )
        stored_counts = self._absorb(
            eligible_df.filter(reduce(operator.or_, batch_filters)),
            list(pending),
            list(watermarks),
        )

        published = [day for day, state in progress.items() if state["breweries"]]
        changes = self._changed_counts(list(pending), run_no).withColumn(
            "restated", F.col("batch").isin(published)
        )
        for day, (count, last_loaded) in pending.items():
            progress[day] = {
                "records": count,
                "last_loaded": last_loaded,
                "breweries": stored_counts[day],
            }
        self._log.commit(
            run_no, changes, note={str(day): state for day, state in progress.items()}
        )
        log.info(
            "Run %d took in new records of %s", run_no, ", ".join(map(str, pending))
        )
        return list(pending)

    def changes(self) -> DataFrame:
        """Return every count inserted or updated by a run, flagged ``restated`` if its batch was already published."""
        return self._log.read(self._log.numbers())

    def gold_as_of(self, run_no: int) -> DataFrame:
        """Return the counts for all batches as of the end of run ``run_no``."""
        changes = self._log.read(
            [number for number in self._log.numbers() if number <= run_no]
        )
        return changes.groupBy(_GROUP).agg(F.max_by("count", "run_no").alias("count"))

    def _absorb(
        self, incoming_df: DataFrame, batches: list[date], known: list[date]
    ) -> dict[date, int]:
        """Update silver and gold for ``batches`` and return the brewery count per batch.

        The ``known`` batches were deduplicated by an earlier run and remain so unless rows were appended since.
        """
        lake = self.lake
        incremental_days = [day for day in known if lake.fact.is_ready(day)]
        full_merge_days = [day for day in batches if day not in incremental_days]

        def update_batches(
            merge: Callable[[DataFrame, list[date]], dict[date, int]], days: list[date]
        ) -> dict[date, int]:
            # One row group can hold a whole batch; rebalance to spread record normalization across all tasks.
            rebalanced_df = incoming_df.filter(F.col("batch").isin(days)).hint(
                "rebalance", "record_id"
            )
            stored_counts = merge(
                cast_fields(identifiable(rebalanced_df)).select(_STORED), days
            )
            build_gold(lake.spark, days, lake.fact.root, lake.gold.root)
            return stored_counts

        merge_plan = [
            (self._merge_into_silver, full_merge_days),
            (self._amend_silver, incremental_days),
        ]
        results = run_concurrently(
            lake.spark,
            [
                partial(update_batches, merge, days)
                for merge, days in merge_plan
                if days
            ],
        )
        return reduce(operator.or_, results)

    def _merge_into_silver(
        self, new: DataFrame, batches: list[date]
    ) -> dict[date, int]:
        return self.lake.fact.replace(
            _merge_most_complete(new, self.lake.fact.read(batches)), batches
        )

    def _amend_silver(self, late_df: DataFrame, batches: list[date]) -> dict[date, int]:
        """Upsert into deduplicated batches; in large files, only rows matching a late record are deduplicated again.

        Breweries are matched by key hash. A collision only adds an extra row to the exact deduplication.
        """
        fact = self.lake.fact
        key_hash = F.xxhash64(*BREWERY_KEY)
        stored_df = fact.read_located(batches)
        is_small_file = F.col("_file_size") < SMALL_FILE_BYTES
        small_files_df = stored_df.filter(is_small_file)
        large_files_df = stored_df.filter(~is_small_file)
        if not large_files_df.isEmpty():
            with temporary_tables(self.lake.spark) as materialize:
                late_hashes = materialize(
                    late_df.select(key_hash.alias("_hash")).distinct()
                )
                if late_hashes.count() <= MAX_BROADCAST_BREWERIES:
                    matched_df = materialize(
                        large_files_df.join(
                            F.broadcast(late_hashes), key_hash == F.col("_hash"), "semi"
                        )
                    )
                    merged_df = _merge_most_complete(
                        late_df, matched_df.union(small_files_df).drop(*LOCATION)
                    )
                    return fact.amend(
                        merged_df, batches, carried=large_files_df, without=matched_df
                    )
        return fact.replace(
            _merge_most_complete(late_df, stored_df.drop(*LOCATION)), batches
        )

    def _changed_counts(self, batches: list[date], run_no: int) -> DataFrame:
        prior_df = self.gold_as_of(run_no).filter(F.col("batch").isin(batches))
        joined_df = self.lake.gold.read(batches).join(
            prior_df.withColumnRenamed("count", "previous_count"), _GROUP, "left"
        )
        changed_df = joined_df.fillna({"previous_count": 0}).filter(
            F.col("count") != F.col("previous_count")
        )
        return changed_df.withColumn("run_no", F.lit(run_no))


def _merge_most_complete(new: DataFrame, stored: DataFrame) -> DataFrame:
    return keep_most_complete(
        new.unionByName(stored, True), ties=["record_id"], scored=DETAIL_FIELDS
    )
