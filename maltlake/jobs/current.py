"""Tables maintained incrementally by merging one batch at a time.

Late-arriving rows mean a batch may be resubmitted with different content. Each table then merges it again; only
unchanged batches are skipped.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from maltlake.errors import LakeError
from maltlake.model import DIMENSIONS, RECORD_FIELDS
from maltlake.operators.calendar import BatchCalendar
from maltlake.operators.joins import null_safe_join
from maltlake.operators.snapshots import (
    DIRECTORY_SCHEMA,
    PERIOD_SCHEMA,
    extend_periods,
    merge_into_directory,
)
from maltlake.storage.gold import GoldTable
from maltlake.storage.versions import Fingerprints, VersionedTable, compute_fingerprints

log = logging.getLogger(__name__)

_RECORD_COLUMNS = ("record_id", *RECORD_FIELDS)


class CurrentDirectory:
    """The latest record for each id, with the batches in which it was first and last seen."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = VersionedTable(spark, folder, DIRECTORY_SCHEMA)

    def merge(self, records: DataFrame) -> list[date]:
        """Upsert new and changed batches (complete or late rows only), one commit each, and return their dates."""
        fingerprints = compute_fingerprints(records, _RECORD_COLUMNS)
        pending = self.table.unmerged(fingerprints)
        for batch in pending:
            batch_df = records.filter(F.col("batch") == batch)
            self.table.advance(
                merge_into_directory(self.table.current(), batch_df),
                {batch: fingerprints[batch]},
            )
        return pending

    def read(self) -> DataFrame:
        """Return the directory, flagging entries present in the latest batch as ``active``."""
        latest_batch = F.lit(max(self.table.merges(), default=None)).cast("date")
        return (
            self.table.current()
            .drop("record_id")
            .withColumn("active", F.col("last_batch") == latest_batch)
        )


class BreweryHistory:
    """SCD Type 2 history: one row for each period in which an id was present and its record was unchanged.

    Each commit stores the periods it closed plus all open periods. A closed period is rewritten only if the batch
    that closed it, or an earlier batch, changes.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = VersionedTable(spark, folder, f"{PERIOD_SCHEMA}, is_open boolean")

    def extend(self, records: DataFrame) -> list[date]:
        """Merge the new and changed batches of ``records`` in one commit and return all merged batch dates.

        A changed batch affects later ones, so ``records`` must contain that batch and all later batches in full.
        """
        fingerprints = compute_fingerprints(records, _RECORD_COLUMNS)
        pending = _get_batches_to_reprocess(self.table, fingerprints)
        if not pending:
            return []
        merges = self.table.merges()
        incomplete = [
            str(day)
            for day in pending
            if day in merges and fingerprints[day][0] < merges[day].rows
        ]
        if incomplete:
            raise LakeError(
                f"the history needs whole batches, but {incomplete} have fewer rows than were merged before"
            )
        prior_valid_to = F.when(F.col("valid_to") < pending[0], F.col("valid_to"))
        prior_periods = (
            self.read()
            .filter(F.col("valid_from") < pending[0])
            .withColumn("valid_to", prior_valid_to)
        )
        calendar = BatchCalendar(
            [day for day in merges if day < pending[0]][-1:] + pending
        )
        periods = extend_periods(
            prior_periods, records.filter(F.col("batch").isin(pending)), calendar
        )
        pending_fingerprints = {day: fingerprints[day] for day in pending}
        self.table.advance(
            periods.withColumn("is_open", F.col("valid_to").isNull()),
            pending_fingerprints,
            ["is_open"],
        )
        return pending

    def read(self) -> DataFrame:
        """Return all periods. ``valid_to`` is the first batch after a period, or null if the period is open."""
        current_versions = [
            f"{day} {merge.version}" for day, merge in self.table.merges().items()
        ]
        stored_df = self.table.read_numbered(self.table.numbers())
        closed_df = stored_df.filter(
            ~F.col("is_open")
            & F.concat_ws(" ", "valid_to", "version").isin(current_versions)
        )
        return (
            closed_df.drop("version")
            .unionByName(self.table.current().filter("is_open"))
            .drop("is_open")
        )

    def as_of(self, day: date) -> DataFrame:
        """Return a snapshot of the directory as of ``day``."""
        is_expired = F.coalesce(F.col("valid_to") <= day, F.lit(False))
        return self.read().filter((F.col("valid_from") <= day) & ~is_expired)


class CurrentGold:
    """A catalog table of the latest batch's counts, each with the batch that last changed it.

    A merge writes a new version and then points the catalog at it, so readers never see a partial batch.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str) -> None:
        keys_ddl = ", ".join(f"{key} string" for key in DIMENSIONS)
        self.table = VersionedTable(
            spark, folder, f"{keys_ddl}, count long, changed_batch date"
        )
        self.spark = spark
        self.name = name

    def merge(self, gold: GoldTable) -> dict[date, dict[str, int]]:
        """Merge gold from the first new or changed batch onward; return insert, update and delete counts per batch."""
        fingerprints = dict.fromkeys(gold.batches(), (0, "")) | compute_fingerprints(
            gold.read(), [*DIMENSIONS, "count"]
        )
        pending = _get_batches_to_reprocess(self.table, fingerprints)
        merge_metrics = {
            batch: self._merge_batch(gold.read(batch), batch, fingerprints)
            for batch in pending
        }
        if not self.table.numbers():
            self.table.advance(self.table.current(), {})
        self._register()
        return merge_metrics

    def _merge_batch(
        self, counts: DataFrame, batch: date, fingerprints: Fingerprints
    ) -> dict[str, int]:
        old_count = F.col("previous_count")
        new_count = F.col("count")
        prior_df = self.table.read(
            [
                merge.version
                for day, merge in self.table.merges().items()
                if day < batch
            ][-1:]
        )
        joined_df = null_safe_join(
            counts,
            prior_df.withColumnRenamed("count", "previous_count"),
            DIMENSIONS,
            "full",
        )
        observation = Observation()
        observed_df = joined_df.observe(
            observation,
            F.count_if(old_count.isNull()).alias("inserted"),
            F.count_if(old_count != new_count).alias("updated"),
            F.count_if(new_count.isNull()).alias("deleted"),
        )
        changed_batch = F.when(
            old_count == new_count, F.col("changed_batch")
        ).otherwise(F.lit(batch))
        merged_df = observed_df.filter(new_count.isNotNull()).withColumn(
            "changed_batch", changed_batch
        )
        self.table.advance(merged_df, {batch: fingerprints[batch]}, rewind=True)
        log.info("Merged %s into %s: %s", batch, self.name, observation.get)
        return observation.get

    def _register(self) -> None:
        location = self.table.path(self.table.numbers()[-1])
        if self.spark.catalog.tableExists(self.name):
            self.spark.sql(
                "ALTER TABLE IDENTIFIER(:name) SET LOCATION :path",
                {"name": self.name, "path": location},
            )
        else:
            self.spark.catalog.createTable(
                self.name, location, "parquet", self.table.schema
            )
        self.spark.catalog.refreshTable(self.name)


def _get_batches_to_reprocess(
    table: VersionedTable, fingerprints: Fingerprints
) -> list[date]:
    """Return the input batches from the first new or changed one onward, for a table that depends on batch order."""
    unmerged = table.unmerged(fingerprints)
    if not unmerged:
        return []
    missing_batches = [
        str(day)
        for day in table.merges()
        if day > unmerged[0] and day not in fingerprints
    ]
    if missing_batches:
        raise LakeError(
            f"batch {unmerged[0]} comes too late on its own; offer it together with {missing_batches}"
        )
    return sorted(day for day in fingerprints if day >= unmerged[0])
