"""Propagate mapping corrections to the stored silver and gold batches."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltlake.jobs.gold import build_gold
from maltlake.model import DETAIL_FIELDS, DIMENSIONS, RECORD_FIELDS
from maltlake.operators.calendar import collect_distinct_dates
from maltlake.operators.conform import cast_fields
from maltlake.operators.counts import count_rows
from maltlake.operators.dedup import keep_most_complete
from maltlake.operators.mapping_updates import winning_updates
from maltlake.operators.mappings import (
    ACCEPTED,
    ENTRY_KEY,
    REJECTED,
    mapped_name,
    route_records,
    union_mappings,
    apply_mapped_values,
)
from maltlake.storage.batches import BatchTable, Days
from maltlake.storage.lake import DataLake
from maltlake.storage.scratch import materialize, temporary_tables

log = logging.getLogger(__name__)

_RECORD_COLUMNS = ["batch", "record_id", *RECORD_FIELDS]
_APPLIED_MAPPING_SCHEMA = "struct<dimension: string, original: string, applied: string>"


class CorrectableLake:
    """A data lake that stores a ledger of every record's raw and mapped values alongside silver.

    Silver alone is not enough to apply corrections, as it drops raw values, rejected records and duplicates. A ledger
    batch is marked ready only after its silver and gold are written, so the next call completes an interrupted batch.
    """

    def __init__(self, lake: DataLake) -> None:
        string_fields_ddl = ", ".join(
            f"{name} string"
            for name in (*RECORD_FIELDS, *map(mapped_name, DIMENSIONS), "reasons")
        )
        schema = f"batch date, record_id long, {string_fields_ddl}, was_rejected boolean, output string"
        self.lake = lake
        self.ledger = BatchTable(
            lake.spark, f"{lake.root}/silver/ledger", schema, ["output"]
        )

    def load(self, records_df: DataFrame) -> None:
        """Write the batches in ``records_df`` to the ledger, silver and gold using the current mappings."""
        self._store(
            records_df.select(_RECORD_COLUMNS).withColumn("was_rejected", F.lit(False)),
            collect_distinct_dates(records_df),
        )

    def correct(self, updates_df: DataFrame) -> DataFrame:
        """Upsert manual mapping updates and rebuild only the affected batches.

        Returns one row per batch and group, with the ``old_count`` and ``new_count`` in gold and the number of
        previously rejected records that were ``recovered``.
        """
        self.lake.mappings.upsert_entries(winning_updates(updates_df))
        affected_batches = self._outdated_batches()
        log.info(
            "The corrections affect %d of %d batches",
            len(affected_batches),
            len(self.ledger.batches()),
        )
        with temporary_tables(self.lake.spark) as materialize_temp:
            old_counts_df = materialize_temp(
                self.lake.gold.read().withColumnRenamed("count", "old_count")
            )
            was_rejected = (F.col("output") == REJECTED).alias("was_rejected")
            self._store(
                self.ledger.read(affected_batches).select(
                    *_RECORD_COLUMNS, was_rejected
                ),
                affected_batches,
            )
            new_counts_df = self.lake.gold.read().withColumnRenamed(
                "count", "new_count"
            )
            recovered_df = count_rows(
                self._accepted(affected_batches).filter("was_rejected"),
                measure="recovered",
            )
            grouped = (
                old_counts_df.unionByName(new_counts_df, True)
                .unionByName(recovered_df, True)
                .groupBy("batch", *DIMENSIONS)
            )
            sum_exprs = (
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("old_count", "new_count", "recovered")
            )
            return materialize(grouped.agg(*sum_exprs))

    def rejects(self, batches: Days | None = None) -> DataFrame:
        """Return the records rejected from silver for a missing name or mapping, with raw values and ``reasons``."""
        return (
            self.ledger.read(batches)
            .filter(F.col("output") == REJECTED)
            .select(*_RECORD_COLUMNS, "reasons")
        )

    def _accepted(self, batches: Sequence[date]) -> DataFrame:
        return apply_mapped_values(
            self.ledger.read(batches).filter(F.col("output") == ACCEPTED)
        )

    def _outdated_batches(self) -> list[date]:
        """Return the batches that are incomplete or whose mapped values differ from the current mappings."""
        mapping_structs = (
            F.struct(F.lit(column), column, mapped_name(column)).cast(
                _APPLIED_MAPPING_SCHEMA
            )
            for column in DIMENSIONS
        )
        applied_df = (
            self.ledger.read()
            .select("batch", F.inline(F.array(*mapping_structs)))
            .distinct()
        )
        joined_df = applied_df.join(
            union_mappings(self.lake.mappings.read_all()), list(ENTRY_KEY), "left"
        )
        outdated_batches = collect_distinct_dates(
            joined_df.filter(~F.col("applied").eqNullSafe(F.col("normalized")))
        )
        return [
            day
            for day in self.ledger.batches()
            if day in outdated_batches or not self.ledger.is_ready(day)
        ]

    def _store(self, records_df: DataFrame, batches: Sequence[date]) -> None:
        routed_df = route_records(records_df, self.lake.mappings.read_all()).select(
            self.ledger.schema.names
        )
        self.ledger.replace(routed_df, batches, ready=False, shuffle=False)
        accepted_df = cast_fields(self._accepted(batches).select(_RECORD_COLUMNS))
        deduplicated_df = keep_most_complete(
            accepted_df, ties=["record_id"], scored=DETAIL_FIELDS
        )
        for batch, row_count in self.lake.fact.replace(
            deduplicated_df, batches
        ).items():
            if not row_count:
                self.lake.fact.withdraw(batch)
        build_gold(self.lake.spark, batches, self.lake.fact.root, self.lake.gold.root)
        for batch in batches:
            self.ledger.mark_ready(batch)
