"""Storage for the lookup tables that map original values to normalised values."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from maltlake.errors import LakeError, require_columns
from maltlake.model import DIMENSIONS
from maltlake.operators.mappings import (
    ENTRY_KEY,
    mapped_name,
    merge_mapping,
    split_mappings,
    union_mappings,
)
from maltlake.session import run_concurrently, empty_table
from maltlake.storage import files, swap, trees
from maltlake.storage.parquet import read_table_layouts
from maltlake.storage.scratch import temporary_tables

log = logging.getLogger(__name__)


class MappingStore:
    """One table ``<root>/dim_<column>.parquet`` per column, with the columns ``<column>`` and ``<column>_norm``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)

    def path(self, column: str) -> str:
        """Return the path of the mapping table for ``column``."""
        return f"{self.root}/dim_{column}.parquet"

    def read(self, column: str) -> DataFrame:
        """Read the mapping for ``column``. Raise if it is missing, is unreadable or lacks a required column."""
        stored_df = self._stored(column)
        if stored_df is None:
            raise LakeError(f"there is no mapping at {self.path(column)}")
        require_columns(stored_df, (column, mapped_name(column)), f"dim_{column}")
        return _select_mapping_columns(stored_df, column)

    def read_all(self, columns: Sequence[str] = DIMENSIONS) -> dict[str, DataFrame]:
        """Read the mappings for ``columns``, keyed by column name."""
        return {column: self.read(column) for column in columns}

    def current(self, column: str) -> DataFrame:
        """Return the mapping to upsert into, or an empty DataFrame if it is missing or lacks a required column."""
        stored_df = self._stored(column)
        if stored_df is not None:
            if {column, mapped_name(column)} <= set(stored_df.columns):
                return _select_mapping_columns(stored_df, column)
            log.warning(
                "%s has the columns %s and will be replaced",
                self.path(column),
                stored_df.columns,
            )
        return empty_table(self.spark, "original string, normalized string").toDF(
            column, mapped_name(column)
        )

    def save(self, column: str, mapping_df: DataFrame) -> int:
        """Overwrite the mapping for ``column``, sorted by original value, and return its row count."""
        observation = Observation()
        with swap.staging_folder(self.root) as staging:
            sorted_df = _select_mapping_columns(mapping_df, column).orderBy(column)
            sorted_df.observe(observation, F.count("*").alias("entries")).write.parquet(
                f"{staging}/mapping"
            )
            swap.swap_in(
                f"{staging}/mapping",
                self.path(column),
                partial(trees.move_folder, self.spark),
            )
        row_count = observation.get["entries"]
        log.info("Saved %d entries to %s", row_count, self.path(column))
        return row_count

    def upsert(self, column: str, updates_df: DataFrame) -> int:
        """Upsert ``updates_df`` (one row per original value) into the mapping and return the resulting row count."""
        return self.save(
            column, merge_mapping(self.current(column), updates_df, column)
        )

    def save_all(self, mappings: Mapping[str, DataFrame]) -> dict[str, int]:
        """Overwrite several mappings concurrently and return their row counts, keyed by column name."""
        save_tasks = [
            partial(self.save, column, mapping_df)
            for column, mapping_df in mappings.items()
        ]
        return dict(
            zip(mappings, run_concurrently(self.spark, save_tasks), strict=True)
        )

    def upsert_entries(self, df: DataFrame) -> dict[str, int]:
        """Upsert ``(dimension, original, normalized)`` rows into all four mappings and return their row counts.

        ``df`` is scanned once, and existing mappings with no changes are not rewritten.
        """
        current = {column: self.current(column) for column in DIMENSIONS}
        stored_df = union_mappings(current).withColumnRenamed("normalized", "old")
        union_df = stored_df.dropna().unionByName(
            df.select(*ENTRY_KEY, "normalized").dropna(), allowMissingColumns=True
        )
        merged_df = union_df.groupBy(*ENTRY_KEY).agg(
            F.coalesce(F.max("normalized"), F.max("old")).alias("normalized"),
            F.max("old").alias("old"),
        )
        is_changed = ~F.col("normalized").eqNullSafe(F.col("old"))
        observation = Observation()
        count_exprs = (
            F.count_if(F.col("dimension") == column).alias(column)
            for column in DIMENSIONS
        )
        changed_dims = F.collect_set(F.when(is_changed, F.col("dimension"))).alias(
            "changed"
        )
        with temporary_tables(self.spark) as materialize:
            merged_df, stats = (
                materialize(merged_df.observe(observation, changed_dims, *count_exprs)),
                observation.get,
            )
            stale = [
                column
                for column in DIMENSIONS
                if column in stats["changed"] or not current[column].inputFiles()
            ]
            self.save_all(split_mappings(merged_df, stale))
        return {column: stats[column] for column in DIMENSIONS}

    def _stored(self, column: str) -> DataFrame | None:
        layout = (
            path := swap.resolve_current_path(self.path(column))
        ) and read_table_layouts(self.spark, [path]).get(path)
        return self.spark.read.schema(layout.schema).parquet(path) if layout else None


def _select_mapping_columns(mapping_df: DataFrame, column: str) -> DataFrame:
    return mapping_df.select(
        [F.col(name).cast("string") for name in (column, mapped_name(column))]
    )
