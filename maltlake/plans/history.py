"""Plans that track changes to the brewery directory across weekly snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from maltlake.jobs.current import BreweryHistory, CurrentDirectory
from maltlake.operators import snapshots
from maltlake.sources.tables import read_table
from maltlake.storage.scratch import new_scratch_path


def compare_batches(spark: SparkSession, tables: str) -> DataFrame:
    """List the records added, removed or updated in each snapshot, along with the changed fields."""
    return snapshots.diff_batches(read_table(spark, tables, "brewery_records"))


def merge_current_directory(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert snapshots by ID into a current-state table, soft-deleting records that no longer appear."""
    directory = CurrentDirectory(spark, new_scratch_path(spark))
    directory.merge(read_table(spark, tables, "brewery_records"))
    return directory.read()


def brewery_history(spark: SparkSession, tables: str) -> DataFrame:
    """Store the snapshots as SCD Type 2 history to support point-in-time queries."""
    history = BreweryHistory(spark, new_scratch_path(spark))
    history.extend(read_table(spark, tables, "brewery_records"))
    return history.read()


def type_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """Count brewery type transitions, such as openings and closures."""
    return snapshots.count_type_transitions(
        read_table(spark, tables, "brewery_records")
    )
