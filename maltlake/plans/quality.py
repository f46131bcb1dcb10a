"""Plans for data quality checks and profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from maltlake.jobs.quality import IdSketches, Quarantine, write_run_metrics
from maltlake.operators import counts, locations, profiles, snapshots
from maltlake.sources.tables import read_mappings, read_table
from maltlake.storage.scratch import new_scratch_path


def quarantine_incomplete_records(spark: SparkSession, tables: str) -> DataFrame:
    """Store records that pass silver validation, quarantine the rest, and return the rejected records with reasons."""
    records = read_table(spark, tables, "brewery_records")
    quarantine = Quarantine(spark, new_scratch_path(spark), records.schema)
    quarantine.sort_out(records, read_mappings(spark, tables))
    return quarantine.rejected().select("record_id", "batch", "id", "reasons")


def run_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Count the rejected, duplicate and retained records in each batch."""
    return write_run_metrics(
        read_table(spark, tables, "brewery_records"), new_scratch_path(spark)
    ).read()


def completeness_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the per-batch distribution of the completeness scores used for deduplication."""
    return profiles.compute_completeness_distribution(
        read_table(spark, tables, "brewery_records")
    )


def field_fill_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Profile every field of every batch: nulls, blanks, distinct values and the longest value."""
    return profiles.profile_fields(read_table(spark, tables, "brewery_records"))


def volume_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Flag countries whose row count changes by more than 20%, for example after an incomplete run."""
    return counts.compute_volume_changes(read_table(spark, tables, "silver_fact"))


def arrival_delay_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Report each batch's cumulative arrivals by days of delay, to help decide when gold counts are reliable."""
    return profiles.compute_arrival_delays(read_table(spark, tables, "brewery_records"))


def repeated_id_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Find duplicate IDs within each batch, distinguishing exact duplicates from conflicting versions."""
    return snapshots.find_duplicate_ids(read_table(spark, tables, "brewery_records"))


def coordinate_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Flag coordinates that are out of range, zero or far from their city."""
    return locations.find_implausible_points(read_table(spark, tables, "silver_fact"))


def approx_distinct_breweries(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate per-batch and cumulative distinct ID counts for each country from stored sketches."""
    sketches = IdSketches(spark, new_scratch_path(spark))
    sketches.add(read_table(spark, tables, "silver_fact"))
    return sketches.estimates()


def approx_frequent_localities(spark: SparkSession, tables: str) -> DataFrame:
    """Find localities with at least 1% of the records, which cause partition skew."""
    frequent_localities = profiles.find_frequent_localities(
        read_table(spark, tables, "brewery_records")
    )
    return frequent_localities.withColumnRenamed("records", "estimated_records")
