"""Queries that read and validate the raw JSON pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maltlake.jobs.extra_columns import unpivot_extra_columns, write_with_extra_columns
from maltlake.jobs.intake import read_raw_days
from maltlake.model import RECORD_FIELDS
from maltlake.operators import pages
from maltlake.operators.calendar import collect_distinct_dates
from maltlake.sources.tables import read_table
from maltlake.storage.raw import restore_raw_layer
from maltlake.storage.scratch import new_scratch_path


def scan_raw_day(spark: SparkSession, tables: str) -> DataFrame:
    """Read the latest run date as typed records, preserving strings such as postal codes verbatim."""
    raw_pages_df = read_table(spark, tables, "raw_pages")
    raw_dir = new_scratch_path(spark)
    latest_dates = collect_distinct_dates(raw_pages_df, "run_date")[-1:]
    restore_raw_layer(
        raw_pages_df.filter(F.col("run_date").isin(latest_dates)), raw_dir
    )
    records_df = read_raw_days(spark, latest_dates, raw_dir).records()
    return records_df.select("run_date", "file_name", "position", *RECORD_FIELDS)


def validate_raw_files(spark: SparkSession, tables: str) -> DataFrame:
    """Validate each page file and flag those that would fail ingestion for their run date."""
    return pages.validate_page_files(read_table(spark, tables, "raw_pages"))


def check_required_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Check that each group of ten page files has the five fields required by the silver layer."""
    return pages.validate_file_groups(read_table(spark, tables, "raw_pages"))


def carry_extra_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Write all records with one column per JSON key, then unpivot the columns outside the declared schema."""
    wide_df = write_with_extra_columns(
        read_table(spark, tables, "raw_pages"), f"{new_scratch_path(spark)}/records"
    )
    return unpivot_extra_columns(wide_df)


def raw_schema_drift(spark: SparkSession, tables: str) -> DataFrame:
    """List the fields and JSON types for each run date, flagging new combinations."""
    return pages.detect_schema_drift(read_table(spark, tables, "raw_pages"))


def raw_landing_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Count missing pages, late-arriving pages and leftover files for each run date."""
    return pages.find_landing_gaps(read_table(spark, tables, "raw_pages"))
