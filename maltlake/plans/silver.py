"""Queries that build, repair and read the silver fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maltlake.jobs.maintenance import deduplicate_batches
from maltlake.jobs.reports import Status, get_days_with_status
from maltlake.jobs.restore import fact_layer, mapping_layer, raw_layer, restore_lake
from maltlake.jobs.silver import FactOptions, backfill, build_fact, build_silver
from maltlake.model import DETAIL_FIELDS, RECORD_FIELDS
from maltlake.operators.calendar import collect_distinct_dates
from maltlake.operators.conform import cast_fields, conform
from maltlake.operators.counts import count_rows, summarize_countries
from maltlake.operators.dedup import BREWERY_KEY, completeness, keep_most_complete
from maltlake.operators.undeclared import non_null_field_entries, list_extra_columns
from maltlake.session import empty_table, create_small_dataframe
from maltlake.sources.raw import raw_days
from maltlake.sources.tables import read_table
from maltlake.storage.fact import PARTITION_COLUMNS, FactTable
from maltlake.storage.scratch import new_scratch_path


def conform_records(spark: SparkSession, tables: str) -> DataFrame:
    """Cast raw records to the silver schema, preserving strings and converting coordinates to numbers or null."""
    return conform(
        read_table(spark, tables, "brewery_records").select("record_id", *RECORD_FIELDS)
    )


def build_silver_fact(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the existing mappings to raw records, reject incomplete records and write the fact table."""
    lake = restore_lake(spark, tables, raw_layer, mapping_layer)
    build_fact(spark, raw_days(spark, lake.raw), lake.root)
    return lake.fact.read()


def deduplicate_silver_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate each stored batch in place, keeping the most complete row per brewery."""
    lake = restore_lake(spark, tables, fact_layer)
    deduplicate_batches(spark, lake.fact.batches(), lake.fact.root)
    fact_df = lake.fact.read()
    return fact_df.withColumn("completeness", completeness(fact_df))


def dedup_identity_only(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate a fact table that has only key columns, with no detail fields to score for completeness."""
    return keep_most_complete(
        read_table(spark, tables, "silver_fact").select(*BREWERY_KEY)
    )


def raw_to_silver(spark: SparkSession, tables: str) -> DataFrame:
    """Build silver batches from raw data: update the mappings, apply them and deduplicate the records."""
    lake = restore_lake(spark, tables, raw_layer, mapping_layer)
    build_silver(spark, raw_days(spark, lake.raw), lake.root)
    return lake.fact.read().drop("part")


def silver_with_extra_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Build silver with a column per undeclared field and return each record with its non-null extras unpivoted."""
    lake = restore_lake(spark, tables, raw_layer, mapping_layer)
    build_silver(
        spark, raw_days(spark, lake.raw), lake.root, FactOptions(keep_undeclared=True)
    )
    fact_df = lake.fact.read().unionByName(
        empty_table(spark, "file_name string, position int"), True
    )
    base_cols = ["batch", "file_name", "position", *RECORD_FIELDS]
    extra_cols = list_extra_columns(fact_df)
    score = completeness(fact_df, [*DETAIL_FIELDS, *extra_cols])
    scored_df = fact_df.select(
        *base_cols,
        score.alias("completeness"),
        non_null_field_entries(extra_cols).alias("members"),
    )
    return scored_df.select(*base_cols, "completeness", F.inline_outer("members"))


def reprocess_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Reprocess raw data into an existing fact table, keeping the old batch for any run date that fails."""
    lake = restore_lake(spark, tables, raw_layer, fact_layer)
    rebuilt_dates = get_days_with_status(
        build_silver(spark, raw_days(spark, lake.raw), lake.root), Status.BUILT
    )
    partition_counts_df = count_rows(lake.fact.read(), PARTITION_COLUMNS, "row_count")
    return partition_counts_df.withColumn("rebuilt", F.col("batch").isin(rebuilt_dates))


def resume_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill only the run dates without a completed batch and report the status of every date."""
    lake = restore_lake(spark, tables, raw_layer, fact_layer)
    status_rows = [
        (report.day, report.status.value, report.stored)
        for report in backfill(spark, lake.root)
    ]
    return create_small_dataframe(
        spark, status_rows, "batch date, status string, row_count long"
    )


def read_fact_partition(spark: SparkSession, tables: str) -> DataFrame:
    """Write the partitioned fact table and read back its latest batch, preserving all values."""
    typed_df = cast_fields(read_table(spark, tables, "silver_fact"))
    fact_table = FactTable(spark, new_scratch_path(spark))
    fact_table.replace(typed_df, collect_distinct_dates(typed_df))
    return fact_table.read(fact_table.batches()[-1:])


def country_write_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Count rows and distinct states per batch and country."""
    return summarize_countries(read_table(spark, tables, "silver_fact"))
