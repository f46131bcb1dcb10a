"""Maintenance jobs that rewrite stored batches of the fact table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maltlake.errors import LakeError
from maltlake.jobs.reports import DayReport, Status, get_days_with_status
from maltlake.model import IDENTITY_FIELDS
from maltlake.operators.dedup import LINEAGE_COLUMNS, keep_most_complete
from maltlake.operators.joins import null_safe_join
from maltlake.session import get_parallelism
from maltlake.storage.batches import (
    Days,
    BatchReader,
    normalize_days,
    count_rows_per_batch,
)
from maltlake.storage.fact import PARTITION_COLUMNS, FactTable

log = logging.getLogger(__name__)

ROWS_PER_FILE = 1_000_000
_MAX_BROADCAST_FOLDERS = 100_000


def deduplicate_batches(
    spark: SparkSession, batches: Days, fact_folder: str
) -> list[DayReport]:
    """Deduplicate each stored batch, keeping the most complete row per brewery, and mark it ready.

    Ties are broken by ``part``, compared as a string. Missing or empty batches are skipped with a warning.
    """
    fact = FactTable(spark, fact_folder)
    batches = normalize_days(batches)
    reader = fact.open(batches)
    df = reader.read(batches)
    reports = _report_stored_counts(fact, df, batches)
    days = get_days_with_status(reports, Status.BUILT)
    if days:
        require_stored_columns(reader, IDENTITY_FIELDS)
        tiebreakers = [
            column
            for column in LINEAGE_COLUMNS
            if column in df.columns and column != "batch"
        ]
        stored_counts = fact.replace(
            keep_most_complete(df, ties=tiebreakers), days, keep_columns=True
        )
        for report in reports:
            report.stored = stored_counts.get(report.day, 0)
            report.removed = report.records - report.stored
            counts = (report.records, report.stored, report.removed)
            log.info("%s: %d rows before, %d after, %d removed", report.day, *counts)
    return reports


def compact_batches(
    spark: SparkSession,
    batches: Days,
    fact_folder: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> list[DayReport]:
    """Compact stored batches into a few large files, preserving their rows and ready status.

    A partition with at most ``rows_per_file`` rows ends up with exactly one file. Each batch is replaced
    independently, and only after the row count and columns of its new files are validated against the old ones.
    """
    fact = FactTable(spark, fact_folder)
    batches = normalize_days(batches)
    reader = fact.open(batches)
    reports = _report_stored_counts(fact, reader.read(batches), batches)
    row_counts = {report.day: report.records for report in reports}
    for ready in (True, False):
        days = [
            day
            for day in get_days_with_status(reports, Status.BUILT)
            if fact.is_ready(day) == ready
        ]
        if days:
            repartitioned_df = _repartition_by_output_file(
                reader.read(days), sum(row_counts[day] for day in days), rows_per_file
            )
            fact.replace(
                repartitioned_df,
                days,
                ready=ready,
                shuffle=False,
                expected_rows=row_counts,
                keep_columns=True,
            )
    for report in reports:
        report.stored = report.records
    return reports


def get_partition_stats(fact: FactTable, batches: Days | None = None) -> DataFrame:
    """Return row, part and data file counts per partition, to identify candidates for compaction."""
    stored_df = fact.read(batches).withColumn("file", F.input_file_name())
    return stored_df.groupBy("batch", *PARTITION_COLUMNS).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("part").alias("parts"),
        F.count_distinct("file").cast("int").alias("file_count"),
    )


def require_stored_columns(reader: BatchReader, columns: Sequence[str]) -> list[date]:
    """Return the stored batches that have all ``columns``; raise ``LakeError`` if a non-empty batch lacks any."""
    missing_by_batch = {
        day: [name for name in columns if name not in present]
        for day, present in reader.columns.items()
    }
    for batch, missing_columns in missing_by_batch.items():
        if missing_columns and not reader.read(batch).isEmpty():
            raise LakeError(f"batch={batch} lacks the columns {missing_columns}")
    return [
        batch
        for batch, missing_columns in missing_by_batch.items()
        if not missing_columns
    ]


def _repartition_by_output_file(
    df: DataFrame, row_count: int, rows_per_file: int
) -> DataFrame:
    """Repartition so that all rows of each output file go to the same task.

    A standard rebalance is unsuitable: splitting a skewed partition also splits the small ones that share its task.
    """
    partition_columns = ("batch", *PARTITION_COLUMNS)
    file_counts = df.groupBy(*partition_columns).agg(
        F.ceil(F.count("*") / rows_per_file).alias("_files")
    )
    oversized_df = file_counts.filter(F.col("_files") > 1)
    max_oversized = row_count // rows_per_file
    # Salt by scan position rather than content so that identical rows are also spread across files.
    indexed_df = df.withColumn("_row", F.monotonically_increasing_id())
    joined_df = null_safe_join(
        indexed_df,
        (
            F.broadcast(oversized_df)
            if max_oversized <= _MAX_BROADCAST_FOLDERS
            else oversized_df
        ),
        partition_columns,
        "left",
    )
    num_tasks = max(get_parallelism(df.sparkSession), max_oversized)
    return joined_df.repartition(
        num_tasks, *partition_columns, F.pmod(F.xxhash64("_row"), "_files")
    ).drop("_row", "_files")


def _report_stored_counts(
    fact: FactTable, df: DataFrame, batches: Sequence[date]
) -> list[DayReport]:
    reports = [
        DayReport(day, records=count)
        for day, count in count_rows_per_batch(df, batches).items()
    ]
    for report in reports:
        if not report.records:
            report.skip(f"there are no rows at {fact.path(report.day)}")
    return reports
