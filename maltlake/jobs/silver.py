"""Silver jobs that transform daily raw data into the partitioned fact table."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maltlake.functions.columns import all_not_null, as_column
from maltlake.jobs.dimensions import learn_spellings
from maltlake.jobs.intake import Intake, temporary_intake
from maltlake.jobs.reports import DayReport, Status
from maltlake.model import DETAIL_FIELDS, DIMENSIONS, FACT_SCHEMA, IDENTITY_FIELDS
from maltlake.operators.dedup import keep_most_complete
from maltlake.operators.mappings import Mappings, join_mappings, apply_mapped_values
from maltlake.operators.pages import (
    FILES_PER_GROUP,
    UNDECLARED_FIELDS_COLUMN,
    file_group_label,
)
from maltlake.operators.undeclared import build_undeclared_columns
from maltlake.session import run_concurrently
from maltlake.sources.raw import day_folders, raw_days
from maltlake.storage.batches import Days, normalize_days
from maltlake.storage.lake import DataLake

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FactOptions:
    """Options for transforming raw records into fact rows.

    Each group of ``files_per_group`` files shares a ``part`` label. ``extra_fields`` lists additional keys to store
    as string columns. With ``keep_undeclared``, every other key found in the data also gets a column, and each row
    records its source file and position. Both kinds of key count towards the completeness score.
    """

    files_per_group: int = FILES_PER_GROUP
    extra_fields: Sequence[str] = ()
    keep_undeclared: bool = False


DEFAULT_FACT_OPTIONS = FactOptions()


def build_silver(
    spark: SparkSession,
    days: Days,
    lake_folder: str,
    options: FactOptions = DEFAULT_FACT_OPTIONS,
) -> list[DayReport]:
    """Run the full silver job: update and apply the mappings, validate and deduplicate records, and write batches.

    Each day that yields records overwrites its entire batch and is marked ready for gold. A failed or empty day
    leaves the fact table unchanged. Deduplication happens before the write, so the table is written only once.
    """
    lake = DataLake(spark, lake_folder)
    days = normalize_days(days)
    return build_silver_from_folders(
        lake, day_folders(spark, lake.raw, days), days, options
    )


def build_silver_from_folders(
    lake: DataLake,
    folders: DataFrame,
    days: Sequence[date],
    options: FactOptions = DEFAULT_FACT_OPTIONS,
) -> list[DayReport]:
    """Run the silver job on any table of ``run_date`` and raw ``folder``; each day's folders form one batch."""
    with temporary_intake(
        folders, days, options.extra_fields, options.keep_undeclared
    ) as intake:
        if intake.usable_days:
            learn_spellings(lake.mappings, intake.records())
            _write_deduplicated(lake, intake, options)
    return list(intake.reports.values())


def build_fact(
    spark: SparkSession,
    days: Days,
    lake_folder: str,
    options: FactOptions = DEFAULT_FACT_OPTIONS,
) -> list[DayReport]:
    """Build only the fact table, using the existing mappings and without deduplicating.

    The batches are not marked ready; ``deduplicate_batches`` does that.
    """
    lake = DataLake(spark, lake_folder)
    days = normalize_days(days)
    mappings = lake.mappings.read_all()
    folders = day_folders(spark, lake.raw, days)
    with temporary_intake(
        folders, days, options.extra_fields, options.keep_undeclared
    ) as intake:
        fact_df = _map_records(intake, mappings, options).select(
            _get_fact_columns(intake, options)
        )
        not_null_checks = {
            column: F.col(column).isNotNull() for column in DIMENSIONS
        } | {"identifiable": all_not_null(IDENTITY_FIELDS)}
        batch_metrics = lake.fact.replace_and_tally(
            fact_df,
            intake.usable_days,
            not_null_checks,
            only=all_not_null(IDENTITY_FIELDS),
            ready=False,
        )
    for day, stats in batch_metrics.items():
        _update_day_report(intake, day, stats, stats["stored"])
    return list(intake.reports.values())


def backfill(
    spark: SparkSession, lake_folder: str, options: FactOptions = DEFAULT_FACT_OPTIONS
) -> list[DayReport]:
    """Build silver for every raw day without a completed batch, and report on all days.

    A batch is complete once it is marked ready, which happens in the same rename that publishes its rows.
    """
    lake = DataLake(spark, lake_folder)
    ready_days = [batch for batch in lake.fact.batches() if lake.fact.is_ready(batch)]
    missing_days = sorted(set(raw_days(spark, lake.raw)) - set(ready_days))
    row_counts, new_reports = run_concurrently(
        spark,
        [
            lambda: lake.fact.row_counts(ready_days),
            lambda: build_silver(spark, missing_days, lake.root, options),
        ],
    )
    existing_reports = [
        DayReport(batch, Status.KEPT, stored=count)
        for batch, count in row_counts.items()
    ]
    return sorted([*existing_reports, *new_reports], key=lambda report: report.day)


def _write_deduplicated(lake: DataLake, intake: Intake, options: FactOptions) -> None:
    """Write deduplicated batches. Mappings were just updated, so intake's non-null counts equal the mapped counts."""
    valid_df = _map_records(intake, lake.mappings.read_all(), options).filter(
        all_not_null(IDENTITY_FIELDS)
    )
    undeclared_count = (
        F.size(F.array_compact(F.map_values(UNDECLARED_FIELDS_COLUMN)))
        if options.keep_undeclared
        else 0
    )
    tiebreakers = ["file_no", "position"]
    scored_columns = [*DETAIL_FIELDS, *options.extra_fields]
    deduplicated_df = keep_most_complete(
        valid_df, ties=tiebreakers, scored=scored_columns, bonus=undeclared_count
    )
    for day, stored_count in lake.fact.replace(
        deduplicated_df.select(_get_fact_columns(intake, options)), intake.usable_days
    ).items():
        _update_day_report(intake, day, intake.filled[day], stored_count)


def _map_records(intake: Intake, mappings: Mappings, options: FactOptions) -> DataFrame:
    records = intake.numbered_records().withColumnRenamed("run_date", "batch")
    part = file_group_label(F.col("file_no"), options.files_per_group)
    return apply_mapped_values(
        join_mappings(records.withColumn("part", part), mappings)
    )


def _get_fact_columns(intake: Intake, options: FactOptions) -> list[Column | str]:
    optional_columns = (
        ["file_name", "position", *build_undeclared_columns(intake.records())]
        if options.keep_undeclared
        else []
    )
    return [
        *FACT_SCHEMA.names,
        *map(as_column, options.extra_fields),
        *optional_columns,
    ]


def _update_day_report(
    intake: Intake, day: date, mapped_counts: Mapping[str, int], stored_count: int
) -> None:
    """Update the day's report. ``mapped_counts`` has mapped record counts per dimension, plus ``identifiable``."""
    report = intake.reports[day]
    all_null_columns = [
        column for column in IDENTITY_FIELDS if not intake.filled[day][column]
    ]
    report.unmatched = {
        column: report.records - mapped_counts[column] for column in DIMENSIONS
    }
    report.rejected = report.records - mapped_counts["identifiable"]
    report.removed = mapped_counts["identifiable"] - stored_count
    report.stored = stored_count
    if any(report.unmatched.values()):
        log.warning(
            "%s has records without a mapped value: %s", report.day, report.unmatched
        )
    if all_null_columns:
        report.fail(f"no record has a value in the required columns {all_null_columns}")
    elif not stored_count:
        report.fail(f"all {report.records} records were rejected as incomplete")
    else:
        log.info(
            "%s: %d records read, %d rejected, %d removed as duplicates, %d stored",
            *(
                report.day,
                report.records,
                report.rejected,
                report.removed,
                report.stored,
            ),
        )
