"""Run the pipeline stages in sequence. Each stage only processes days that the previous stage completed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from maltlake.jobs.extract import Extraction, extract
from maltlake.jobs.gold import build_gold
from maltlake.jobs.reports import DayReport, Status, get_days_with_status
from maltlake.jobs.silver import (
    DEFAULT_FACT_OPTIONS,
    FactOptions,
    build_silver,
    build_silver_from_folders,
)
from maltlake.operators.calendar import collect_distinct_dates
from maltlake.session import repartition_for_parallelism
from maltlake.sources.endpoints import Endpoint
from maltlake.storage.batches import Days
from maltlake.storage.lake import DataLake


def run_days(
    spark: SparkSession,
    days: Days,
    lake_path: str,
    options: FactOptions = DEFAULT_FACT_OPTIONS,
) -> list[DayReport]:
    """Refresh the mappings and build silver and gold from the landed raw data for ``days``.

    The raw folder, silver batch and gold batch share the same date. A failed day publishes nothing; a day
    with no records and no existing silver batch gets an empty gold table.
    """
    return _build_gold_and_merge_reports(
        DataLake(spark, lake_path), build_silver(spark, days, lake_path, options)
    )


def run_from_endpoint(
    runs_df: DataFrame,
    endpoint: Endpoint,
    lake_path: str,
    folder_per_run: bool = True,
    options: FactOptions = DEFAULT_FACT_OPTIONS,
) -> tuple[Extraction, list[DayReport]]:
    """Extract each run in ``runs_df``, build silver from the landed files of the usable runs, and publish gold."""
    lake = DataLake(runs_df.sparkSession, lake_path)
    extraction = extract(runs_df, endpoint, lake.raw, folder_per_run)
    days = collect_distinct_dates(extraction.ready_folders, "run_date")
    silver_reports = build_silver_from_folders(
        lake,
        repartition_for_parallelism(extraction.ready_folders, "folder"),
        days,
        options,
    )
    return extraction, _build_gold_and_merge_reports(lake, silver_reports)


def _build_gold_and_merge_reports(
    lake: DataLake, silver_reports: Sequence[DayReport]
) -> list[DayReport]:
    days = get_days_with_status(silver_reports, Status.BUILT, Status.EMPTY)
    reports_by_day = {report.day: report for report in silver_reports}
    for gold_report in build_gold(lake.spark, days, lake.fact.root, lake.gold.root):
        reports_by_day[gold_report.day].groups = gold_report.groups
        if gold_report.status is Status.FAILED:
            reports_by_day[gold_report.day] = gold_report
    return list(reports_by_day.values())
