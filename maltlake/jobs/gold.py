"""Gold jobs that aggregate stored silver batches into published counts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maltlake.functions.dates import run_day
from maltlake.jobs.maintenance import require_stored_columns
from maltlake.jobs.reports import DayReport
from maltlake.model import DIMENSIONS
from maltlake.operators.counts import count_rows
from maltlake.session import create_small_dataframe
from maltlake.storage.batches import Days, normalize_days
from maltlake.storage.fact import FactTable
from maltlake.storage.gold import GoldTable
from maltlake.storage.scratch import checkpoint

log = logging.getLogger(__name__)


def build_gold(
    spark: SparkSession, batches: Days, fact_folder: str, gold_folder: str
) -> list[DayReport]:
    """Count each batch's rows by country, state, city and type, and publish the counts in descending order.

    Only the key columns of the requested batch partitions are read. A missing or empty batch gets an empty
    table, so gold consumers need no special case. A non-empty batch that is not marked ready may still contain
    duplicates; it is reported as failed and its gold table is left unchanged.
    """
    fact = FactTable(spark, fact_folder)
    days = normalize_days(batches)
    reader = fact.open(days)
    valid_days = require_stored_columns(reader, DIMENSIONS)
    unready_days = {
        day
        for day in valid_days
        if not fact.is_ready(day) and not reader.read(day).isEmpty()
    }
    failed_reports = [DayReport(day) for day in unready_days]
    for report in failed_reports:
        report.fail("its silver batch is not marked ready; deduplicate it first")
    counts = count_rows(reader.read(set(valid_days) - unready_days))
    published_reports = publish_counts(
        GoldTable(spark, gold_folder), counts, set(days) - unready_days
    )
    return sorted([*published_reports, *failed_reports], key=lambda report: report.day)


def publish_counts(
    gold: GoldTable, counts: DataFrame, batches: Days
) -> list[DayReport]:
    """Overwrite each batch's gold table with its rows from ``counts`` and report the group and source row counts."""
    batch_metrics = gold.publish(counts, batches)
    reports = [
        DayReport(day, records=stats["total"], groups=stats["stored"])
        for day, stats in batch_metrics.items()
    ]
    for report in reports:
        if report.groups:
            log.info(
                "%d rows in %d groups published at %s",
                report.records,
                report.groups,
                gold.path(report.day),
            )
        else:
            report.skip(
                "silver has no rows for it, so an empty gold table was published"
            )
    return reports


def build_scheduled_gold(
    contexts: DataFrame, fact_folder: str, gold_folder: str
) -> DataFrame:
    """Publish a gold table for every run day in the scheduler's ``contexts``.

    Returns one row per ``run_day`` with its number of ``runs`` and its group and row counts. Contexts that depend
    on an unknown time zone are ignored. A run day can be any string, so days without a silver batch are not
    collected to the driver; their empty tables are written by executor tasks.
    """
    spark = contexts.sparkSession
    run_counts = contexts.groupBy(run_day("tz")["run_day"].alias("run_day")).agg(
        F.count("*").alias("runs")
    )
    days = checkpoint(run_counts).filter(F.col("run_day").isNotNull())
    is_stored = F.col("run_day").isin(
        [str(batch) for batch in FactTable(spark, fact_folder).batches()]
    )
    stored_days, missing_count = days.agg(
        F.collect_list(F.when(is_stored, F.col("run_day"))), F.count_if(~is_stored)
    ).first()

    reports = build_gold(spark, stored_days, fact_folder, gold_folder)
    if missing_count:
        log.warning(
            "%d run days have no silver batch and get an empty gold table",
            missing_count,
        )
        GoldTable(spark, gold_folder).publish_empty_for(
            days.filter(~is_stored).select("run_day")
        )

    summary_rows = [
        (str(report.day), report.groups, report.records) for report in reports
    ]
    summary_df = create_small_dataframe(
        spark, summary_rows, "run_day string, group_count long, row_count long"
    )
    return days.join(summary_df, "run_day", "left").fillna(0)
