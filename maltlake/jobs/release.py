"""Quality gate between silver and gold: publish only batches that are deduplicated and pass a volume check."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import SparkSession

from maltlake.jobs.gold import build_gold
from maltlake.jobs.reports import DayReport
from maltlake.storage.gold import GoldTable
from maltlake.storage.lake import DataLake

MIN_VOLUME_RATIO = Fraction(4, 5)


def release_batches(
    spark: SparkSession, lake_folder: str, min_ratio: Fraction = MIN_VOLUME_RATIO
) -> list[DayReport]:
    """Publish gold for each ready batch whose brewery count is at least ``min_ratio`` of the last released batch's.

    A smaller batch is held: it stays in silver, has no gold table and never becomes the baseline for the next one.
    A batch that is not yet deduplicated is reported as failed. Decisions depend only on silver, so a restart
    reproduces them.
    """
    lake = DataLake(spark, lake_folder)
    batches = lake.fact.batches()
    held_reports, baseline = {}, 0
    for day, row_count in lake.fact.row_counts(
        filter(lake.fact.is_ready, batches)
    ).items():
        if row_count < min_ratio * baseline:
            held_reports[day] = DayReport(day, records=row_count)
            held_reports[day].hold(
                f"its {row_count} breweries are under {min_ratio} of the last released {baseline}"
            )
            lake.gold.withdraw(day)
        else:
            baseline = row_count
    gold_reports = build_gold(
        spark, set(batches) - set(held_reports), lake.fact.root, lake.gold.root
    )
    return sorted(
        [*held_reports.values(), *gold_reports], key=lambda report: report.day
    )


def served_batch(gold: GoldTable, day: date = date.max) -> date | None:
    """Return the batch served to readers on ``day``: the latest released batch dated on or before it."""
    return max((batch for batch in gold.batches() if batch <= day), default=None)
