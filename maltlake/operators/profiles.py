"""Data profiling and quality metrics for raw records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maltlake.functions.columns import all_not_null
from maltlake.functions.dates import to_utc_date
from maltlake.model import DIMENSIONS, IDENTITY_FIELDS, LOCATION_FIELDS, RECORD_FIELDS
from maltlake.operators.conform import cast_fields, normalize_columns, identifiable
from maltlake.operators.dedup import completeness


def compute_completeness_distribution(records: DataFrame) -> DataFrame:
    """Compute the count and share of records with each completeness score, per batch."""
    typed = cast_fields(records)
    score_counts = typed.groupBy(
        "batch", completeness(typed).alias("completeness")
    ).agg(F.count("*").alias("records"))
    return score_counts.withColumn(
        "share", F.col("records") / F.sum("records").over(Window.partitionBy("batch"))
    )


def profile_fields(
    records: DataFrame, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Compute null, blank and distinct counts, maximum length and fill rate per batch and string field."""
    value_counts = (
        records.unpivot("batch", list(fields), "field", "value")
        .groupBy("batch", "field", "value")
        .count()
    )

    def count_records_where(condition):
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    profile = value_counts.groupBy("batch", "field").agg(
        F.sum("count").alias("records"),
        count_records_where(F.col("value").isNull()).alias("null_count"),
        count_records_where(F.trim("value") == "").alias("blank_count"),
        F.count("value").alias("distinct_count"),
        F.max(F.length("value")).alias("max_length"),
    )
    populated_count = F.col("records") - F.col("null_count") - F.col("blank_count")
    return profile.withColumn("fill_rate", populated_count / F.col("records"))


def reconcile_record_counts(records: DataFrame) -> DataFrame:
    """Reconcile record counts per batch: ``records_in`` = ``rejected`` + ``removed`` + ``kept``."""
    input_counts = records.groupBy("batch").agg(
        F.count_distinct("page").alias("pages"),
        F.count("*").alias("records_in"),
        F.count_if(~all_not_null(IDENTITY_FIELDS)).alias("rejected"),
    )
    group_counts = (
        identifiable(records)
        .groupBy("batch", *DIMENSIONS)
        .agg(F.count_distinct("name").alias("kept"))
    )
    output_counts = group_counts.groupBy("batch").agg(
        F.sum("kept").alias("kept"), F.count("*").alias("gold_groups")
    )
    duplicate_count = F.col("records_in") - F.col("rejected") - F.col("kept")
    return (
        input_counts.join(output_counts, "batch", "left")
        .fillna(0, ["kept", "gold_groups"])
        .select(
            "batch",
            "pages",
            "records_in",
            "rejected",
            duplicate_count.alias("removed"),
            "kept",
            "gold_groups",
        )
    )


def find_frequent_localities(records: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return counts for normalized localities with at least ``min_percent`` of the records that have a full location.

    Counts are exact. Spellings are aggregated before normalization, so each is normalized once, and the
    shuffle contains one row per task and spelling regardless of skew.
    """
    spelling_counts = (
        records.filter(all_not_null(LOCATION_FIELDS)).groupBy(*LOCATION_FIELDS).count()
    )
    localities = (
        normalize_columns(spelling_counts, LOCATION_FIELDS)
        .groupBy(*LOCATION_FIELDS)
        .agg(F.sum("count").alias("records"))
    )
    total = spelling_counts.agg(F.sum("count")).scalar()
    return localities.filter(F.col("records") * 100 >= total * min_percent)


def compute_arrival_delays(records: DataFrame) -> DataFrame:
    """Count records per batch and arrival delay in days, with the cumulative share of the batch received."""
    days_late = F.datediff(to_utc_date("loaded_at"), "batch").alias("days_late")
    daily_counts = records.groupBy("batch", days_late).agg(
        F.count("*").alias("records")
    )
    batch_window = Window.partitionBy("batch")
    cumulative_count = F.sum("records").over(batch_window.orderBy("days_late"))
    return daily_counts.withColumn(
        "share_arrived", cumulative_count / F.sum("records").over(batch_window)
    )
