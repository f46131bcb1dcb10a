"""Audits for mapping coverage, stale mapping entries and normalization collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltlake.functions.columns import all_not_null
from maltlake.functions.folding import fold
from maltlake.operators.mappings import (
    ENTRY_KEY,
    Mappings,
    join_mappings,
    mapped_name,
    unmapped_count_exprs,
    spellings,
    union_mappings,
)


def count_unmapped_per_batch(records: DataFrame, mappings: Mappings) -> DataFrame:
    """Count, per batch, the unmapped records for each mapping and the records with any unmapped value."""
    columns = list(mappings)
    unmapped_counts = (
        join_mappings(records, mappings)
        .groupBy("batch")
        .agg(
            F.count("*").alias("records"),
            *unmapped_count_exprs(columns),
            F.count_if(~all_not_null(map(mapped_name, columns))).alias(
                "records_with_miss"
            ),
        )
    )
    return unmapped_counts.withColumn("warn", F.col("records_with_miss") > 0)


def find_unmapped_values(records: DataFrame, mappings: Mappings) -> DataFrame:
    """Return the raw values that have no mapping entry, with their record count and first and last batch."""
    usage = (
        spellings(records, ["batch"], list(mappings))
        .groupBy(*ENTRY_KEY)
        .agg(
            F.count("*").alias("records"),
            F.min("batch").alias("first_batch"),
            F.max("batch").alias("last_batch"),
        )
    )
    return (
        usage.join(union_mappings(mappings), list(ENTRY_KEY), "left")
        .filter("normalized IS NULL")
        .drop("normalized")
    )


def find_stale_mappings(records: DataFrame, mappings: Mappings) -> DataFrame:
    """Return the entries whose raw value is not in the latest batch, with the ``last_batch`` it appeared in, if any."""
    usage = (
        spellings(records, ["batch"], list(mappings))
        .groupBy(*ENTRY_KEY)
        .agg(F.max("batch").alias("last_batch"))
    )
    entries = union_mappings(mappings).join(usage, list(ENTRY_KEY), "left")
    return entries.filter(
        F.col("last_batch").isNull()
        | (F.col("last_batch") < records.agg(F.max("batch")).scalar())
    )


def find_normalization_collisions(records: DataFrame) -> DataFrame:
    """Return normalized values that are empty or shared by several raw values, with their most frequent raw value."""
    value_counts = spellings(records).groupBy(*ENTRY_KEY).count()
    normalized_groups = value_counts.groupBy(
        "dimension", fold("original").alias("normalized")
    ).agg(
        F.count("*").alias("spellings"),
        F.sum("count").alias("records"),
        F.min_by("original", F.struct(-F.col("count"), "original")).alias(
            "top_spelling"
        ),
        F.max("count").alias("top_records"),
    )
    return normalized_groups.filter(
        (F.col("spellings") > 1) | (F.col("normalized") == "")
    )
