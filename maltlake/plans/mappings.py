"""Plans that maintain, apply and audit the mappings from raw values to normalized values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from maltlake.functions.folding import fold
from maltlake.jobs.corrections import CorrectableLake
from maltlake.jobs.dimensions import (
    apply_mapping_updates,
    refresh_dimensions,
    update_mapping,
)
from maltlake.jobs.restore import mapping_layer, raw_layer, restore_lake
from maltlake.model import DIMENSIONS, IDENTITY_FIELDS
from maltlake.operators import mapping_audits, mapping_updates
from maltlake.operators.mappings import (
    join_mappings,
    mapped_name,
    union_mappings,
    apply_mapped_values,
)
from maltlake.sources.raw import raw_days
from maltlake.sources.tables import read_mappings, read_table


def normalize_names(spark: SparkSession, tables: str) -> DataFrame:
    """Normalize case, accents and punctuation in each record's name, location and type."""
    records = read_table(spark, tables, "brewery_records")
    return records.select(
        "record_id",
        *(fold(column).alias(mapped_name(column)) for column in IDENTITY_FIELDS),
    )


def update_dimensions(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert every dimension value in the raw layer, with its normalized form, into the four mapping tables."""
    lake = restore_lake(spark, tables, raw_layer, mapping_layer)
    refresh_dimensions(spark, raw_days(spark, lake.raw), lake.root)
    return union_mappings(lake.mappings.read_all())


def upsert_mappings(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the submitted updates into the mapping tables and return the action taken for each entry."""
    lake = restore_lake(spark, tables, mapping_layer)
    return apply_mapping_updates(
        lake.mappings, read_table(spark, tables, "mapping_updates")
    )


def apply_mapping_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Build a lake, backfill it with the submitted mapping updates, and compare gold counts before and after."""
    lake = CorrectableLake(restore_lake(spark, tables, mapping_layer))
    lake.load(read_table(spark, tables, "brewery_records"))
    return lake.correct(read_table(spark, tables, "mapping_updates"))


def custom_normalizer_mapping(spark: SparkSession, tables: str) -> DataFrame:
    """Update the city mapping with a custom Python normalizer that, unlike the default, preserves accents."""
    lake = restore_lake(spark, tables, mapping_layer)
    update_mapping(
        lake.mappings,
        read_table(spark, tables, "brewery_records"),
        "city",
        normalizer=_lower_snake_case,
    )
    return lake.mappings.read("city")


def lookup_dimensions(spark: SparkSession, tables: str) -> DataFrame:
    """Replace each record's location and type with their mapped values, or null if unmapped."""
    joined = join_mappings(
        read_table(spark, tables, "brewery_records"), read_mappings(spark, tables)
    )
    return apply_mapped_values(joined).select("record_id", "batch", "name", *DIMENSIONS)


def audit_dimension_misses(spark: SparkSession, tables: str) -> DataFrame:
    """Count the records with dimension lookup misses in each batch."""
    return mapping_audits.count_unmapped_per_batch(
        read_table(spark, tables, "brewery_records"), read_mappings(spark, tables)
    )


def list_unmapped_values(spark: SparkSession, tables: str) -> DataFrame:
    """List unmapped raw values with the number of records affected by each."""
    return mapping_audits.find_unmapped_values(
        read_table(spark, tables, "brewery_records"), read_mappings(spark, tables)
    )


def list_stale_mappings(spark: SparkSession, tables: str) -> DataFrame:
    """List mapping entries unused by the latest batch; these accumulate because upserts never delete entries."""
    return mapping_audits.find_stale_mappings(
        read_table(spark, tables, "brewery_records"), read_mappings(spark, tables)
    )


def normalization_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Find raw values that normalize to the same value, particularly those that normalize to an empty string."""
    return mapping_audits.find_normalization_collisions(
        read_table(spark, tables, "brewery_records")
    )


def mapping_history(spark: SparkSession, tables: str) -> DataFrame:
    """Build a version history of the manual mappings for point-in-time lookups."""
    return mapping_updates.build_mapping_versions(
        read_table(spark, tables, "mapping_updates")
    )


def mapping_update_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Preview which entries the pending updates would change, and how many records and batches use them."""
    updates = read_table(spark, tables, "mapping_updates")
    records = read_table(spark, tables, "brewery_records")
    return mapping_updates.compute_update_impact(
        read_mappings(spark, tables), updates, records
    )


def resolve_mapping_chains(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve transitive mappings to their final values and flag cycles."""
    return mapping_updates.resolve_chains(read_table(spark, tables, "mapping_updates"))


def _lower_snake_case(text: str) -> str:
    return text.strip().lower().replace(" ", "_")
