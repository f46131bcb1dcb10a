"""Manual mapping updates: rows of ``update_id``, ``submitted_at``, ``dimension``, ``original``, ``normalized``.

Rows with the same ``submitted_at`` form one submission. For each spelling, the latest submission takes
precedence, and ties within a submission are resolved by the lowest ``update_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltlake.errors import require_columns
from maltlake.functions.columns import all_not_null
from maltlake.model import DIMENSIONS
from maltlake.operators.graphs import resolve_pointer_chains
from maltlake.operators.mappings import ENTRY_KEY, Mappings, spellings, union_mappings
from maltlake.operators.ranking import partition_by_range, with_adjacent_value

UPDATE_SCHEMA = "dimension string, original string, normalized string, submitted_at timestamp, update_id bigint"


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Return the updates with a known dimension and non-null original and normalized values."""
    require_columns(
        updates,
        (*ENTRY_KEY, "normalized", "submitted_at", "update_id"),
        "the mapping updates",
    )
    return updates.filter(
        F.col("dimension").isin(*DIMENSIONS) & all_not_null(["original", "normalized"])
    )


def winning_updates(updates: DataFrame) -> DataFrame:
    """Return the highest-precedence update for each spelling.

    This is a plain aggregation, so it also supports streaming and can be reapplied to its own output.
    """
    precedence = F.struct("submitted_at", F.bitwise_not("update_id"))
    winner = F.max_by(F.struct("normalized", "submitted_at", "update_id"), precedence)
    return (
        filter_valid_updates(updates)
        .groupBy(*ENTRY_KEY)
        .agg(winner.alias("winner"))
        .select(*ENTRY_KEY, "winner.*")
    )


def classify_upsert_actions(stored_mappings: Mappings, updates: DataFrame) -> DataFrame:
    """Return every entry after the upsert, with its ``action``: inserted, updated or unchanged."""
    existing = (
        union_mappings(stored_mappings)
        .dropna()
        .withColumnRenamed("normalized", "old_value")
    )
    action = (
        F.when(F.col("old_value").isNull(), "inserted")
        .when(F.col("normalized") != F.col("old_value"), "updated")
        .otherwise("unchanged")
    )
    return existing.join(winning_updates(updates), list(ENTRY_KEY), "full").select(
        *ENTRY_KEY,
        F.coalesce("normalized", "old_value").alias("normalized"),
        action.alias("action"),
    )


def compute_update_impact(
    stored_mappings: Mappings, updates: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the entries that the updates would change, with counts of affected records and batches."""
    incoming = winning_updates(updates).select(
        *ENTRY_KEY, F.col("normalized").alias("new_value")
    )
    existing = union_mappings(stored_mappings).withColumnRenamed(
        "normalized", "old_value"
    )
    changes = incoming.join(existing, list(ENTRY_KEY), "left").filter(
        ~F.col("old_value").eqNullSafe(F.col("new_value"))
    )
    batch_counts = spellings(records, ["batch"]).groupBy(*ENTRY_KEY, "batch").count()
    usage = batch_counts.groupBy(*ENTRY_KEY).agg(
        F.sum("count").alias("records"), F.count("*").alias("batches")
    )
    impact = changes.join(usage, list(ENTRY_KEY), "left").fillna(
        0, ["records", "batches"]
    )
    return impact.select(*ENTRY_KEY, "old_value", "new_value", "records", "batches")


def build_mapping_versions(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period in which a spelling mapped to the same value."""
    first_update = F.min(F.struct("update_id", "normalized")).alias("first")
    entries = (
        filter_valid_updates(updates)
        .groupBy(*ENTRY_KEY, F.col("submitted_at").alias("valid_from"))
        .agg(first_update)
    )
    partitioned = partition_by_range(
        entries.select(*ENTRY_KEY, "valid_from", "first.*"), [*ENTRY_KEY, "valid_from"]
    )
    with_previous = with_adjacent_value(
        partitioned, ENTRY_KEY, "valid_from", "normalized", "previous"
    )
    versions = with_previous.filter(~F.col("normalized").eqNullSafe(F.col("previous")))
    with_valid_to = with_adjacent_value(
        versions, ENTRY_KEY, "valid_from", "valid_from", "valid_to", following=True
    )
    return with_valid_to.select(
        *ENTRY_KEY, "valid_from", "valid_to", "normalized", "update_id"
    )


def resolve_chains(updates: DataFrame) -> DataFrame:
    """Resolve each spelling transitively to its final value, flagging chains that lead to a cycle."""
    edges = winning_updates(updates).select(
        *ENTRY_KEY, F.col("normalized").alias("resolved")
    )
    resolved = resolve_pointer_chains(edges, ["dimension"], "original", "resolved")
    return resolved.select(
        *ENTRY_KEY,
        "resolved",
        F.col("hops").cast("int"),
        F.col("hops").isNull().alias("cyclic"),
    )
