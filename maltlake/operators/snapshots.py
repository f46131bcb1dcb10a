"""Track changes to directory entries by ID across weekly snapshots.

Change tracking builds on ``versions``, which deduplicates to one row per ID and batch. A window partitioned
by ID therefore holds at most one row per batch, however many duplicates the source returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maltlake.functions.folding import fold
from maltlake.model import RECORD_FIELDS
from maltlake.operators.calendar import BatchCalendar
from maltlake.operators.joins import salted_join
from maltlake.operators.ranking import first_per_group
from maltlake.storage.scratch import materialize

CONTENT_FIELDS = tuple(field for field in RECORD_FIELDS if field != "id")

_RAW_FIELDS = ", ".join(f"{field} string" for field in RECORD_FIELDS)
DIRECTORY_SCHEMA = f"{_RAW_FIELDS}, first_batch date, last_batch date, record_id long"
PERIOD_SCHEMA = f"{_RAW_FIELDS}, period_no int, valid_from date, valid_to date"


def versions(records: DataFrame) -> DataFrame:
    """Deduplicate records by non-null ID and batch, keeping the one read last."""
    latest = first_per_group(
        records.filter(F.col("id").isNotNull()), ["id", "batch"], [F.desc("record_id")]
    )
    return latest.select("batch", *RECORD_FIELDS)


def diff_batches(records: DataFrame) -> DataFrame:
    """Return the IDs added, removed or changed in each batch after the first, with the changed fields."""
    calendar = BatchCalendar.of(records)
    id_window = Window.partitionBy("id").orderBy("batch")
    with_adjacent = versions(records).withColumns(
        {
            "before": F.lag(F.struct("batch", *CONTENT_FIELDS)).over(id_window),
            "seen_next": F.lead("batch").over(id_window),
        }
    )
    changed_fields = [
        F.when(~F.col(field).eqNullSafe(F.col("before")[field]), field)
        for field in CONTENT_FIELDS
    ]
    previous_batch = calendar.previous()
    next_batch = calendar.following()
    no_fields = F.lit(None).cast("string")

    def build_event(batch, change_type, fields):
        return F.struct(
            batch.alias("batch"),
            F.lit(change_type).alias("change"),
            fields.alias("changed_fields"),
        )

    update_event = build_event(
        F.col("batch"), "changed", F.concat_ws(",", *changed_fields)
    )
    upsert_event = F.when(F.col("before.batch") == previous_batch, update_event).when(
        previous_batch.isNotNull(), build_event(F.col("batch"), "added", no_fields)
    )
    delete_event = F.when(
        ~next_batch.eqNullSafe(F.col("seen_next")),
        build_event(next_batch, "removed", no_fields),
    )
    events = with_adjacent.select(
        "id", F.explode(F.array(upsert_event, delete_event)).alias("event")
    )
    changes = events.filter(
        F.col("event").isNotNull() & ~F.col("event.changed_fields").eqNullSafe("")
    )
    return changes.select("event.batch", "id", "event.change", "event.changed_fields")


def count_type_transitions(records: DataFrame) -> DataFrame:
    """Count transitions between normalized brewery types per batch, relative to each ID's previous non-null type."""
    with_type = versions(records).filter(F.col("brewery_type").isNotNull())
    normalized = with_type.select("id", "batch", fold("brewery_type").alias("to_type"))
    with_previous = normalized.withColumn(
        "from_type", F.lag("to_type").over(Window.partitionBy("id").orderBy("batch"))
    )
    transitions = with_previous.filter(F.col("from_type") != F.col("to_type"))
    return transitions.groupBy("batch", "from_type", "to_type").agg(
        F.count("*").alias("breweries")
    )


def find_duplicate_ids(records: DataFrame) -> DataFrame:
    """Find IDs that occur more than once in a batch and flag those with conflicting content.

    Duplicates are first detected on the two key columns, so that only their rows are compared in full.
    """
    key_cols = ("batch", "id")
    with_id = records.filter(F.col("id").isNotNull())
    duplicate_keys = materialize(
        with_id.groupBy(*key_cols).count().filter(F.col("count") > 1)
    )
    duplicate_stats = (
        salted_join(with_id, duplicate_keys, duplicate_keys, "semi")
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("page").alias("pages"),
            F.count_distinct(F.struct(*CONTENT_FIELDS)).alias("versions"),
            F.min("record_id").alias("first_record_id"),
        )
    )
    return duplicate_stats.withColumn("conflict", F.col("versions") > 1)


def merge_into_directory(directory: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert ``records`` into a directory by ID, keeping the latest regardless of how loads are ordered or split."""
    incoming = records.filter(F.col("id").isNotNull()).withColumns(
        {"first_batch": F.col("batch"), "last_batch": F.col("batch")}
    )
    combined = incoming.select(directory.columns).unionByName(directory)
    merged = combined.groupBy("id").agg(
        F.max_by(
            F.struct(*CONTENT_FIELDS, "record_id"), F.struct("last_batch", "record_id")
        ).alias("content"),
        F.min("first_batch").alias("first_batch"),
        F.max("last_batch").alias("last_batch"),
    )
    return merged.select("id", "content.*", "first_batch", "last_batch")


def extend_periods(
    periods: DataFrame, records: DataFrame, calendar: BatchCalendar
) -> DataFrame:
    """Extend the SCD Type 2 history in ``periods`` with ``records`` from later batches.

    ``calendar`` holds those batches, preceded by the history's last batch, if any. The result contains
    previously open periods and new periods. Only ``id`` and ``period_no`` are read from closed periods.
    """
    is_open = F.col("valid_to").isNull()
    open_periods = periods.filter(is_open).select(
        F.lit(calendar.batches[0]).alias("batch"), *RECORD_FIELDS, "valid_from"
    )
    snapshots = (
        versions(records)
        .withColumn("valid_from", F.col("batch"))
        .unionByName(open_periods)
    )

    id_window = Window.partitionBy("id").orderBy("batch")
    snapshot = F.struct("batch", *CONTENT_FIELDS)

    def is_period_boundary(adjacent_snapshot, expected_batch):
        return ~adjacent_snapshot.over(id_window).eqNullSafe(
            F.struct(expected_batch.alias("batch"), *CONTENT_FIELDS)
        )

    with_boundaries = snapshots.withColumns(
        {
            "starts": is_period_boundary(F.lag(snapshot), calendar.previous()),
            "ends": is_period_boundary(F.lead(snapshot), calendar.following()),
        }
    )
    updated_periods = with_boundaries.withColumns(
        {
            "period_no": F.count_if("starts").over(id_window),
            "valid_from": F.max(F.when(F.col("starts"), F.col("valid_from"))).over(
                id_window
            ),
            "valid_to": calendar.following(),
        }
    ).filter("ends")
    period_offsets = (
        periods.filter(~is_open)
        .groupBy("id")
        .agg(F.max("period_no").alias("closed_periods"))
    )
    period_no = (F.col("period_no") + F.coalesce("closed_periods", F.lit(0))).cast(
        "int"
    )
    numbered = updated_periods.join(period_offsets, "id", "left").withColumn(
        "period_no", period_no
    )
    return numbered.select(*RECORD_FIELDS, "period_no", "valid_from", "valid_to")
