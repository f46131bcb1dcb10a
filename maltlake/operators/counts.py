"""Row and brewery counts by location and type. Nulls always form a separate group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltlake.errors import require_columns
from maltlake.functions.columns import all_not_null
from maltlake.model import DIMENSIONS, LOCATION_FIELDS
from maltlake.operators.calendar import BatchCalendar
from maltlake.operators.dedup import BREWERY_KEY
from maltlake.operators.joins import null_safe_join
from maltlake.operators.ranking import top_n_per_group


def count_rows(
    fact: DataFrame, keys: Sequence[str] = DIMENSIONS, measure: str = "count"
) -> DataFrame:
    """Count rows by batch and ``keys``, including duplicates."""
    require_columns(fact, ("batch", *keys), "the fact")
    return fact.groupBy("batch", *keys).agg(F.count("*").alias(measure))


def count_breweries(
    fact: DataFrame, keys: Sequence[str] = DIMENSIONS, measure: str = "count"
) -> DataFrame:
    """Count distinct breweries by batch and ``keys``, whether or not the fact table is deduplicated."""
    return count_rows(fact.select(*BREWERY_KEY).distinct(), keys, measure)


def summarize_batches(gold: DataFrame, keys: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Aggregate per-batch counts into one summary row per group."""
    return gold.groupBy(*keys).agg(
        F.count("*").alias("batches"),
        F.min("batch").alias("first_batch"),
        F.max("batch").alias("last_batch"),
        F.sum("count").alias("total_count"),
        F.min("count").alias("min_count"),
        F.max("count").alias("max_count"),
    )


def summarize_countries(fact: DataFrame) -> DataFrame:
    """Count rows and distinct states per batch and non-null country."""
    state_counts = count_rows(
        fact.filter(F.col("country").isNotNull()), ["country", "state"]
    )
    return state_counts.groupBy("batch", "country").agg(
        F.sum("count").alias("row_count"), F.count("state").alias("states")
    )


def roll_up_by_location(fact: DataFrame) -> DataFrame:
    """Count breweries per city with state, country and batch subtotals; ``level`` distinguishes these from nulls."""
    level = (
        F.when(F.grouping("country") == 1, "all")
        .when(F.grouping("state") == 1, "country")
        .when(F.grouping("city") == 1, "state")
        .otherwise("city")
    )
    grouping_sets = [
        ["batch", *LOCATION_FIELDS[:depth]] for depth in range(len(LOCATION_FIELDS) + 1)
    ]
    grouped = count_breweries(fact, LOCATION_FIELDS).groupingSets(
        grouping_sets, "batch", *LOCATION_FIELDS
    )
    return grouped.agg(level.alias("level"), F.sum("count").alias("breweries")).select(
        "batch", "level", *LOCATION_FIELDS, "breweries"
    )


def get_top_cities(fact: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` cities by brewery count per batch and country, breaking ties by state and city."""
    city_counts = count_breweries(
        fact.filter(all_not_null(LOCATION_FIELDS)), LOCATION_FIELDS, "breweries"
    )
    ranked = top_n_per_group(
        city_counts, ["batch", "country"], [F.desc("breweries"), "state", "city"], limit
    )
    return ranked.select("batch", "country", "rank", "state", "city", "breweries")


def compute_type_distribution(fact: DataFrame) -> DataFrame:
    """Count breweries per batch, state and type, with each type's share of the state total."""
    keys = ("batch", "country", "state")
    counts = count_breweries(fact, ["country", "state", "brewery_type"], "breweries")
    totals = counts.groupBy(*keys).agg(F.sum("breweries").alias("total"))
    return (
        null_safe_join(counts, totals, keys)
        .withColumn("share", F.col("breweries") / F.col("total"))
        .drop("total")
    )


def with_previous_count(
    counts: DataFrame, keys: Sequence[str], calendar: BatchCalendar
) -> DataFrame:
    """Return each group's ``count`` and ``previous_count`` for every batch after the first, using 0 where absent.

    Each count is emitted for both its own batch and the next, so the input is read once and needs no self-join.
    """
    count = F.col("count")
    zero = F.lit(0).cast("long")
    current_row = F.struct("batch", count.alias("count"), zero.alias("previous_count"))
    next_row = F.struct(
        calendar.following().alias("batch"),
        zero.alias("count"),
        count.alias("previous_count"),
    )
    exploded = counts.select(*keys, F.inline(F.array(current_row, next_row))).filter(
        calendar.previous().isNotNull()
    )
    return exploded.groupBy("batch", *keys).agg(
        *(F.sum(name).alias(name) for name in ("count", "previous_count"))
    )


def compute_count_changes(fact: DataFrame) -> DataFrame:
    """Return the groups whose brewery count differs from the previous batch."""
    calendar = BatchCalendar.of(fact)
    counts = with_previous_count(count_breweries(fact), DIMENSIONS, calendar)
    delta = F.col("count") - F.col("previous_count")
    return counts.filter(delta != 0).select(
        "batch",
        *DIMENSIONS,
        calendar.previous().alias("previous_batch"),
        "previous_count",
        "count",
        delta.alias("delta"),
    )


def compute_volume_changes(fact: DataFrame, tolerance_percent: int = 20) -> DataFrame:
    """Compare each country's row count with the previous batch, setting ``alert`` for changes beyond the tolerance."""
    counts = with_previous_count(
        count_rows(fact, ["country"]), ["country"], BatchCalendar.of(fact)
    )
    current = F.col("count")
    previous = F.col("previous_count")
    alert = (
        F.when(previous == 0, "new")
        .when(current == 0, "gone")
        .when(current * 100 < previous * (100 - tolerance_percent), "drop")
        .when(current * 100 > previous * (100 + tolerance_percent), "jump")
    )
    return counts.select(
        "batch", "country", current.alias("row_count"), previous, alert.alias("alert")
    )
