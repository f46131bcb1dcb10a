"""Plans that publish the gold aggregates and build reports on them."""

from __future__ import annotations

from datetime import UTC, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maltlake.functions.dates import run_day
from maltlake.jobs.chain import run_days
from maltlake.jobs.current import CurrentGold
from maltlake.jobs.gold import build_gold, build_scheduled_gold, publish_counts
from maltlake.jobs.maintenance import deduplicate_batches
from maltlake.jobs.release import release_batches, served_batch
from maltlake.jobs.reports import Status, get_days_with_status
from maltlake.jobs.restatement import Restatements
from maltlake.jobs.restore import fact_layer, mapping_layer, raw_layer, restore_lake
from maltlake.jobs.warehouse import Warehouse
from maltlake.model import IDENTITY_FIELDS, LOCATION_FIELDS
from maltlake.operators import counts
from maltlake.operators.calendar import collect_distinct_dates
from maltlake.session import create_small_dataframe
from maltlake.sources.raw import raw_days
from maltlake.sources.tables import read_table
from maltlake.storage.gold import GoldTable
from maltlake.storage.lake import DataLake
from maltlake.storage.scratch import new_scratch_path


def raw_to_gold(spark: SparkSession, tables: str) -> DataFrame:
    """Run the mapping, silver and gold stages for every raw date and return the published brewery counts."""
    lake = restore_lake(spark, tables, raw_layer, mapping_layer)
    run_days(spark, raw_days(spark, lake.raw), lake.root)
    return lake.gold.read()


def build_gold_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Publish row counts by country, state, city and type for each stored batch."""
    lake = restore_lake(spark, tables, fact_layer)
    build_gold(spark, lake.fact.batches(), lake.fact.root, lake.gold.root)
    return lake.gold.read()


def release_checked_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate the stored batches, withhold incomplete ones, and report which batch is served for each date."""
    lake = restore_lake(spark, tables, partial(fact_layer, ready=False))
    dedup_results = deduplicate_batches(spark, lake.fact.batches(), lake.fact.root)
    held_days = get_days_with_status(release_batches(spark, lake.root), Status.HELD)
    rows = [
        (result.day, result.records, result.stored, served_batch(lake.gold, result.day))
        for result in dedup_results
    ]
    batches = create_small_dataframe(
        spark, rows, "batch date, rows_in long, breweries long, served_batch date"
    )
    gold_by_batch = lake.gold.read().groupBy(F.col("batch").alias("served_batch"))
    totals = gold_by_batch.agg(
        F.count("*").alias("served_groups"), F.sum("count").alias("served_count")
    )
    status = (
        F.when(F.col("batch").isin(held_days), "held")
        .otherwise("released")
        .alias("status")
    )
    return batches.join(totals, "served_batch").select(
        "batch", "rows_in", "breweries", status, *totals.columns
    )


def restate_late_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Publish gold at each batch's end-of-day cutoff, then with no cutoff, and report changes from late arrivals."""
    records = read_table(spark, tables, "brewery_records")
    restatements = Restatements(DataLake(spark, new_scratch_path(spark)))
    cutoffs = [
        datetime.combine(day + timedelta(days=1), time(), UTC)
        for day in collect_distinct_dates(records)
    ]
    for run_no, cutoff in enumerate([*cutoffs, None], start=1):
        restatements.run(records, run_no, cutoff)
    return restatements.changes()


def load_warehouse_star(spark: SparkSession, tables: str) -> DataFrame:
    """Load the fact table into a star schema with stable surrogate keys and return it joined to its dimensions."""
    warehouse = Warehouse(spark, new_scratch_path(spark))
    warehouse.load(read_table(spark, tables, "silver_fact"))
    fact, dim_location, dim_type = map(
        warehouse.table, ("fact_brewery", "dim_location", "dim_type")
    )
    joined = fact.join(dim_location, "location_key").join(
        dim_type.drop("since"), "type_key"
    )
    return joined.select(
        "batch",
        *IDENTITY_FIELDS,
        "location_key",
        "type_key",
        F.col("since").alias("location_since"),
    )


def resolve_run_day(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve each job's run date from the date fields available in its scheduler context."""
    contexts = read_table(spark, tables, "run_contexts")
    return contexts.select("context_id", run_day("tz").alias("decision")).select(
        "context_id", "decision.*"
    )


def scheduled_gold_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Publish a gold table for each scheduled run date; dates with no silver batch get an empty table."""
    lake = restore_lake(spark, tables, fact_layer)
    return build_scheduled_gold(
        read_table(spark, tables, "run_contexts"), lake.fact.root, lake.gold.root
    )


def gold_city_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Publish brewery counts by batch and city, across all brewery types."""
    fact = read_table(spark, tables, "silver_fact")
    gold = GoldTable(spark, new_scratch_path(spark), LOCATION_FIELDS, "breweries_count")
    publish_counts(
        gold,
        counts.count_breweries(fact, gold.keys, gold.measure),
        collect_distinct_dates(fact),
    )
    return gold.read()


def merge_gold_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate the gold tables of all batches into one row per location and type."""
    fact = read_table(spark, tables, "silver_fact")
    gold = GoldTable(spark, new_scratch_path(spark))
    publish_counts(gold, counts.count_rows(fact), collect_distinct_dates(fact))
    return counts.summarize_batches(gold.read())


def publish_gold_table(spark: SparkSession, tables: str) -> DataFrame:
    """Merge each batch's counts, in date order, into the ``maltlake_current_gold`` dashboard table."""
    fact = read_table(spark, tables, "silver_fact")
    base_path = new_scratch_path(spark)
    gold = GoldTable(spark, f"{base_path}/batches")
    publish_counts(gold, counts.count_breweries(fact), collect_distinct_dates(fact))
    current = CurrentGold(spark, f"{base_path}/current", name="maltlake_current_gold")
    current.merge(gold)
    return spark.table(current.name)


def gold_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Count breweries with subtotals by city, state, country and batch."""
    return counts.roll_up_by_location(read_table(spark, tables, "silver_fact"))


def top_cities_per_country(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top ten cities by brewery count for each batch and country."""
    return counts.get_top_cities(read_table(spark, tables, "silver_fact"), limit=10)


def type_mix_by_state(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each type's share of breweries by batch and state."""
    return counts.compute_type_distribution(read_table(spark, tables, "silver_fact"))


def gold_count_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Report changes in brewery counts between consecutive batches."""
    return counts.compute_count_changes(read_table(spark, tables, "silver_fact"))
