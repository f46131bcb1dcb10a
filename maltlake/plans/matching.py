"""Entity resolution plans for brewery records and place names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from maltlake.operators import dedup, linking, locations, spellings
from maltlake.operators.similar_names import find_similar_names
from maltlake.sources.tables import read_table


def duplicate_survivor_map(spark: SparkSession, tables: str) -> DataFrame:
    """Map each record removed by deduplication to its surviving record."""
    return dedup.get_removed_duplicates(read_table(spark, tables, "brewery_records"))


def merge_duplicate_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Build one record per brewery, filling missing contact fields from its duplicates."""
    return dedup.merge_fields(read_table(spark, tables, "brewery_records"))


def near_duplicate_names(spark: SparkSession, tables: str) -> DataFrame:
    """Fuzzy-match names within each city to find near-duplicates that exact-match deduplication misses."""
    return find_similar_names(read_table(spark, tables, "silver_fact"))


def nearby_duplicate_sites(spark: SparkSession, tables: str) -> DataFrame:
    """Find pairs of distinct brewery IDs located within 50 metres of each other."""
    return locations.find_nearby_id_pairs(
        read_table(spark, tables, "silver_fact"), radius_m=50
    )


def stable_brewery_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each brewery a key that is stable across batches, even if its name, location or ID changes."""
    return linking.assign_brewery_keys(read_table(spark, tables, "brewery_records"))


def suggest_city_mappings(spark: SparkSession, tables: str) -> DataFrame:
    """Suggest a mapping for each unmapped city within edit distance 1 of a known city after normalization."""
    records = read_table(spark, tables, "brewery_records")
    mapping = read_table(spark, tables, "dim_city")
    return spellings.suggest_mappings(records, mapping)


def cluster_place_spellings(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster spelling variants of the same city, including typos and different writing systems."""
    return spellings.cluster_spellings(read_table(spark, tables, "brewery_records"))
