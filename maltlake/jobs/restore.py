"""Restore the layers of a lake from exported tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import SparkSession

from maltlake.operators.calendar import collect_distinct_dates
from maltlake.session import run_concurrently
from maltlake.sources.tables import read_mappings, read_table
from maltlake.storage.lake import DataLake
from maltlake.storage.raw import restore_raw_layer
from maltlake.storage.scratch import new_scratch_path

LayerRestorer = Callable[[DataLake, str], None]


def restore_lake(
    spark: SparkSession,
    tables: str,
    *restorers: LayerRestorer,
    folder: str | None = None,
) -> DataLake:
    """Restore the given layers from ``tables`` into the lake at ``folder``, or a new lake in shared scratch space."""
    lake = DataLake(spark, folder or new_scratch_path(spark))
    run_concurrently(spark, [partial(restorer, lake, tables) for restorer in restorers])
    return lake


def raw_layer(lake: DataLake, tables: str) -> None:
    """Restore the raw layer from ``raw_pages``, writing one file per row."""
    restore_raw_layer(read_table(lake.spark, tables, "raw_pages"), lake.raw)


def mapping_layer(lake: DataLake, tables: str) -> None:
    """Restore the lake's mappings from the four ``dim_`` tables."""
    lake.mappings.save_all(read_mappings(lake.spark, tables))


def fact_layer(lake: DataLake, tables: str, ready: bool = True) -> None:
    """Restore ``silver_fact`` unchanged, with its batches either marked ready or pending deduplication."""
    fact = read_table(lake.spark, tables, "silver_fact")
    lake.fact.replace(fact, collect_distinct_dates(fact), ready=ready)
