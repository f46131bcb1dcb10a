"""Readers for exported tables, each stored as a ``<name>.parquet`` file or directory under a base directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from maltlake.storage import files
from maltlake.storage.mappings import MappingStore


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``base_dir``."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def read_mappings(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """Read the four ``dim_`` mapping tables and validate their columns."""
    return MappingStore(spark, base_dir).read_all()


def stream_table(
    spark: SparkSession, base_dir: str, name: str, files_per_trigger: int = 1_000
) -> DataFrame:
    """Read the table ``name`` as a streaming DataFrame that also picks up files added later."""
    base_dir = files.qualify_path(spark, base_dir)
    reader = spark.readStream.schema(read_table(spark, base_dir, name).schema)
    reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if files.is_folder(f"{base_dir}/{name}.parquet"):
        return reader.parquet(f"{base_dir}/{name}.parquet")
    # The streaming file source requires a directory or glob, so use a glob that matches only this file.
    return reader.parquet(f"{base_dir}/{{{name}}}.parquet")
