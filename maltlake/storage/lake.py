"""Folder layout of the data lake."""

from __future__ import annotations

from pyspark.sql import SparkSession

from maltlake.storage import files
from maltlake.storage.fact import FactTable
from maltlake.storage.gold import GoldTable
from maltlake.storage.mappings import MappingStore


class DataLake:
    """The raw, silver and gold layers under a single root folder.

    ``raw/year=YYYY/month=MM/day=DD/breweries_page_NNN.json``
    ``silver/dim/dim_<column>.parquet``
    ``silver/fact/batch=YYYY-MM-DD/country=.../state=...``
    ``gold/batch=YYYY-MM-DD/total.parquet``
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.raw = f"{self.root}/raw"
        self.mappings = MappingStore(spark, f"{self.root}/silver/dim")
        self.fact = FactTable(spark, f"{self.root}/silver/fact")
        self.gold = GoldTable(spark, f"{self.root}/gold")
