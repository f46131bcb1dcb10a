"""Load silver into a star schema that SQL users can query through the catalog."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial
from hashlib import sha1

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maltlake.errors import LakeError
from maltlake.model import LOCATION_FIELDS
from maltlake.operators.calendar import collect_distinct_dates
from maltlake.operators.dedup import BREWERY_KEY
from maltlake.operators.joins import null_safe_join
from maltlake.operators.ranking import with_row_number
from maltlake.session import run_concurrently
from maltlake.storage import files
from maltlake.storage.batches import BatchTable, Days, normalize_days
from maltlake.storage.scratch import temporary_tables
from maltlake.storage.versions import CommitLog


class KeyedDimension:
    """A dimension of distinct natural keys, each with an integer surrogate key and its first batch, ``since``.

    The table is append-only with one commit per load, so keys are never changed or reused. Matching is null-safe.
    """

    def __init__(
        self, spark: SparkSession, folder: str, key: str, columns: Sequence[str]
    ) -> None:
        self.key, self.columns = key, list(columns)
        columns_ddl = ", ".join(f"{name} string" for name in columns)
        self.table = CommitLog(spark, folder, f"{key} long, {columns_ddl}, since date")

    def read(self) -> DataFrame:
        """Return all dimension members."""
        return self.table.read(self.table.numbers())

    def admit(self, df: DataFrame) -> None:
        """Insert the new members found in ``df``, assigning sequential surrogate keys in batch order."""
        distinct_df = df.groupBy(self.columns).agg(F.min("batch").alias("since"))
        unmatched_df = null_safe_join(
            distinct_df, self.read().select(self.columns), self.columns, "anti"
        )
        new_members = with_row_number(
            unmatched_df, [], ["since", *self.columns], self.key
        )
        if not new_members.isEmpty():
            (max_key,) = self.read().agg(F.zeroifnull(F.max(self.key))).first()
            self.table.commit(
                len(self.table.numbers()) + 1,
                new_members.withColumn(self.key, F.col(self.key) + max_key + 1),
            )

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace the natural key columns with the surrogate key."""
        return null_safe_join(df, self.read().drop("since"), self.columns, "left").drop(
            *self.columns
        )

    def check(self, fact: DataFrame) -> None:
        """Check referential integrity: raise ``LakeError`` unless each key in ``fact`` matches exactly one member."""
        matches = (
            fact.select(self.key)
            .distinct()
            .join(self.read().groupBy(self.key).count(), self.key, "left")
        )
        if violation := matches.filter(F.zeroifnull("count") != 1).first():
            raise LakeError(
                f"{self.key} {violation[self.key]} matches {violation['count'] or 0} rows of its dimension"
            )


class Warehouse:
    """The ``dim_location``, ``dim_type`` and ``fact_brewery`` tables of a catalog database, stored in ``folder``."""

    def __init__(
        self, spark: SparkSession, folder: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)
        self.database = (
            database or f"maltlake_{sha1(self.folder.encode()).hexdigest()[:12]}"
        )
        self.locations = KeyedDimension(
            spark, f"{self.folder}/dim_location", "location_key", LOCATION_FIELDS
        )
        self.types = KeyedDimension(
            spark, f"{self.folder}/dim_type", "type_key", ["brewery_type"]
        )
        schema = "batch date, name string, location_key long, type_key long"
        self.fact = BatchTable(spark, f"{self.folder}/fact_brewery", schema)

    def load(self, silver: DataFrame, batches: Days | None = None) -> list[date]:
        """Load the given batches of ``silver`` (by default, those not yet in the warehouse) and return their dates.

        Dimensions are loaded first. Fact batches are then published one at a time in date order, and no other batch
        is rewritten. Loads are idempotent: reloading a batch, even after an interruption, duplicates no rows or keys.
        """
        days = (
            sorted(set(collect_distinct_dates(silver)) - set(self.fact.batches()))
            if batches is None
            else normalize_days(batches)
        )
        dimensions = (self.locations, self.types)
        if days:
            incoming_df = silver.filter(F.col("batch").isin(days)).select(*BREWERY_KEY)
            run_concurrently(
                self.spark,
                [partial(dimension.admit, incoming_df) for dimension in dimensions],
            )
            with temporary_tables(self.spark) as materialize:
                fact_df = materialize(
                    self.types.encode(self.locations.encode(incoming_df.distinct()))
                )
                run_concurrently(
                    self.spark,
                    [partial(dimension.check, fact_df) for dimension in dimensions],
                )
                self.fact.replace(fact_df, days)
        self._register()
        return days

    def table(self, name: str) -> DataFrame:
        """Read a warehouse table from the catalog by name."""
        return self.spark.table(f"{self.database}.{name}")

    def _register(self) -> None:
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?",
            [self.database, self.folder],
        )
        recursive_lookup = "OPTIONS (recursiveFileLookup true)"
        for table, layout_clause in (
            (self.locations.table, recursive_lookup),
            (self.types.table, recursive_lookup),
            (self.fact, "PARTITIONED BY (batch)"),
        ):
            name = f"{self.database}.{table.root.rpartition('/')[2]}"
            files.make_folder(table.root)
            table_ddl = f"({table.schema.toDDL()}) USING parquet {layout_clause}"
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS IDENTIFIER(?) {table_ddl} LOCATION ?",
                [name, table.root],
            )
            self.spark.catalog.refreshTable(name)
        self.spark.catalog.recoverPartitions(f"{self.database}.fact_brewery")
